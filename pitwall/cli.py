"""Run the jobs from the command line."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from pitwall.commands import batch, streams
from pitwall.commands.arguments import CommandRegistry
from pitwall.registry import all_queries
from pitwall.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and, if it returns a DataFrame, show the first rows."""
    parser = ArgumentParser(prog="pitwall", description=__doc__)
    commands = CommandRegistry(parser)
    batch.register(commands)
    streams.register(commands)
    commands.subparsers.add_parser("list", help="List the named queries.").set_defaults(
        run=None
    )
    args = parser.parse_args(argv)

    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:28} {query.__doc__}")
        return
    result = args.run(build_session(), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(truncate=40)
