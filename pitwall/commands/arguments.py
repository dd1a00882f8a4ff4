"""Shared helpers for registering subcommands and their arguments."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitwall.sources.jdbc import Database

Command = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]


class CommandRegistry:
    """Registry of an argument parser's subcommands."""

    def __init__(self, parser: ArgumentParser) -> None:
        self.subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(self, name: str, handler: Command, *positional_args: str) -> ArgumentParser:
        """Add a subcommand with positional arguments, using the handler's docstring as help."""
        parser = self.subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        for arg_name in positional_args:
            parser.add_argument(arg_name)
        return parser


def database_file(path: str) -> Database:
    """Load connection details from a JSON file to keep passwords off the command line."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


DATABASE_ARG_OPTIONS = {"type": database_file, "metavar": "DATABASE.json"}
