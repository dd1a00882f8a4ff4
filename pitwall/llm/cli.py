"""Run the corpus jobs from the command line. The output folder must not already exist."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from pitwall.commands.arguments import CommandRegistry
from pitwall.llm import queries
from pitwall.llm.html_extraction import extract_main_text
from pitwall.llm.token_files import write_token_files
from pitwall.llm.warc import read_pages, write_archives
from pitwall.registry import Query
from pitwall.session import build_session

REPORTS = {
    "languages": queries.document_languages,
    "quality": queries.document_quality,
    "personal-data": queries.personal_data,
    "licenses": queries.document_licenses,
    "near-duplicates": queries.near_duplicates,
    "contamination": queries.benchmark_contamination,
    "mix": queries.source_mix,
    "page-texts": queries.page_texts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = ArgumentParser(prog="pitwall.llm", description=__doc__)
    commands = CommandRegistry(parser)
    for name, query in REPORTS.items():
        report = partial(_report, query)
        report.__doc__ = query.__doc__
        commands.add(name, report, "tables", "output")
    commands.add("archive", _archive, "pages", "output")
    commands.add("extract", _extract, "archives", "output")
    tokenize_parser = commands.add("tokenize", _tokenize, "documents", "output")
    tokenize_parser.add_argument(
        "--tokenizer", help="a JSON file of the tokenizers library"
    )
    tokenize_parser.add_argument("--end-id", type=int, default=0)
    args = parser.parse_args(argv)
    args.run(build_session(), args)


def _report(query: Query, spark: SparkSession, args: Namespace) -> None:
    query(spark, args.tables).write.parquet(args.output)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet table of pages as WARC archives."""
    write_archives(spark.read.parquet(args.pages), args.output)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Store the main text of every HTML response in a folder of WARC archives."""
    extract_main_text(read_pages(spark, args.archives)).write.parquet(args.output)


def _tokenize(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet table of documents as token files."""
    documents = spark.read.parquet(args.documents)
    write_token_files(documents, args.output, args.tokenizer, end_id=args.end_id)
