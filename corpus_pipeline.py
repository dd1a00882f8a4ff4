"""Pipeline that converts a table of documents into token files for a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Each result is materialized as Parquet before the next
stage reads it, so losing an executor recomputes at most one stage's tasks.

Every stage processes texts of any length without truncation and returns an empty table for empty
input. All but the last pass rows through unmodified, including extra columns of any name.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import decontamination, language_id, queries, simhash
from pitwall.scratch import materialize, create_scratch_folder
from pitwall.session import build_session

# Config key for the token output folder, which must be empty. If unset, the files go to a scratch
# folder that only exists for the lifetime of the application.
TOKEN_FOLDER = "spark.pitwall.tokenFolder"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    This includes null and empty texts. The filter only checks the text, so nulls in other columns
    are ignored and duplicate rows get the same result. Documents tied between exactly two languages
    are kept. If no row has a ``lang`` label to train on, every text containing a letter is kept.
    """
    return language_id.filter_by_language(
        docs, queries.train_corpus_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null and empty texts form one cluster. A null id is kept only if its cluster has no non-null id.
    Ties on the smallest id, including duplicate rows, are broken by hash.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Each row is checked on its own text, even if its id is null or
    duplicated, so duplicate rows get the same result. An empty benchmark drops nothing.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to give each source its target share of words.

    Null is treated as a separate source. Null and empty texts have no words and are dropped. Rows
    with the same id, including null, each count toward their source and get their mean copy count.
    """
    return queries.build_corpus_mix(docs).whole_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return a manifest of the documents they contain.

    Every row is written, including duplicates. Null ids sort first, and ties on id are broken by
    text hash. A null or empty text produces only the end-of-document token. Columns other than the
    id and the text are ignored.
    """
    output_dir = spark.conf.get(TOKEN_FOLDER, None) or create_scratch_folder(
        spark, "tokens"
    )
    return queries.write_and_verify_tokens(docs, output_dir)


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="an empty folder for the token files")
    args = parser.parse_args()
    manifest = run(build_session(settings={TOKEN_FOLDER: args.output}), args.tables)
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
