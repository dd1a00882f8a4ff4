"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html)
and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    decontamination,
    html_extraction,
    language_id,
    licenses,
    line_quality,
    mixing,
    pii,
    simhash,
    token_files,
    warc,
)
from pitwall.llm.pii_kinds import KINDS
from pitwall.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_corpus_language_model(documents: DataFrame) -> language_id.LanguageModel:
    """Train the language identification model on documents outside the holdout set."""
    return language_id.fit_language_model(documents.filter(~is_held_out()))


def build_corpus_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan the training mix using the production source weights."""
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, budget=MIX_BUDGET, max_epochs=MAX_EPOCHS)


def write_and_verify_tokens(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    token_files.write_token_files(documents, output_dir)
    tokens_df = token_files.read_token_files(documents.sparkSession, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        documents, train_corpus_language_model(documents)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_corpus_mix(read_table(spark, data_dir, "documents")).usage()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing navigation, ads, comments and markup."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-type counts and a checksum of its base spans."""

    def serialize_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind.name) for kind in KINDS if kind.is_base),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, content share and filter result."""
    return line_quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip range-coded token files and return each document's offset, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    return write_and_verify_tokens(documents, create_scratch_folder(spark, "tokens"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of its base phrase matches."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(licenses.distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and identify the matching item."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.flag_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read back each page's record metadata."""
    archive_dir = create_scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return warc.read_archives(spark, archive_dir).select(*columns)
