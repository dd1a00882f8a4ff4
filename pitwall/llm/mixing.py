"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are ordered by hash, concatenated, repeated for each epoch and split into
fixed-size blocks of words. The mix is a sequence of slots. Slot i maps to the point
(i * golden ratio) mod 1 and is assigned to the source whose cumulative weight interval contains
that point, so sources appear proportionally in any contiguous range of the mix. A source's k-th
slot holds its k-th block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.joins import join_skewed
from pitwall.scratch import materialize

# The per-source table is sorted in a single partition, so its size must be bounded.
MAX_SOURCES = 1_000_000

_WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_STRIDE_SEARCH = 64
_RANDOM_KEY_BITS = 62
_MIN_CELLS = 1024


@dataclass(frozen=True)
class MixPlan:
    """Document offsets and slot assignments for a data mix.

    ``documents`` has one row per input row, with ``doc_id``, ``source``, ``size``, the source's
    ``source_size`` and ``target``, and the row's ``offset`` in the source's shuffled order.
    Each ``segments`` row assigns ``words`` words of document ``doc_id`` in a given ``epoch``,
    starting at ``first_word``, to word offset ``place`` within ``slot``.
    """

    documents: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words ``taken`` from each input row, including repeats."""
        join_keys = ["source_no", "offset", "size"]
        word_counts = self.segments.groupBy(*join_keys).agg(
            F.sum("words").alias("taken")
        )
        joined = join_skewed(self.documents, word_counts, join_keys, "left").fillna(
            {"taken": 0}
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return the selected rows of ``documents`` unchanged, once per occurrence in the mix.

        The document truncated at each source's target counts if at least half of it is used.
        Rows that share a ``doc_id`` all get their mean number of copies.
        """
        n_copies = (
            F.round(F.try_divide(F.sum("taken"), F.sum("size")))
            .cast("int")
            .alias("times")
        )
        copy_counts = self.usage().groupBy("doc_id").agg(n_copies).filter("times > 0")
        rows = documents.select(F.struct("*").alias("row"))
        joined = rows.join(copy_counts, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
        return joined.select("row", F.explode(F.sequence(F.lit(1), "times"))).select(
            "row.*"
        )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a round-robin ``weight`` from ``cycle``, by code point, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), source_index % len(cycle)
    )
    return _validate_sources(documents.select("source").distinct()).withColumn(
        "weight", weight
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the word count of ``documents`` across sources by ``weights``.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed by
    weight. Each source contributes its target, rounded to the nearest word, in blocks of
    ``block_words``; only its last block may be shorter. Deterministic for a given ``seed``.

    Null is treated as a regular source. Sources with a missing, null or non-positive weight
    contribute nothing, and multiple weights for a source are summed. Null or empty texts have size
    0 and are never selected; long texts span several blocks. Duplicate rows and rows with a null id
    count as separate documents. Other columns are ignored, and empty input yields an empty mix.
    """
    if budget < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_words must be positive"
        )
    size = (
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialize(
        documents.select("doc_id", "source", _source_key(), size), "sizes"
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, budget, max_epochs, block_words),
        "targets",
    )
    n_sources, max_rows, n_slots = sources.agg(
        F.count("*"), F.max("rows"), F.sum("blocks")
    ).first()

    random_key = F.shiftrightunsigned(
        F.xxhash64("doc_id", F.lit(seed)), 64 - _RANDOM_KEY_BITS
    )
    keyed_docs = join_skewed(doc_sizes, sources, ["source_key"]).withColumn(
        "lot", random_key
    )
    bucket_width = (1 << _RANDOM_KEY_BITS) // math.isqrt(max_rows or 1)
    doc_offsets = _with_exclusive_prefix_sum(
        keyed_docs, "offset", F.col("size"), ["lot", "doc_id", "size"], bucket_width
    )
    columns = [
        "doc_id",
        "source",
        "source_no",
        "size",
        "source_size",
        "target",
        "quota",
        "offset",
    ]
    doc_offsets = materialize(doc_offsets.select(*columns), "placed")

    schedule = _build_schedule(sources, n_slots or 0, max(n_sources, _MIN_CELLS))
    return MixPlan(
        doc_offsets,
        _split_into_blocks(doc_offsets, block_words).join(
            schedule, ["source_no", "block"]
        ),
    )


def golden_stride(n_slots: int) -> int:
    """Return a stride coprime with ``n_slots`` and close to ``n_slots`` times the golden fraction.

    A coprime stride visits each point once, so every source gets its exact slot count. The nearby
    stride with the smallest sum of continued fraction terms, like the golden ratio, is most uniform.
    """

    def compute_stride_cost(stride: int) -> tuple[int, int]:
        total, dividend, divisor = 0, n_slots, stride
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total, abs(stride - ideal_stride)

    ideal_stride = round(n_slots * _GOLDEN_FRACTION)
    candidates = range(
        max(1, ideal_stride - _STRIDE_SEARCH), ideal_stride + _STRIDE_SEARCH
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=compute_stride_cost,
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source`` so that null sources match in equi-joins."""
    return F.concat_ws("", F.isnull("source").cast("string"), "source").alias(
        "source_key"
    )


def _validate_sources(sources: DataFrame) -> DataFrame:
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources")
    return sources


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``target``, integer ``quota``, ``blocks`` and ``first_point``.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming all preceding
    sources are capped gives a candidate level (words per unit weight); the true level is the maximum.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    source_totals = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    window = Window.orderBy(F.try_divide(cap, weight), "source_key")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    remaining_words = F.sum("source_size").over(full_window) * float(
        budget
    ) - sum_preceding(cap)
    level = F.try_divide(
        remaining_words, F.sum(weight).over(full_window) - sum_preceding(weight)
    )
    return (
        _validate_sources(source_totals)
        .join(source_weights, "source_key", "left")
        .withColumn("level", level)
        .withColumn("target", F.least(cap, weight * F.max("level").over(full_window)))
        .withColumn("quota", F.least(F.round("target").cast("long"), F.floor(cap)))
        .withColumn("blocks", _div(F.col("quota") + block_words - 1, block_words))
        .withColumn("first_point", sum_preceding(F.col("blocks")))
        .withColumn("source_no", F.row_number().over(window))
    )


def _build_schedule(sources: DataFrame, n_slots: int, n_buckets: int) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block``, its rank among that source's slots."""
    point = F.col("id").cast("decimal(19)") * golden_stride(n_slots) % max(n_slots, 1)
    points = sources.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), point.cast("long").alias("point")
    )
    # Put points and source intervals in equal-width buckets to run the range join as an equi-join.
    bucket_width = n_slots // n_buckets + 1
    first = F.col("first_point")
    last = F.col("first_point") + F.col("blocks") - 1
    intervals = sources.filter("blocks > 0").withColumn(
        "cell",
        F.explode(F.sequence(_div(first, bucket_width), _div(last, bucket_width))),
    )
    joined = points.withColumn("cell", _div(F.col("point"), bucket_width)).join(
        intervals, "cell"
    )
    assignments = joined.filter(F.col("point").between(first, last)).select(
        "slot", "source_no"
    )
    return _with_exclusive_prefix_sum(
        assignments, "block", F.lit(1), ["slot"], math.isqrt(n_slots) + 1
    )


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one segment per epoch and block, up to its source's quota."""
    offset, size, quota, source_size = map(
        F.col, ("offset", "size", "quota", "source_size")
    )
    doc_start = F.col("epoch") * source_size + offset
    doc_end = F.least(doc_start + size, quota)
    block_start = F.col("block") * block_words
    segment_start = F.greatest(doc_start, block_start)
    blocks = F.sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    return (
        doc_offsets.filter((size > 0) & (offset < quota))
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), _div(quota - 1 - offset, source_size))),
        )
        .withColumn("block", F.explode(blocks))
        .withColumn("place", segment_start - block_start)
        .withColumn("first_word", segment_start - doc_start)
        .withColumn(
            "words", F.least(doc_end, block_start + block_words) - segment_start
        )
        .drop("source_size", "target", "quota")
    )


def _with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_cols: Sequence[str],
    bucket_width: int,
) -> DataFrame:
    """Add a per-source exclusive prefix sum of ``value``, avoiding a single task per source.

    Rows are bucketed on the first order column by ``bucket_width``, then summed within and across
    buckets. Callers choose the width so bucket size and count are both about sqrt(source rows).
    """
    bucket_keys = ["source_no", "stretch"]
    df = df.withColumn("stretch", _div(F.col(order_cols[0]), bucket_width))
    bucket_totals = df.groupBy(*bucket_keys).agg(F.sum(value).alias("total"))
    running_total = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("stretch")
    )
    offsets = bucket_totals.select(
        *bucket_keys, (running_total - F.col("total")).alias("base")
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("base") + F.sum(value).over(window) - value
    return (
        df.join(offsets, bucket_keys)
        .withColumn(output_col, prefix_sum)
        .drop("stretch", "base")
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
