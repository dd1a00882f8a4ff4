"""Finding benchmark passages in training text, even with some of their words replaced.

Both tables are hashed under the same spaced-seed masks and joined on the hashes. Each side carries
the words around its seed, so a hit is verified in the joined row. A Bloom filter of the benchmark's
seeds, of bounded size, spares the shuffle nearly all seeds of the corpus. It lets every true hit
through, so the size of the benchmark affects only the speed.

A phrase that many items and many documents share does not pair them all. Items with the same words
around a seed share one *passage*, which is compared once. A seed that is *crowded* with different
passages is compared with none: both sides hash its surroundings again, under masks that read a
whole overlap, and these hashes are the passages. So a hit costs a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrays import iter_batch_slices
from pitwall.llm.spaced_seeds import MAX_CONTEXT, SeededTexts, SeedFamily
from pitwall.llm.tasks import Batches, map_batches, to_valid_utf8
from pitwall.operators.joins import join_skewed
from pitwall.operators.rows import with_column_once
from pitwall.scratch import materialize

DEFAULT_SEED_FAMILY = SeedFamily()
MIN_WORDS = 8

_DOCUMENT_FILLER, _ITEM_FILLER = 0, 2
_SLICE_BYTES = 1 << 18
# With more passages than this a seed is crowded. The limit does not affect any result.
_MAX_COMPARED = 256
# Each probe of the filter reads its own stretch of a seed's 64 bits.
_PROBE_SHIFTS = (0, 12, 24, 36)
_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 1 << 28


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    seeds: SeedFamily = DEFAULT_SEED_FAMILY,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """For each row, whether it is ``contaminated`` by an overlap with an item of ``benchmark``.

    Words are case-folded runs of letters and digits. Two texts overlap if they can be laid side by
    side so that at most ``seeds.substitutions`` of ``seeds.window`` consecutive places do not hold
    the same word: by default 11 of 14 agree. An item of 8 to 11 words may differ in one place. One
    of fewer than ``min_words`` words is a common phrase within a sentence, so it counts where its
    words are exactly those of one or more whole lines, or of the whole text.

    Returns ``doc_id``, ``contaminated``, how many of the text's words are ``matched_words`` of some
    overlap, their share of the text (``coverage``) and the least ``item_id`` that it overlaps. Null
    and empty texts are clean, as is everything if the benchmark is empty. Texts of any length are
    read whole. Each row is judged by its own text, even if its id is null or repeated, and other
    columns are ignored.
    """
    hits, members = _extract_passages(documents, benchmark, seeds, min_words)
    matched = _count_matched_words(
        _filter_hits_in_benchmark(hits, members), ["doc_id", "digest"]
    )
    found = matched.withColumnsRenamed({"doc_id": "found_id", "digest": "found_in"})
    same_id = F.col("doc_id").eqNullSafe(F.col("found_id"))
    same_text = F.col("digest") == F.col("found_in")
    judged = documents.select("doc_id", _text_digest(documents)).join(
        found, same_id & same_text, "left"
    )
    return judged.select(
        "doc_id",
        F.col("matched_words").isNotNull().alias("contaminated"),
        F.coalesce("matched_words", F.lit(0)).alias("matched_words"),
        F.coalesce(F.col("matched_words") / F.col("words"), F.lit(0.0)).alias(
            "coverage"
        ),
        F.col("least_item").alias("item_id"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    seeds: SeedFamily = DEFAULT_SEED_FAMILY,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """The unchanged rows that :func:`flag_contaminated` finds clean."""
    overlaps = _filter_hits_in_benchmark(
        *_extract_passages(documents, benchmark, seeds, min_words)
    )
    # Written down, the list has a known size, and a short one spares the texts a shuffle.
    found = materialize(overlaps.select("doc_id", "digest").distinct(), "contaminated")
    same_id = documents["doc_id"].eqNullSafe(found["doc_id"])
    return documents.join(
        found, same_id & (_text_digest(documents) == found["digest"]), "left_anti"
    )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    seeds: SeedFamily = DEFAULT_SEED_FAMILY,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """One row per document and benchmark item that overlap as in :func:`flag_contaminated`.

    Returns ``doc_id``, the ``digest`` of its text, ``item_id``, ``item_words``, and how many of
    those are ``matched_words``. Rows of ``benchmark`` that share an ``item_id`` count as one item.
    This is for looking into flagged documents: it costs as much as there are overlapping pairs.
    """
    hits, members = _extract_passages(documents, benchmark, seeds, min_words)
    pairs = join_skewed(hits.drop("position", "words"), members, ["passage"])
    matched = _count_matched_words(pairs, ["doc_id", "digest", "item_id"])
    return matched.withColumnRenamed("words", "item_words").drop("least_item")


def _extract_passages(
    documents: DataFrame, benchmark: DataFrame, seeds: SeedFamily, min_words: int
) -> tuple[DataFrame, DataFrame]:
    """The passages of the documents and those of the items. Texts that share one overlap.

    Both tables give the ``passage``, its ``position`` and the text's ``words``. That of the
    documents also has a bit for each ``matched`` word around the position.
    """
    if not min(map(len, seeds.masks)) <= min_words <= seeds.window:
        raise ValueError(
            "min_words must lie between the shortest mask's length and the window"
        )
    items = benchmark.select("item_id", to_valid_utf8("text").alias("text")).distinct()
    item_seeds = _build_item_seeds(items, seeds, min_words)
    item_seeds = item_seeds.withColumn(
        "passage", F.xxhash64("seed", "needed", "context")
    )
    item_seeds = materialize(item_seeds, "seeds")
    compared = materialize(_get_candidate_passages(item_seeds), "passages")
    full_masks = _full_masks(seeds, min_words)

    crowded = compared.filter("is_crowded").select("seed", "is_crowded")
    own_masks = F.filter(full_masks, lambda bits: F.bit_count(bits) == F.col("needed"))
    members = join_skewed(item_seeds, crowded, ["seed"], "left")
    members = members.withColumn(
        "matched", F.explode_outer(F.when(F.col("is_crowded"), own_masks))
    )

    texts = documents.select(
        "doc_id", _text_digest(documents), to_valid_utf8("text").alias("text")
    )
    candidates = _extract_seeds(
        texts, seeds, min_words, _DOCUMENT_FILLER, _build_bloom_filter(item_seeds)
    )
    hits = with_column_once(
        candidates.join(compared, "seed"), "equal", _equal_words_mask(seeds)
    )
    ways = F.when(F.col("is_crowded"), full_masks).otherwise(
        F.array(_overlap_mask(seeds))
    )
    hits = hits.withColumn("matched", F.explode(ways)).filter("matched != 0")

    passage = F.when(F.col("is_crowded"), _full_seed_hash(seeds)).otherwise(
        F.col("passage")
    )
    place = [passage.alias("passage"), "position", "words"]
    return hits.select("doc_id", "digest", "matched", *place), members.select(
        "item_id", *place
    )


def _build_item_seeds(items: DataFrame, seeds: SeedFamily, min_words: int) -> DataFrame:
    """The items' seeds, with the number of equal words ``needed``. A short item is one seed."""
    words = F.col("words")
    line_words = F.col("mask") - len(seeds.masks) + 1
    is_own = F.when(words < min_words, line_words == words).otherwise(line_words < 1)
    by_length = [
        n if n < min_words else seeds.needed(n) for n in range(seeds.window + 1)
    ]
    needed = F.lit(by_length)[F.least(words, F.lit(seeds.window))]
    return (
        _extract_seeds(items, seeds, min_words, _ITEM_FILLER)
        .filter(is_own)
        .withColumn("needed", needed)
    )


def _get_candidate_passages(item_seeds: DataFrame) -> DataFrame:
    """For each ``seed`` its different passages, or one row that says that it ``is_crowded``."""
    sizes = item_seeds.groupBy("seed").agg(
        F.count_distinct("passage").alias("passages")
    )
    crowded = sizes.filter(F.col("passages") > _MAX_COMPARED).select("seed")
    others = join_skewed(item_seeds, crowded, ["seed"], "left_anti")
    passages = others.select(
        "seed", "passage", "needed", F.col("context").alias("item_context")
    )
    marks = crowded.withColumn("is_crowded", F.lit(True))
    return passages.distinct().unionByName(marks, allowMissingColumns=True)


def _filter_hits_in_benchmark(hits: DataFrame, members: DataFrame) -> DataFrame:
    """The hits whose passage some item has, each once, with the least such ``item_id``."""
    least = members.groupBy("passage").agg(F.min("item_id").alias("item_id"))
    # Written down, the list has a known size, and a short one spares the hits a shuffle.
    return hits.join(materialize(least, "least-items"), "passage")


def _text_digest(documents: DataFrame) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(documents["text"]).alias("digest")


def _extract_seeds(
    texts: DataFrame,
    family: SeedFamily,
    min_words: int,
    filler: int,
    wanted: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """One row per ``seed`` of each ``text``, or per seed whose index ``wanted`` returns.

    It has the other columns, its ``mask``, ``position`` and ``context``, and the text's ``words``.
    """
    keys = texts.drop("text").schema

    def rows_of(batch: pa.RecordBatch) -> Batches:
        seeded = SeededTexts(batch["text"], family, filler)
        for places, values, masks in chain(
            seeded.seeds(), seeded.line_seeds(min_words - 1)
        ):
            chosen = wanted(values) if wanted else np.arange(len(values))
            # In text order, contexts overlap and so compress well.
            chosen = chosen[np.argsort(places[chosen], kind="stable")]
            row, *details = seeded.describe(places[chosen])
            owner = batch.select(keys.names).take(row)
            yield pa.record_batch(
                [*owner.columns, values[chosen], masks[chosen], *details],
                [*keys.names, "seed", "mask", "position", "words", "context"],
            )

    def extract(batches: Batches) -> Batches:
        for batch in batches:
            for part in iter_batch_slices(batch["text"], _SLICE_BYTES):
                yield from rows_of(batch[part])

    added = "seed long, mask short, position long, words long, context array<int>"
    return map_batches(texts, extract, f"{keys.toNullable().toDDL()}, {added}")


def _build_bloom_filter(item_seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that passes all of ``item_seeds`` and few others. It broadcasts at most 32 MB."""
    bits = min(_BITS_PER_SEED << item_seeds.count().bit_length(), _MAX_FILTER_BITS)
    probes = [
        F.shiftright("seed", shift).bitwiseAND(bits - 1) for shift in _PROBE_SHIFTS
    ]
    filled = (
        item_seeds.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).cast("int").alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS value"))
        .toArrow()
    )
    cells = np.zeros(bits // 64, np.int64)
    cells[filled["cell"].to_numpy()] = filled["value"].to_numpy()
    shared = item_seeds.sparkSession.sparkContext.broadcast(cells)

    def passing(values: np.ndarray) -> np.ndarray:
        left = np.arange(len(values))
        for shift in _PROBE_SHIFTS:
            bit = values[left] >> shift & (bits - 1)
            left = left[shared.value.take(bit >> 6) >> (bit & 63) & 1 == 1]
        return left

    return passing


def _equal_words_mask(seeds: SeedFamily) -> Column:
    """A bit for each place at which the contexts of a hit hold the same word."""
    mine = F.col("context")
    theirs = F.col("item_context")
    places = range(seeds.context)
    return sum(
        (mine[place] == theirs[place]).cast("long") * (1 << place) for place in places
    )


def _overlap_mask(seeds: SeedFamily) -> Column:
    """Those bits of ``equal`` that lie in a window with the ``needed`` number of them."""
    needed = F.col("needed")
    whole = (1 << seeds.window) - 1
    windows = [
        F.col("equal").bitwiseAND(whole << shift) for shift in range(seeds.lead + 1)
    ]
    passed = [
        F.when(F.bit_count(bits) >= needed, bits).otherwise(0) for bits in windows
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), passed)


def _full_masks(seeds: SeedFamily, min_words: int) -> Column:
    """The masks that read a whole overlap around a seed of the row's ``mask``."""
    lists = (", ".join(map(str, masks)) for masks in seeds.full_masks(min_words))
    arrays = (F.expr(f"array({listed})").cast("array<long>") for listed in lists)
    return F.array(*arrays)[F.col("mask")]


def _full_seed_hash(seeds: SeedFamily) -> Column:
    """A hash of those words of the ``context`` whose bits are set in ``matched``."""
    places = range(seeds.context)
    read = (
        F.col("context")[place] * F.getbit("matched", F.lit(place)) for place in places
    )
    return F.xxhash64("seed", "matched", *read)


def _count_matched_words(hits: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``: the text's ``words``, its ``matched_words`` and the ``least_item`` of its hits.

    The hits are merged in a bitmap over the text's words, which is cut into cells.
    """
    position = F.col("position")
    cell = F.floor(position / MAX_CONTEXT)
    bits = F.call_function(
        "shiftleft", F.col("matched"), (position % MAX_CONTEXT).cast("int")
    )
    halves = F.array(
        F.struct(
            cell.alias("cell"), bits.bitwiseAND((1 << MAX_CONTEXT) - 1).alias("bits")
        ),
        F.struct(
            (cell + 1).alias("cell"),
            F.shiftrightunsigned(bits, MAX_CONTEXT).alias("bits"),
        ),
    )
    length = F.max("words").alias("words")
    least = F.min("least_item").alias("least_item")
    cells = hits.select(
        *key, "words", F.col("item_id").alias("least_item"), F.inline(halves)
    )
    merged = cells.groupBy(*key, "cell").agg(
        length, least, F.bit_or("bits").alias("bits")
    )
    count = F.sum(F.bit_count("bits")).alias("matched_words")
    return merged.groupBy(*key).agg(length, count, least)
