"""Tests for source mixing: budget allocation against a reference, and even source interleaving."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from pitwall.llm.mixing import golden_stride, plan_mix
from pitwall.llm.queries import build_corpus_mix
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    collect_sorted_rows,
    session_settings,
)

SOURCES = ["b", "b", "b", "a", "Z", "é", "😀", "￿", "", None, "true"]
ROWS = [
    (n, generate_text(n, 1 + n % 90), None, SOURCES[n % len(SOURCES)])
    for n in range(200, 500)
]
ROWS += [(*row, None, "b") for row in EDGE_CASE_ROWS if len(row[1] or "") < 10**5]
ROWS += [(600, None, None, "only nulls"), (601, generate_text(0, 9_000), None, "a")]


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped: dict = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def documents(spark):
    return make_df(spark, "documents", ROWS)


@pytest.fixture(scope="module")
def mix(documents):
    return build_corpus_mix(documents)


def test_each_source_meets_target_word_count(mix):
    doc_sizes = [(row[0], len((row[1] or "").encode().split()), row[3]) for row in ROWS]
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = reference_budget_allocation(
        source_sizes,
        {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted_sources)},
        1.5,
        2,
    )

    usage = mix.usage().collect()
    sampled_words = Counter()
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        doc_sizes
    )
    for row in usage:
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[row.source], targets[row.source])
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert {targets[source] == 2 * source_sizes[source] for source in source_sizes} == {
        True,
        False,
    }


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, documents, mix
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repartitioned_mix = build_corpus_mix(documents.repartition(5))
        assert_rows_equal(repartitioned_mix.segments, collect_sorted_rows(mix.segments))
        plan = get_final_plan(repartitioned_mix.usage())
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_whole_document_copies_match_rounded_usage(documents, mix):
    mixed_df = mix.whole_documents(documents)
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == documents.columns
    for row in mix.usage().filter("doc_id >= 200").collect():
        assert copy_counts[row.doc_id] == (row.size and int(row.taken / row.size + 0.5))


def test_slots_are_full_and_sources_interleave_proportionally(spark):
    rows = [(n, generate_text(n, 20 + n % 41), None, "abcd"[n % 4]) for n in range(400)]
    weights_df = spark.createDataFrame(
        [("a", 6), ("b", 2), ("b", 1), ("c", 1)], "source string, weight int"
    )
    mix = plan_mix(
        make_df(spark, "documents", rows), weights_df, max_epochs=3, block_words=16
    )
    positions_by_slot = defaultdict(list)
    source_by_slot = {}
    word_usage = Counter()
    for segment in mix.segments.collect():
        positions_by_slot[segment.slot] += range(
            segment.place, segment.place + segment.words
        )
        assert source_by_slot.setdefault(segment.slot, segment.source) == segment.source
        assert (
            0 <= segment.first_word < segment.first_word + segment.words <= segment.size
        )
        word_usage.update(
            (segment.doc_id, segment.epoch, segment.first_word + n)
            for n in range(segment.words)
        )
    assert set(word_usage.values()) == {1} and sorted(positions_by_slot) == list(
        range(len(positions_by_slot))
    )
    assert (
        sum(
            sorted(positions) != list(range(16))
            for positions in positions_by_slot.values()
        )
        <= 3
    )
    for source, share in {"a": 0.6, "b": 0.3, "c": 0.1, "d": 0}.items():
        cumulative_slots = np.cumsum(
            [source_by_slot[slot] == source for slot in range(len(source_by_slot))]
        )
        assert (
            np.abs(
                cumulative_slots - share * np.arange(1, len(source_by_slot) + 1)
            ).max()
            < 4
        )


@pytest.mark.parametrize("slots", [1, 2, 6, 30_030, 2**16])
def test_golden_stride_covers_all_slots(slots):
    assert len(np.unique(np.arange(slots) * golden_stride(slots) % slots)) == slots
