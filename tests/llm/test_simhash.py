"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from pitwall.llm.queries import near_duplicates
from pitwall.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text, write_corpus
from tests.support import assert_rows_equal, collect_sorted_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_pairs_within_distance(radius, fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    masks = build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_size"), [(2, 256), (2, 8), (3, 64)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, bucket_size
):
    rng, fingerprints = Random(radius), set()
    for centre in (rng.getrandbits(64), 2**64 - 1):
        for _ in range(400):
            flipped_bits = rng.sample(range(64), rng.choice((1, 2, 3, 3, 4, 5)))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    edges = collect_sorted_rows(link_fingerprints(fingerprints_df, radius, bucket_size))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_distance(radius, fingerprints)
    )


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    words = generate_text(0, 400).split()
    rows = list(EDGE_CASE_ROWS)
    for step in range(40):
        words[10 * step] = "changed"
        rows.append(
            (1000 - step, " ".join(words).upper() if step % 2 else "\n".join(words))
        )
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints, find_pairs_within_distance(2, set(fingerprints))
    )
    doc_fingerprints = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
    ]

    def get_min_doc_id(fingerprint):
        return min(
            (
                n
                for n, other in doc_fingerprints
                if other in components[fingerprint] and n is not None
            ),
            default=None,
        )

    assert any(len(members) > 2 for members in components.values())
    assert_rows_equal(
        near_duplicates(spark, write_corpus(tmp_path, documents=rows)),
        [
            (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
            for doc_id, fingerprint in doc_fingerprints
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        (1, generate_text(1)),
        (3, generate_text(2)),
        (None, generate_text(3)),
        (4, generate_text(4)),
        (4, generate_text(5)),
        (5, None),
    ]
    duplicates = [
        (2, generate_text(1).upper()),
        (None, generate_text(1)),
        (3, generate_text(2)),
        (None, generate_text(3)),
        (6, " "),
    ]
    documents = make_df(
        spark, "documents", [*duplicates, (3, generate_text(1)), *expected]
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
