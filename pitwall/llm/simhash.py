"""Near-duplicate detection using SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Fingerprints are bucketed by a family of bit masks. Any two within the Hamming radius match under at
least one mask, so there are no false negatives. Fingerprints are deduplicated first, so any number
of exact copies costs one row. Oversized buckets, such as those of a text with many near duplicates,
are split again on the bits their mask did not use, which also preserves every match. Tasks return a
spanning forest of their buckets instead of all matching pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitwall.llm.arrays import parent_indices, to_ragged_array
from pitwall.llm.tasks import Batches, map_batches, per_text
from pitwall.operators.graph import connected_components
from pitwall.operators.joins import join_skewed
from pitwall.operators.rows import union_all
from pitwall.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
BUCKET_SIZE = 256

_BITS = 64
_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``radius``. ``component_id`` is the
    minimum ``doc_id`` in the connected component, and is null only if all of its ids are null. Null
    texts and texts with no words have fingerprint 0, which is linked like any other value. Texts
    are never truncated, duplicate rows are preserved, and other columns are ignored.
    ``bucket_size`` limits the fingerprints compared per bucket and does not affect the result.
    """
    grouped = _assign_components(documents, shingle_words, radius, bucket_size)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep the lowest-id row, unchanged, from each :func:`find_near_duplicate_groups` component.

    Ties on the id are broken by a hash of the text, then by a hash of the whole row.
    """
    grouped = _assign_components(documents, shingle_words, radius, bucket_size)
    min_id_rows = grouped.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    digest_counts = min_id_rows.groupBy("component", "component_id", "digest").count()
    min_digests = digest_counts.groupBy("component", "component_id").agg(
        F.min("digest").alias("digest"), F.min_by("count", "digest").alias("rows")
    )
    canonical_keys = materialize(min_digests, "keepers")

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        same_text = F.xxhash64(documents["text"]) == keys["digest"]
        same_id = documents["doc_id"].eqNullSafe(keys["component_id"])
        return documents.join(keys, same_id & same_text, "left_semi")

    unique_rows = filter_by_keys(canonical_keys.filter("rows = 1"))
    duplicate_keys = canonical_keys.filter("rows > 1")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicates = filter_by_keys(duplicate_keys).select(F.struct("*").alias("row"))
    canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return unique_rows.union(
        duplicates.groupBy("row.doc_id", F.xxhash64("row.text"))
        .agg(canonical_row)
        .select("row.*")
    )


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each
    time, and a text shorter than a shingle is one shingle. The result is signed, like a Spark long.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` covering masks that extend ``base_mask``.

    For any ``radius`` free bits (those outside ``base_mask``), at least one mask excludes them all.
    Each free bit is assigned a nonzero vector of ``radius + 1`` bits. Each such vector v defines a
    mask containing ``base_mask`` and the bits whose vector has an odd dot product with v. Any
    ``radius`` vectors are all orthogonal to some v. Unit vectors are assigned first, so every mask
    gains a bit as long as more than ``radius`` bits are free.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    bit_values = [-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in free_bits]
    assigned = [
        (value, vectors[index % len(vectors)]) for index, value in enumerate(bit_values)
    ]
    return [
        base_mask
        | sum(
            value
            for value, bit_vector in assigned
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each near-duplicate component of distinct fingerprints."""
    if bucket_size < 1 << radius:
        raise ValueError(
            f"At radius {radius}, bucket_size must be at least {1 << radius}"
        )
    oversized, masks = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    final_buckets = []
    while masks:
        entries = oversized.select(
            "fingerprint", F.explode(_refine_masks(masks, radius)).alias("mask")
        )
        entries = entries.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        if final_buckets:
            # Deduplicate because different oversized buckets can produce the same sub-bucket.
            entries = entries.distinct()
        bucket_counts = entries.groupBy("mask", "key").count().filter("count > 1")
        with_counts = materialize(
            join_skewed(entries, bucket_counts, ["mask", "key"]), "buckets"
        )
        final_buckets.append(with_counts.filter(F.col("count") <= bucket_size))
        oversized = with_counts.filter(F.col("count") > bucket_size)
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    buckets = union_all(final_buckets).groupBy("mask", "key")
    members = buckets.agg(F.collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return materialize(
        map_batches(members, partial(_build_spanning_forest, radius), "a long, b long"),
        "forest",
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's id, text digest, fingerprint, component and the component's minimum id."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    fingerprint_col = per_text(compute_fingerprints, "text", "long").alias(
        "fingerprint"
    )
    fingerprints = documents.select(
        "doc_id", F.xxhash64("text").alias("digest"), fingerprint_col
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))

    components = connected_components(link_fingerprints(nodes, radius, bucket_size))
    labeled = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labeled = labeled.withColumn("component", F.coalesce("component", "fingerprint"))
    labeled = materialize(labeled, "components")
    min_ids = labeled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return join_skewed(
        fingerprints, join_skewed(labeled, min_ids, ["component"]), ["fingerprint"]
    )


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Look up the covering masks that refine each row's ``mask``, which must be in ``masks``."""
    families = F.array(
        *(F.lit(np.array(build_covering_masks(radius, mask))) for mask in masks)
    )
    return F.map_from_arrays(F.lit(np.array(masks)), families)[F.col("mask")]


def _build_spanning_forest(radius: int, batches: Batches) -> Batches:
    """Compare fingerprints within each bucket and emit edges from linked nodes to their root."""
    for batch in batches:
        members, offsets = to_ragged_array(batch["members"])
        values = members.to_numpy().view(np.uint64)
        bucket_ends = offsets[1:][parent_indices(offsets)]
        nodes, node_indices = np.unique(values.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(values))
        for gap in count(1):
            left = left[left + gap < bucket_ends[left]]
            if not left.size:
                break
            matches = left[
                np.bitwise_count(values[left] ^ values[left + gap]) <= radius
            ]
            _union_roots(roots, node_indices[matches], node_indices[matches + gap])
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            [nodes[is_non_root], nodes[roots[is_non_root]]], ["a", "b"]
        )


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
