"""Tests for benchmark overlap detection, checked against a brute-force search of all alignments."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from pitwall.llm import decontamination, spaced_seeds
from pitwall.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from pitwall.llm.queries import benchmark_contamination
from pitwall.llm.spaced_seeds import SeededTexts, SeedFamily
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text, read_rows
from tests.support import assert_rows_equal

QUESTION = generate_text(50, 30, "south")
IDEOGRAPHS = "".join(map(chr, range(0x4E00, 0x4E14)))
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "Two words"),
    (3, None),
    (None, ""),
    (4, IDEOGRAPHS),
]


def find_overlap_positions(text, item):
    """Return the (text position, item position) pair of every word in an overlap."""
    if len(item) < 8:
        return {(pos, pos) for pos in range(len(item)) if text == item}
    overlap_positions = set()
    for offset in range(-len(item), len(text)):
        matches = [
            n
            for n, word in enumerate(item)
            if n + offset >= 0 and text[n + offset :][:1] == [word]
        ]
        for start in matches:
            window = [
                (pos + offset, pos) for pos in matches if start <= pos < start + 14
            ]
            overlap_positions.update(
                window if len(window) >= min(11, len(item) - 1) else ()
            )
    return overlap_positions


def reference_contamination_flag(text, items):
    overlaps = {
        n: positions
        for n, item in enumerate(items)
        if (positions := find_overlap_positions(text, item))
    }
    num_matched = len({pos for positions in overlaps.values() for pos, _ in positions})
    return (
        bool(overlaps),
        num_matched,
        num_matched / len(text),
        min(overlaps, default=None),
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask tolerates"):
        SeedFamily(masks=SeedFamily().masks[:-1])


@pytest.mark.parametrize(
    ("filter_bits", "max_compared"),
    [(1 << 28, 256), (64, 256), (1 << 28, 1), (1 << 28, 0)],
    ids=["roomy filter", "overfull filter", "some seeds crowded", "all seeds crowded"],
)
def test_overlaps_match_brute_force_reference(
    spark, monkeypatch, filter_bits, max_compared
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    monkeypatch.setattr(decontamination, "_MAX_COMPARED", max_compared)
    rng = Random(4)
    vocabulary = generate_text(1, 12).split()
    items = [rng.choices(vocabulary, k=length) for length in (7, 8, 10, 11, 14, 30, 90)]
    texts = []
    for _ in range(120):
        passage = rng.choice(items)[rng.choice((0, 0, 3)) :]
        substitution_rate = rng.choice((0, 0.15, 0.3))
        passage = [
            "other" if rng.random() < substitution_rate else word for word in passage
        ]
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice((0, 9))) for _ in range(2)
        )
        texts.append(prefix + passage + suffix)
    items += [
        items[-1][:prefix_len] + rng.choices(vocabulary, k=3)
        for prefix_len in (6, 9, 25)
    ]
    pairs = [
        (
            doc_id,
            item_id,
            len(item),
            len({pos for _, pos in find_overlap_positions(text, item)}),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [pair for pair in pairs if pair[3]]
    documents_df = make_df(spark, "documents", list(enumerate(map(" ".join, texts))))
    benchmark_df = make_df(spark, "benchmark", list(enumerate(map(" ".join, items))))
    assert 30 < len(expected) < 100
    assert_rows_equal(
        find_overlaps(documents_df, benchmark_df).drop("digest"), expected
    )
    expected_flags = [
        (doc_id, *reference_contamination_flag(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(flag_contaminated(documents_df, benchmark_df), expected_flags)


@pytest.mark.parametrize("max_compared", [256, 0], ids=["compared", "crowded"])
def test_detects_short_benchmark_items(spark, monkeypatch, max_compared):
    # The questions and their corrupted copies are synthetic.
    monkeypatch.setattr(decontamination, "_MAX_COMPARED", max_compared)
    items = {1: "Why?", 3: "Who won here?", 7: "a b c d e f g"}
    cases = [
        ("why", 1, 1),
        ("Who won here?", 3, 3),
        ("Quiz\r\n- WHO won\nhere\n\nNobody", 3, 3),
        ("x\na b c d e f g\n", 7, 7),
        *(
            (text, 0, None)
            for text in ("So who won here", "Who won here then", "Who won", "here")
        ),
        ("a b c d e f x", 0, None),
    ]
    for length in range(8, 12):
        words = [f"w{length}n{n}" for n in range(length)]
        items[length] = " ".join(words)
        for replaced in [*combinations(words, 1), *combinations(words, 2)]:
            text = " ".join(
                "other" if word in replaced else word for word in ["so", *words, "on"]
            )
            cases.append(
                (text, length - 1, length) if len(replaced) == 1 else (text, 0, None)
            )
    documents_df = make_df(
        spark, "documents", [(n, case[0]) for n, case in enumerate(cases)]
    )
    flags_df = flag_contaminated(
        documents_df, make_df(spark, "benchmark", list(items.items()))
    )
    expected = [
        (n, num_matched > 0, num_matched, item_id)
        for n, (_, num_matched, item_id) in enumerate(cases)
    ]
    assert_rows_equal(flags_df.drop("coverage"), expected)


def test_shared_phrase_hit_count_does_not_grow_with_benchmark_size(spark):
    documents_df = make_df(
        spark, "documents", [(n, f"{QUESTION} {generate_text(n)}") for n in range(10)]
    )

    def count_hits(num_items):
        rows = [
            (n, f"{QUESTION} {generate_text(n, 20, 'east')}") for n in range(num_items)
        ]
        benchmark_df = make_df(spark, "benchmark", rows)
        return decontamination._extract_passages(
            documents_df, benchmark_df, SeedFamily(), 8
        )[0].count()

    assert 0 < count_hits(2_000) <= count_hits(500)


def test_seeds_are_independent_of_chunk_size(monkeypatch):
    def collect_seeds():
        chunks = SeededTexts(
            pa.array([QUESTION, "", generate_text(1, 200)]), SeedFamily(), 0
        ).seeds()
        return sorted(seed for chunk in chunks for seed in zip(*chunk, strict=True))

    expected = collect_seeds()
    monkeypatch.setattr(spaced_seeds, "_WORDS_AT_ONCE", 7)
    assert collect_seeds() == expected


def test_drops_obfuscated_leaks_and_keeps_clean_edge_case_rows(spark):
    perturbed_question = " ".join(
        word if n % 4 else "other" for n, word in enumerate(QUESTION.split())
    )
    contaminated_rows = [
        (200, f"{generate_text(8, 150_000)} {QUESTION}"),
        (None, " | ".join(QUESTION.upper().split())),
        (101, perturbed_question),
        (202, f"かな{IDEOGRAPHS}かな"),
    ]
    documents_df = make_df(spark, "documents", EDGE_CASE_ROWS + contaminated_rows)
    benchmark_df = make_df(spark, "benchmark", BENCHMARK)
    num_matched = len(
        find_overlap_positions(perturbed_question.split(), QUESTION.split())
    )
    # Row 4 is contaminated too: its entire text matches short benchmark item 2.
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] != 4]
    expected_overlaps = [
        (4, 2, 1.0, 2),
        (200, 30, 30 / 150_030, 1),
        (None, 30, 1.0, 1),
        (101, num_matched, num_matched / 30, 1),
        (202, 20, 20 / 24, 4),
    ]
    assert_rows_equal(
        flag_contaminated(documents_df, benchmark_df),
        [(doc_id, False, 0, 0.0, None) for doc_id, _ in clean_rows]
        + [(doc_id, True, *overlap) for doc_id, *overlap in expected_overlaps],
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    ("items", "expected"),
    [
        ([], (False, 0, 0.0, None)),
        ([(9, QUESTION), (8, QUESTION), (None, QUESTION)], (True, 30, 1.0, 8)),
        ([(None, QUESTION)], (True, 30, 1.0, None)),
    ],
    ids=["no items", "tied items", "no id"],
)
def test_reports_lowest_matching_item_id(spark, items, expected):
    documents_df = make_df(spark, "documents", [(1, QUESTION)])
    assert_rows_equal(
        flag_contaminated(documents_df, make_df(spark, "benchmark", items)),
        [(1, *expected)],
    )


def test_flags_verbatim_leaks_in_sample_data_with_few_extra_matches(spark, sample_dir):
    items = [text for (text,) in read_rows(sample_dir, "benchmark", "text")]
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in items)
    }
    flagged_rows = (
        benchmark_contamination(spark, sample_dir).filter("contaminated").collect()
    )
    assert verbatim_ids and verbatim_ids <= {row.doc_id for row in flagged_rows}
    assert len(flagged_rows) <= len(verbatim_ids) + 2
