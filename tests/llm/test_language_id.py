"""Tests for language identification, using brute-force enumeration and held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from pitwall.llm.piece_lattice import Lattice, PieceTrie
from pitwall.llm.queries import document_languages
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    make_df,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, get_final_plan, collect_sorted_rows

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b"aa",
    "é".encode(),
]
WORDS = ["a", "abab", "aaaaaa", "baébaab", "xyz"]


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [first, *rest]
        for first in prefix_ids
        for rest in segmentations(word[len(PIECES[first]) :])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(60)
    ]
    rows += [
        (60, None, "no text"),
        (61, "1 2 3", "no letter"),
        (62, generate_text(62), None),
    ]
    return fit_language_model(make_df(spark, "documents", rows), texts_per_language=12)


def test_lattice_sums_over_all_segmentations():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(PieceTrie(PIECES), pa.array(WORDS))
    paths_by_word = [segmentations(word.encode()) for word in WORDS]
    likelihoods = np.array(
        [sum(probs[path].prod(axis=0) for path in paths) for paths in paths_by_word]
    )
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))

    expected_counts = np.zeros(len(PIECES))
    for frequency, (paths, likelihood) in enumerate(
        zip(paths_by_word, likelihoods[:, 0], strict=True)
    ):
        for path in paths:
            np.add.at(
                expected_counts, path, frequency * probs[path, 0].prod() / likelihood
            )
    assert lattice.expected_counts(
        np.log(probs[:, 0]), np.arange(len(WORDS))
    ) == pytest.approx(expected_counts)


def test_long_word_does_not_underflow():
    log_probs = np.full((len(PIECES), 1), -10.0)
    (log_likelihood,) = Lattice(
        PieceTrie(PIECES), pa.array(["x" * 70_000])
    ).log_likelihoods(log_probs)
    assert math.isclose(log_likelihood[0], -700_000)


def test_identifies_short_unseen_texts_case_insensitively(spark, model):
    rows = [
        (n, generate_text(n, 2, LANGUAGES[n % 3]).upper() + "!!")
        for n in range(100, 190)
    ]
    predictions_df = identify_languages(make_df(spark, "documents", rows), model)
    assert model.languages == sorted(LANGUAGES)
    assert_rows_equal(
        predictions_df.drop("score"), [(n, LANGUAGES[n % 3]) for n, _ in rows]
    )
    assert "Exchange" not in get_final_plan(predictions_df)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [*EDGE_CASE_ROWS, (200, "́́ ..."), (201, generate_text(7, 5, "east"))]
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    documents = make_df(spark, "documents", rows)
    predictions = collect_sorted_rows(identify_languages(documents, model))
    assert Counter(row[0] for row in predictions) == Counter(row[0] for row in rows)
    assert {row[::2] for row in predictions if row[1] == "und"} == {
        (n, 0) for n in (0, 1, 2, 5, 200)
    }
    assert all(0 <= score <= 1 for _, _, score in predictions)

    filtered_df = filter_by_language(documents, model, min_score=0)
    assert filtered_df.columns == documents.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows_with_letters)


def test_filter_keeps_only_requested_languages(spark, model):
    documents = make_df(
        spark,
        "documents",
        [(n, generate_text(70, 5, language)) for n, language in enumerate(LANGUAGES)],
    )
    assert_rows_equal(
        filter_by_language(documents, model, languages=["east"]).select("doc_id"),
        [(2,)],
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    documents = make_df(
        spark, "documents", [(1, generate_text(1), "b"), (2, generate_text(1), "a")]
    )
    model = fit_language_model(documents, iterations=1)
    assert_rows_equal(
        identify_languages(documents, model), [(1, "a", 0.5), (2, "a", 0.5)]
    )
    assert filter_by_language(documents, model, min_score=0.6).isEmpty()


def test_holdout_documents_are_excluded_from_training(spark, tmp_path):
    # Of these IDs, only 5 is in the holdout set.
    data_dir = write_corpus(
        tmp_path,
        documents=[(5, generate_text(1), "secret"), (1, generate_text(1), None)],
    )
    assert_rows_equal(
        document_languages(spark, data_dir),
        [(5, True, "und", 0.0), (1, False, "und", 0.0)],
    )


def test_holdout_accuracy_on_sample_data(spark, sample_dir):
    true_languages = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    holdout_rows = document_languages(spark, sample_dir).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == true_languages[row.doc_id] for row in holdout_rows])
        >= 0.97
    )
