"""Tests for line labelling and quality filtering, using brute-force references and labelled data."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from pitwall.llm.chain_crf import ChainCrf
from pitwall.llm.examples.lines import generate_labelled_texts
from pitwall.llm.line_quality import assess_quality, fit_line_model
from pitwall.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, get_final_plan

PARAGRAPH = f"{generate_text(1, 30).capitalize()}."


def reference_quality_counts(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    symbol_count, duplicate_line_count = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        base_failed,
    )


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 1, 1, 8, 12])
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 3))
    expected_labels, expected_marginals = [], []
    for start, end in pairwise(offsets):
        paths = np.array(list(product((0, 1), repeat=end - start)), int)
        scores = paths @ features[start:end] @ model.weights
        scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        expected_labels += paths[scores.argmax()].tolist()
        expected_marginals += (np.exp(scores) @ paths / np.exp(scores).sum()).tolist()
    assert model.decode(features, offsets).tolist() == expected_labels
    assert model.expect(features, offsets)[0] == pytest.approx(expected_marginals)


def test_quality_counts_match_reference(spark, tmp_path, sample_dir):
    text_at_threshold = f"a b c d e {generate_text(9, 40)} a b\nc d e"
    rows = [
        *EDGE_CASE_ROWS,
        (200, text_at_threshold),
        (201, "x\n x\nx\r\nx\n\n\n<x>|"),
        (202, "b " * 6),
    ]
    rows += read_rows(sample_dir, "documents", "doc_id", "text")
    quality_df = document_quality(spark, write_corpus(tmp_path, documents=rows))
    assert "Exchange" not in get_final_plan(quality_df)
    assert_rows_equal(
        quality_df.drop("kept", "content_share"),
        [(n, *reference_quality_counts(text or "")) for n, text in rows],
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_rejects_documents_with_low_content_share(spark):
    menu = "Home\nWorld News\nSport | Weather | Travel | Jobs\nLog in"
    rows = [
        (1, f"{menu}\n\n{PARAGRAPH}\nYes.\n{generate_text(2)}."),
        (2, f"{menu}\nIt rained all day."),
    ]
    quality_df = assess_quality(make_df(spark, "documents", rows))
    assert_rows_equal(
        quality_df.select("doc_id", "is_content", "base_failed", "kept"),
        [
            (1, [False] * 4 + [True] * 3, False, True),
            (2, [False] * 4 + [True], False, False),
        ],
    )


def test_fitted_model_accuracy_on_holdout_lines(spark):
    train_df = spark.createDataFrame(
        [*generate_labelled_texts(150, seed=1), (None, None)], ["text", "is_content"]
    )
    texts, true_labels = zip(*generate_labelled_texts(100, seed=2), strict=True)
    model = fit_line_model(train_df, max_texts=120)
    rows = assess_quality(
        make_df(spark, "documents", list(enumerate(texts))), model
    ).collect()
    assert (
        np.concatenate(
            [np.equal(row.is_content, true_labels[row.doc_id]) for row in rows]
        ).mean()
        > 0.97
    )


def test_quality_predictions_match_sample_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    quality_labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    predictions = document_quality(spark, data_dir).filter("NOT base_failed").collect()
    assert (
        np.mean(
            [
                row.kept == quality_labels[row.doc_id]
                for row in predictions
                if row.doc_id in quality_labels
            ]
        )
        > 0.98
    )
