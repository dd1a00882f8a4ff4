"""Tests for license scanning, using hand-written notices and a reference base-phrase matcher."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from pitwall.llm.licenses import (
    BASE_PHRASES,
    LicenseScanner,
    default_rules,
    parse_rules,
    scan_licenses,
)
from pitwall.llm.queries import document_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, read_rows, write_corpus
from tests.support import assert_rows_equal, get_final_plan

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General\n * Public License v2.1": ["lgpl-2.1"],
    "the GNU General Public Licence, version 3, or any later one": ["gpl-3.0-or-later"],
    "CC BY-NC-SA 4.0; the logo: all rights reserved": ["cc-by-nc-sa-4.0", "reserved"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd"],
    "// SPDX-License-Identifier: BSD-3-Clause OR GPL-2.0-only": [
        "bsd-3-clause",
        "gpl-2.0",
    ],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "© 2024 Somebody. Tous droits réservés.": ["copyright", "reserved"],
    "This is not licensed under the GPL v3.": [],
    "Ich gehe mit dem Hund. She studied at MIT and has a driver's license.": [],
    "The Apache 2.4 server emcc byte": [],
}


def detect_license_labels(text, rules):
    (result,) = LicenseScanner(rules).scan_all(pa.array([text])).to_pylist()
    return [match["label"] for match in result["detections"]]


def reference_license_stats(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(("text", "labels"), NOTICES.items())
def test_detects_most_specific_license(text, labels):
    assert detect_license_labels(text, default_rules()) == labels


def test_overlaps_resolve_by_priority_containment_and_order():
    rules = parse_rules(
        "[high 0.9]\nhigh d d e\n"
        "[low 0.5]\nshort a a\nfirst a a b\nsecond b a b\nnext c b c\nlong c c d e f"
    )
    assert detect_license_labels("a b c d e f a", rules) == [
        "first",
        "next",
        "high",
        "short",
    ]


@settings(
    max_examples=4_000,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(default_rules()))
    text = data.draw(st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True))
    assert set(rule.keywords) & set(text.split()), rule


def test_base_phrase_stats_match_reference(spark, tmp_path, sample_dir):
    rng = Random(1)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General Public",
        "license",
        "all_rights\nreserved",
        "é",
        "K",
        *"  ,",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=30))) for n in range(1_000, 1_300)]
    rows += [*EDGE_CASE_ROWS, *read_rows(sample_dir, "documents", "doc_id", "text")]
    licenses_df = document_licenses(spark, write_corpus(tmp_path, documents=rows))
    assert "Exchange" not in get_final_plan(licenses_df)
    assert_rows_equal(
        licenses_df.drop("labels", "score"),
        [(n, *reference_license_stats(text or "")) for n, text in rows],
    )


def test_labels_include_base_phrase_and_rule_matches(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0."), (2, "Give 5 cc by mouth."), (3, None)]
    assert_rows_equal(
        scan_licenses(make_df(spark, "documents", rows)).select(
            "doc_id", "labels", "score"
        ),
        [(1, ["cc-by", "cc-by-nc-4.0"], 0.9), (2, ["cc-by"], 0.3), (3, [], 0.0)],
    )
