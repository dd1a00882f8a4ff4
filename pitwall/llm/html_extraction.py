"""Extract the main text of web pages by classifying flat text blocks with a decision tree."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.decision_tree import DecisionTree
from pitwall.llm.examples.pages import generate_labelled_pages
from pitwall.llm.html_blocks import Page
from pitwall.llm.html_features import FEATURES, extract_block_features
from pitwall.llm.tasks import per_text

_BLOCK_SEPARATOR = "\n\n"


def extract_main_text(pages: DataFrame, tree: DecisionTree | None = None) -> DataFrame:
    """Extract the main text from each row's ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. The text consists of the blocks that
    ``tree`` (by default :func:`default_block_classifier`) classifies as content, in page order and
    separated by blank lines. It is empty if the page is null, empty or has no content. Pages are
    parsed in full, regardless of length or malformed markup. Null ids, null URLs and duplicate rows
    are preserved, and other columns are ignored. No shuffle is required.
    """
    extract = partial(main_texts, tree or default_block_classifier())
    extracted = pages.select(
        "page_id", "url", per_text(extract, "html", "string").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def fit_block_classifier(
    labelled_pages: DataFrame, *, max_pages: int = 1000
) -> DecisionTree:
    """Train a block classifier on ``html`` and ``main_text`` (blocks separated by blank lines).

    Samples at most ``max_pages`` rows deterministically by hash. Rows with a null are ignored.
    """
    examples = labelled_pages.select("html", "main_text").dropna()
    return _fit(examples.orderBy(F.xxhash64("html", "main_text")).take(max_pages))


@cache
def default_block_classifier() -> DecisionTree:
    """Return the tree trained on the built-in examples. Train on your sites for better accuracy."""
    return _fit(generate_labelled_pages())


def main_texts(tree: DecisionTree, htmls: pa.Array) -> pa.Array:
    """Return the main text of each page."""
    texts, features = [], []
    for page in map(Page, htmls.to_pylist()):
        texts.append([block.text for block in page.blocks])
        features += extract_block_features(page)
    predictions = iter(tree.predict(_to_feature_matrix(features)).tolist())
    content_blocks = (
        compress(blocks, list(islice(predictions, len(blocks)))) for blocks in texts
    )
    return pa.array(map(_BLOCK_SEPARATOR.join, content_blocks), pa.string())


def _fit(examples: Iterable[tuple[str, str]]) -> DecisionTree:
    features, labels = [], []
    for html, main_text in examples:
        page = Page(html)
        content_blocks = {
            " ".join(block.split()) for block in main_text.split(_BLOCK_SEPARATOR)
        }
        features += extract_block_features(page)
        labels += (block.text in content_blocks for block in page.blocks)
    if not labels:
        raise ValueError("The labelled pages hold no text")
    return DecisionTree.fit(_to_feature_matrix(features), np.array(labels))


def _to_feature_matrix(features: list[tuple[float, ...]]) -> np.ndarray:
    return np.array(features, float).reshape(-1, len(FEATURES))
