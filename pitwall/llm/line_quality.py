"""Quality filtering by labelling each line as content or boilerplate.

A conditional random field (CRF) labels lines jointly, so the same short line can be content within
prose and boilerplate within a menu. A text is kept if its share of content meets a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrays import to_list_array
from pitwall.llm.chain_crf import ChainCrf
from pitwall.llm.examples.lines import generate_labelled_texts
from pitwall.llm.tasks import per_text
from pitwall.llm.text_lines import TextLines

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, is_content array<boolean>"
)


def assess_quality(
    documents: DataFrame,
    model: ChainCrf | None = None,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, quality metrics over the full ``text``, and a ``kept`` flag for each row.

    Metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an
    earlier line) and ``n_repeat_words`` (words in repeated 5-grams). ``base_failed`` flags texts
    with too few words or too much repetition. ``is_content`` labels each line containing a word,
    using ``model`` or :func:`default_line_model`. ``content_share`` is the fraction of
    ``word_chars`` in content lines. A text is kept unless it failed or that fraction is too low.

    Null or empty texts have zero counts and fail. Thresholds are inclusive. Duplicate rows and
    null ids are preserved, and other columns are ignored. Does not shuffle.
    """
    metrics = per_text(
        partial(measure_texts, model or default_line_model()), "text", _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    passes_checks = ~base_failed & (F.col("content_share") >= min_content_share)
    metrics_df = documents.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_checks})


def fit_line_model(labelled_df: DataFrame, *, max_texts: int = 2000) -> ChainCrf:
    """Fit a CRF on ``text`` and ``is_content``, an array with one boolean label per line.

    At most ``max_texts`` rows are sampled by hash. Rows with a null in either column are ignored.
    """
    valid_df = labelled_df.select("text", "is_content").dropna()
    return _fit(valid_df.orderBy(F.xxhash64("text", "is_content")).take(max_texts))


@cache
def default_line_model() -> ChainCrf:
    """Return the model trained on the built-in examples."""
    return _fit(generate_labelled_texts())


def measure_texts(model: ChainCrf, texts: pa.Array) -> pa.Array:
    """Compute quality metrics and line labels for each text."""
    lines = TextLines(texts)
    is_content = model.decode(lines.features(), lines.offsets)
    word_chars = lines.per_text(lines.word_chars)
    columns = {
        "n_words": lines.per_text(lines.words),
        "word_chars": word_chars,
        "n_symbols": lines.per_text(lines.symbols),
        "n_dup_lines": lines.per_text(lines.is_duplicate),
        "n_repeat_words": lines.repeated_words(),
        "content_share": lines.per_text(lines.word_chars * is_content)
        / np.maximum(word_chars, 1),
        "is_content": to_list_array(is_content, lines.offsets),
    }
    return pa.record_batch(columns).to_struct_array()


def _fit(examples: Sequence[tuple[str, list[bool]]]) -> ChainCrf:
    if not examples or any(
        text.count("\n") + 1 != len(flags) for text, flags in examples
    ):
        raise ValueError("There must be labelled texts, each with one flag per line")
    texts, flags = zip(*examples, strict=True)
    lines = TextLines(pa.array(texts))
    labels = np.concatenate(flags).astype(bool)[lines.has_word]
    return ChainCrf.fit(lines.features(), labels, lines.offsets)
