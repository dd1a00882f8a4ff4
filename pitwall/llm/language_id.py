"""Language identification by unigram models over the pieces of one fixed public vocabulary.

Each language has its own probability for every piece. A text's likelihood is the sum over all ways
to cut it into pieces, so no tokenizer's habits favour a language. Pieces do not cross word
boundaries, which makes that sum a product over words, and each distinct word is scored only once.
Only letters count, in lower case: digits, punctuation and shouting say nothing about a language.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrays import (
    WordCache,
    to_list_array,
    iter_batch_slices,
    split_words,
    segment_sums,
)
from pitwall.llm.piece_lattice import Lattice, PieceTrie
from pitwall.llm.tasks import Batches, map_batches, per_text
from pitwall.llm.vocabularies import read_pieces, get_tokenizer_path
from pitwall.operators.rows import repartition_across_cores
from pitwall.scratch import materialize, scratch_scope

UNDETERMINED = "und"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Bounds the broadcast model, which takes four bytes per piece and language.
MAX_LANGUAGES = 500

# Each language is blended with the mean of all languages and with the uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 0.02, 0.001
_LATTICE_BYTES = 1 << 16
# Bytes of text times languages that a task scores at once.
_SCORED_CELLS = 8 << 20


@dataclass
class LanguageModel:
    """Piece probabilities (pieces by languages) and language priors, both as logarithms."""

    languages: list[str]
    trie: PieceTrie
    log_probs: np.ndarray
    log_priors: np.ndarray

    @property
    def slice_bytes(self) -> int:
        """How much text to pass to :meth:`classify` at once."""
        return _SCORED_CELLS // max(len(self.languages), 4)

    def classify(self, texts: pa.Array) -> pa.Array:
        """The likeliest language of each text and its posterior probability."""
        tokens, offsets = split_words(texts)
        scores = self._memo.get(tokens, self._score_tokens).flatten().to_numpy()
        evidence = segment_sums(scores.reshape(-1, len(self.languages)), offsets)
        has_letter = evidence.any(axis=1)
        joint = evidence + self.log_priors
        best = np.where(has_letter, joint.argmax(axis=1), len(self.languages))
        posterior = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [names, posterior * has_letter], ["lang_pred", "score"]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(pa.list_(pa.float64(), len(self.languages)), self.slice_bytes)

    def _score_tokens(self, tokens: pa.Array) -> pa.Array:
        words, offsets = _extract_normalized_words(tokens)
        coded = words.dictionary_encode()
        scores = [
            Lattice(self.trie, coded.dictionary[part]).log_likelihoods(self.log_probs)
            for part in iter_batch_slices(coded.dictionary, _LATTICE_BYTES)
        ]
        totals = segment_sums(np.concatenate(scores)[coded.indices.to_numpy()], offsets)
        return pa.FixedSizeListArray.from_arrays(totals.ravel(), len(self.languages))


def fit_language_model(
    labelled: DataFrame,
    vocabulary: Path | str | None = None,
    *,
    texts_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``labelled`` by expectation-maximisation.

    Rows with a null in either, or without a letter, are ignored, and a repeated text counts once.
    A language with more than ``texts_per_language`` different texts is sampled down to about that
    many, by a hash of the text. ``vocabulary`` is a ``.tiktoken`` rank file. Without usable rows
    the model knows no language.
    """
    trie = PieceTrie(read_pieces(vocabulary or get_tokenizer_path(VOCABULARY)))
    usable = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    census = usable.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    sizes = dict(sorted(census.take(MAX_LANGUAGES + 1)))
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    texts = np.array(list(sizes.values()))
    log_probs = np.full((trie.size, len(sizes)), -np.log(trie.size), np.float32)
    if sizes:
        shared_trie = labelled.sparkSession.sparkContext.broadcast(trie)
        with scratch_scope():
            words = materialize(
                _count_sampled_words(usable, sizes, texts_per_language), "words"
            )
            for _ in range(iterations):
                log_probs = _smoothed_log_probs(
                    _compute_expected_counts(words, shared_trie, log_probs)
                )
    return LanguageModel(list(sizes), trie, log_probs, np.log(texts / texts.sum()))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for each row, from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model
    knows no language. Ties go to the language that sorts first. Texts of any length are read whole,
    repeated rows and null ids pass through, and other columns are ignored. Nothing is shuffled.
    """
    predicted = documents.select(
        "doc_id", _predict_language(documents, model).alias("prediction")
    )
    return predicted.select("doc_id", "prediction.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """The unchanged rows that are in one of ``languages`` (any, by default) with ``min_score``.

    A model that knows no language has no grounds to reject a text, unless it has no letter.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    wanted = list(model.languages if languages is None else languages)
    # Behind a generator, the prediction is not evaluated once for each condition.
    prediction = F.explode(F.array(_predict_language(documents, model)))
    judged = documents.select(
        F.struct("*").alias("row"), prediction.alias("prediction")
    )
    language = F.col("prediction.lang_pred")
    score = F.col("prediction.score")
    return judged.filter(language.isin(wanted) & (score >= min_score)).select("row.*")


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    shared = documents.sparkSession.sparkContext.broadcast(model)
    returns = "lang_pred string, score double"
    return per_text(
        lambda texts: shared.value.classify(texts), "text", returns, model.slice_bytes
    )


def _extract_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text's runs of letters with their accents, in lower case and behind a space."""
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    padded = pc.binary_join_element_wise(" ", lowered, "")
    words, offsets = split_words(
        pc.replace_substring_regex(padded, r"[^\pL\pM]\PL*", " ")
    )
    return pc.binary_join_element_wise(" ", words, ""), offsets


def _count_sampled_words(
    usable: DataFrame, sizes: dict[str, int], texts_per_language: int
) -> DataFrame:
    """How often each ``word`` occurs in the sampled texts of each ``language``, by its number."""
    number = F.array_position(F.lit(list(sizes)), F.col("lang")).cast("int") - 1
    lot = F.pmod(F.xxhash64("text"), F.get(F.lit(list(sizes.values())), number))
    sample = usable.filter(lot < texts_per_language).select(
        number.alias("language"), "text"
    )
    words = per_text(
        lambda texts: to_list_array(*_extract_normalized_words(texts)),
        "text",
        "array<string>",
    )
    occurrences = sample.distinct().select(
        "language", F.explode_outer(words).alias("word")
    )
    return (
        occurrences.groupBy("language", "word")
        .count()
        .filter(F.col("word").isNotNull())
    )


def _compute_expected_counts(
    words: DataFrame, trie: Broadcast[PieceTrie], log_probs: np.ndarray
) -> np.ndarray:
    """One expectation step. At most one number per piece and language is collected."""
    current = words.sparkSession.sparkContext.broadcast(log_probs)

    def expect(batches: Batches) -> Batches:
        for batch in batches:
            for language in batch["language"].unique():
                own = batch.filter(pc.equal(batch["language"], language))
                column, times = (
                    current.value[:, language.as_py()].copy(),
                    own["count"].to_numpy(),
                )
                uses = sum(
                    Lattice(trie.value, own["word"][part]).expected_counts(
                        column, times[part]
                    )
                    for part in iter_batch_slices(own["word"], _LATTICE_BYTES)
                )
                used = np.flatnonzero(uses)
                columns = [used, pa.repeat(language, len(used)), uses[used]]
                yield pa.record_batch(columns, ["piece", "language", "uses"])

    partial = map_batches(
        repartition_across_cores(words, "word"),
        expect,
        "piece long, language int, uses double",
    )
    totals = partial.groupBy("piece", "language").sum("uses").toArrow()
    current.destroy()
    piece, language, uses = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(log_probs.shape)
    counts[piece, language] = uses
    return counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    own = counts / np.maximum(counts.sum(axis=0), 1)
    background = _POOLED_SHARE * own.mean(axis=1, keepdims=True) + _UNIFORM_SHARE / len(
        counts
    )
    return np.log((1 - _POOLED_SHARE - _UNIFORM_SHARE) * own + background).astype(
        np.float32
    )
