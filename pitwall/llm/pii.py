"""Detect personally identifiable information (PII) using weak supervision.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
them. Spark counts each vote combination across the corpus. Expectation-maximisation estimates
labeler accuracies from those counts, producing soft labels that are used to train a logistic span
classifier. The text is scanned once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pitwall.llm.pii_labelers import CANDIDATE, FEATURE_COUNT, LABELERS, find_candidates
from pitwall.llm.tasks import per_text
from pitwall.llm.weak_supervision import (
    estimate_labeler_accuracies,
    fit_logistic,
    log_odds,
    sigmoid,
)
from pitwall.scratch import materialize

# Sample weight for augmented copies of each span with one labeler masked out. This trains the
# classifier to infer a missing vote from the span's kind and context.
_DROPOUT_WEIGHT = 0.01


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the span classifier's feature weights."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate is PII, given its feature bitmask."""
        terms = (
            F.getbit(features, F.lit(bit)) * weight
            for bit, weight in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-sum(terms)))


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None, *, threshold: float = 0.6
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full ``text``.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points, ``is_base`` and a
    ``probability``. Base spans (well-formed emails, IPv4 addresses, card numbers and international
    phone numbers) are always included; others must reach ``threshold``. Spans are ordered by kind,
    then start, and may overlap. If ``model`` is omitted, one is fitted on ``documents``.

    Null or empty texts have no spans. Duplicate rows and null ids are preserved, and other columns
    are ignored.
    """
    candidates = label_candidates(documents)
    if model is None:
        candidates = materialize(candidates, "candidates")
        model = fit_span_model(candidates)

    def score_span(span: Column) -> Column:
        probability = model.probability(span["features"])
        return span.withField("probability", probability).dropFields("features")

    def is_pii(span: Column) -> Column:
        return span["is_base"] | (span["probability"] >= threshold)

    spans = F.filter(F.transform("candidates", score_span), is_pii)
    return candidates.select("doc_id", spans.alias("spans"))


def label_candidates(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``candidates`` per row, with labeler votes encoded as feature bits."""
    return_type = f"array<{from_arrow_type(CANDIDATE).simpleString()}>"
    return documents.select(
        "doc_id", per_text(find_candidates, "text", return_type).alias("candidates")
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit a model on all :func:`label_candidates` rows. Empty input weights labelers equally.

    Candidates with no votes get a soft label of 0.5, so the classifier accepts them only if nearly
    all other spans with the same kind and context received positive votes.

    Collects one row per feature combination (fewer than 80,000) to the driver.
    """
    combinations = candidates.select(
        F.explode("candidates.features").alias("bits")
    ).groupBy("bits")
    bitmasks, counts = (
        np.array(sorted(combinations.count().collect()), np.int64).reshape(-1, 2).T
    )
    features = (bitmasks[:, None] >> np.arange(FEATURE_COUNT) & 1).astype(float)
    n_labelers = len(LABELERS)
    votes = features[:, :n_labelers] - features[:, n_labelers : 2 * n_labelers]
    accuracies = estimate_labeler_accuracies(votes, counts)
    vote_weights = log_odds(accuracies)

    augmented_features = np.tile(features, (n_labelers + 1, 1, 1))
    for labeler_index in range(n_labelers):
        augmented_features[labeler_index][
            :, [labeler_index, n_labelers + labeler_index]
        ] = 0
    weights = fit_logistic(
        augmented_features.reshape(-1, FEATURE_COUNT),
        np.tile(sigmoid(votes @ vote_weights), n_labelers + 1),
        np.outer([_DROPOUT_WEIGHT] * n_labelers + [1], counts).ravel(),
        prior=np.concatenate(
            [vote_weights, -vote_weights, np.zeros(FEATURE_COUNT - 2 * n_labelers)]
        ),
    )
    names = (labeler.__name__ for labeler in LABELERS)
    return SpanModel(
        dict(zip(names, accuracies.tolist(), strict=True)), tuple(weights.tolist())
    )
