"""A text quality classifier based on positive-unlabelled (PU) learning.

Training uses trusted positives and unlabelled web text, and requires no negative labels:

1. Train a ranker on one half of the documents to score how closely a text resembles trusted text.
2. Score all documents in the other half to estimate the class prior (the fraction of good texts).
3. Train the final model with that prior by minimising the non-negative PU risk.

Both models are fitted on at most ``sample_rows`` positives and ``sample_rows`` unlabelled documents.
A score depends only on the document's full text, so scoring requires no shuffle.

Edge cases: null texts and texts without words score 0. If there are no positives or no unlabelled
texts, the model cannot be trained and all other texts score 0.5. Rows are scored independently, so
duplicate rows and null ids need no special handling.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.pu_learning import estimate_prior, fit_non_negative_pu, sigmoid
from lapledger.llm.tables import bounded_sample, uniform, text_or_empty
from lapledger.llm.text_features import (
    NUM_PROFILE_BUCKETS,
    NUM_SHAPE_FEATURES,
    extract_text_features,
)
from lapledger.llm.texts import make_text_udf
from lapledger.runtime.scratch import materialize

SAMPLE_ROWS = 20_000

_NUM_FEATURES = NUM_SHAPE_FEATURES + NUM_PROFILE_BUCKETS
_NUM_SCORE_BINS = 200
_DEFAULT_PRIOR = 0.5
# Word count at which a text's features get half weight; features of shorter texts are mostly noise.
_SHRINKAGE_WORDS = 50
_MIN_SCALE = 0.003
_DEVIATION_THRESHOLD = 2
# Ridge penalties times the number of positives: none on the intercept, weak on shape outliers, strong on the rest.
_RIDGE_PENALTIES = np.repeat(
    [0.0, 0.5, 100.0], [1, 2 * NUM_SHAPE_FEATURES, 1 + _NUM_FEATURES]
)


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model on feature deviations from trusted texts, with its class prior."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            logits = (
                _build_design_matrix(features, self.centre, self.spread) * self.weights
            ).sum(axis=1)
            return pa.array(np.where(features[:, 0] > 0, sigmoid(logits), 0.0))

        return make_text_udf(lambda: score_batch, "double")(text)

    def drop_rejected(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``."""
        return docs.filter(self.score(text_or_empty()) >= threshold)


def sample_trusted_documents(
    docs: DataFrame, trusted_ids: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the documents for up to ``sample_rows`` trusted ids, broadcasting the ids to avoid shuffling text."""
    matched_ids = trusted_ids.select("doc_id").intersect(docs.select("doc_id"))
    sampled_ids = materialize(
        bounded_sample(matched_ids, ["doc_id"], sample_rows, "doc_id")
    )
    return docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def train_quality_model(
    positives: DataFrame, unlabelled: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Train a model on positive and unlabelled documents. The unlabelled set may include the positives."""
    (positive_features, positive_mask), (unlabelled_features, unlabelled_mask) = (
        _sample_features(docs, sample_rows) for docs in (positives, unlabelled)
    )
    ranker = _fit_model(
        positive_features[positive_mask],
        unlabelled_features[unlabelled_mask],
        _DEFAULT_PRIOR,
    )
    histograms = [
        _compute_score_histogram(docs.filter(~_is_ranker_training_row()), ranker)
        for docs in (positives, unlabelled)
    ]
    return _fit_model(
        positive_features,
        unlabelled_features,
        estimate_prior(*histograms) if all(map(np.any, histograms)) else _DEFAULT_PRIOR,
    )


def _is_ranker_training_row() -> Column:
    return uniform(F.lit("half"), "doc_id", "text") < 0.5


def _sample_features(docs: DataFrame, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of a bounded sample, excluding texts without words, and a mask of ranker training rows."""

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float32()))

    features_expr = make_text_udf(lambda: extract_feature_lists, "array<float>")(
        text_or_empty()
    ).alias("features")
    sample = bounded_sample(
        docs,
        ["doc_id", "text"],
        max_rows,
        features_expr,
        _is_ranker_training_row().alias("ranks"),
    ).toArrow()
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, 1 + _NUM_FEATURES)
    )
    has_words = features[:, 0] > 0
    return features[has_words], sample["ranks"].to_numpy()[has_words]


def _compute_score_histogram(docs: DataFrame, model: QualityModel) -> np.ndarray:
    """Count the documents in each score bin, in descending score order."""
    counts = np.zeros(_NUM_SCORE_BINS + 1)
    bins = docs.select(
        F.floor((1 - model.score(text_or_empty())) * _NUM_SCORE_BINS).alias("bin")
    )
    for bin_idx, count in bins.groupBy("bin").count().collect():
        counts[bin_idx] = count
    return counts


def _fit_model(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    if not len(positives) or not len(unlabelled):
        return QualityModel(
            np.zeros(_NUM_FEATURES),
            np.ones(_NUM_FEATURES),
            np.zeros(len(_RIDGE_PENALTIES)),
            prior,
        )
    reliability = _reliability(positives)
    feature_values = positives[:, 1:]
    mean = (reliability * feature_values).sum(axis=0) / reliability.sum()
    scale = (
        np.sqrt((reliability * (feature_values - mean) ** 2).mean(axis=0)) + _MIN_SCALE
    )
    design_matrices = (
        _build_design_matrix(features, mean, scale)
        for features in (positives, unlabelled)
    )
    return QualityModel(
        mean,
        scale,
        fit_non_negative_pu(*design_matrices, prior, _RIDGE_PENALTIES / len(positives)),
        prior,
    )


def _reliability(features: np.ndarray) -> np.ndarray:
    word_counts = features[:, :1].astype(np.float64)
    return word_counts / (word_counts + _SHRINKAGE_WORDS)


def _build_design_matrix(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Stack an intercept, high and low outlier terms per shape feature, log length and all feature deviations."""
    deviations = (features[:, 1:] - mean) / scale * np.sqrt(_reliability(features))
    outlier_terms = [
        np.log1p(
            np.maximum(
                sign * deviations[:, :NUM_SHAPE_FEATURES] - _DEVIATION_THRESHOLD, 0
            )
        )
        for sign in (1, -1)
    ]
    log_length = np.log((1 + features[:, 0]) / _SHRINKAGE_WORDS)
    return np.column_stack(
        [np.ones(len(features)), *outlier_terms, log_length, np.arcsinh(deviations)]
    )
