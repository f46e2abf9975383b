"""Positive-unlabelled (PU) learning with a non-negative risk estimator (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Unlabelled data is a mixture of positives, in proportion ``prior``, and negatives. The risk on the
unobserved negatives is therefore the risk on the unlabelled examples minus ``prior`` times the risk
on the positives. A flexible model can push this unbiased estimate below zero by overfitting the
positives, so the non-negative estimator bounds it at zero.
"""

from __future__ import annotations

import math

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999
_CONFIDENCE = 0.1


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_non_negative_pu(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, penalties: np.ndarray
) -> np.ndarray:
    """Fit a linear model with Adam, minimising the non-negative risk under logistic loss, and return its weights.

    ``penalties`` holds the ridge penalty for each weight. When the estimated risk on negatives is
    below zero, the step performs gradient ascent on that estimate instead.
    """
    weights, first_moment, second_moment = np.zeros((3, positives.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        unlabelled_gradient = sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled)
        if negative_risk >= 0:
            gradient = unlabelled_gradient - prior * positives.mean(axis=0)
        else:
            gradient = (
                prior * (sigmoid(positive_logits) @ positives) / len(positives)
                - unlabelled_gradient
            )
        gradient += penalties * weights
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update
    return weights


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data by best-bin estimation (Garg et al., 2021).

    Both arguments are histograms over the same score bins, in descending score order. Above a
    threshold that no negative reaches, the ratio of their cumulative fractions equals the class
    prior. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    positive_cdf, unlabelled_cdf = (
        np.cumsum(counts) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    margin = sum(
        math.sqrt(math.log(4 / _CONFIDENCE) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    candidate_bins = np.flatnonzero(positive_cdf)
    best_bin = candidate_bins[
        np.argmin(
            (unlabelled_cdf[candidate_bins] + margin) / positive_cdf[candidate_bins]
        )
    ]
    return min(1.0, float(unlabelled_cdf[best_bin] / positive_cdf[best_bin]))
