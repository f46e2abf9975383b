"""Spherical k-means index that assigns similar unit vectors to the same cell."""

from __future__ import annotations

import math

import numpy as np

NO_CELL = -1
TRIAL_PAIRS = 4000

_KMEANS_ITERATIONS = 10
_PRODUCTS_PER_BATCH = 1 << 21


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centroids(sample: np.ndarray, num_cells: int, threshold: float) -> np.ndarray:
    """Fit spherical k-means with Lloyd's algorithm, initialized from the first rows of a shuffled sample.

    Centroids that are near duplicates of an earlier centroid are dropped, so a large group of
    duplicates stays in one cell instead of being split across many.
    """
    points = sample.astype(np.float32)
    centroids = points[:num_cells]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                (batch @ centroids.T).argmax(axis=1)
                for batch in _split_into_batches(points, len(centroids))
            ]
        )
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, assignments, points)
        nonzero_sums = cluster_sums[np.linalg.norm(cluster_sums, axis=1) > 1e-6]
        centroids = (
            _deduplicate_centroids(l2_normalize(nonzero_sums), threshold)
            if len(nonzero_sums)
            else centroids
        )
    return l2_normalize(centroids.astype(np.float64))


def find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, num_probes: int, threshold: float
) -> np.ndarray:
    """Return up to ``num_probes`` cells per point, nearest first, padded with ``NO_CELL``.

    Two points separated by the threshold angle are both within half that angle of the cell
    containing their midpoint, so cells with a more distant boundary can be pruned.
    """
    max_boundary_distance = math.sqrt((1 - threshold) / 2)
    results = []
    for batch in _split_into_batches(
        points, len(centroids) + num_probes * centroids.shape[1]
    ):
        similarities = batch @ centroids.T
        cells = np.argpartition(similarities, -num_probes, axis=1)[:, -num_probes:]
        cells = np.take_along_axis(
            cells, np.argsort(-np.take_along_axis(similarities, cells, axis=1)), axis=1
        )
        top_similarities = np.take_along_axis(similarities, cells, axis=1)
        centroid_distances = np.linalg.norm(
            centroids[cells] - centroids[cells[:, :1]], axis=2
        )
        results.append(
            np.where(
                top_similarities[:, :1] - top_similarities
                <= max_boundary_distance * centroid_distances,
                cells,
                NO_CELL,
            )
        )
    return np.concatenate(results)


def tune_probe_count(
    held_out: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Return the smallest probe count that achieves ``recall`` on worst-case pairs, those exactly at the threshold.

    The centroids must not have been fitted on ``held_out``: a training row biases a centroid
    towards itself and needs fewer probes than unseen rows. Each row is rotated to form two pairs,
    one in a random direction and one towards another row, since vectors confined to a subspace
    also differ within that subspace. Both trials must exceed ``recall`` by two standard errors.
    Falls back to all cells if ``held_out`` is empty or ``recall`` is too high for the trials to verify.
    """
    if centroids.shape[1] == 1:
        return 1
    required_recall = recall + 2 * math.sqrt(recall * (1 - recall) / TRIAL_PAIRS)
    if required_recall >= 1 or not len(held_out):
        return len(centroids)
    rng = np.random.default_rng(0)
    anchors = held_out[np.arange(TRIAL_PAIRS) % len(held_out)]
    noise = rng.standard_normal(anchors.shape)
    # Add jitter so the direction is still defined when the other row is a duplicate.
    endpoints = (
        anchors,
        _rotate_towards(anchors, noise, threshold),
        _rotate_towards(anchors, rng.permutation(anchors) + 1e-9 * noise, threshold),
    )
    for num_probes in range(1, len(centroids)):
        anchor_cells, *partner_cells = (
            find_nearest_cells(points, centroids, num_probes, threshold)
            for points in endpoints
        )
        if all(
            has_common_cell(anchor_cells, cells, below=len(centroids)).mean()
            >= required_recall
            for cells in partner_cells
        ):
            return num_probes
    return len(centroids)


def has_common_cell(
    left_cells: np.ndarray, right_cells: np.ndarray, below: int
) -> np.ndarray:
    """Return, for each row, whether the two cell lists share a cell id less than ``below``."""
    has_common = np.zeros(len(left_cells), bool)
    for cell in left_cells.T:
        has_common |= (
            (cell != NO_CELL)
            & (cell < below)
            & (right_cells == cell[:, None]).any(axis=1)
        )
    return has_common


def _split_into_batches(points: np.ndarray, values_per_point: int) -> list[np.ndarray]:
    return np.array_split(
        points, max(1, math.ceil(len(points) * values_per_point / _PRODUCTS_PER_BATCH))
    )


def _rotate_towards(
    points: np.ndarray, targets: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = l2_normalize(
        targets - (targets * points).sum(axis=1, keepdims=True) * points
    )
    return points * cosine + orthogonal * math.sqrt(1 - cosine**2)


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    capped_threshold = min(threshold, 1 - 1e-4)
    first_matches = [
        (batch @ centroids.T >= capped_threshold).argmax(axis=1)
        for batch in _split_into_batches(centroids, len(centroids))
    ]
    return centroids[np.concatenate(first_matches) == np.arange(len(centroids))]
