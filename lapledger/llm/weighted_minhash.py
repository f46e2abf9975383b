"""Vectorized weighted MinHash signatures, LSH band keys and exact intersections of weighted sets."""

from __future__ import annotations

import numpy as np

from lapledger.llm.arrays import GOLDEN_RATIO_64, hash_uint64

_ELEMENTS_PER_BATCH = 256
_CELLS_PER_BATCH = 1 << 21


def compute_minhash_signature(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute the signature of one weighted set using improved consistent weighted sampling (Ioffe, 2010).

    The probability that two sets match on a sample equals their weighted Jaccard similarity. For
    every element and sample, r and c follow Gamma(2, 1) and beta is uniform, all derived from hashes.
    The sample is the element that minimizes ``c / exp(r * (t - beta + 1))``, combined with its
    quantized log weight ``t = floor(ln(weight) / r + beta)``.
    """
    signature = np.zeros(num_samples, np.uint64)
    min_log_keys = np.full(num_samples, np.inf, np.float32)
    multipliers = (
        hash_uint64(np.arange(1, 5 * num_samples + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(5, 1, num_samples)
        | 1
    )
    seeds = hash_uint64(
        elements + np.arange(5, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    ).astype(np.uint32)[:, :, None]
    log_weights = np.log(weights).astype(np.float32)[:, None]
    for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        uniforms = (((seeds[:, batch] * multipliers) >> 8) | 1).astype(
            np.float32
        ) * np.float32(2.0**-24)
        r = -np.log(uniforms[0] * uniforms[1])
        c = -np.log(uniforms[2] * uniforms[3])
        beta = uniforms[4]
        t = np.floor(log_weights[batch] / r + beta)
        log_keys = np.log(c) - r * (t - beta + 1)
        improved = np.flatnonzero(log_keys.min(axis=0) < min_log_keys)
        min_indices = log_keys[:, improved].argmin(axis=0)
        min_log_keys[improved] = log_keys[min_indices, improved]
        signature[improved] = (
            elements[batch][min_indices]
            + t[min_indices, improved].astype(np.int64).view(np.uint64)
            * GOLDEN_RATIO_64
        )
    return signature


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of consecutive samples. Equal hashes indicate the same band and the same samples."""
    positional_hashes = hash_uint64(
        hash_uint64(signature) + np.arange(len(signature), dtype=np.uint64)
    )
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def weighted_intersections(
    elements: np.ndarray,
    weights: np.ndarray,
    set_sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute the weighted intersection (sum of element-wise minimum weights) of each left set with each right set.

    For any two sets, one must have weights no greater than the other's on all shared elements.
    The result is a product of the two incidence matrices, restricted to shared elements.
    """
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)
    _, element_ids, element_counts = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = element_counts > 1
    for side in (left, right):
        is_shared &= (
            np.bincount(
                element_ids[np.isin(set_indices, side)], minlength=len(element_counts)
            )
            > 0
        )
    entries = np.flatnonzero(is_shared[element_ids])
    entries = entries[np.argsort(element_ids[entries])]
    column_indices = (np.cumsum(is_shared) - 1)[element_ids[entries]]

    num_shared = np.count_nonzero(is_shared)
    batch_width = max(1, _CELLS_PER_BATCH // len(set_sizes))
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, num_shared, batch_width):
        batch = slice(*np.searchsorted(column_indices, [start, start + batch_width]))
        matrix = np.zeros((len(set_sizes), min(batch_width, num_shared - start)))
        matrix[set_indices[entries[batch]], column_indices[batch] - start] = weights[
            entries[batch]
        ]
        intersections += np.minimum(
            matrix[left] @ np.sign(matrix[right]).T,
            np.sign(matrix[left]) @ matrix[right].T,
        )
    return intersections
