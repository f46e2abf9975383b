"""Distributed fixed-point iteration for models with one parameter per entity.

MLlib stores a model's coefficients in a single vector, which does not scale when their number
grows with the data. This solver keeps them in a DataFrame throughout.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lapledger.functions.numeric import sum_columns
from lapledger.operators.resident import (
    cache_eagerly,
    repartition_and_cache,
    estimate_partition_count,
)
from lapledger.runtime.scratch import ScratchTable

logger = logging.getLogger(__name__)

_HISTORY_SIZE = 8
_DIVERGENCE_FACTOR = 4.0
_RIDGE_PENALTY = 1e-10

# One iteration's scratch table and its cached DataFrame.
_Step = tuple[ScratchTable, DataFrame]


class ConvergenceError(RuntimeError):
    """The iteration did not reach the requested tolerance."""


def solve(
    entities: DataFrame,
    key: str,
    step_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 300,
) -> DataFrame:
    """Initialise every parameter to zero and apply ``step_fn`` until convergence; return ``key`` and ``value``.

    ``step_fn`` takes the current values and returns, per key, the update (``move``), the curvature
    (``stiffness``) and the remaining ``error``. Anderson acceleration (Anderson 1965) combines the last
    few iterates, which converges much faster than plain iteration when highly connected entities couple
    many parameters. Each iterate is written to shared storage once and then cached by key, so earlier
    ones are never reshuffled, and only a few dot products are sent to the driver.
    """
    num_partitions = estimate_partition_count(entities)
    values = repartition_and_cache(
        entities.select(key, F.lit(0.0).alias("value")), [key], num_partitions
    )
    history: list[_Step] = []
    gram_matrix = np.empty((0, 0))
    try:
        for iteration in range(1, max_iterations + 1):
            num_previous = min(len(history), _HISTORY_SIZE - 1)
            updates = step_fn(values.select(key, "value")).repartition(
                num_partitions, key
            )
            state, error, dot_products = _run_iteration(
                values, key, updates, num_previous
            )
            logger.debug("iteration %d: largest error %s", iteration, error)
            if error <= tolerance:
                return state.rows.select(key, F.col("outcome").alias("value"))

            values.unpersist()
            if (
                num_previous > 1
                and dot_products[0] > _DIVERGENCE_FACTOR * gram_matrix[0, 0]
            ):
                # The accelerated step diverged: discard it and restart from the last unaccelerated step.
                state.discard()
                _trim_history(history, keep=1)
                gram_matrix = gram_matrix[:1, :1]
            else:
                _trim_history(history, keep=num_previous)
                history.insert(
                    0, (state, repartition_and_cache(state.rows, [key], num_partitions))
                )
                gram_matrix = np.pad(gram_matrix[:num_previous, :num_previous], (1, 0))
                gram_matrix[0, :] = gram_matrix[:, 0] = dot_products
            values = cache_eagerly(
                _mix_iterates(history, key, _solve_mixing_weights(gram_matrix))
            )
        raise ConvergenceError(
            f"the error is still {error} after {max_iterations} iterations"
        )
    finally:
        values.unpersist()
        _trim_history(history, keep=0)


def _run_iteration(
    values: DataFrame, key: str, updates: DataFrame, num_previous: int
) -> tuple[ScratchTable, float, list[float]]:
    """Store the next iterate; compute its max error and its residual's dot products with itself and recent ones."""
    updated_df = values.join(updates.hint("merge"), key).withColumns(
        {
            "outcome": F.col("value") + F.col("move"),
            "strain": F.col("move") * F.sqrt("stiffness"),
        }
    )
    residual_cols = ["strain", *(f"strain_{lag}" for lag in range(num_previous))]
    dot_products = (
        F.sum(F.col("strain") * F.col(name)).alias(name) for name in residual_cols
    )
    observation = Observation()
    observed_df = updated_df.observe(
        observation, F.zeroifnull(F.max("error")).alias("error"), *dot_products
    )
    state = ScratchTable(observed_df.select(key, "outcome", "strain"))
    metrics = observation.get
    return state, metrics["error"], [metrics[name] for name in residual_cols]


def _mix_iterates(history: Sequence[_Step], key: str, weights: np.ndarray) -> DataFrame:
    """Return the weighted sum of the iterates in ``history`` as ``value``, along with their scaled residuals."""
    iterates = (
        cached_df.toDF(key, f"outcome_{lag}", f"strain_{lag}")
        for lag, (_, cached_df) in enumerate(history)
    )
    joined_df = reduce(lambda acc, df: acc.join(df.hint("merge"), key), iterates)
    weighted_sum = sum_columns(
        F.col(f"outcome_{lag}") * float(weight) for lag, weight in enumerate(weights)
    )
    return joined_df.select(
        key,
        weighted_sum.alias("value"),
        *(f"strain_{lag}" for lag in range(len(history))),
    )


def _trim_history(history: list[_Step], keep: int) -> None:
    while len(history) > keep:
        scratch_table, cached_df = history.pop()
        cached_df.unpersist()
        scratch_table.discard()


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimise the norm of the combined residual."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + _RIDGE_PENALTY * np.eye(len(scale)),
        scale,
    )
    return weights / weights.sum()
