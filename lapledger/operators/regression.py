"""Ordinary least squares on a few regressors, with fixed effects for any number of groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SINGULARITY_TOLERANCE = 1e-10


def fit_fixed_effects(
    df: DataFrame,
    outcome: Column,
    terms: Mapping[str, Column],
    by: str,
    groups: Sequence[str],
) -> DataFrame:
    """Fit one model per value of the low-cardinality string column ``by``, returning a row per model and ``term``.

    ``slope`` and ``std_error`` come from a fit with one intercept per group, and ``pooled_slope``
    from a fit with a common intercept. ``n`` is the row count and ``groups`` the group count. Estimates
    are null if the fit has no unique solution. Demeaning within groups absorbs their intercepts
    (Frisch and Waugh 1933), so a single pass reduces the data to two small matrices per model.
    """
    variables = [column.cast("double") for column in (*terms.values(), outcome)]
    upper_indices = np.triu_indices(len(variables))
    product_names = [f"product_{i}_{j}" for i, j in zip(*upper_indices)]
    cross_products = (
        F.covar_pop(variables[i], variables[j]) * F.count("*")
        for i, j in zip(*upper_indices)
    )
    group_stats = df.groupingSets([[by, *groups], [by]], by, *groups).agg(
        (F.grouping_id() > 0).alias("is_pooled"),
        F.count("*").alias("n"),
        *(product.alias(name) for product, name in zip(cross_products, product_names)),
    )
    totals = group_stats.groupBy(by, "is_pooled").agg(
        F.sum("n"), F.count("*"), F.array(*map(F.sum, product_names))
    )
    stats_by_fit = {
        (label, is_pooled): stats for label, is_pooled, *stats in totals.collect()
    }

    def solve(
        n: int, num_intercepts: int, upper_triangle: list[float]
    ) -> list[tuple[float | None, float | None]]:
        matrix = np.zeros((len(variables), len(variables)))
        matrix[upper_indices] = matrix.T[upper_indices] = upper_triangle
        return _solve_normal_equations(matrix, n - num_intercepts - len(terms))

    rows = [
        (label, term, *stats[:2], *within, pooled[0])
        for (label, is_pooled), stats in stats_by_fit.items()
        if not is_pooled
        for term, within, pooled in zip(
            terms, solve(*stats), solve(*stats_by_fit[label, True])
        )
    ]
    schema = f"{by} string, term string, n long, groups long, slope double, std_error double, pooled_slope double"
    return df.sparkSession.createDataFrame(rows, schema)


def _solve_normal_equations(
    cross_products: np.ndarray, residual_dof: int
) -> list[tuple[float | None, float | None]]:
    """Return each term's slope and standard error. The outcome is the last row and column of the centred matrix."""
    xtx = cross_products[:-1, :-1]
    xty = cross_products[:-1, -1]
    scale = np.outer(*[np.sqrt(np.diag(xtx))] * 2)
    if not scale.all() or np.linalg.eigvalsh(xtx / scale)[0] < _SINGULARITY_TOLERANCE:
        return [(None, None)] * len(xty)
    inverse = np.linalg.inv(xtx / scale) / scale
    slopes = inverse @ xty
    if residual_dof < 1:
        return [(slope, None) for slope in slopes.tolist()]
    residual_variance = max(0.0, cross_products[-1, -1] - slopes @ xty) / residual_dof
    return list(
        zip(slopes.tolist(), np.sqrt(residual_variance * np.diag(inverse)).tolist())
    )
