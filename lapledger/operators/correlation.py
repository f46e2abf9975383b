"""Correlation tests and simple linear regression, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.numeric import is_number
from lapledger.functions.statistics import (
    correlation_p_value,
    fisher_interval,
    pair_sums,
    pearson,
    pearson_from_sums,
    has_multiple_values,
)
from lapledger.operators.distribution import FrequencyStats, with_cumulative_counts
from lapledger.operators.joins import lookup
from lapledger.runtime.scratch import materialize

MIN_PAIRS = 3


def pearson_with_min_pairs(x: Column, y: Column) -> Column:
    """Return an aggregate for Pearson's r, which is null with fewer than ``MIN_PAIRS`` complete pairs."""
    return F.when(F.regr_count(y, x) >= MIN_PAIRS, pearson(x, y))


def count_value_pairs(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``rows`` for each distinct (x, y) pair in each group, excluding incomplete pairs."""
    is_complete = is_number(F.col(x)) & is_number(F.col(y))
    return (
        df.groupBy(*by, x, y)
        .agg(F.count_if(is_complete).alias("rows"))
        .filter(F.col("rows") > 0)
    )


def correlation_test(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's test with a 95% confidence interval, and Spearman's as a rank-based cross-check.

    Returns ``n``, ``pearson_r``, ``pearson_p``, ``ci_low``, ``ci_high``, ``spearman_rho`` and ``spearman_p``
    per group. Ranks are computed within each group, from counts of distinct pairs instead of individual rows.
    """
    numeric_df = df.select(
        *by, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    pair_counts = materialize(count_value_pairs(numeric_df, "x", "y", by))
    marginals = pair_counts.unpivot([*by, "rows"], ["x", "y"], "axis", "value").groupBy(
        *by, "axis", "value"
    )
    ranked_df = with_cumulative_counts(
        marginals.agg(F.sum("rows").alias("rows")), ["rows"], [*by, "axis"]
    )

    stats = FrequencyStats()
    for axis in ("x", "y"):
        scores = ranked_df.filter(F.col("axis") == axis).select(
            *by,
            stats.value.alias(axis),
            (stats.value - stats.group_mean).alias(f"{axis}_centred"),
            stats.mid_rank().alias(f"{axis}_rank"),
        )
        pair_counts = lookup(pair_counts, scores, [axis, *by])

    def correlate(suffix: str) -> Column:
        r = pearson_from_sums(
            pair_sums(F.col(f"x_{suffix}"), F.col(f"y_{suffix}"), F.col("rows"))
        )
        return F.when(stats.size() >= MIN_PAIRS, r)

    n = F.col("n")
    r = F.col("pearson_r")
    rho = F.col("spearman_rho")
    correlations = pair_counts.groupBy(*by).agg(
        stats.size().alias("n"),
        correlate("centred").alias("pearson_r"),
        correlate("rank").alias("spearman_rho"),
    )
    return correlations.select(
        *by,
        n,
        r,
        correlation_p_value(r, n).alias("pearson_p"),
        *fisher_interval(r, n),
        rho,
        correlation_p_value(rho, n).alias("spearman_p"),
    )


def fit_regression_lines(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit an OLS regression of ``y`` on ``x`` per group; return ``n``, ``slope``, ``intercept`` and ``r_squared``."""
    has_x_variance = has_multiple_values(F.col(x))
    return (
        df.dropna(subset=[x, y])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.when(has_x_variance, F.regr_slope(y, x)).alias("slope"),
            F.when(has_x_variance, F.regr_intercept(y, x)).alias("intercept"),
            F.pow(pearson(F.col(x), F.col(y)), 2).alias("r_squared"),
        )
    )
