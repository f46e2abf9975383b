"""Exact quantiles, box plot statistics, density estimates and ranks of a numeric column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.numeric import is_number
from lapledger.functions.statistics import has_multiple_values
from lapledger.operators.joins import lookup
from lapledger.operators.ranking import with_running_totals


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct ``value``, with its frequency in ``rows``."""
    counts = df.groupBy(*by, F.col(value_col).alias("value")).agg(
        F.count_if(is_number(F.col(value_col))).alias("rows")
    )
    # Filter after aggregating so that a derived column is not re-evaluated for each predicate.
    return counts.filter(F.col("rows") > 0)


def with_cumulative_counts(
    counts: DataFrame, count_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the running totals required by :class:`FrequencyStats` to a frequency table keyed by ``value``."""
    weighted_values = {
        f"{name}_mass": F.col(name) * F.col("value").cast("double")
        for name in count_cols
    }
    return with_running_totals(
        counts.withColumns(weighted_values),
        ["value"],
        [*count_cols, *weighted_values],
        by,
    )


class FrequencyStats:
    """Statistics for one count column of a frequency table prepared by :func:`with_cumulative_counts`."""

    def __init__(self, name: str = "rows"):
        self.value = F.col("value").cast("double")
        self.rows = F.col(name)
        self.before = F.col(f"{name}_before")
        self.total = F.col(f"{name}_total")
        self.group_mean = F.try_divide(F.col(f"{name}_mass_total"), self.total)

    def mid_rank(self) -> Column:
        """Return the 1-based rank of each value, averaged over ties."""
        return self.before + (self.rows + 1) / 2

    def size(self) -> Column:
        """Return an aggregate for the sample size."""
        return F.zeroifnull(F.sum(self.rows))

    def mean(self) -> Column:
        """Return an aggregate for the sample mean."""
        return F.max(self.group_mean)

    def variance(self) -> Column:
        """Return an aggregate for the sample variance: exactly zero for constant values, null for one observation."""
        sum_squares = F.sum(self.rows * F.pow(self.value - self.group_mean, 2))
        numerator = F.when(
            has_multiple_values(F.when(self.rows > 0, self.value)), sum_squares
        ).otherwise(0.0)
        return F.when(self.size() > 1, F.try_divide(numerator, self.size() - 1))

    def quantile(self, probability: float) -> Column:
        """Return an aggregate for the quantile, linearly interpolated at sorted position ``probability * (n - 1)``."""
        position = probability * (self.total - 1)

        def get_value_at(index: Column) -> Column:
            return F.max(
                F.when(
                    (self.before <= index) & (index < self.before + self.rows),
                    self.value,
                )
            )

        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))


class Distribution:
    """The exact distribution of ``value_col`` within each group.

    Rows are aggregated once into counts per distinct value, which reduces skew before the shuffle.
    The counts stay distributed across the cluster, so continuous columns scale as well as discrete
    ones; the built-in exact ``percentile`` would hold a group's distinct values in a single task.
    """

    def __init__(self, df: DataFrame, value_col: str, by: Sequence[str] = ()):
        self.measure = value_col
        self.by = list(by)
        self.counts = with_cumulative_counts(
            value_counts(df, value_col, by), ["rows"], by
        )
        self._tally = FrequencyStats()

    def summary(self) -> DataFrame:
        """Return ``n``, ``mean``, ``std``, ``min``, ``q1``, ``median``, ``q3`` and ``max`` per group."""
        stats = self._tally
        return self.counts.groupBy(*self.by).agg(
            stats.size().alias("n"),
            stats.mean().alias("mean"),
            F.sqrt(stats.variance()).alias("std"),
            F.min("value").alias("min"),
            stats.quantile(0.25).alias("q1"),
            stats.quantile(0.5).alias("median"),
            stats.quantile(0.75).alias("q3"),
            F.max("value").alias("max"),
        )

    def median(self) -> Column:
        """Return the median of an ungrouped distribution as a scalar subquery, usable with any DataFrame."""
        if self.by:
            raise ValueError(
                "a grouped distribution has one median per group; use summary()"
            )
        return self.counts.agg(self._tally.quantile(0.5)).scalar()

    def mid_ranks(self) -> DataFrame:
        """Return the ``rank`` of each distinct value within its group, using the average rank for ties."""
        return self.counts.select(
            *self.by,
            F.col("value").alias(self.measure),
            self._tally.mid_rank().alias("rank"),
        )

    def box(self, iqr_multiplier: float = 1.5) -> DataFrame:
        """Return ``n``, the quartiles, ``whisker_low``, ``whisker_high`` and the number of ``outliers`` per group.

        Whiskers extend to the most extreme values within ``iqr_multiplier`` IQRs of the box and never end inside it.
        """
        value = F.col("value")
        is_inlier = value.between(F.col("low_fence"), F.col("high_fence"))
        joined_df = self._with_group_figures(self.counts, self._fences(iqr_multiplier))
        return joined_df.groupBy(*self.by, "n", "q1", "median", "q3").agg(
            F.least(F.min(F.when(is_inlier, value)), F.col("q1")).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), F.col("q3")).alias(
                "whisker_high"
            ),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("rows"))).alias("outliers"),
        )

    def outliers(self, df: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
        """Return the rows of ``df`` strictly outside their group's Tukey fences, with the ``fence`` they cross."""
        value = F.col(self.measure)
        low = F.col("low_fence")
        high = F.col("high_fence")
        joined_df = self._with_group_figures(
            df, self._fences(iqr_multiplier).select(*self.by, low, high)
        )
        fence = F.when(value < low, low).when(value > high, high)
        return (
            joined_df.filter(is_number(value))
            .select(*df.columns, fence.alias("fence"))
            .dropna(subset="fence")
        )

    def density(self, num_points: int = 100, padding: float = 2.0) -> DataFrame:
        """Return a Gaussian kernel density estimate per group: ``point_no``, ``x``, ``density`` and ``bandwidth``.

        The bandwidth follows Scott's rule, and the grid extends ``padding`` bandwidths beyond the
        minimum and maximum. Groups with no variance are omitted.
        """
        bandwidth = F.col("bandwidth")
        summary_df = (
            self.summary()
            .filter(F.col("std") > 0)
            .withColumn("bandwidth", F.col("std") * F.pow("n", -0.2))
        )
        grids = summary_df.select(
            *self.by,
            bandwidth,
            (F.col("min") - padding * bandwidth).alias("first_x"),
            (F.col("max") + padding * bandwidth).alias("last_x"),
        )
        x = F.col("first_x") + (F.col("last_x") - F.col("first_x")) * F.col(
            "point_no"
        ) / (num_points - 1)
        kernel = F.exp(-0.5 * F.pow((x - F.col("value")) / bandwidth, 2)) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        return (
            self._with_group_figures(self.counts, grids)
            .withColumn(
                "point_no",
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_points - 1))),
            )
            .groupBy(*self.by, "point_no")
            .agg(
                F.max(x).alias("x"),
                F.sum(kernel * self._tally.rows / self._tally.total).alias("density"),
                F.max(bandwidth).alias("bandwidth"),
            )
        )

    def _fences(self, iqr_multiplier: float) -> DataFrame:
        margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
        return self.summary().select(
            *self.by,
            "n",
            "q1",
            "median",
            "q3",
            (F.col("q1") - margin).alias("low_fence"),
            (F.col("q3") + margin).alias("high_fence"),
        )

    def _with_group_figures(self, df: DataFrame, stats_df: DataFrame) -> DataFrame:
        if self.by:
            return lookup(df, stats_df, self.by)
        enriched_df = df.withColumn("_figures", stats_df.select(F.struct("*")).scalar())
        return enriched_df.filter(F.col("_figures").isNotNull()).select(
            *df.columns, "_figures.*"
        )
