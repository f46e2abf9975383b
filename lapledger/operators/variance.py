"""Variance decomposition across nested grouping levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.statistics import has_multiple_values


def decompose_nested_variance(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    team_cols: Sequence[str],
    member_col: str,
) -> DataFrame:
    """Return ``n``, ``total_squares``, ``team_share``, ``member_share`` and ``residual_share`` per group.

    A single pass computes the sums of squares around the group, team and member means. Each level's
    share is the fraction of the total that it explains. Shares are null if the group's values are all equal.
    """
    value = F.col(value_col)
    grouping_sets = [[*by], [*by, *team_cols], [*by, *team_cols, member_col]]
    level_stats = df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        (2 - F.grouping(team_cols[0]) - F.grouping(member_col)).alias("depth"),
        F.count(value).alias("n"),
        F.when(has_multiple_values(value), F.var_pop(value) * F.count(value))
        .otherwise(0.0)
        .alias("squares"),
    )
    total_ss, within_team_ss, within_member_ss = (
        F.sum(F.when(F.col("depth") == depth, F.col("squares")))
        for depth in range(len(grouping_sets))
    )

    def share_of_total(sum_squares: Column) -> Column:
        return F.try_divide(F.greatest(sum_squares, F.lit(0.0)), total_ss)

    return level_stats.groupBy(*by).agg(
        F.max("n").alias("n"),
        total_ss.alias("total_squares"),
        share_of_total(total_ss - within_team_ss).alias("team_share"),
        share_of_total(within_team_ss - within_member_ss).alias("member_share"),
        share_of_total(within_member_ss).alias("residual_share"),
    )
