"""Two-way effects model that decomposes a measure into member and team effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators import fixed_point
from lapledger.operators.resident import repeated_lookup
from lapledger.runtime.scratch import materialize


def fit_two_way_effects(
    df: DataFrame,
    value_col: str,
    member_col: str,
    team_cols: Sequence[str],
    penalty: float,
    tolerance: float = 5e-4,
) -> tuple[DataFrame, DataFrame]:
    """Fit ``value_col = mean + member effect + team effect`` by ridge regression.

    Returns a member DataFrame and a team DataFrame, each with ``rows`` and ``level`` (the mean plus
    the effect). The input is aggregated once per member-team pair; each iteration then solves the
    team effects exactly and updates the member effects. The system is diagonally dominant by
    ``penalty``, so the error in any effect is bounded by the largest gradient divided by
    ``penalty``; ``tolerance`` applies to that bound. The pair totals stay cached by member and by
    team, so each iteration shuffles only effects and partial sums.
    """
    if penalty <= 0:
        raise ValueError("the effects are only unique under a positive penalty")
    row_count = F.col("rows")
    pair_totals = materialize(
        df.dropna(subset=[value_col, member_col, *team_cols])
        .groupBy(member_col, *team_cols)
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col(value_col).cast("double")).alias("total"),
        )
    )
    mean = pair_totals.agg(F.zeroifnull(F.sum("total") / F.sum(row_count))).first()[0]
    curvature = F.sum(row_count) + penalty

    def sum_residuals(effect_col: str) -> Column:
        return F.sum(F.col("total") - row_count * (mean + F.col(effect_col)))

    def solve_team_effects(member_effects: DataFrame) -> DataFrame:
        effect = sum_residuals("value") / curvature
        return (
            join_members(member_effects)
            .groupBy(*team_cols)
            .agg(F.sum(row_count).alias("rows"), effect.alias("effect"))
        )

    def compute_step(member_effects: DataFrame) -> DataFrame:
        joined_df = join_teams(solve_team_effects(member_effects).drop("rows"))
        residuals = joined_df.groupBy(member_col).agg(
            sum_residuals("effect").alias("pull"), curvature.alias("stiffness")
        )
        gradient = F.col("pull") - F.col("stiffness") * F.col("value")
        update = gradient / F.col("stiffness")
        error = F.abs(gradient) / penalty
        return residuals.join(member_effects, member_col).select(
            member_col, update.alias("move"), "stiffness", error.alias("error")
        )

    member_counts = materialize(
        pair_totals.groupBy(member_col).agg(F.sum(row_count).alias("rows"))
    )
    with repeated_lookup(pair_totals, [member_col]) as join_members, repeated_lookup(
        pair_totals, team_cols
    ) as join_teams:
        member_effects = fixed_point.solve(
            member_counts, member_col, compute_step, tolerance
        )
        team_effects = materialize(solve_team_effects(member_effects))
    return (
        member_counts.join(member_effects, member_col).select(
            member_col, row_count, (mean + F.col("value")).alias("level")
        ),
        team_effects.select(
            *team_cols, row_count, (mean + F.col("effect")).alias("level")
        ),
    )
