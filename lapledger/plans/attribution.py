"""Estimate how much of race performance is attributable to the driver and how much to the car."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.duels import fit_bradley_terry
from lapledger.operators.effects import fit_two_way_effects
from lapledger.operators.variance import decompose_nested_variance
from lapledger.plans.results import TEAM_SEASON_KEY, is_finisher, is_start

# Each prior is equivalent to ten average races, which shrinks estimates for short careers towards the mean.
EFFECT_PENALTY = 10.0
PRIOR_WINS = 5.0


def decompose_points_variance(results: DataFrame) -> DataFrame:
    """Decompose each era's points variance into team, driver and race-to-race components."""
    shares = decompose_nested_variance(
        results.filter(is_start()), "points", ["era"], TEAM_SEASON_KEY, "driver_id"
    )
    return shares.withColumnsRenamed(
        {"n": "starts", "member_share": "driver_share", "residual_share": "race_share"}
    )


def estimate_adjusted_positions(
    results: DataFrame, penalty: float = EFFECT_PENALTY
) -> DataFrame:
    """Estimate finishing positions for each driver in an average car and each team-season with an average driver.

    Driver effects cover a whole career and are reported with ``year`` set to 0.
    """
    driver_effects, team_effects = fit_two_way_effects(
        results.filter(is_finisher()), "position", "driver_id", TEAM_SEASON_KEY, penalty
    )
    driver_positions = driver_effects.select(
        F.lit("driver"), "driver_id", F.lit(0).cast("long"), "rows", "level"
    )
    team_positions = team_effects.select(
        F.lit("team"), *TEAM_SEASON_KEY, "rows", "level"
    )
    return driver_positions.union(team_positions).toDF(
        "kind", "entity_id", "year", "finishes", "adjusted_position"
    )


def fit_head_to_head_ratings(
    results: DataFrame, prior_wins: float = PRIOR_WINS
) -> DataFrame:
    """Fit Bradley-Terry driver ratings from results against teammates, accounting for teammate strength."""
    return fit_bradley_terry(
        results, ["race_id", "constructor_id"], "driver_id", "position", prior_wins
    )
