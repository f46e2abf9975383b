"""Aggregations for the study's charts and drill-downs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger import study
from lapledger.functions.numeric import percentage, round_half_even, round_float_noise
from lapledger.functions.statistics import (
    pair_sums,
    pearson,
    pearson_from_sums,
    merge_pair_sums,
)
from lapledger.operators.checks import all_not_null
from lapledger.operators.correlation import count_value_pairs
from lapledger.operators.distribution import Distribution
from lapledger.operators.joins import lookup
from lapledger.operators.ranking import top_and_bottom_n, with_row_numbers
from lapledger.operators.reshape import union_all
from lapledger.plans.results import TEAM_SEASON_KEY, era, is_finisher, is_start
from lapledger.runtime.scratch import materialize


def grid_finish_corr() -> Column:
    """Return an aggregate expression for the Pearson correlation between grid and finishing position."""
    return pearson(F.col("grid"), F.col("position"))


def count_grid_finish_pairs(results: DataFrame) -> DataFrame:
    """Count finishers by era, grid position and finishing position."""
    return count_value_pairs(
        results.filter(is_finisher()), "grid", "position", ["era"]
    ).withColumnRenamed("rows", "finishers")


def build_position_change_distribution(results: DataFrame) -> Distribution:
    return Distribution(results, "position_change", ["era"])


def summarize_position_changes(distribution: Distribution) -> DataFrame:
    renames = {
        stat: f"{stat}_change" for stat in ("mean", "std", "min", "median", "max")
    }
    return distribution.summary().withColumnsRenamed(renames)


def build_gap_distribution(period: str, gaps: DataFrame) -> Distribution:
    """Build the distribution of teammate gaps per ``era`` or per ``year``."""
    return Distribution(gaps.select("*", era()), "teammate_gap", [period])


def summarize_gaps(distribution: Distribution) -> DataFrame:
    stat_cols = (F.col(stat).alias(f"{stat}_gap") for stat in ("mean", "median", "std"))
    return distribution.summary().select(
        *distribution.by, F.col("n").alias("team_seasons"), *stat_cols
    )


def compute_gap_box_stats(distribution: Distribution) -> DataFrame:
    return distribution.box().withColumnRenamed("median", "median_gap")


def find_gap_outliers(
    distribution: Distribution, gaps: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Return the team-seasons outside their era's box plot fences, with constructor names."""
    outliers = distribution.outliers(
        gaps.select(*TEAM_SEASON_KEY, era(), "teammate_gap")
    )
    named_outliers = outliers.join(
        constructors.select("constructor_id", "constructor_name"),
        "constructor_id",
        "left",
    )
    return named_outliers.select(
        *TEAM_SEASON_KEY, "constructor_name", "era", "teammate_gap", "fence"
    )


def list_season_gaps(gaps: DataFrame, year: int = study.ONE_SEASON_ERA) -> DataFrame:
    """List a season's gaps in ascending order, rounded to one decimal. Each gets a row, as their number is unbounded."""
    ranked_gaps = with_row_numbers(
        gaps.filter(F.col("year") == year), ["teammate_gap", "constructor_id"]
    )
    return ranked_gaps.select(
        (F.col("row_no") + 1).alias("place"),
        "constructor_id",
        round_half_even(F.col("teammate_gap"), 1).alias("teammate_gap"),
    ).orderBy("place")


def compute_pit_time_trend(pit_averages: DataFrame) -> DataFrame:
    """Compute the mean team pit time per year, weighting teams equally regardless of their stop count."""
    return pit_averages.groupBy("year", era()).agg(
        F.count("*").alias("teams"),
        F.avg("avg_pit_stop_duration").alias("mean_pit_seconds"),
    )


def compute_non_finish_rates(results: DataFrame) -> DataFrame:
    """Compute the DNF rate per era: the percentage of starts with no finishing position."""
    start_count = F.count("*")
    dnf_count = F.count_if(~all_not_null("position"))
    return (
        results.filter(is_start())
        .groupBy("era")
        .agg(
            start_count.alias("total_starts"),
            dnf_count.alias("total_dnfs"),
            percentage(dnf_count, start_count, 1).alias("dnf_rate_pct"),
        )
    )


def aggregate_by_circuit_era(
    results: DataFrame, races: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Compute ``races_held`` and the finishers' grid/finish correlation ``sums`` per ``circuit_name`` and era.

    Unknown circuits are dropped. Results are pre-aggregated per race before joining, so only race-level rows are shuffled.
    """
    sums = pair_sums(F.col("grid"), F.col("position"))
    race_sums = results.filter(is_finisher()).groupBy("race_id").agg(sums.alias("sums"))
    circuit_names = circuits.select("circuit_id", F.col("name").alias("circuit_name"))
    return (
        lookup(race_sums.join(races, "race_id"), circuit_names, ["circuit_id"])
        .groupBy("circuit_name", era())
        .agg(
            F.count("*").alias("races_held"),
            merge_pair_sums(F.col("sums")).alias("sums"),
        )
    )


def _compute_circuit_correlations(
    circuit_era_stats: DataFrame, min_races: int
) -> DataFrame:
    """Return circuits with enough races and a non-null correlation; ``strength`` rounds it so float noise cannot break ties."""
    circuits = circuit_era_stats.groupBy("circuit_name").agg(
        F.sum("races_held").alias("races_held"),
        pearson_from_sums(merge_pair_sums(F.col("sums"))).alias("corr_grid_finish"),
    )
    eligible_circuits = circuits.filter(
        (F.col("races_held") >= min_races) & all_not_null("corr_grid_finish")
    )
    return eligible_circuits.withColumn(
        "strength", round_float_noise(F.col("corr_grid_finish"), 12)
    )


def rank_circuits(
    circuit_era_stats: DataFrame,
    n: int = 5,
    min_races: int = study.MIN_RACES_PER_CIRCUIT,
) -> DataFrame:
    """Return the top and bottom ``n`` circuits by correlation between grid and finishing position."""
    top_and_bottom = top_and_bottom_n(
        materialize(_compute_circuit_correlations(circuit_era_stats, min_races)),
        "strength",
        "circuit_name",
        n,
    )
    rankings = (
        df.select(F.lit(name).alias("list_name"), "*")
        for name, df in zip(("strongest", "weakest"), top_and_bottom)
    )
    return union_all(rankings).drop("strength")


def compare_eras_by_circuit_type(
    circuit_era_stats: DataFrame, min_races: int = study.MIN_RACES_PER_CIRCUIT
) -> DataFrame:
    """Compare eras separately for high- and low-overtaking circuits, split at the median grid/finish correlation."""
    materialized_stats = materialize(circuit_era_stats)
    circuits = _compute_circuit_correlations(materialized_stats, min_races)
    is_high_overtake = F.col("strength") <= Distribution(circuits, "strength").median()
    circuit_type = (
        F.when(is_high_overtake, "high_overtake")
        .otherwise("low_overtake")
        .alias("circuit_type")
    )
    sums = merge_pair_sums(F.col("sums"))
    return (
        materialized_stats.join(
            circuits.select("circuit_name", circuit_type), "circuit_name"
        )
        .groupBy("circuit_type", "era")
        .agg(
            F.count("*").alias("circuit_names"),
            sums["n"].cast("long").alias("finishers"),
            ((sums["x"] - sums["y"]) / sums["n"]).alias("mean_position_change"),
            pearson_from_sums(sums).alias("grid_finish_r"),
        )
    )
