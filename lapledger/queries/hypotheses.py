"""Hypothesis tests, bootstrap confidence intervals and confounder checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import study
from lapledger.plans import exploration, hypotheses, results
from lapledger.plans.archive import RawDataset
from lapledger.runtime.scratch import materialize, new_scratch_path
from lapledger.sources.layers import publish_report

logger = logging.getLogger(__name__)


def grid_finish_correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the grid-to-finish correlation per era, with a confidence interval and a rank-based cross-check."""
    return hypotheses.run_grid_finish_test(RawDataset(spark, data_dir).results)


def position_change_omnibus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an omnibus test for differences in position change across eras."""
    return hypotheses.compare_position_changes(
        RawDataset(spark, data_dir).results
    ).omnibus()


def position_change_era_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare position changes pairwise between eras, by mean and by rank."""
    return hypotheses.compare_position_changes_pairwise(
        hypotheses.compare_position_changes(RawDataset(spark, data_dir).results)
    )


def position_change_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each era's mean position change."""
    return hypotheses.bootstrap_mean_change_intervals(
        RawDataset(spark, data_dir).results
    )


def teammate_gap_era_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammate gaps pairwise between eras and include the omnibus rank test."""
    return hypotheses.compare_gaps_pairwise(
        hypotheses.compare_gaps(RawDataset(spark, data_dir).team_season)
    )


def teammate_gap_bootstrap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap a confidence interval for the single-season era's median gap and write its gaps to ``output``."""
    gaps_df = materialize(
        RawDataset(spark, data_dir).team_season.filter(
            F.col("year") == study.ONE_SEASON_ERA
        )
    )
    output_dir = output or new_scratch_path(spark, "export")
    publish_report(
        output_dir,
        {"gap_list": exploration.list_season_gaps(gaps_df)},
        {"raw_folder": data_dir},
    )
    logger.info(
        "the gaps of %d are listed in ascending order in %s/gap_list",
        study.ONE_SEASON_ERA,
        output_dir,
    )
    return hypotheses.bootstrap_median_gap_interval(gaps_df)


def gap_per_race_retest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the omnibus test of teammate gaps across eras using points per race."""
    rates_df = results.compute_team_season_rates(RawDataset(spark, data_dir).results)
    return hypotheses.compare_gaps(rates_df, "rate_gap").omnibus()


def pit_points_correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the correlation between a team's mean pit time and its season points."""
    dataset = RawDataset(spark, data_dir)
    return hypotheses.run_pit_points_test(
        results.join_team_points_to_pit_averages(
            dataset.team_season, dataset.pit_averages
        )
    )


def pit_points_per_race_retest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retest the correlation between pit time and points, normalizing points by the season's race count."""
    dataset = RawDataset(spark, data_dir)
    team_seasons_df = results.join_team_points_to_pit_averages(
        dataset.team_season, dataset.pit_averages
    )
    return hypotheses.run_pit_points_per_race_test(
        results.with_points_per_race(team_seasons_df, dataset.races_held)
    )


def race_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cars per race that did not finish on the lead lap and flag races at or below the median."""
    return hypotheses.compute_race_attrition(RawDataset(spark, data_dir).results)


def low_attrition_retest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retest the difference in position change between the early and recent eras on low-attrition races."""
    return hypotheses.run_low_attrition_test(RawDataset(spark, data_dir).results)
