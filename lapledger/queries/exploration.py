"""Chart data and drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.correlation import fit_regression_lines
from lapledger.plans import cleaning, exploration, results
from lapledger.plans.archive import RawDataset
from lapledger.runtime.scratch import materialize


def grid_finish_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finishers by era, grid position and finishing position for the scatter plot."""
    return exploration.count_grid_finish_pairs(RawDataset(spark, data_dir).results)


def position_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of position change per era."""
    return exploration.summarize_position_changes(
        exploration.build_position_change_distribution(
            RawDataset(spark, data_dir).results
        )
    )


def position_change_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of position change per era for the violin plot."""
    return exploration.build_position_change_distribution(
        RawDataset(spark, data_dir).results
    ).density()


def teammate_gap_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute teammate gap quartiles, whiskers and outlier counts per era for the box plot."""
    return exploration.compute_gap_box_stats(
        exploration.build_gap_distribution(
            "era", RawDataset(spark, data_dir).team_season
        )
    )


def teammate_gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team-seasons whose teammate gap is an outlier for their era, with team names."""
    dataset = RawDataset(spark, data_dir)
    gaps = materialize(dataset.team_season)
    constructors = dataset.raw("constructors").withColumnsRenamed(
        cleaning.COLUMN_RENAMES["constructors"]
    )
    return exploration.find_gap_outliers(
        exploration.build_gap_distribution("era", gaps), gaps, constructors
    )


def teammate_gap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation of the teammate gap per season.

    Shows whether individual seasons dominate an era's statistics.
    """
    return exploration.summarize_gaps(
        exploration.build_gap_distribution(
            "year", RawDataset(spark, data_dir).team_season
        )
    )


def teammate_gap_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation of the teammate gap per era.

    A mean well above the median indicates that some teams have very large gaps.
    """
    return exploration.summarize_gaps(
        exploration.build_gap_distribution(
            "era", RawDataset(spark, data_dir).team_season
        )
    )


def one_season_gap_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the single-season era's teammate gaps in ascending order to show the values behind its median."""
    return exploration.list_season_gaps(RawDataset(spark, data_dir).team_season)


def pit_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the teams' mean pit stop durations per season for the trend chart."""
    return exploration.compute_pit_time_trend(RawDataset(spark, data_dir).pit_averages)


def team_points_vs_pit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team-season's total points, points per race held and mean pit stop duration, if available."""
    dataset = RawDataset(spark, data_dir)
    teams = results.join_team_points_to_pit_averages(
        dataset.team_season, dataset.pit_averages, how="left"
    )
    return results.with_points_per_race(teams, dataset.races_held)


def era_regression_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress team-season points on mean pit stop duration in seconds for each era."""
    dataset = RawDataset(spark, data_dir)
    teams = results.join_team_points_to_pit_averages(
        dataset.team_season, dataset.pit_averages
    )
    return fit_regression_lines(
        teams, "avg_pit_stop_duration", "constructor_points", ["era"]
    )


def non_finish_rate_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of starters that did not finish (DNF) per era."""
    return exploration.compute_non_finish_rates(RawDataset(spark, data_dir).results)


def _load_circuit_era_stats(dataset: RawDataset) -> DataFrame:
    return exploration.aggregate_by_circuit_era(
        dataset.typed_results, dataset.races, dataset.raw("circuits")
    )


def circuit_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five circuits by correlation between grid and finishing position."""
    return exploration.rank_circuits(
        _load_circuit_era_stats(RawDataset(spark, data_dir))
    )


def circuit_type_era_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare eras separately for high-overtaking and low-overtaking circuits."""
    return exploration.compare_eras_by_circuit_type(
        _load_circuit_era_stats(RawDataset(spark, data_dir))
    )
