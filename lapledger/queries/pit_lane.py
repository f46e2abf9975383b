"""Queries for pit crew performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans import pit_stops
from lapledger.plans.archive import RawDataset


def long_stop_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much stops of a minute or more would shift each team's season mean."""
    return pit_stops.compute_long_stop_impact(
        RawDataset(spark, data_dir).team_pit_totals
    )


def pit_stop_mid_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank timed stops by duration, overall and within each season, averaging ranks for ties."""
    return pit_stops.with_mid_ranks(RawDataset(spark, data_dir).stops)


def race_relative_pit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare service times with each race's median and aggregate by team and season."""
    dataset = RawDataset(spark, data_dir)
    return pit_stops.compare_to_race_median(
        dataset.raw("pit_stops"), dataset.raw("race_results"), dataset.races
    )


def team_circuit_pit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season-over-season pit time trend for each team and circuit."""
    dataset = RawDataset(spark, data_dir)
    return pit_stops.compute_circuit_trend(dataset.entry_pit_totals, dataset.races)


def prior_pit_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean pit time before each race, using only earlier data to avoid leakage."""
    dataset = RawDataset(spark, data_dir)
    return pit_stops.compute_prior_form(
        dataset.entry_pit_totals, dataset.raw("race_results"), dataset.races
    )


def approx_pit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of service times for each circuit and era."""
    return pit_stops.estimate_service_quantiles(RawDataset(spark, data_dir).stops)
