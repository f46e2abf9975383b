"""Queries for cleaned tables and derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.checks import (
    check_rows,
    check_row_count_unchanged,
    enforce_checks,
)
from lapledger.plans import cleaning, pit_stops, results
from lapledger.plans.archive import RawDataset
from lapledger.runtime.scratch import materialize, new_scratch_path
from lapledger.sources.layers import Layer
from lapledger.sources.schemas import CLEAN_SCHEMAS


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results for the study seasons with numeric positions, logging the count of unparseable positions."""
    dataset = RawDataset(spark, data_dir)
    filtered_df = cleaning.filter_by_races(dataset.raw("race_results"), dataset.races)
    enforce_checks(
        check_rows(
            filtered_df,
            {"position_readable": cleaning.is_integer_or_missing("position")},
        ),
        strict=False,
    )
    return cleaning.clean_table("race_results", filtered_df)


def clean_pit_stops(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return study-season pit stops with durations in seconds. Log missing durations, or raise if ``strict``."""
    dataset = RawDataset(spark, data_dir)
    filtered_df = cleaning.filter_by_races(dataset.raw("pit_stops"), dataset.races)
    enforce_checks(
        check_rows(filtered_df, cleaning.data_loss_rules("pit_stops")), strict=strict
    )
    return cleaning.clean_table("pit_stops", filtered_df)


def clean_drivers_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export study-season drivers as CSV under ``output`` and read them back, preserving text and types."""
    active_drivers_df = cleaning.restrict_to_seasons(
        RawDataset(spark, data_dir).raw_tables(*CLEAN_SCHEMAS)
    )["drivers"]
    drivers_df = materialize(cleaning.clean_table("drivers", active_drivers_df))
    export_layer = Layer(
        spark,
        output or new_scratch_path(spark, "export"),
        {"drivers": CLEAN_SCHEMAS["drivers"]},
    )
    with export_layer.publishing(
        {"drivers": drivers_df}, {"raw_folder": data_dir}
    ) as reloaded:
        enforce_checks(
            check_row_count_unchanged(
                "export_keeps_row_count", drivers_df, reloaded["drivers"]
            )
        )
        return reloaded["drivers"]


def enriched_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study-season results enriched with year, era and grid-to-finish position change."""
    dataset = RawDataset(spark, data_dir)
    enriched_df = dataset.results.drop("result_id", "circuit_id")
    enforce_checks(
        results.check_enrichment(
            cleaning.filter_by_races(dataset.typed_results, dataset.races), enriched_df
        )
    )
    return enriched_df


def driver_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points per race started for each driver and season."""
    return results.aggregate_driver_seasons(RawDataset(spark, data_dir).results)


def team_lead_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two lead drivers and the total driver count for each team and season."""
    lead_drivers_df = results.select_lead_drivers(
        materialize(
            results.aggregate_team_driver_totals(RawDataset(spark, data_dir).results)
        )
    )
    enforce_checks(results.check_lead_drivers(lead_drivers_df))
    return lead_drivers_df


def teammate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points gap between the two lead drivers for each team and season."""
    return RawDataset(spark, data_dir).team_season


def teammate_gap_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between teammates in points per race."""
    return results.compute_team_season_rates(RawDataset(spark, data_dir).results)


def pit_stops_with_team(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Add team and year to each pit stop. Log stops matching zero or multiple results, or raise if ``strict``."""
    dataset = RawDataset(spark, data_dir)
    joined_df = materialize(
        pit_stops.with_team(dataset.stops, dataset.raw("race_results")).select(
            *pit_stops.ENTRY_KEY,
            "stop",
            "lap",
            "duration_seconds",
            "constructor_id",
            "year",
            "matching_results",
        )
    )
    report = check_row_count_unchanged(
        "stop_count_unchanged", dataset.stops, joined_df, **pit_stops.match_rules()
    )
    enforce_checks(report, strict=strict, always=["stop_count_unchanged"])
    return joined_df


def team_pit_average(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute mean service time per team and season. Log stops with no team and means predating pit data coverage."""
    totals_df = materialize(RawDataset(spark, data_dir).team_pit_totals)
    enforce_checks(pit_stops.check_team_totals(totals_df), strict=strict)
    return pit_stops.compute_team_averages(totals_df)


def season_spot_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver-season and team-season metrics with driver and team names for spot checks."""
    dataset = RawDataset(spark, data_dir)
    return results.build_season_breakdown(
        dataset.results, dataset.raw("drivers"), dataset.raw("constructors")
    )
