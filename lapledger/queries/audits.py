"""Data profiling and quality reports for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators import profiling
from lapledger.operators.checks import enforce_checks
from lapledger.plans import audits, cleaning
from lapledger.plans.archive import RawDataset
from lapledger.sources import deliveries
from lapledger.sources.schemas import CLEAN_SCHEMAS


def _enforce_checks(report: DataFrame, strict: bool) -> DataFrame:
    if strict:
        enforce_checks(report)
    return report


def raw_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's row count, schema and null count, as an initial check on a new export."""
    return audits.profile_tables(
        RawDataset(spark, data_dir).raw_tables(*CLEAN_SCHEMAS, "circuits"),
        profiling.table_shape,
    )


def raw_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which raw string columns are numeric and count the values that would fail a cast."""
    return audits.profile_tables(
        RawDataset(spark, data_dir).raw_tables(*CLEAN_SCHEMAS, "circuits"),
        profiling.inferred_types,
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, including placeholders, per column of the core tables for the study seasons."""
    filtered_tables = cleaning.restrict_to_seasons(
        RawDataset(spark, data_dir).raw_tables(*CLEAN_SCHEMAS)
    )
    return audits.profile_tables(filtered_tables, profiling.null_counts)


def null_position_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null finishing positions by outcome code, including those that no code explains."""
    return audits.count_null_position_reasons(RawDataset(spark, data_dir).results)


def era_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each era's year range and reconcile its row counts from raw results to finishers."""
    dataset = RawDataset(spark, data_dir)
    return audits.reconcile_row_counts(dataset.typed_results, dataset.raw("races"))


def unparsed_durations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stop durations that would fail a plain numeric cast, per season."""
    return audits.summarize_unparsed_by_year(RawDataset(spark, data_dir).stops)


def unparsed_durations_top_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 races with the most unparseable stop durations."""
    dataset = RawDataset(spark, data_dir)
    stops = cleaning.clean_table("pit_stops", dataset.raw("pit_stops"))
    return audits.rank_races_by_unparsed_stops(
        stops, dataset.races.withColumnsRenamed(cleaning.COLUMN_RENAMES["races"])
    )


def position_change_spot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of each case where ``position_change`` must be null, for manual review."""
    return audits.preview_null_position_changes(RawDataset(spark, data_dir).results)


def approx_season_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of drivers, teams and entries per season, per era and overall."""
    return audits.estimate_cardinality(RawDataset(spark, data_dir).results)


def table_rule_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the results and stops that violate each rule. If ``strict``, a violation raises an error naming the rule."""
    dataset = RawDataset(spark, data_dir)
    return _enforce_checks(
        audits.build_data_quality_report(
            dataset.results, dataset.stops, dataset.pit_averages
        ),
        strict,
    )


def join_integrity_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each foreign key in the raw tables matches exactly one parent row. If ``strict``, raise on failure."""
    return _enforce_checks(
        audits.build_join_integrity_report(
            RawDataset(spark, data_dir).raw_tables(*CLEAN_SCHEMAS, "circuits")
        ),
        strict,
    )


def result_files_schema_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report delivered files that are empty or have an invalid header. If ``strict``, raise when any are found."""
    return _enforce_checks(
        deliveries.check_headers(RawDataset(spark, data_dir).raw("result_files")),
        strict,
    )
