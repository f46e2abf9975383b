"""Audit jobs: null profiling of the processed layer and single-season drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.jobs.frame import layer_candidates
from lapledger.operators.reshape import aggregate_to_rows
from lapledger.plans import results
from lapledger.plans.archive import RawDataset
from lapledger.plans.audits import profile_tables
from lapledger.runtime.scratch import scratch_scope
from lapledger.sources.layers import Layer
from lapledger.sources.schemas import CLEAN_SCHEMAS, PROCESSED_SCHEMAS


def audit_processed_nulls(
    spark: SparkSession, processed_folder: str, clean_folder: str
) -> DataFrame:
    """Count the nulls in every column of the processed layer and list the affected seasons.

    Also audits ``frame_before_drop``, the finishers before rows with no mean pit time are
    dropped. Both layers store empty strings as null, and neither layer is modified.
    """
    processed = Layer(spark, processed_folder, PROCESSED_SCHEMAS).load(allow_empty=True)
    races = Layer(spark, clean_folder, CLEAN_SCHEMAS).load("races", allow_empty=True)[
        "races"
    ]
    with scratch_scope() as scope:
        tables = {**processed, "frame_before_drop": layer_candidates(processed, races)}
        return scope.keep(profile_tables(tables, _count_nulls_by_season))


def _count_nulls_by_season(table: DataFrame) -> DataFrame:
    column_metrics = (
        {
            "column_name": F.lit(name),
            "row_count": F.count("*"),
            "null_count": F.count_if(F.isnull(name)),
            "null_years": F.sort_array(
                F.collect_set(F.when(F.isnull(name), F.col("year")))
            ),
        }
        for name in table.columns
    )
    return aggregate_to_rows(table, column_metrics)


def look_up_season(
    spark: SparkSession,
    data_dir: str,
    year: int,
    driver_id: int | None = None,
    constructor_id: int | None = None,
) -> DataFrame:
    """Return a driver's or team's season statistics, with names. An unknown id or year returns no rows."""
    dataset = RawDataset(spark, data_dir)
    season_results = dataset.results.filter(F.col("year") == year)
    breakdown = results.build_season_breakdown(
        season_results, dataset.raw("drivers"), dataset.raw("constructors")
    )
    for column, filter_value in (
        ("driver_id", driver_id),
        ("constructor_id", constructor_id),
    ):
        if filter_value is not None:
            breakdown = breakdown.filter(F.col(column) == filter_value)
    return breakdown
