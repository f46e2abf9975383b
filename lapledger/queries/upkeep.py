"""Upserts and refreshes of stored tables, written to ``output`` or by default to the session's scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.jobs.dashboard import publish_dashboard
from lapledger.jobs.deliveries import (
    ResultStore,
    open_teammate_gap_table,
    refresh_teammate_gaps,
)
from lapledger.plans import corrections
from lapledger.plans.archive import RawDataset
from lapledger.runtime.scratch import materialize, new_scratch_path
from lapledger.sources import deliveries


def result_files_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered files, keeping the latest version of each result, and return the merged table."""
    dataset = RawDataset(spark, data_dir)
    store = ResultStore(spark, output or new_scratch_path(spark, "result-store"))
    store.start_from(dataset.typed_results)
    store.merge(dataset.raw("result_files"))
    return store.read()


def teammate_gap_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the team-season table from the delivered files and flag the rows that changed."""
    dataset = RawDataset(spark, data_dir)
    gap_table = open_teammate_gap_table(
        spark, output or new_scratch_path(spark, "team-season")
    )
    gap_table.replace(dataset.team_season)
    records_df = materialize(
        deliveries.parse_contents(dataset.raw("result_files")).drop("raw_text")
    )
    updates_df = materialize(
        corrections.get_latest_versions(corrections.to_issued_results(records_df))
    )
    return refresh_teammate_gaps(
        gap_table, dataset.typed_results, updates_df, dataset.races
    )


def results_dashboard_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a denormalized results table with names and pit stop metrics, partitioned by season."""
    return publish_dashboard(
        spark, data_dir, output or new_scratch_path(spark, "dashboard")
    )
