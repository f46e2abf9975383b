"""Streaming job that ingests delivered result files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.plans import corrections
from lapledger.sources import deliveries
from lapledger.sources.schemas import (
    ISSUED_RESULT_SCHEMA,
    LONG,
    REJECTED_RECORD_SCHEMA,
    schema,
)
from lapledger.sources.versioned import AppendTable, KeyedTable
from lapledger.streaming import runner
from lapledger.streaming.runner import RunningJob, StreamTarget


def upsert_result_files(feed: DataFrame, target: StreamTarget) -> RunningJob:
    """Upsert the latest version of each delivered result, count its ``versions`` and quarantine invalid records.

    Stored and incoming rows are ranked by issue metadata, so a late-arriving older file never overwrites newer data.
    """
    table = KeyedTable(
        feed.sparkSession,
        target.path("table"),
        schema(*ISSUED_RESULT_SCHEMA, versions=LONG),
        ["result_id"],
    )
    quarantine = AppendTable(
        feed.sparkSession, target.path("quarantine"), REJECTED_RECORD_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with runner.cached(deliveries.parse_contents(batch_df)) as records_df:
            quarantine.append(deliveries.get_rejected_records(records_df), batch_id)
            incoming_df = corrections.to_issued_results(records_df).withColumn(
                "versions", F.lit(1)
            )
            candidates_df = table.read(
                matching=incoming_df.select("result_id")
            ).unionByName(incoming_df)
            table.upsert(
                corrections.get_latest_versions(
                    candidates_df, F.sum("versions").alias("versions")
                ),
                version=batch_id,
            )

    return RunningJob(runner.start(feed, target, process_batch), table, quarantine)
