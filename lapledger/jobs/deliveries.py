"""Ingest delivered result files and upsert them into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.checks import check_group_size, enforce_checks
from lapledger.plans import corrections
from lapledger.plans.archive import RawDataset
from lapledger.plans.results import TEAM_SEASON_KEY
from lapledger.runtime.scratch import materialize, scratch_scope
from lapledger.runtime.threads import map_concurrently
from lapledger.sources import deliveries
from lapledger.sources.schemas import (
    ISSUED_RESULT_SCHEMA,
    KEYED_RESULT_SCHEMA,
    PROCESSED_SCHEMAS,
    REJECTED_RECORD_SCHEMA,
)
from lapledger.sources.versioned import PARENT_ID_PARTITIONER, KeyedTable

RECORD_KEY = ("file_id", "record_no")


@scratch_scope()
def ingest_folder(
    spark: SparkSession, delivery_folder: str, output_folder: str
) -> DataFrame:
    """Ingest a folder of files into the ``accepted`` and ``quarantine`` tables under ``output_folder``.

    Re-ingesting a file, corrected or not, replaces all its previous records in both tables. Duplicate
    file ids fail the job. Returns every record read back from both tables, with its ``verdict``
    and, if accepted, its values.
    """
    file_ids = materialize(deliveries.list_folder(spark, delivery_folder))
    enforce_checks(check_group_size("one_file_per_id", file_ids, ["file_id"], 1))
    records = materialize(deliveries.read_folder(spark, delivery_folder))
    incoming = {
        "accepted": deliveries.get_accepted_records(records),
        "quarantine": deliveries.get_rejected_records(records),
    }

    def upsert_records(name: str) -> DataFrame:
        table = KeyedTable(
            spark,
            f"{output_folder}/{name}",
            incoming[name].schema,
            RECORD_KEY,
            PARENT_ID_PARTITIONER,
        )
        existing = table.read(matching=file_ids)
        table.upsert(
            incoming[name],
            deleted=existing.join(incoming[name], list(RECORD_KEY), "left_anti"),
        )
        return table.read()

    stored = map_concurrently(spark, upsert_records, incoming)
    rejected = (
        stored["quarantine"].withColumnRenamed("reason", "verdict").drop("raw_text")
    )
    return rejected.unionByName(stored["accepted"], allowMissingColumns=True).fillna(
        {"verdict": deliveries.ACCEPTED}
    )


def open_teammate_gap_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the stored team-season table, which supports row-level upserts."""
    return KeyedTable(
        spark,
        folder,
        PROCESSED_SCHEMAS["team_season"],
        TEAM_SEASON_KEY,
        PARENT_ID_PARTITIONER,
    )


def refresh_teammate_gaps(
    gap_table: KeyedTable, base_results: DataFrame, changes: DataFrame, races: DataFrame
) -> DataFrame:
    """Upsert or delete only the team-seasons affected by ``changes``. Equivalent to a full rebuild.

    ``base_results`` are the results the table was built from, and ``changes`` holds one new version
    per result. Returns the stored table with each row's change type. The refresh is idempotent.
    """
    previous_gaps = gap_table.read()
    affected_keys = materialize(
        corrections.find_affected_team_seasons(base_results, changes, races)
    )
    recomputed = materialize(
        corrections.recompute_gaps(base_results, changes, races, affected_keys)
    )
    gap_table.upsert(
        recomputed,
        deleted=affected_keys.join(recomputed, list(TEAM_SEASON_KEY), "left_anti"),
    )
    return corrections.classify_gap_changes(previous_gaps, gap_table.read())


class ResultStore:
    """Stores the latest version of each result and a quarantine table of rejected records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.results = KeyedTable(
            spark, f"{folder}/results", ISSUED_RESULT_SCHEMA, ["result_id"]
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            REJECTED_RECORD_SCHEMA,
            RECORD_KEY,
            PARENT_ID_PARTITIONER,
        )

    def start_from(self, typed_results: DataFrame) -> None:
        """Initialize the results table with the baseline snapshot, before any deliveries."""
        self.results.replace(corrections.with_default_issue_metadata(typed_results))

    def prepare(self, files: DataFrame) -> DataFrame:
        """Quarantine invalid records and return the latest version of each result referenced in ``files``."""
        records = materialize(deliveries.parse_contents(files))
        self.quarantine.upsert(deliveries.get_rejected_records(records))
        incoming = corrections.to_issued_results(records)
        existing = self.results.read(matching=incoming.select("result_id"))
        return corrections.get_latest_versions(existing.unionByName(incoming))

    @scratch_scope()
    def merge(self, files: DataFrame) -> None:
        """Upsert delivered files. After a partial failure, the previous version stays readable and a retry is safe."""
        self.results.upsert(self.prepare(files))

    def merge_and_refresh(
        self, files: DataFrame, gap_table: KeyedTable, races: DataFrame
    ) -> DataFrame:
        """Upsert delivered files, refresh the teammate gaps and return the gap changes.

        Gaps are refreshed first: once a result is overwritten, a retry cannot determine its previous team-season.
        """
        changes = materialize(self.prepare(files))
        gap_changes = refresh_teammate_gaps(
            gap_table, self.results.read(), changes, races
        )
        self.results.upsert(changes)
        return gap_changes

    def read(self) -> DataFrame:
        """Return every result with the ``source_file_id`` that last updated it, if any."""
        return self.results.read().select(*KEYED_RESULT_SCHEMA.names, "source_file_id")


@scratch_scope()
def merge_deliveries(
    spark: SparkSession, data_dir: str, store_folder: str
) -> DataFrame:
    """Merge a raw folder's delivered files into the stored results and teammate gaps; return the changed gaps.

    The first run initializes both tables from the folder's raw results.
    """
    dataset = RawDataset(spark, data_dir)
    store = ResultStore(spark, store_folder)
    gap_table = open_teammate_gap_table(spark, f"{store_folder}/team_season")
    if not store.results.has(0):
        gap_table.replace(dataset.team_season)
        store.start_from(dataset.typed_results)
    gap_changes = store.merge_and_refresh(
        dataset.raw("result_files"), gap_table, dataset.races
    )
    return gap_changes.filter(F.col("change_kind") != "same")
