"""Versioned Parquet tables with atomic, idempotent writes.

Each write attempt goes to a new folder and becomes visible only once it is committed to the log. A
log entry lists every folder in the table at that version, so readers need only the latest entry.
Readers never see a partial write, and nothing is ever overwritten; unreferenced folders are left
for the owner's retention policy. When the streaming batch id is used as the version, a replayed
batch is detected and skipped. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from lapledger.operators.joins import semi_join
from lapledger.operators.ranking import top_n_per_group
from lapledger.runtime import files
from lapledger.sources import schemas

_PARTITION_COLUMN = "key_range"


class KeyRangePartitioner(NamedTuple):
    """Assign ranges of ``width`` ids round-robin to ``count`` partitions. Increase ``count`` for large tables."""

    width: int = 1 << 17
    count: int = 256

    def of(self, key: str) -> Column:
        return F.pmod(F.floor(F.zeroifnull(key) / self.width), F.lit(self.count)).alias(
            _PARTITION_COLUMN
        )


# For tables with many rows per value of the first key column, such as records per file or seasons per team.
PARENT_ID_PARTITIONER = KeyRangePartitioner(width=1 << 10)


class _VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.compact_after = compact_after

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return self._latest()["version"]

    def has(self, version: int) -> bool:
        return version <= self.version()

    def _latest(self) -> dict:
        """Return the latest log entry, skipping partially written ones."""
        for name in reversed(files.list_child_names(self.spark, f"{self.folder}/log")):
            with suppress(json.JSONDecodeError):
                return json.loads(
                    files.read_text(self.spark, f"{self.folder}/log/{name}")
                )
        return {"version": -1, "writes": []}

    def _commit(self, version: int, **entry: object) -> None:
        path = f"{self.folder}/log/{version:012d}-{uuid.uuid4().hex}.json"
        files.write_text(self.spark, path, json.dumps({"version": version, **entry}))

    def _write(
        self, df: DataFrame, kind: str, version: int, *partition_columns: str
    ) -> str:
        folder_name = f"{kind}-{version}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_columns).parquet(f"{self.folder}/{folder_name}")
        return folder_name

    def _scan(self, folder_names: Collection[str], schema: StructType) -> DataFrame:
        if not folder_names:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}" for name in folder_names)
        )


class AppendTable(_VersionedTable):
    """An append-only table with tiered compaction.

    Every ``compact_after`` folders of one generation are compacted into one folder of the next, so both
    the number of folders read and write amplification grow logarithmically with the number of writes.
    """

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df``, unless the table has already reached this version."""
        latest_commit = self._latest()
        if version <= latest_commit["version"]:
            return
        writes, generation = latest_commit["writes"], 0
        folder_name = self._write(df.select(*self.schema.names), "rows", version)
        while (
            len(
                to_compact := [
                    write for write in writes if write["generation"] == generation
                ]
            )
            + 1
            >= self.compact_after
        ):
            merged_df = self._scan(
                [folder_name, *(write["name"] for write in to_compact)], self.schema
            )
            folder_name, writes, generation = (
                self._write(merged_df, "merged", version),
                writes[: -len(to_compact)],
                generation + 1,
            )
        self._commit(
            version, writes=[*writes, {"name": folder_name, "generation": generation}]
        )

    def read(self) -> DataFrame:
        return self._scan(
            [write["name"] for write in self._latest()["writes"]], self.schema
        )


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, partitioned by ranges of its first key column, an integer.

    An update writes only the changed rows, which readers merge with the partition's snapshot. A lookup scans
    only the partitions for the requested keys, and a partition is compacted into a new snapshot after
    ``compact_after`` updates, so update cost scales with the affected data. The first write fixes the partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        ranges: KeyRangePartitioner = KeyRangePartitioner(),
        compact_after: int = 16,
    ):
        super().__init__(spark, folder, schema, compact_after)
        self.keys = list(keys)
        self.ranges = KeyRangePartitioner(*self._latest().get("ranges", ranges))

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        version = self.version() + 1
        snapshot = self._write_ranges(
            df.select(*self.schema.names), "snapshot", version
        )
        self._commit(version, ranges=self.ranges, writes=[snapshot], last=snapshot)

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``deleted``.

        The write is skipped if ``version`` is given and the table has already reached it.
        """
        latest_commit = self._latest()
        if version is None:
            version = latest_commit["version"] + 1
        elif version <= latest_commit["version"]:
            return
        changes_df = df.select(*self.schema.names, F.lit(False).alias("_deleted"))
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        update = self._write_ranges(
            changes_df.withColumn("_version", F.lit(version).cast("long")),
            "update",
            version,
        )
        writes = self._compacted([*latest_commit["writes"], update], version)
        self._commit(version, ranges=self.ranges, writes=writes, last=update)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``matching``, which holds one or more leading key columns."""
        writes = self._latest()["writes"]
        if matching is not None and writes:
            requested_ranges = (
                matching.select(self.ranges.of(self.keys[0])).distinct().collect()
            )
            writes = _filter_writes_by_ranges(
                writes, {range_id for (range_id,) in requested_ranges}
            )
        return self._current(writes, matching)

    def last_written(self) -> DataFrame:
        """Return the keys inserted, updated or deleted by the latest write."""
        return self._scan(
            _list_partition_folders([self._latest()["last"]]), self.schema
        ).select(*self.keys)

    def _write_ranges(self, df: DataFrame, kind: str, version: int) -> dict:
        partitioned_df = df.select("*", self.ranges.of(self.keys[0])).hint(
            "rebalance", _PARTITION_COLUMN
        )
        folder_name = self._write(partitioned_df, kind, version, _PARTITION_COLUMN)
        child_parts = (
            child.partition("=")
            for child in files.list_child_names(
                self.spark, f"{self.folder}/{folder_name}"
            )
        )
        return {
            "name": folder_name,
            "kind": kind,
            "ranges": [
                int(range_id)
                for key, _, range_id in child_parts
                if key == _PARTITION_COLUMN
            ],
        }

    def _compacted(self, writes: list[dict], version: int) -> list[dict]:
        update_counts = Counter(
            range_id
            for write in writes
            if write["kind"] == "update"
            for range_id in write["ranges"]
        )
        ranges_to_compact = {
            range_id
            for range_id, count in update_counts.items()
            if count >= self.compact_after
        }
        retained_writes = _filter_writes_by_ranges(
            writes, set(range(self.ranges.count)) - ranges_to_compact
        )
        if not ranges_to_compact:
            return retained_writes
        return [
            *retained_writes,
            self._write_ranges(
                self._current(_filter_writes_by_ranges(writes, ranges_to_compact)),
                "snapshot",
                version,
            ),
        ]

    def _current(
        self, writes: list[dict], matching: DataFrame | None = None
    ) -> DataFrame:
        snapshots, updates = (
            [write for write in writes if write["kind"] == kind]
            for kind in ("snapshot", "update")
        )

        def scan_writes(selected_writes: list[dict], schema: StructType) -> DataFrame:
            df = self._scan(_list_partition_folders(selected_writes), schema)
            return df if matching is None else semi_join(df, matching, matching.columns)

        if not updates:
            return scan_writes(snapshots, self.schema)
        changes_df = scan_writes(
            updates,
            schemas.schema(*self.schema, _deleted=BooleanType(), _version=schemas.LONG),
        )
        latest_df = (
            top_n_per_group(changes_df, self.keys, [F.desc("_version")], 1, "_age")
            if len(updates) > 1
            else changes_df
        )
        upserts_df = latest_df.filter(~F.col("_deleted")).select(*self.schema.names)
        if not snapshots:
            return upserts_df
        return upserts_df.unionByName(
            scan_writes(snapshots, self.schema).join(changes_df, self.keys, "left_anti")
        )


def _filter_writes_by_ranges(writes: list[dict], ranges: set[int]) -> list[dict]:
    """Prune each write to the given key ranges, dropping writes with no overlap."""
    return [
        {**write, "ranges": overlap}
        for write in writes
        if (overlap := sorted(ranges.intersection(write["ranges"])))
    ]


def _list_partition_folders(writes: list[dict]) -> list[str]:
    return [
        f"{write['name']}/{_PARTITION_COLUMN}={range_id}"
        for write in writes
        for range_id in write["ranges"]
    ]
