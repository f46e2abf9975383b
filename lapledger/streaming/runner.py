"""Streaming file sources and exactly-once micro-batch writes to tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapledger.runtime.session import session_settings
from lapledger.sources.schemas import RAW_SCHEMAS
from lapledger.sources.versioned import AppendTable, KeyedTable

# State is never evicted, so store it on disk with RocksDB rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files from ``folder`` as a stream, using the declared schema of the raw ``table``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamTarget:
    """Table and checkpoint location, trigger interval and Spark settings for a streaming job.

    Without an ``interval``, the job processes all available data and stops. ``settings`` apply only
    to this job, and the shuffle partition count cannot be changed after the first run.
    The tables and checkpoint share batch IDs, so use a new ``folder`` to restart from scratch.
    """

    folder: str
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


@dataclass(frozen=True)
class RunningJob:
    query: StreamingQuery
    table: KeyedTable | AppendTable
    quarantine: AppendTable | None = None

    def wait(self) -> DataFrame:
        """Block until the query terminates, then return the output table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream: DataFrame,
    target: StreamTarget,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handle`` with each micro-batch and its ID. A restart may replay the last batch."""
    trigger = (
        {"processingTime": target.interval}
        if target.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(handle)
    )
    # The query copies the session config on start, so the original settings can be restored immediately.
    with session_settings(
        stream.sparkSession, {**STATE_STORE_SETTINGS, **target.settings}
    ):
        return writer.option("checkpointLocation", target.path("checkpoint")).start()


def append_to_table(stream: DataFrame, target: StreamTarget) -> RunningJob:
    """Append a stream to the target table."""
    table = AppendTable(stream.sparkSession, target.path("table"), stream.schema)

    def append_batch(batch: DataFrame, number: int) -> None:
        if table.has(number):
            consume_batch(batch)
        else:
            table.append(batch, number)

    return RunningJob(start(stream, target, append_batch), table)


def update_table(
    aggregated_df: DataFrame, key_cols: Sequence[str], target: StreamTarget
) -> RunningJob:
    """Upsert a streaming aggregation into the target table, writing only the rows changed by each batch."""
    table = KeyedTable(
        aggregated_df.sparkSession, target.path("table"), aggregated_df.schema, key_cols
    )
    return RunningJob(
        start(
            aggregated_df,
            target,
            lambda batch, number: store(table, batch, number),
            "update",
        ),
        table,
    )


def store(table: KeyedTable, batch: DataFrame, number: int) -> None:
    """Idempotently upsert a micro-batch from a stateful stream."""
    if table.has(number):
        consume_batch(batch)
    else:
        table.upsert(batch, version=number)


def consume_batch(batch: DataFrame) -> None:
    """Evaluate a replayed batch with the no-op sink, since Spark only commits state for consumed rows."""
    batch.write.format("noop").mode("append").save()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch across multiple writes. Partitions lost with an executor are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
