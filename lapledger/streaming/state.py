"""Stateful streaming operators whose per-batch cost scales with batch size rather than accumulated state."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side combine, so exact duplicates are first dropped within
    each Arrow batch. Otherwise every copy of a hot row would be shuffled to one task, causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_table = pa.Table.from_batches([batch])
            yield from arrow_table.group_by(
                arrow_table.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_cols)
    )


def aggregate_running_event_totals(
    stream: DataFrame, group_cols: Sequence[str], event_col: str, measure_col: str
) -> DataFrame:
    """Compute the running ``total`` of ``measure_col`` and the exact count of distinct ``events`` per group.

    Streaming does not support distinct aggregations, and a set per group could grow without bound.
    Instead, the first occurrence of each event adds one to a sum, which keeps every state entry small.
    """
    measures_df = stream.select(
        *group_cols, F.col(measure_col).alias("total"), F.lit(0).alias("events")
    )
    distinct_events_df = deduplicate_stream(
        stream.select(*group_cols, event_col), [*group_cols, event_col]
    )
    increments_df = distinct_events_df.select(
        *group_cols, F.lit(0.0).alias("total"), F.lit(1).alias("events")
    )
    return (
        measures_df.unionByName(increments_df)
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in ("total", "events")))
    )
