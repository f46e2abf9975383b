"""Partition and cache tables that are joined in every iteration, so they are shuffled only once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.runtime.scratch import materialize

_ROWS_PER_PARTITION = 100_000


def estimate_partition_count(df: DataFrame) -> int:
    return max(2, math.ceil(df.count() / _ROWS_PER_PARTITION))


def repartition_and_cache(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Cache ``df`` partitioned and sorted by ``keys``. Co-partitioned tables join without a shuffle."""
    return cache_eagerly(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def cache_eagerly(df: DataFrame) -> DataFrame:
    """Cache ``df`` eagerly, because the planner only knows a cached table's partitioning once it is materialized."""
    df.persist().count()
    return df


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the materialized, distinct ``rows`` to a parent table, shuffling only the parent.

    Skewed keys that exceed the target partition size are salted, and the parent row is replicated for each salt value.
    """
    join_keys = [*on, "_slice"]
    num_partitions = estimate_partition_count(rows)
    salt_counts = rows.groupBy(*on).agg(
        F.ceil(F.count("*") / _ROWS_PER_PARTITION).alias("_slices")
    )
    skewed_keys = F.broadcast(materialize(salt_counts.filter(F.col("_slices") > 1)))
    num_salts = F.coalesce("_slices", F.lit(1))
    salted_df = rows.join(skewed_keys, list(on), "left").withColumn(
        "_slice", F.pmod(F.xxhash64(*rows.columns), num_salts)
    )
    cached_df = repartition_and_cache(
        salted_df.drop("_slices"), join_keys, num_partitions
    )

    def join_parent(parent_df: DataFrame) -> DataFrame:
        salted_parent = parent_df.join(skewed_keys, list(on), "left")
        salted_parent = salted_parent.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop("_slices")
        return cached_df.join(
            salted_parent.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        ).drop("_slice")

    try:
        yield join_parent
    finally:
        cached_df.unpersist()
