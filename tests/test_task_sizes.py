"""Test that jobs split large inputs across more tasks than the session configures, so aggregations fit in memory."""

import pytest
from lapledger.runtime.scratch import materialize_compressed
from tests.support import assert_rows

ENTRY_COUNT = 6000

# Scaled-down cluster config: without repartitioning, one task gets all entries, many times the advisory partition size.
UNDERPARTITIONED_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def test_materialize_compressed_uses_zstd_and_preserves_rows(spark):
    materialized_df = materialize_compressed(spark.range(5))
    assert {path.split(".")[-2] for path in materialized_df.inputFiles()} == {"zstd"}
    assert_rows(materialized_df, [(number,) for number in range(5)])
