"""Test helpers for building and comparing DataFrames and inspecting Spark execution."""

from __future__ import annotations

import io
import math
import os
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.sources.schemas import RAW_SCHEMAS

# Simulate cluster-scale execution on small tables: multiple partitions after every shuffle, no auto-broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}
_stdout_lock = threading.Lock()
_connections: dict[str, duckdb.DuckDBPyConnection] = {}


def get_sample_dir(name: str) -> str:
    """Return the path to a sample dataset, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def table(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a small DataFrame from a DDL schema and literal rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_query_plan(df: DataFrame) -> str:
    with _stdout_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_query_plan(df)


class JobMetrics(NamedTuple):
    jobs: int
    shuffled_rows: int


def collect_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run ``action`` and return its Spark job count and the number of shuffle rows written."""
    return get_job_group_metrics(spark, _run_in_job_group(spark, action))


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the maximum number of shuffle rows read or written by a single task."""
    _, stage_ids = _get_job_and_stage_ids(spark, _run_in_job_group(spark, action))
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage_id in stage_ids:
        tasks = status_store.taskList(stage_id, 0, 2**31 - 1).iterator()
        while tasks.hasNext():
            if (metrics := tasks.next().taskMetrics()).isDefined():
                write_metrics = metrics.get().shuffleWriteMetrics()
                read_metrics = metrics.get().shuffleReadMetrics()
                max_rows = max(
                    max_rows, write_metrics.recordsWritten(), read_metrics.recordsRead()
                )
    return max_rows


def _run_in_job_group(spark: SparkSession, action: Callable[[], object]) -> str:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return group_id


def get_job_group_metrics(spark: SparkSession, group_id: str) -> JobMetrics:
    job_ids, stage_ids = _get_job_and_stage_ids(spark, group_id)
    status_store = spark.sparkContext._jsc.sc().statusStore()
    return JobMetrics(
        len(job_ids),
        sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        ),
    )


def _get_job_and_stage_ids(
    spark: SparkSession, group_id: str
) -> tuple[list[int], set[int]]:
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(group_id)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    return job_ids, stage_ids


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the raw tables in ``folder``."""
    if folder not in _connections:
        connection = _connections[folder] = duckdb.connect()
        for table_name in RAW_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return _connections[folder].sql(sql)


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float columns first, so floating-point error cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order."""
    assert_same_rows(df.collect(), expected, tolerance)


def assert_same_rows(
    rows: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual_rows = sorted(map(tuple, rows), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} and {expected_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            row, expected_row, tolerance
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of a DuckDB query."""
    assert_collected_matches_sql(df.dtypes, df.collect(), folder, sql)


def assert_collected_matches_sql(
    dtypes: list[tuple], rows: Iterable[Sequence], folder: str, sql: str
) -> None:
    relation = run_sql(folder, sql)
    expected_dtypes = [
        (name, _to_spark_type(str(duckdb_type)))
        for name, duckdb_type in zip(relation.columns, relation.types)
    ]
    assert dtypes == expected_dtypes, f"{dtypes} instead of {expected_dtypes}"
    assert_same_rows(rows, relation.fetchall())


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPE_NAMES.get(duckdb_type, duckdb_type.lower())
