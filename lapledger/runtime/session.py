"""SparkSession creation for the CLI, and temporary configuration overrides for jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lapledger.runtime import files

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Delete shuffle files as soon as each action finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Approximate ratio of shuffle size to compressed file size for rows of small numeric values.
_SHUFFLE_EXPANSION_FACTOR = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with adaptive query execution (AQE) enabled, which lookup joins need to handle skew."""
    builder = SparkSession.builder.appName("lapledger").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def bounded_tasks(spark: SparkSession, input_folder: str) -> Iterator[None]:
    """Cap task size within a ``with`` block, so the task count scales with the size of ``input_folder``.

    Spark sizes scan partitions by bytes on disk, so one task can read about 20 million compressed rows, and it never
    increases the shuffle partition count. Aggregations on nearly unique keys then spill on both sides of the shuffle.
    This sizes both sides from the session's advisory partition size and lets AQE coalesce small partitions.
    Existing settings that produce smaller tasks are preserved.
    """

    def get_conf_bytes(key: str) -> int:
        return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(key)
        )

    task_bytes = max(
        1, get_conf_bytes(_ADVISORY_PARTITION_SIZE_KEY) // _SHUFFLE_EXPANSION_FACTOR
    )
    num_tasks = (
        files.size(spark, input_folder) // task_bytes + 1
        if files.exists(spark, input_folder)
        else 0
    )
    settings = {
        _MAX_PARTITION_BYTES_KEY: str(
            min(task_bytes, get_conf_bytes(_MAX_PARTITION_BYTES_KEY))
        )
    }
    if num_tasks > int(
        spark.conf.get(_INITIAL_PARTITION_NUM_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        settings[_INITIAL_PARTITION_NUM_KEY] = str(num_tasks)
    with session_settings(spark, settings):
        yield
