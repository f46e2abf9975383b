"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lapledger.runtime import files
from lapledger.runtime.threads import map_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_active_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapledger-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    """Get or create this process's scratch directory, which is deleted on exit."""
    with _run_folders_lock:
        shared_dir = get_shared_folder(spark)
        if shared_dir not in _run_folders:
            run_dir = f"{shared_dir}/lapledger-{uuid.uuid4().hex}"
            fs, hadoop_path = files.resolve_hadoop_path(spark, run_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _run_folders[shared_dir] = run_dir
        return _run_folders[shared_dir]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the process exits."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchTable:
    """A DataFrame written to a unique scratch path and read back as ``rows``.

    The data is deleted when the enclosing ``scratch_scope`` exits, or at process exit if there is no scope.
    """

    def __init__(self, df: DataFrame, **write_options: str):
        self._spark = df.sparkSession
        self._path = new_scratch_path(self._spark, "table")
        if scope := _active_scope.get():
            scope.tables.append(self)
        df.write.options(**write_options).parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the table's files immediately; ``rows`` cannot be read afterwards."""
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


class ScratchScope:
    """Tracks the scratch tables written within a ``scratch_scope`` block."""

    def __init__(self, enclosing: ScratchScope | None):
        self._enclosing = enclosing
        self.tables: list[ScratchTable] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the enclosing scope so that it remains readable after this scope exits."""
        token = _active_scope.set(self._enclosing)
        try:
            return materialize(df)
        finally:
            _active_scope.reset(token)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the scratch tables written in a ``with`` block on exit, except those created with ``keep``."""
    scope = ScratchScope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        for table in scope.tables:
            table.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so that downstream steps do not recompute it.

    Parquet enables column pruning and gives the planner accurate size statistics
    for choosing a join strategy.
    """
    return ScratchTable(df).rows


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but with zstd compression, for tables with as many rows as the source data."""
    return ScratchTable(df, compression="zstd").rows


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(spark, lambda name: materialize(tables[name]), tables)
