from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lapledger.operators import fixed_point
from lapledger.runtime import scratch
from lapledger.runtime.threads import map_concurrently


def mock_session_without_shared_dir(master: str) -> SimpleNamespace:
    sc = SimpleNamespace(master=master, folder=None)
    sc.getCheckpointDir = lambda: sc.folder
    sc.setCheckpointDir = lambda path: setattr(sc, "folder", path)
    return SimpleNamespace(conf={}, sparkContext=sc)


def test_checkpoint_dir_is_required_outside_local_mode():
    assert Path(
        scratch.get_shared_folder(mock_session_without_shared_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_session_without_shared_dir("yarn"))


def test_scratch_table_is_stored_in_shared_dir_until_discarded(spark):
    table = scratch.ScratchTable(spark.range(3))
    [file, *_] = table.rows.inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file
    table.discard()
    assert not Path(file.removeprefix("file:")).exists()


def test_scratch_scope_deletes_tables_from_all_threads_unless_retained(spark):
    def input_files_exist(df):
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    with scratch.scratch_scope():
        with scratch.scratch_scope() as scope:
            temp_dfs = scratch.materialize_all(
                {"a": spark.range(2), "b": spark.range(3)}
            )
            retained_df = scope.keep(temp_dfs["a"].union(temp_dfs["b"]))
        assert (
            not any(map(input_files_exist, temp_dfs.values()))
            and retained_df.count() == 5
        )
    assert not input_files_exist(retained_df)


def test_concurrent_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = map_concurrently(
            spark, lambda _: sc.getLocalProperty("spark.jobGroup.id"), "ab"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == {"a": "nightly", "b": "nightly"}


def test_fixed_point_solver_raises_on_non_convergence(spark):
    def non_converging_step(df):
        return df.select(
            "id", *(F.lit(1.0).alias(name) for name in ("move", "stiffness", "error"))
        )

    with pytest.raises(fixed_point.ConvergenceError):
        fixed_point.solve(
            spark.range(2), "id", non_converging_step, tolerance=0.1, max_iterations=2
        )
