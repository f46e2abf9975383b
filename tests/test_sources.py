"""Tests for CSV sources, data layers and versioned tables. All names and malformed files are synthetic."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from lapledger.runtime.session import session_settings
from lapledger.sources.raw import read_raw_csv
from lapledger.sources.schemas import LONG, TEXT, schema
from lapledger.sources.versioned import AppendTable, KeyedTable, KeyRangePartitioner
from tests import made_up
from tests.support import assert_rows, table

NAMES_SCHEMA = schema(driver_id=LONG, name=TEXT)


def names(spark, *rows):
    return table(spark, "driver_id long, name string", *rows)


def with_failing_column(df):
    return df.withColumn(
        "name",
        F.when(F.col("driver_id") > 0, F.raise_error("power cut")).otherwise("x"),
    )


def test_fact_csv_files_are_split_unless_declared_multiline(
    spark, odd_folder, tmp_path
):
    raw_dir = made_up.export_csv(odd_folder, tmp_path / "declared")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        for name in ("race_results", "pit_stops", "drivers"):
            partition_ids = [
                row[0]
                for row in read_raw_csv(spark, raw_dir, name)
                .select(F.spark_partition_id())
                .collect()
            ]
            assert len(partition_ids) == len(made_up.read_rows(odd_folder, name))
            assert (len(set(partition_ids)) > 1) == (name == "pit_stops")
    shutil.copy(f"{raw_dir}/race_results.csv", tmp_path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_raw_csv(spark, str(tmp_path), "race_results").select("race_id").collect()


def test_keyed_table_handles_upserts_deletes_replays_and_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), NAMES_SCHEMA, ["driver_id"], compact_after=3
    )
    assert_rows(keyed_table.read(), [])
    keyed_table.replace(names(spark, (1, "a"), (2, "b"), (3, "c")))
    initial_df = keyed_table.read()
    keyed_table.upsert(
        names(spark, (1, "A"), (4, "d")), deleted=names(spark, (2, None))
    )
    keyed_table.upsert(names(spark, (4, None)), version=5)
    keyed_table.upsert(names(spark, (4, "replayed")), version=5)
    assert_rows(keyed_table.read(), [(1, "A"), (3, "c"), (4, None)])
    assert_rows(
        keyed_table.read(matching=table(spark, "driver_id long", (1,), (1,), (2,))),
        [(1, "A")],
    )

    keyed_table.upsert(names(spark, (2, "back")))
    [snapshot] = tmp_path.glob("snapshot-6-*")
    assert {Path(file).parents[1].name for file in keyed_table.read().inputFiles()} == {
        snapshot.name
    }
    assert_rows(keyed_table.read(), [(1, "A"), (2, "back"), (3, "c"), (4, None)])
    assert_rows(initial_df, [(1, "a"), (2, "b"), (3, "c")])


def test_single_key_update_reads_and_compacts_only_its_partition(spark, tmp_path):
    def get_input_partitions(df):
        return {
            (Path(file).parents[1].name.rsplit("-", 1)[0], Path(file).parent.name)
            for file in df.inputFiles()
        }

    rows = [(driver_id, "old") for driver_id in range(-5, 30)]
    KeyedTable(
        spark,
        str(tmp_path),
        NAMES_SCHEMA,
        ["driver_id"],
        KeyRangePartitioner(width=10, count=4),
    ).replace(names(spark, *rows))
    keyed_table = KeyedTable(
        spark, str(tmp_path), NAMES_SCHEMA, ["driver_id"], compact_after=2
    )
    assert get_input_partitions(
        keyed_table.read(matching=table(spark, "driver_id long", (12,)))
    ) == {("snapshot-0", "key_range=1")}
    for name in ("newer", "newest"):
        keyed_table.upsert(names(spark, (12, name)))
    unchanged_partitions = {
        ("snapshot-0", f"key_range={key_range}") for key_range in (0, 2, 3)
    }
    assert get_input_partitions(keyed_table.read()) == {
        ("snapshot-2", "key_range=1"),
        *unchanged_partitions,
    }
    assert_rows(keyed_table.read(), {**dict(rows), 12: "newest"}.items())


def test_append_table_compacts_batches_by_generation(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), NAMES_SCHEMA, compact_after=2)
    for version in range(5):
        append_table.append(names(spark, (version, "x")), version)
    (tmp_path / "log" / "000000000005-torn.json").write_text('{"version": 5, "wri')
    assert len(
        {Path(file).parent for file in append_table.read().inputFiles()}
    ) == 2 and not append_table.has(5)
    assert_rows(append_table.read(), [(version, "x") for version in range(5)])


def test_failed_write_preserves_previous_version_and_retries_are_idempotent(
    spark, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "keyed"), NAMES_SCHEMA, ["driver_id"]
    )
    append_table = AppendTable(spark, str(tmp_path / "appended"), NAMES_SCHEMA)
    for target_table, write in (
        (keyed_table, keyed_table.upsert),
        (append_table, append_table.append),
    ):
        write(names(spark, (1, "a")), version=0)
        with pytest.raises(Exception, match="power cut"):
            write(
                with_failing_column(names(spark, (0, "x"), (2, "b")).repartition(2)),
                version=1,
            )
        assert_rows(target_table.read(), [(1, "a")])
        for _ in range(2):
            write(names(spark, (2, "b")), version=1)
        assert_rows(target_table.read(), [(1, "a"), (2, "b")])
