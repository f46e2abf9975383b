"""Tests for ingesting delivered result files. All contents, including corrupt records, are synthetic."""

import pytest
from pyspark.sql import functions as F

from lapledger.jobs.deliveries import (
    ResultStore,
    open_teammate_gap_table,
    ingest_folder,
    merge_deliveries,
)
from lapledger.operators.checks import DataQualityError
from lapledger.plans.archive import RawDataset
from lapledger.queries import upkeep_sql
from lapledger.runtime.session import session_settings
from lapledger.sources import deliveries
from tests import made_up
from tests.made_up import HEADER
from tests.support import assert_matches_sql, assert_rows, run_sql, table

RECORD_COLUMNS = ["file_id", "record_no", "verdict", *deliveries.VALUE_COLUMNS]


@pytest.fixture
def archive(spark, odd_folder):
    return RawDataset(spark, odd_folder)


def test_each_record_gets_first_matching_validation_verdict(archive):
    parsed_df = deliveries.parse_contents(archive.raw("result_files"))
    records = {row[:2]: row[2:] for row in parsed_df.select(RECORD_COLUMNS).collect()}
    verdicts = [records[4, record_no][0] for record_no in range(1, 6)]
    assert verdicts == [
        "field_count",
        "bad_value",
        "bad_value",
        "bad_value",
        "field_count",
    ]
    assert records[6, 1] == ("missing_column", *[None] * 9)
    assert records[1, 2] == ("ok", 900001, 19, 70, 70, 4, 2, "2", 0.5, 1)
    assert records[2, 2][5:] == (3, None, "W", 0.0, 5)
    assert records[5, 1] == ("ok", 900002, 43, 1, 2, 3, None, "x,y", 2.5, 1)
    assert len(records) == 15


def test_ingest_is_idempotent_and_quarantines_invalid_records(
    spark, archive, odd_folder, tmp_path
):
    (tmp_path / "in").mkdir()
    for file in made_up.read_rows(odd_folder, "result_files"):
        (tmp_path / "in" / f"{file['file_id']}_results.csv").write_bytes(
            (file["content"] or "").encode()
        )
    for _ in range(2):
        records_df = ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert records_df.columns == RECORD_COLUMNS
    assert_rows(
        records_df,
        deliveries.parse_contents(archive.raw("result_files"))
        .select(RECORD_COLUMNS)
        .collect(),
    )
    assert (4, 1, "field_count", "1,2,3") in ResultStore(
        spark, str(tmp_path / "out")
    ).quarantine.read().collect()


def test_corrected_file_overwrites_its_records_and_duplicate_file_ids_are_rejected(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    valid_line = "1,1,1,1,1,1,1,1,1"
    invalid_line = "x,1,1,1,1,1,1,1,1"
    for lines in ([invalid_line, valid_line, valid_line], [valid_line, invalid_line]):
        (tmp_path / "in" / "7.csv").write_text("\n".join([HEADER, *lines]))
        records_df = ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows(
        records_df.select(RECORD_COLUMNS[:3]), [(7, 1, "ok"), (7, 2, "bad_value")]
    )
    (tmp_path / "in" / "7_again.csv").write_text(HEADER)
    with pytest.raises(DataQualityError, match="one_file_per_id"):
        ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))


@pytest.mark.usefixtures("many_partitions")
def test_record_numbers_are_preserved_when_file_is_split_across_partitions(
    spark, tmp_path
):
    lines = "".join(
        f"{record_no},1,1,1,1,1,1,1,1\r\n" + "\n" * (record_no % 3)
        for record_no in range(1, 1001)
    )
    for file_id in (1, 2):
        (tmp_path / f"{file_id}.csv").write_bytes(
            ("\n" * 5000 + f"{HEADER}\n{lines}").encode()
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        records_df = deliveries.read_folder(spark, str(tmp_path)).select(
            "file_id", "record_no", "result_id"
        )
        assert_rows(
            records_df,
            [
                (file_id, record_no, record_no)
                for file_id in (1, 2)
                for record_no in range(1, 1001)
            ],
        )


def test_header_check_is_sensitive_to_case_whitespace_order_and_duplicates(spark):
    contents = [
        '"race_id",result_id, grid,x,x\n1',
        "result_id,race_id,result_id\n1\n\n2",
        None,
    ]
    report_df = deliveries.check_headers(
        table(spark, "file_id long, content string", *enumerate(contents))
    )
    assert_rows(
        report_df.withColumn("missing_columns", F.size("missing_columns")),
        [
            (0, 1, 16, [" grid", "x", "x"], False, False),
            (1, 2, 16, [], False, False),
            (2, 0, 18, [], True, False),
        ],
    )


def test_merge_is_idempotent_and_independent_of_file_order_and_batching(
    spark, odd_folder, tmp_path
):
    store_folder = str(tmp_path / "store")
    tables = {
        name: made_up.read_rows(odd_folder, name)
        for name in ("race_results", "races", "result_files")
    }
    tables["result_files"] = [
        file for file in tables["result_files"] if file["file_id"] != 2
    ]
    folder_without_late_file = made_up.write_tables(tmp_path / "early", **tables)

    folders = (folder_without_late_file, odd_folder, odd_folder)
    initial_df, late_df, rerun_df = (
        merge_deliveries(spark, folder, store_folder) for folder in folders
    )
    changes_sql = (
        f"FROM ({upkeep_sql.TEAMMATE_GAP_REFRESH}) WHERE change_kind <> 'same'"
    )
    assert_matches_sql(initial_df, folder_without_late_file, changes_sql)
    assert_matches_sql(late_df, odd_folder, f"{changes_sql} AND constructor_id = 1")
    assert rerun_df.isEmpty()

    store = ResultStore(spark, store_folder)
    gaps_df = open_teammate_gap_table(spark, f"{store_folder}/team_season").read()
    assert_matches_sql(store.read(), odd_folder, upkeep_sql.RESULT_FILES_UPSERT)
    assert_rows(
        gaps_df,
        [
            row[:5]
            for row in run_sql(odd_folder, upkeep_sql.TEAMMATE_GAP_REFRESH).fetchall()
        ],
    )
    assert gaps_df.filter("constructor_id = 9").isEmpty()
    assert store.quarantine.read().count() == 6
