import pytest
from pyspark.sql import functions as F

from lapledger.operators import checks
from lapledger.operators.checks import DataQualityError
from lapledger.operators.reshape import union_all
from lapledger.queries import audits, features, models
from lapledger.sources.schemas import LONG, TEXT, schema
from tests.support import assert_rows, table


@pytest.fixture
def rows(spark):
    return table(
        spark, "x long, code string", (1, None), (None, "R"), (None, None), (9, "R")
    )


def test_rule_evaluating_to_null_counts_as_failure(rows):
    rules = {
        "in_range": F.col("x").between(0, 5),
        "code_explains_null": checks.implies(
            ~checks.all_not_null("x"), F.col("code") == "R"
        ),
        "unknown_premise": checks.implies(F.col("code") == "W", F.lit(False)),
    }
    expected = [
        ("in_range", 4, 3, False),
        ("code_explains_null", 4, 1, False),
        ("unknown_premise", 4, 0, True),
    ]
    assert_rows(checks.check_rows(rows, rules), expected)


def test_enforce_checks_logs_failures_and_raises_only_if_strict_or_mandatory(
    rows, caplog
):
    report_df = checks.check_rows(
        rows, {"x_present": checks.all_not_null("x"), "fine": F.lit(True)}
    )
    checks.enforce_checks(report_df, strict=False, always=["fine"])
    assert "x_present" in caplog.text
    for kwargs in ({"strict": True}, {"strict": False, "always": ["x_present"]}):
        with pytest.raises(DataQualityError, match="x_present"):
            checks.enforce_checks(report_df, **kwargs)


def test_referential_integrity_counts_unmatched_and_duplicated_rows_separately(spark):
    child_df = table(spark, "k long", (1,), (2,), (None,))
    parent_df = table(spark, "k long", (1,), (1,), (None,))
    assert_rows(
        checks.check_referential_integrity("link", child_df, parent_df, ["k"]),
        [("link", 3, 2, 1, 1, 2, False)],
    )


def test_row_count_and_group_size_checks(rows):
    assert_rows(
        checks.check_row_count_unchanged("same", rows, rows.dropna()),
        [("same", 4, 3, False)],
    )
    report_df = checks.check_row_count_unchanged(
        "same", rows, rows.union(rows), x_present=checks.all_not_null("x")
    )
    assert_rows(report_df, [("same", 4, 4, False), ("x_present", 4, 4, False)])
    assert_rows(checks.check_group_size("key", rows, ["x"], 1), [("key", 4, 2, False)])
    assert checks.require_rows("rows", rows, expected=4) is rows
    for invalid_kwargs in ({"df": rows, "expected": 5}, {"df": rows.limit(0)}):
        with pytest.raises(DataQualityError):
            checks.require_rows("rows", **invalid_kwargs)


def test_aggregate_must_be_non_null_and_strictly_within_tolerance(rows):
    report_df = union_all(
        [
            checks.check_aggregate("inside", rows, F.max("x"), 8.5, 1),
            checks.check_aggregate("on_the_edge", rows, F.max("x"), 8, 1),
            checks.check_aggregate("missing", rows.limit(0), F.max("x"), 8, 1),
        ]
    )
    assert_rows(
        report_df.select("check_name", "passed"),
        [("inside", True), ("on_the_edge", False), ("missing", False)],
    )


def test_schema_check_validates_column_order_and_types(rows):
    checks.require_schema("rows", rows, schema(x=LONG, code=TEXT))
    for mismatched_schema in (
        schema(code=TEXT, x=LONG),
        schema(x=TEXT, code=TEXT),
        schema(x=LONG),
    ):
        with pytest.raises(DataQualityError):
            checks.require_schema("rows", rows, mismatched_schema)


@pytest.mark.parametrize(
    ("query", "culprit"),
    [
        (features.clean_pit_stops, "duration_present"),
        (features.pit_stops_with_team, "stop_has_no_second_result"),
        (features.team_pit_average, "no_stops_in_2010"),
        (audits.table_rule_checks, "grid_in_range"),
        (audits.join_integrity_report, "results_races"),
        (audits.result_files_schema_check, "file_id"),
        (models.modeling_frame, "lack of a pit mean"),
    ],
)
def test_strict_mode_error_identifies_failed_check(spark, odd_folder, query, culprit):
    with pytest.raises(DataQualityError, match=culprit):
        query(spark, odd_folder, strict=True)


def test_unparseable_positions_are_counted_separately_from_missing_values(
    spark, odd_folder, caplog
):
    features.clean_results(spark, odd_folder)
    assert "'failed_rows': 8," in caplog.text


def test_error_reports_total_count_when_failure_list_is_truncated(spark):
    with pytest.raises(DataQualityError, match="70 checks failed in all"):
        checks.enforce_checks(spark.range(100).withColumn("passed", F.col("id") < 30))
