import pytest
from pyspark.sql import functions as F

from lapledger.operators import members
from tests.support import assert_rows, table


def spread(spark, per_event, **teams):
    rows = [
        (team, member, *totals)
        for team, member_totals in teams.items()
        for member, totals in enumerate(member_totals)
    ]
    totals_df = table(
        spark, "team string, member long, events long, total double", *rows
    )
    return members.compute_pair_gap(
        members.select_top_pair(totals_df, ["team"], "member"), ["team"], per_event
    )


@pytest.mark.parametrize("kind", ["long", "string"])
def test_distinct_event_count_handles_edge_case_ids(spark, kind):
    event_ids = [0, 1, 1, 63, 64, 64, -1, -64, -65, 2**63 - 1, -(2**63), None]
    df = table(
        spark,
        "g string, event long, x double",
        *(("a", event_id, 1.5) for event_id in event_ids),
        ("b", None, None)
    )
    totals_df = members.aggregate_event_totals(
        df.withColumn("event", F.col("event").cast(kind)), ["g"], "event", "x"
    )
    assert_rows(totals_df, [("a", 18.0, 9), ("b", 0.0, 0)])


def test_top_pair_ranks_by_event_count_then_total_and_single_member_has_zero_gap(spark):
    gaps_df = spread(
        spark,
        False,
        swap=[(20, 100), (12, 30), (8, 90)],
        tie=[(10, 5), (10, 50), (10, 40)],
        lone=[(3, 7)],
    )
    assert_rows(
        gaps_df,
        [
            ("swap", 100.0, 30.0, 70.0),
            ("tie", 50.0, 40.0, 10.0),
            ("lone", 7.0, 7.0, 0.0),
        ],
    )


def test_per_event_gap_orders_by_rate_and_preserves_exact_ties(spark):
    gaps_df = spread(
        spark, True, rates=[(20, 100), (10, 80)], a=[(3, 4), (1, 1)], b=[(3, 1), (2, 0)]
    )
    assert_rows(
        gaps_df,
        [("rates", 8.0, 5.0, 3.0), ("a", 4 / 3, 1.0, 1 / 3), ("b", 1 / 3, 0.0, 1 / 3)],
        tolerance=0,
    )
