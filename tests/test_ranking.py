import random

import pytest
from pyspark.sql import functions as F

from lapledger.operators import ranking, sampling
from tests.support import assert_rows, get_query_plan, table

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), position, rng.randint(0, 9)) for position in range(300)
    ]
    actual_df = ranking.with_running_totals(
        table(spark, "g string, place long, n long", *rows), ["place"], ["n"], ["g"]
    )
    expected = [
        (
            group,
            position,
            n,
            sum(m for g, pos, m in rows if g == group and pos < position),
            sum(m for g, _, m in rows if g == group),
        )
        for group, position, n in rows
    ]
    assert_rows(actual_df, expected)


def test_content_keys_are_unique_for_duplicate_rows_and_independent_of_partitioning(
    spark,
):
    df = table(spark, "x long", *[(5,)] * 50, *((x,) for x in range(30)), (None,))
    expected = list(enumerate([None, *sorted([5] * 50 + list(range(30)))], start=1))
    assert_rows(ranking.with_content_key(df, "key"), expected)
    assert_rows(ranking.with_content_key(df.repartition(5), "key"), expected)


def test_top_and_bottom_n_use_same_ordering_and_may_overlap(spark):
    df = table(spark, "name string, score double", ("b", 2.0), ("a", 2.0), ("c", 1.0))
    top_df, bottom_df = ranking.top_and_bottom_n(df, "score", "name", 2)
    assert_rows(top_df, [(1, "a", 2.0), (2, "b", 2.0)])
    assert_rows(bottom_df, [(2, "b", 2.0), (3, "c", 1.0)])


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 2)
    top_df = ranking.top_n_per_group(df, ["g"], [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_holdout_split_is_exact_uniform_and_independent_of_partitioning(spark):
    keys_df = spark.range(4991)
    split_rows = sampling.assign_holdout_split(keys_df, "id", seed=42).collect()
    sizes = [sum(row.fold == fold for row in split_rows) for fold in (None, *range(5))]
    assert sizes[0] == sum(row.split == "test" for row in split_rows) == 999
    assert max(sizes[1:]) - min(sizes[1:]) <= 1 and sum(sizes) == 4991
    for bucket in range(5):
        assert sum(
            row.split == "test" and row.id // 1000 == bucket for row in split_rows
        ) == pytest.approx(200, abs=50)
    assert_rows(
        sampling.assign_holdout_split(keys_df.repartition(3), "id", seed=42), split_rows
    )
    assert set(sampling.assign_holdout_split(keys_df, "id", seed=43).collect()) != set(
        split_rows
    )


def test_holdout_check_detects_overlap_missing_rows_and_wrong_sizes(spark):
    keys_df = spark.range(5)
    assert all(
        row.passed
        for row in sampling.check_holdout(
            keys_df, sampling.assign_holdout_split(keys_df, "id", 1), "id"
        ).collect()
    )
    invalid_df = table(
        spark,
        "id long, split string",
        (0, "test"),
        (0, "train"),
        (1, "test"),
        (2, "train"),
        (3, "train"),
    )
    report_df = sampling.check_holdout(keys_df, invalid_df, "id").select(
        "check_name", "failed_rows"
    )
    assert_rows(
        report_df, [("sets_disjoint", 1), ("sets_complete", 2), ("sizes_exact", 1)]
    )


def test_permuted_column_contains_same_values_in_different_order(spark):
    rows = sampling.with_permuted_columns(
        spark.range(500).withColumn("x", F.col("id")), "id", ["x"], seed=1
    ).collect()
    assert (
        sorted(row.shuffled_x for row in rows)
        == sorted(row.x for row in rows)
        == list(range(500))
    )
    assert sum(row.x == row.shuffled_x for row in rows) < 10
