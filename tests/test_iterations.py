"""Shuffle volume tests for the iterative per-entity models."""

import pytest
from pyspark.sql import functions as F

from lapledger.operators.duels import fit_bradley_terry
from lapledger.operators.effects import fit_two_way_effects
from lapledger.operators.resident import repeated_lookup
from lapledger.runtime.scratch import materialize
from tests.support import assert_rows, collect_job_metrics

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_bradley_terry_does_not_reshuffle_repeated_pairs_each_iteration(spark):
    results_df = spark.range(6000).selectExpr(
        "id div 2 AS race", "id % 2 AS driver", "pmod(hash(id), 9) + id % 2 AS place"
    )
    metrics = collect_job_metrics(
        spark,
        lambda: fit_bradley_terry(
            results_df, ["race"], "driver", "place", prior_wins=5
        ).collect(),
    )
    assert metrics.shuffled_rows < 3 * 6000


def test_repeated_lookup_distributes_hot_key_and_shuffles_only_lookup_table(
    spark, monkeypatch
):
    monkeypatch.setattr("lapledger.operators.resident._ROWS_PER_PARTITION", 100)
    fact_df = materialize(
        spark.range(900).selectExpr("if(id < 800, 0, id % 5) AS key", "id")
    )
    lookup_df = spark.range(4).selectExpr("id AS key", "id * 10 AS figure")
    with repeated_lookup(fact_df, ["key"]) as join:
        assert_rows(join(lookup_df), fact_df.join(lookup_df, "key").collect())
        assert collect_job_metrics(spark, join(lookup_df).collect).shuffled_rows < 20
        assert (
            join(lookup_df)
            .filter("key = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 2
        )


def test_two_way_effects_do_not_reshuffle_member_team_edges_each_iteration(spark):
    df = spark.range(6000).selectExpr(
        "id % 60 AS driver", "id div 60 AS team", "pmod(hash(id), 9) + id % 3 AS place"
    )
    assert (
        collect_job_metrics(
            spark, lambda: fit_two_way_effects(df, "place", "driver", ["team"], 10)
        ).shuffled_rows
        < 5 * 6000
    )
