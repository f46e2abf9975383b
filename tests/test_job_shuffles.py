"""Test that layer jobs join fact tables to races without shuffling the facts, even when Spark would not auto-broadcast."""

import pytest
from lapledger.plans import results
from tests.support import collect_job_metrics

pytestmark = pytest.mark.usefixtures("many_partitions")

FACT_ROW_COUNT = 1000


def test_season_enrichment_does_not_shuffle_results(spark):
    results_df = spark.range(FACT_ROW_COUNT).selectExpr(
        "id % 9 AS race_id", "id AS grid", "id AS position"
    )
    races_df = spark.range(9).selectExpr("id AS race_id", "2012 + id AS year")
    assert (
        collect_job_metrics(
            spark,
            lambda: results.enrich_keeping_unmatched(results_df, races_df).collect(),
        ).shuffled_rows
        < FACT_ROW_COUNT
    )
