"""Model tests on synthetic data where grid and team are the only predictors of position."""

import math
import re
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from lapledger.modeling import scoring
from lapledger.modeling.features import BANNED_FEATURES, FeatureSet
from lapledger.operators import levels
from lapledger.operators.checks import DataQualityError
from lapledger.queries import models
from lapledger.queries.shared_sql import STUDY_CTES
from tests.support import assert_rows, run_sql, table

NOISE_STDDEV = math.sqrt(2 / 3)


@pytest.fixture(scope="module")
def divided(spark):
    def hash_bucket(salt: str, num_buckets: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_buckets))

    df = spark.range(4000).select(
        F.col("id").alias("result_id"),
        (1 + hash_bucket("grid", 8) * 2).alias("grid"),
        (20 + hash_bucket("pit", 500) / 100).alias("avg_pit_stop_duration"),
        hash_bucket("team", 40).alias("constructor_id"),
        hash_bucket("circuit", 5).alias("circuit_id"),
        F.lit("2021").alias("era"),
        (
            1
            + hash_bucket("grid", 8) * 2
            + hash_bucket("team", 40) % 2 * 4
            + hash_bucket("noise", 3)
        ).alias("position"),
    )
    return scoring.assign_splits(df)


def held_out_rmse(predictions_df) -> float:
    return (
        scoring.compute_model_errors(
            predictions_df, "position", {"model": "prediction"}
        )
        .first()
        .test_rmse
    )


@pytest.mark.parametrize("column", [*BANNED_FEATURES, "row_key"])
def test_feature_set_rejects_outcome_and_id_columns(column):
    with pytest.raises(DataQualityError, match=column):
        FeatureSet(numeric=("grid",), categorical=(column,))


def test_one_hot_indices_follow_numeric_features_in_category_order(spark):
    df = table(
        spark,
        "x double, team long, era string",
        (0.5, 10, "b"),
        (1.5, 9, "a"),
        (2.5, None, "a"),
    )
    encoded_df = levels.one_hot_encode(df, ["x"], ["team", "era"]).select(
        "x", "width", "hot_slots"
    )
    assert_rows(encoded_df, [(0.5, 5, [2, 4]), (1.5, 5, [1, 3]), (2.5, 5, [3])])


@pytest.mark.parametrize(
    ("query", "most"),
    [(models.mean_baseline, 1), (models.shallow_tree_predictions, 32)],
)
def test_each_prediction_equals_mean_label_of_its_training_rows(
    spark, odd_folder, query, most
):
    scored = query(spark, odd_folder).toPandas()
    [(expected_ids,)] = run_sql(
        odd_folder, f"{STUDY_CTES} SELECT list(result_id) FROM frame"
    ).fetchall()
    assert sorted(scored.result_id) == sorted(expected_ids)
    means = scored[scored.split == "train"].groupby("prediction").position.mean()
    assert len(means) == scored.prediction.nunique() <= most
    assert means.to_numpy() == pytest.approx(means.index.to_numpy())
    if query is models.mean_baseline:
        split_mse = (
            ((scored.position - scored.prediction) ** 2)
            .groupby(scored.split)
            .transform("mean")
        )
        assert scored.split_rmse.to_numpy() == pytest.approx(np.sqrt(split_mse))
