"""Model evaluation on a DataFrame whose ``split`` column marks training and test rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger import study
from lapledger.functions.numeric import round_half_even
from lapledger.modeling.features import FeatureSet
from lapledger.modeling.learners import Learner
from lapledger.modeling.model import Model
from lapledger.modeling.training_set import TrainingSet
from lapledger.operators.ranking import with_content_key
from lapledger.operators.reshape import aggregate_to_rows
from lapledger.operators.sampling import TEST, TRAIN, assign_holdout_split
from lapledger.runtime.scratch import materialize, scratch_scope
from lapledger.runtime.threads import map_concurrently
from lapledger.sources.schemas import ROW_KEY

logger = logging.getLogger(__name__)


def assign_splits(df: DataFrame, seed: int = study.SEED) -> DataFrame:
    """Add ``row_key``, ``split`` and ``fold`` columns, and materialize the result for reuse in later passes.

    Assignment is based on row content, so a DataFrame read from the data layers, which lacks ``result_id``, gets the same splits.
    """
    with scratch_scope() as scope:
        return scope.keep(
            assign_holdout_split(
                with_content_key(df, ROW_KEY, ["result_id"]), ROW_KEY, seed
            )
        )


def training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split") == TRAIN)


def held_out_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split") == TEST)


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error, ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def split_rmse(split: str, label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for the RMSE of a prediction column on one split."""
    return rmse(
        F.when(F.col("split") == split, F.col(label_col) - F.col(prediction_col))
    )


def _split_sizes() -> dict[str, Column]:
    return {
        f"{split}_rows": F.count_if(F.col("split") == split) for split in (TRAIN, TEST)
    }


def train(split_df: DataFrame, features: FeatureSet, learner: Learner) -> Model:
    """Fit a learner on the training rows only."""
    return learner.fit(TrainingSet(training_rows(split_df), features))


def compute_model_errors(
    scored_df: DataFrame, label_col: str, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Compute each model's row count and RMSE per split, and its ``overfit_gap`` (test minus train RMSE), in one pass.

    ``prediction_cols`` maps each model's name to its prediction column.
    """

    def build_metrics_row(model_name: str, prediction_col: str) -> dict[str, Column]:
        train_rmse, test_rmse = (
            split_rmse(split, label_col, prediction_col) for split in (TRAIN, TEST)
        )
        metrics = {
            "train_rmse": train_rmse,
            "test_rmse": test_rmse,
            "overfit_gap": test_rmse - train_rmse,
        }
        return {"model": F.lit(model_name), **_split_sizes(), **metrics}

    return aggregate_to_rows(
        scored_df,
        (build_metrics_row(name, column) for name, column in prediction_cols.items()),
    )


def predict_and_report(
    split_df: DataFrame, features: FeatureSet, learner: Learner
) -> DataFrame:
    """Fit on the training rows and add a ``prediction`` column to all rows.

    The train and test RMSE and their gap are logged and stored as column metadata for :func:`get_reported_errors`.
    """
    scored_df = materialize(train(split_df, features, learner).predict(split_df))
    metrics = (
        compute_model_errors(scored_df, features.label, {repr(learner): "prediction"})
        .first()
        .asDict()
    )
    logger.info("%s", metrics)
    return scored_df.withMetadata("prediction", metrics)


def get_reported_errors(scored_df: DataFrame) -> dict:
    """Return the :func:`compute_model_errors` row from the ``prediction`` metadata, which survives a Parquet round trip."""
    return scored_df.schema["prediction"].metadata


def compare_learners(
    split_df: DataFrame, features: FeatureSet, learners: Mapping[str, Learner]
) -> DataFrame:
    """Fit several learners concurrently on the same rows and return their error metrics, without selecting a model."""
    training_set = TrainingSet(training_rows(split_df), features)
    models = map_concurrently(
        split_df.sparkSession, lambda name: learners[name].fit(training_set), learners
    )
    prediction_cols = {name: f"prediction_{i}" for i, name in enumerate(models)}
    for name, model in models.items():
        split_df = model.predict(split_df, prediction_cols[name])
    return compute_model_errors(split_df, features.label, prediction_cols)


def with_training_mean(
    split_df: DataFrame, label_col: str, output_col: str = "prediction"
) -> DataFrame:
    """Add the mean training label as a constant baseline prediction, which every model should outperform."""
    return split_df.withColumn(
        output_col, training_rows(split_df).agg(F.avg(label_col)).scalar()
    )


def with_split_rmse(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Add a ``split_rmse`` column with the RMSE of each row's split."""
    rmse_by_split_df = scored_df.groupBy("split").agg(
        rmse(F.col(label_col) - F.col("prediction")).alias("split_rmse")
    )
    return scored_df.join(F.broadcast(rmse_by_split_df), "split").select(
        *scored_df.columns, "split_rmse"
    )


def compare_successive_models(
    scored_df: DataFrame, label_col: str, prediction_cols: list[str]
) -> DataFrame:
    """Compare each model's test RMSE with the previous model's. ``prediction_cols`` is ordered by increasing complexity."""
    test_rmses = [split_rmse(TEST, label_col, column) for column in prediction_cols]
    metric_rows = (
        {
            "step": F.lit(step).cast("long"),
            "model": F.lit(column),
            **_split_sizes(),
            "test_rmse": round_half_even(test_rmse, 3),
            "rmse_change": round_half_even(test_rmse - prev_rmse, 3),
        }
        for step, (column, test_rmse, prev_rmse) in enumerate(
            zip(prediction_cols, test_rmses, [F.lit(None), *test_rmses]), start=1
        )
    )
    return aggregate_to_rows(scored_df, metric_rows)


def squared_error_curve(model: Model, encoded_df: DataFrame) -> list[float]:
    """Compute the mean squared error on ``encoded_df`` after each boosting iteration, in one pass."""
    return model.regressor.error_curve(
        model.vectorize(encoded_df), model.features.label
    )
