"""Queries for finishing position models: feature preparation, training, evaluation and acceptance checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import study
from lapledger.modeling import explain, scoring, tuning
from lapledger.modeling.acceptance import RECORDED, Expectations
from lapledger.modeling.features import (
    FORECAST_FEATURES,
    FULL_FEATURES,
    SIMPLE_FEATURES,
)
from lapledger.modeling.learners import Boosting, Forest, Tree
from lapledger.operators import levels, profiling, sampling
from lapledger.operators.checks import enforce_checks
from lapledger.operators.reshape import union_all
from lapledger.plans import frames
from lapledger.plans.archive import RawDataset
from lapledger.runtime.scratch import materialize, new_scratch_path, scratch_scope
from lapledger.runtime.threads import map_concurrently

logger = logging.getLogger(__name__)

_PREDICTION_COLUMNS = ("result_id", "split", "position", "prediction")


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        frames.build_frame_candidates(*RawDataset(spark, data_dir).model_inputs)
    )


def _load_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(RawDataset(spark, data_dir).frame)


def _load_split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.assign_splits(RawDataset(spark, data_dir).frame)


def modeling_frame(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return finishers with their features. Log rows dropped from seasons with pit data, or raise if ``strict``."""
    return frames.build_modeling_frame(_load_candidates(spark, data_dir), strict)


def feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardinality of each categorical feature, which determines the encoded vector size."""
    counts_df = profiling.level_counts(
        RawDataset(spark, data_dir).frame, FULL_FEATURES.categorical
    )
    return counts_df.withColumnsRenamed(
        {"column_name": "feature", "table_rows": "frame_rows"}
    )


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modeling frame as sparse vectors with team, circuit and era one-hot encoded."""
    modeling_df = _load_frame(spark, data_dir)
    FULL_FEATURES.require(modeling_df)
    return levels.one_hot_encode(
        modeling_df, FULL_FEATURES.numeric, FULL_FEATURES.categorical
    ).select(
        "result_id",
        "width",
        *(F.col(name).cast("double") for name in FULL_FEATURES.numeric),
        "hot_slots",
        F.col(FULL_FEATURES.label).cast("double").alias("label"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random assignment of rows to an exact 80/20 train/test split and five folds."""
    modeling_df = _load_frame(spark, data_dir)
    split_df = scoring.assign_splits(modeling_df).select("result_id", "split", "fold")
    enforce_checks(sampling.check_holdout(modeling_df, split_df, "result_id"))
    return split_df


def recorded_size_checks(
    spark: SparkSession,
    data_dir: str,
    expected: Expectations = RECORDED,
    strict: bool = False,
) -> DataFrame:
    """Check row counts, feature count and split sizes against recorded values to detect input changes early.

    A mismatch is reported as a failed check, or raises if ``strict``.
    """
    with scratch_scope() as scope:
        candidates_df = _load_candidates(spark, data_dir)
        report = scope.keep(
            expected.check_sizes(
                candidates_df,
                scoring.assign_splits(frames.drop_incomplete_rows(candidates_df)),
                FULL_FEATURES,
            )
        )
    enforce_checks(report, strict=strict)
    return report


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a baseline that always predicts the mean position of the training set."""
    predictions_df = scoring.with_training_mean(
        _load_split_frame(spark, data_dir), FULL_FEATURES.label
    )
    return scoring.with_split_rmse(
        predictions_df.select(*_PREDICTION_COLUMNS), FULL_FEATURES.label
    )


def shallow_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict finishing positions with a shallow decision tree using grid position and team pit time."""
    return scoring.predict_and_report(
        _load_split_frame(spark, data_dir), SIMPLE_FEATURES, Tree()
    ).select(*_PREDICTION_COLUMNS)


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test error at increasing depths to show how a single tree overfits."""
    metrics_df = scoring.compare_learners(
        _load_split_frame(spark, data_dir), SIMPLE_FEATURES, tuning.DEPTH_SWEEP
    )
    return metrics_df.withColumnRenamed("model", "max_depth")


def random_forest_predictions(
    spark: SparkSession, data_dir: str, forest: Forest = Forest()
) -> DataFrame:
    """Predict finishing positions with a random forest using all five features."""
    return scoring.predict_and_report(
        _load_split_frame(spark, data_dir), FULL_FEATURES, forest
    ).select(*_PREDICTION_COLUMNS)


def boosted_trees_predictions(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Predict finishing positions with boosted trees using all five features."""
    return scoring.predict_and_report(
        _load_split_frame(spark, data_dir), FULL_FEATURES, boosting
    ).select(*_PREDICTION_COLUMNS)


def ensemble_holdout_scores(
    spark: SparkSession, data_dir: str, search: tuning.Search = tuning.Search()
) -> DataFrame:
    """Report training error, test error and overfit gap for the forest and boosted trees without selecting a model."""
    return scoring.compare_learners(
        _load_split_frame(spark, data_dir), FULL_FEATURES, search.ensembles
    )


def temporal_holdout_model(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train on earlier seasons and test on later ones, using the previous season's pit time to avoid leakage."""
    split_df = materialize(
        frames.build_forecast_frame(*RawDataset(spark, data_dir).model_inputs)
    )
    predictions_df = scoring.predict_and_report(split_df, FORECAST_FEATURES, boosting)
    return predictions_df.select(
        "result_id", "year", "split", "previous_pit_seconds", "position", "prediction"
    )


def model_selection_by_folds(
    spark: SparkSession,
    data_dir: str,
    search: tuning.Search = tuning.Search(),
    expected: Expectations = RECORDED,
) -> DataFrame:
    """Select random forest or boosting by five-fold cross-validation. Log whether the expected model was selected."""
    cv = tuning.CrossValidation(
        _load_split_frame(spark, data_dir), FULL_FEATURES, search.ensembles.values()
    )
    selection_df = cv.selection(search.ensembles)
    enforce_checks(expected.check_winner(selection_df), strict=False)
    return selection_df


def boosting_grid_search(
    spark: SparkSession,
    data_dir: str,
    search: tuning.Search = tuning.Search(),
    output: str | None = None,
) -> DataFrame:
    """Tune boosting hyperparameters by five-fold cross-validation, then refit and save the best model to ``output``."""
    model_dir = output or new_scratch_path(spark, "model")
    with scratch_scope():
        model, cv_results_df = tuning.CrossValidation(
            _load_split_frame(spark, data_dir), FULL_FEATURES, search.grid
        ).refit_best(search.grid)
        model.save(spark, model_dir)
    logger.info("the refitted best model is saved in %s", model_dir)
    return cv_results_df


def grouped_feature_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Compute the boosted model's feature importances for grid position, pit time, team, circuit and era."""
    split_df = _load_split_frame(spark, data_dir)
    importances_df = explain.split_importance(
        scoring.train(split_df, FULL_FEATURES, boosting),
        scoring.training_rows(split_df),
    )
    enforce_checks(RECORDED.check_importances(importances_df), strict=False)
    return importances_df


def permutation_feature_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Measure the increase in the boosted model's test error when each feature is permuted."""
    split_df = _load_split_frame(spark, data_dir)
    model = scoring.train(split_df, FULL_FEATURES, boosting)
    return explain.permutation_importance(
        model, scoring.held_out_rows(split_df), study.SEED
    )


def residuals_by_grid_band(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Compute the boosted model's residual bias and spread per grid band. Log bands biased by one position or more."""
    split_df = _load_split_frame(spark, data_dir)
    model = scoring.train(split_df, FULL_FEATURES, boosting)
    residuals_df = materialize(
        explain.grid_residuals(model, scoring.held_out_rows(split_df))
    )
    enforce_checks(RECORDED.check_bands(residuals_df), strict=False)
    return residuals_df


def model_acceptance_checks(
    spark: SparkSession,
    data_dir: str,
    boosting: Boosting = Boosting(),
    expected: Expectations = RECORDED,
    strict: bool = False,
) -> DataFrame:
    """Validate retrained models against recorded scores and sanity checks. Report failures, or raise if ``strict``."""
    split_df = _load_split_frame(spark, data_dir)
    model_specs = [(FULL_FEATURES, boosting), (SIMPLE_FEATURES, Tree())]
    boosted_model, simple_model = map_concurrently(
        spark, lambda spec: scoring.train(split_df, *spec), model_specs
    ).values()
    test_df = scoring.held_out_rows(
        scoring.with_training_mean(split_df, FULL_FEATURES.label, "baseline")
    )
    predictions_df = boosted_model.predict(simple_model.predict(test_df, "simple"))
    predictions_df = materialize(
        predictions_df.select(
            "split", "grid", FULL_FEATURES.label, "baseline", "simple", "prediction"
        )
    )
    checks = [
        expected.check_scores(
            predictions_df, FULL_FEATURES.label, "baseline", "simple", "prediction"
        ),
        expected.check_importances(
            explain.split_importance(boosted_model, scoring.training_rows(split_df))
        ),
        expected.check_residuals(
            explain.residuals_by_band(
                predictions_df, FULL_FEATURES.label, "grid", study.GRID_BANDS
            )
        ),
    ]
    report = materialize(union_all(checks))
    enforce_checks(report, strict=strict)
    return report
