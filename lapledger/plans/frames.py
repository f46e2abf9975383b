"""Training data for the finishing position models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger import study
from lapledger.operators.checks import DataQualityError, all_not_null
from lapledger.operators.joins import lookup
from lapledger.operators.sampling import TEST, TRAIN
from lapledger.plans.results import TEAM_SEASON_KEY, is_finisher
from lapledger.sources.schemas import MODELING_SCHEMAS

logger = logging.getLogger(__name__)

LAST_TRAINING_SEASON = 2021


def build_frame_candidates(results: DataFrame, pit_averages: DataFrame) -> DataFrame:
    """Left join finishers to their team's average pit time for the season, which is null if the team has none.

    ``results`` must be enriched results with ``circuit_id`` and, optionally, ``result_id``. The average
    includes later races (look-ahead leakage), so models trained on these rows are explanatory, not forecasts.
    """
    candidates = lookup(
        results.filter(is_finisher()), pit_averages, TEAM_SEASON_KEY, "left"
    )
    return candidates.select(
        *(
            name
            for name in ("result_id", *MODELING_SCHEMAS["frame"].names)
            if name in candidates.columns
        )
    )


def drop_incomplete_rows(candidates: DataFrame) -> DataFrame:
    """Drop finishers with no average pit time. Imputing it would fabricate the signal being measured."""
    return candidates.filter(all_not_null("avg_pit_stop_duration"))


def build_modeling_frame(candidates: DataFrame, strict: bool = False) -> DataFrame:
    """Validate materialized candidates and return the complete rows, reporting row counts and unexpected drops."""
    is_incomplete = ~all_not_null("avg_pit_stop_duration")
    counts = candidates.agg(
        F.count("*").alias("before"),
        F.count_if(~is_incomplete).alias("after"),
        F.count_if(
            is_incomplete & (F.col("year") != study.SEASON_WITHOUT_PIT_DATA)
        ).alias("unexpected"),
        F.count_if(~all_not_null("circuit_id")).alias("without_circuit"),
    ).first()
    logger.info(
        "%d finishers, %d after dropping those without a pit mean",
        counts.before,
        counts.after,
    )
    if counts.without_circuit:
        raise DataQualityError(f"{counts.without_circuit} finishers have no circuit")
    if counts.unexpected:
        message = f"{counts.unexpected} finishers from seasons with pit data were dropped for lack of a pit mean"
        if strict:
            raise DataQualityError(message)
        logger.warning(message)
    return drop_incomplete_rows(candidates)


def build_forecast_frame(
    results: DataFrame,
    pit_averages: DataFrame,
    last_training_season: int = LAST_TRAINING_SEASON,
) -> DataFrame:
    """Join finishers to their team's prior-year average pit time and assign a time-based train/test split."""
    lagged_pit_averages = pit_averages.select(
        "constructor_id",
        (F.col("year") + 1).alias("year"),
        F.col("avg_pit_stop_duration").alias("previous_pit_seconds"),
    )
    return lookup(
        results.filter(is_finisher()), lagged_pit_averages, TEAM_SEASON_KEY
    ).select(
        "result_id",
        "year",
        F.when(F.col("year") <= last_training_season, TRAIN)
        .otherwise(TEST)
        .alias("split"),
        "grid",
        "previous_pit_seconds",
        "constructor_id",
        "circuit_id",
        "position",
    )
