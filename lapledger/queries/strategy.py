"""Queries for race strategy and position changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.jobs.strategy import build_strategy_table, build_validated_strategy
from lapledger.plans import strategy
from lapledger.plans.archive import RawDataset
from lapledger.runtime.scratch import materialize, new_scratch_path, scratch_scope


def pit_strategy_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each car's pit stop laps and time lost to ``output`` and return the stored table."""
    return build_strategy_table(
        spark, data_dir, output or new_scratch_path(spark, "strategy")
    )


def race_lever_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-era effects of grid, stop count, stop timing and pit time on position, controlling for the car."""
    with scratch_scope():
        return strategy.estimate_strategy_effects(
            build_validated_strategy(RawDataset(spark, data_dir))[1]
        )


def places_gained_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each finisher's places gained into those inherited from retirements and those won or lost on track."""
    dataset = RawDataset(spark, data_dir)
    return strategy.decompose_places_gained(
        materialize(strategy.get_latest_entries(dataset.typed_results, dataset.races))
    )
