"""Three methods for attributing performance to the driver or the car."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans import attribution
from lapledger.plans.archive import RawDataset


def points_variance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the variance in points into team, driver and race shares for each era."""
    return attribution.decompose_points_variance(RawDataset(spark, data_dir).results)


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver and car finishing positions, each adjusted for the other using teammates and transfers."""
    return attribution.estimate_adjusted_positions(RawDataset(spark, data_dir).results)


def teammate_duel_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate drivers by their head-to-head results against teammates."""
    return attribution.fit_head_to_head_ratings(RawDataset(spark, data_dir).results)
