"""Upsert delivered corrections into stored results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.numeric import round_float_noise
from lapledger.operators.joins import semi_join, lookup
from lapledger.plans import results
from lapledger.plans.results import TEAM_SEASON_KEY
from lapledger.sources import deliveries
from lapledger.sources.schemas import (
    CLEAN_SCHEMAS,
    ISSUE_METADATA_SCHEMA,
    ISSUED_RESULT_SCHEMA,
    KEYED_RESULT_SCHEMA,
)


def with_default_issue_metadata(typed_results: DataFrame) -> DataFrame:
    """Add null issue metadata to baseline results, so that any delivered version takes precedence."""
    null_metadata = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in ISSUE_METADATA_SCHEMA
    )
    return typed_results.select(*KEYED_RESULT_SCHEMA.names, *null_metadata)


def to_issued_results(records: DataFrame) -> DataFrame:
    """Return the accepted records from delivered files with their issue metadata."""
    return (
        deliveries.get_accepted_records(records)
        .withColumnRenamed("file_id", "source_file_id")
        .select(*ISSUED_RESULT_SCHEMA.names)
    )


def get_latest_versions(versions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate by ``result_id``, preferring the latest issue, then the highest file id, then the file's last record.

    This is a total order based on columns stored in each row, so merging is commutative, associative and
    idempotent. ``extra_aggs`` are additional aggregates computed over all versions of a result.
    """
    latest_version = F.max(
        F.struct(*ISSUE_METADATA_SCHEMA.names, *CLEAN_SCHEMAS["race_results"].names)
    )
    latest_df = versions.groupBy("result_id").agg(
        latest_version.alias("winner"), *extra_aggs
    )
    return latest_df.select("*", "winner.*").drop("winner")


def find_affected_team_seasons(
    existing_df: DataFrame, changes: DataFrame, races: DataFrame
) -> DataFrame:
    """Return the team-seasons referenced by either the old or the new version of a changed result."""
    columns = ("constructor_id", "race_id")
    previous_keys = existing_df.join(changes, "result_id", "left_semi").select(*columns)
    affected_keys = previous_keys.unionByName(changes.select(*columns))
    return (
        lookup(affected_keys, races.select("race_id", "year"), ["race_id"])
        .select(*TEAM_SEASON_KEY)
        .distinct()
    )


def recompute_gaps(
    existing_df: DataFrame,
    changes: DataFrame,
    races: DataFrame,
    affected_team_seasons: DataFrame,
) -> DataFrame:
    """Apply ``changes`` and recompute teammate gaps for the affected team-seasons. Other teams' results are only scanned."""
    affected_team_results = semi_join(
        existing_df, affected_team_seasons, ["constructor_id"]
    )
    unchanged_df = affected_team_results.join(changes, "result_id", "left_anti")
    merged_df = unchanged_df.select(*KEYED_RESULT_SCHEMA.names).unionByName(
        changes.select(*KEYED_RESULT_SCHEMA.names)
    )
    return results.team_season(
        lookup(
            results.enrich(merged_df, races),
            affected_team_seasons,
            TEAM_SEASON_KEY,
            "left_semi",
        )
    )


def classify_gap_changes(old_gaps: DataFrame, new_gaps: DataFrame) -> DataFrame:
    """Add ``previous_gap`` and ``change_kind`` (new, changed or same) to each team-season in ``new_gaps``."""
    points_cols = ("points_high", "points_low")
    previous_df = old_gaps.select(
        *TEAM_SEASON_KEY,
        F.array(*(round_float_noise(F.col(name)) for name in points_cols)).alias(
            "previous_points"
        ),
        F.col("teammate_gap").alias("previous_gap"),
    )
    is_unchanged = F.col("previous_points") == F.array(
        *(round_float_noise(F.col(name)) for name in points_cols)
    )
    change_kind = (
        F.when(F.col("previous_gap").isNull(), "new")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    return new_gaps.join(previous_df, list(TEAM_SEASON_KEY), "left").select(
        *new_gaps.columns, "previous_gap", change_kind.alias("change_kind")
    )
