"""Convert raw tables to typed tables for the study seasons, without imputation, trimming or deduplication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger import study
from lapledger.functions.text import (
    is_decimal,
    is_missing,
    whole_number,
    without_placeholder,
)
from lapledger.operators.checks import all_not_null, implies
from lapledger.operators.joins import semi_join, lookup
from lapledger.sources.schemas import CLEAN_SCHEMAS, TEXT

FACT_TABLES = ("race_results", "pit_stops")

# Raw columns renamed so that they do not collide in joins.
COLUMN_RENAMES = {
    "races": {"name": "race_name"},
    "constructors": {"name": "constructor_name"},
}

# Raw string columns that hold integers.
INTEGER_COLUMNS = {"race_results": "position", "drivers": "number"}


def in_seasons(
    first_season: int = study.FIRST_SEASON, last_season: int = study.LAST_SEASON
) -> Column:
    return F.col("year").between(first_season, last_season)


def filter_by_races(facts: DataFrame, races: DataFrame) -> DataFrame:
    """Keep the results or stops whose ``race_id`` is in ``races``."""
    return lookup(facts, races.select("race_id"), ["race_id"], "left_semi")


def restrict_to_seasons(
    raw_tables: Mapping[str, DataFrame],
    first_season: int = study.FIRST_SEASON,
    last_season: int = study.LAST_SEASON,
) -> dict[str, DataFrame]:
    """Keep races in the season range, their results and stops, and the drivers and teams those results reference."""
    races = raw_tables["races"].filter(in_seasons(first_season, last_season))
    return with_referenced_dimensions(
        raw_tables,
        races,
        *(filter_by_races(raw_tables[table], races) for table in FACT_TABLES),
    )


def with_referenced_dimensions(
    raw_tables: Mapping[str, DataFrame],
    races: DataFrame,
    results: DataFrame,
    stops: DataFrame,
) -> dict[str, DataFrame]:
    """Return the given races and fact tables along with the drivers and constructors that ``results`` references."""
    return {
        "race_results": results,
        "races": races,
        "pit_stops": stops,
        "drivers": semi_join(raw_tables["drivers"], results, ["driver_id"]),
        "constructors": semi_join(
            raw_tables["constructors"], results, ["constructor_id"]
        ),
    }


def stop_duration_seconds() -> Column:
    """Derive the stop duration from ``milliseconds``, since ``duration`` is non-numeric for stops of a minute or more."""
    return F.col("milliseconds") / 1000


def select_required_columns(table: str, raw_df: DataFrame) -> DataFrame:
    """Select only the raw columns needed for cleaning."""
    return raw_df.select(
        *(
            name
            for name in raw_df.columns
            if name in CLEAN_SCHEMAS[table].names
            or name in COLUMN_RENAMES.get(table, {})
        )
    )


def clean_table(table: str, raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Conform a raw table to its clean-layer schema, with any ``passthrough_cols`` placed first."""
    typed_df = raw_df.withColumnsRenamed(COLUMN_RENAMES.get(table, {}))
    if column := INTEGER_COLUMNS.get(table):
        typed_df = typed_df.withColumn(column, whole_number(F.col(column)))
    if table == "pit_stops":
        typed_df = typed_df.withColumn("duration_seconds", stop_duration_seconds())
    clean_cols = (
        (
            without_placeholder(F.col(field.name)).alias(field.name)
            if field.dataType == TEXT
            else field.name
        )
        for field in CLEAN_SCHEMAS[table]
    )
    return typed_df.select(*passthrough_cols, *clean_cols)


def data_loss_rules(table: str) -> dict[str, Column]:
    """Return validation rules that catch raw values which would become unexpected nulls in the clean table."""
    if column := INTEGER_COLUMNS.get(table):
        raw_value = F.col(column)
        return {
            f"{column}_not_fractional": implies(
                is_decimal(raw_value), whole_number(raw_value).isNotNull()
            )
        }
    if table == "pit_stops":
        return {"duration_present": all_not_null("milliseconds")}
    return {}


def is_integer_or_missing(column: str) -> Column:
    """Check that a raw string either parses as an integer or is a missing value."""
    return is_missing(F.col(column)) | whole_number(F.col(column)).isNotNull()
