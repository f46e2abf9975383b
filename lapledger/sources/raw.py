"""Readers for raw tables stored as Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.functions.text import NULL_PLACEHOLDER
from lapledger.operators.checks import DataQualityError
from lapledger.runtime import files
from lapledger.sources.csv import read_csv_by_name
from lapledger.sources.schemas import FREE_TEXT_TABLES, RAW_SCHEMAS

# Alternative table names used by some exports.
_TABLE_ALIASES = {"race_results": ("results",)}


def read_raw_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, a file or a folder of files, with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def read_raw_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the file ``<folder>/<table>.csv`` or the folder ``<folder>/<table>``, matching columns by header name.

    Fact table files of any size are read as splittable, so a line break inside a value is an error.
    An export with multiline values must declare them with an empty ``<table>.multiline`` marker file.
    """
    multiline = table in FREE_TEXT_TABLES or files.exists(
        spark, f"{folder}/{table}.multiline"
    )
    for name in (table, *_TABLE_ALIASES.get(table, ())):
        for path in (f"{folder}/{name}.csv", f"{folder}/{name}"):
            if files.exists(spark, path):
                return read_csv_by_name(
                    spark, path, RAW_SCHEMAS[table], NULL_PLACEHOLDER, multiline
                )
    raise DataQualityError(f"{folder} holds no CSV table named {table}")
