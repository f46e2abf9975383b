"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.runtime.scratch import ScratchTable
from lapledger.runtime.session import session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def fingerprint(text: Column) -> Column:
    """Return a 16-byte hash of the text for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def uniform(*seeds: Column | str) -> Column:
    """Return a deterministic pseudorandom number in the open interval (0, 1), derived from ``seeds``."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def bounded_sample(
    df: DataFrame, key_columns: Sequence[str], max_rows: int, *columns: Column | str
) -> DataFrame:
    """Return ``columns`` for at most ``max_rows`` rows, sampled and ordered by a hash of ``key_columns``.

    Filtering on the hash first means each partition sends only its share of the sample instead of ``max_rows`` rows.
    """
    random_value = uniform(F.lit("sample"), *key_columns)
    sort_column = temp_column_name()
    candidates = df.filter(random_value * df.count() < 1.1 * max_rows + 100)
    return (
        candidates.select(*columns, random_value.alias(sort_column))
        .orderBy(sort_column)
        .limit(max_rows)
        .drop(sort_column)
    )


def materialize_to_scratch(df: DataFrame) -> ScratchTable:
    """Write a corpus-sized intermediate result to shared storage and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return ScratchTable(df, compression="zstd")
