"""Synthetic text for the corpus tests, generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Names the operators use internally for temporary columns.
CONFLICTING_COLUMNS = "count key overlap size spans score shard fingerprint entities row_no pool draw component width".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé ßa".split()


def random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", *enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def write_tables(folder: Path, **tables: dict[str, Sequence]) -> str:
    for table_name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{table_name}.parquet")
    return str(folder)


def read_sample_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
