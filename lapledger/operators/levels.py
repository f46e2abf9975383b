"""The levels of categorical columns, kept as a table because their number can grow with the data.

``StringIndexer`` and its relatives would hold every level in the memory of one process.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.operators.ranking import with_row_numbers
from lapledger.runtime.scratch import materialize_all

COLUMN_NO = "column_no"


def aggregate_levels(
    df: DataFrame, columns: Sequence[str], *figures: Column
) -> DataFrame:
    """One row per level of each column, all from one pass: ``column_no``, ``rows`` and further ``figures``.

    The level stands in its own column; the other columns of the row are null.
    """
    owner = F.coalesce(
        *(F.when(F.grouping(name) == 0, number) for number, name in enumerate(columns))
    )
    grouped = df.groupingSets([[name] for name in columns], *columns)
    return grouped.agg(owner.alias(COLUMN_NO), F.count("*").alias("rows"), *figures)


def build_level_lookups(
    levels: DataFrame, columns: Sequence[str], figure: str
) -> dict[str, DataFrame]:
    """Divide a level table into one stored table per column, of its levels and their ``<column>_<figure>``.

    Stored apart, a column with few levels is seen to be small and broadcast, however many another one has.
    """
    return materialize_all(
        {
            name: levels.filter(F.col(COLUMN_NO) == number).select(
                name, F.col(figure).alias(f"{name}_{figure}")
            )
            for number, name in enumerate(columns)
        }
    )


def with_level_stats(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Add the figure of each column's level; null for a level that its table lacks."""
    for name, figures in lookups.items():
        df = lookup(df, figures, [name], "left")
    return df


def one_hot_encode(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Add the ``width`` of the encoded vector and the ``hot_slots`` that hold a 1.

    The numeric columns take the first slots. Then every level of every category gets one, in
    ascending order; none is dropped or pooled.
    """
    present = aggregate_levels(df, categorical).dropna(
        how="all", subset=list(categorical)
    )
    numbered = with_row_numbers(present, [COLUMN_NO, *categorical])
    slots = build_level_lookups(
        numbered.withColumn("slot", F.col("row_no") + len(numeric)), categorical, "slot"
    )
    return with_level_stats(df, slots).select(
        *df.columns,
        (numbered.agg(F.count("*")).scalar() + len(numeric)).alias("width"),
        F.array_compact(F.array(*(f"{name}_slot" for name in categorical))).alias(
            "hot_slots"
        ),
    )
