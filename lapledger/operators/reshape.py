"""Reshaping helpers for building report tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per spec. Each spec maps the same column names to literals or aggregates of ``df``.

    All rows are computed in a single pass and, unlike with ``groupBy``, are returned even if ``df`` is empty.
    """
    structs = (
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in row_specs
    )
    return df.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))
