"""Ranking and running totals that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapledger.runtime.scratch import materialize

_SLICE = "_slice"


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Add ``<col>_before`` (the sum of the group's preceding rows) and ``<col>_total`` (group sum) per value column.

    Rows are range-partitioned into slices. Each slice is summed independently and then offset by the
    totals of the preceding slices, so the only per-group window runs over one row per slice.
    Spark samples the range boundaries, so the slices are materialized to keep both passes consistent.
    Callers that know the distribution can skip that step by passing ``slices``, an expression that is
    non-decreasing in ``order``. Rows with a null group key are dropped.
    """
    if by:
        df = df.dropna(subset=list(by))
    if slices is None:
        sliced_df = materialize(
            df.repartitionByRange(*by, *order).withColumn(
                _SLICE, F.spark_partition_id()
            )
        )
    else:
        sliced_df = df.withColumn(_SLICE, slices)

    keys = [*by, _SLICE]
    slice_sums = sliced_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = _with_window_totals(slice_sums, [_SLICE], value_cols, by).drop(
        *value_cols
    )
    preceding_window = _preceding_rows_window(Window.partitionBy(*keys), order)
    running_totals = {
        f"{name}_before": F.col(f"{name}_before")
        + F.zeroifnull(F.sum(name).over(preceding_window))
        for name in value_cols
    }
    return (
        sliced_df.join(offsets, keys)
        .withColumns(running_totals)
        .select(*df.columns, *offsets.drop(*keys).columns)
    )


def _preceding_rows_window(
    group_window: WindowSpec, order: Sequence[str]
) -> WindowSpec:
    return group_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _with_window_totals(
    df: DataFrame, order: Sequence[str], value_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add running totals using a standard window. Only suitable for small groups."""
    group_window = Window.partitionBy(*by)
    preceding_window = _preceding_rows_window(group_window, order)
    return df.select(
        "*",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_before")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[str], slices: Column | None = None
) -> DataFrame:
    """Add ``row_no``, the 0-based row number by ``order``, and ``row_total``, the total row count."""
    numbered_df = with_running_totals(
        df.withColumn("row", F.lit(1)), order, ["row"], slices=slices
    )
    return numbered_df.withColumnRenamed("row_before", "row_no").drop("row")


def with_content_key(
    df: DataFrame, key_col: str, label_cols: Collection[str] = ()
) -> DataFrame:
    """Add a deterministic surrogate key that depends only on the table's contents, not its physical layout.

    Columns in ``label_cols`` only break ties between otherwise equal rows, so the same contents
    get the same keys with or without them. Duplicate rows are interchangeable, so an
    arbitrary tie-breaker can safely spread them across partitions.
    """
    order = [*sorted(df.columns, key=lambda column: column in label_cols), "_copy"]
    tagged_df = df.withColumn("_copy", F.monotonically_increasing_id())
    return with_row_numbers(tagged_df, order).select(
        (F.col("row_no") + 1).alias(key_col), *df.columns
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in the ``place`` column.

    Spark limits each input partition to ``n`` rows per group before the shuffle, so skewed groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        df.withColumn(place, rank)
        .filter(F.col(place) <= n)
        .withColumn(place, F.col(place).cast("long"))
    )


def top_n_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their 1-based rank in ``place``. Only those rows are ranked in a single task."""
    rank = F.row_number().over(Window.orderBy(*order))
    return (
        df.orderBy(*order)
        .limit(n)
        .select(rank.cast("long").alias("place"), *df.columns)
    )


def top_and_bottom_n(
    df: DataFrame, value_col: str, tie_break_col: str, n: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top and bottom ``n`` rows by descending ``value_col``, with their overall rank in ``place``."""
    top_df = top_n_rows(df, [F.desc_nulls_last(value_col), F.asc(tie_break_col)], n)
    bottom_df = top_n_rows(df, [F.asc_nulls_first(value_col), F.desc(tie_break_col)], n)
    row_count = df.agg(F.count("*")).scalar()
    return top_df, bottom_df.withColumn("place", row_count + 1 - F.col("place"))
