"""Data quality checks.

Each check returns a lazily evaluated report: a DataFrame whose first column holds the check name and
whose ``passed`` column holds the result. Reports can be stored, combined into one Spark action, or
passed to :func:`enforce_checks`.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.operators.reshape import aggregate_to_rows, union_all

logger = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 50


class DataQualityError(Exception):
    """Raised for a data quality violation that is unrecoverable or configured to fail the job."""


def enforce_checks(
    *reports: DataFrame, strict: bool = True, always: Collection[str] = ()
) -> None:
    """Evaluate the reports in one action and log the results, failures first.

    A failed check raises ``DataQualityError`` if ``strict`` is set or the check is listed in ``always``.
    """
    report_df = union_all(reports)
    check_name = F.col(report_df.columns[0])
    fatal_failures = []
    logged_rows = (
        report_df.orderBy("passed", check_name.isin(*always).desc(), check_name)
        .limit(_MAX_LOGGED_ROWS)
        .collect()
    )
    for row in logged_rows:
        logger.log(logging.INFO if row.passed else logging.WARNING, "%s", row.asDict())
        if not row.passed and (strict or row[0] in always):
            fatal_failures.append(row.asDict())
    truncation_message = ""
    if len(logged_rows) == _MAX_LOGGED_ROWS and not logged_rows[-1].passed:
        num_failures = report_df.filter(~F.col("passed").eqNullSafe(True)).count()
        truncation_message = (
            f"{num_failures} checks failed in all; only {_MAX_LOGGED_ROWS} are listed"
        )
        logger.warning(truncation_message)
    if fatal_failures:
        raise DataQualityError(
            f"failed checks: {fatal_failures} {truncation_message}".rstrip()
        )


def all_not_null(*columns: str) -> Column:
    """Build a rule that requires all the columns to be non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def implies(condition: Column, requirement: Column) -> Column:
    """Build a rule that ``requirement`` must hold wherever ``condition`` is true."""
    return ~condition.eqNullSafe(True) | requirement


def check_rows(
    df: DataFrame, rules: Mapping[str, Column], allow_empty: bool = True
) -> DataFrame:
    """Evaluate all rules in one pass and return ``check_name``, ``checked_rows``, ``failed_rows`` and ``passed``.

    A rule must be true on every row; null counts as a failure.
    """
    return check_counts(
        df,
        F.lit(1),
        {name: _violation_flag(rule) for name, rule in rules.items()},
        allow_empty,
    )


def _violation_flag(rule: Column) -> Column:
    return F.when(rule, 0).otherwise(1)


def check_counts(
    df: DataFrame,
    row_count: Column,
    failure_counts: Mapping[str, Column],
    allow_empty: bool = True,
) -> DataFrame:
    """Build the :func:`check_rows` report from pre-aggregated data by summing ``row_count`` and ``failure_counts``."""
    checked_rows = F.zeroifnull(F.sum(row_count))
    report_rows = (
        {
            "check_name": F.lit(name),
            "checked_rows": checked_rows,
            "failed_rows": F.zeroifnull(F.abs(F.sum(failure_count))),
        }
        for name, failure_count in failure_counts.items()
    )
    passed = (F.col("failed_rows") == 0) & (
        F.lit(allow_empty) | (F.col("checked_rows") > 0)
    )
    return aggregate_to_rows(df, report_rows).withColumn("passed", passed)


def check_row_count_unchanged(
    name: str, input_df: DataFrame, output_df: DataFrame, **rules: Column
) -> DataFrame:
    """Check that a transformation preserves the row count, and evaluate ``rules`` on its output in the same pass."""
    flags_df = output_df.select(
        F.lit(-1).alias(name),
        *(_violation_flag(rule).alias(rule_name) for rule_name, rule in rules.items()),
    )
    combined_df = flags_df.unionByName(
        input_df.select(F.lit(1).alias(name)), allowMissingColumns=True
    )
    return check_counts(
        combined_df,
        F.greatest(name, F.lit(0)),
        {column: F.col(column) for column in combined_df.columns},
    )


def check_group_size(
    name: str, df: DataFrame, group_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Check that no group has more than ``max_rows`` rows. A limit of 1 checks that ``group_cols`` is a unique key."""
    group_size = F.col("count")
    return check_counts(
        df.groupBy(*group_cols).count(),
        group_size,
        {name: F.when(group_size > max_rows, group_size)},
    )


def check_referential_integrity(
    name: str, child_df: DataFrame, parent_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Check that every child row matches exactly one parent row.

    Both sides are aggregated to counts per key instead of being joined, so duplicate keys cannot
    cause a join explosion, and duplicated rows cannot mask dropped rows in the totals.
    """
    is_child = F.col("is_child")
    child_count = F.col("children")
    keys_df = child_df.select(*join_keys, F.lit(True).alias("is_child")).union(
        parent_df.select(*join_keys, F.lit(False))
    )
    counts_df = keys_df.groupBy(*join_keys).agg(
        F.count_if(is_child).alias("children"), F.count_if(~is_child).alias("parents")
    )
    parent_count = F.when(all_not_null(*join_keys), F.col("parents")).otherwise(0)
    report_df = counts_df.agg(
        F.lit(name).alias("link_name"),
        F.zeroifnull(F.sum(child_count)).alias("child_rows"),
        F.zeroifnull(F.sum(F.when(parent_count == 0, child_count))).alias(
            "orphan_rows"
        ),
        F.zeroifnull(F.sum(F.when(parent_count > 1, child_count))).alias(
            "multiplied_rows"
        ),
        F.count_if(parent_count > 1).alias("repeated_parent_keys"),
        F.zeroifnull(F.sum(child_count * parent_count)).alias("joined_rows"),
    )
    return report_df.withColumn(
        "passed", (F.col("orphan_rows") == 0) & (F.col("multiplied_rows") == 0)
    )


def check_aggregate(
    name: str, df: DataFrame, agg_expr: Column, expected: float, tolerance: float
) -> DataFrame:
    """Check that an aggregate of ``df`` differs from ``expected`` by strictly less than ``tolerance``."""
    observed = agg_expr.cast("double")
    return df.agg(
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        F.lit(float(expected)).alias("expected"),
        F.lit(float(tolerance)).alias("allowed"),
        (F.abs(observed - expected) < tolerance).eqNullSafe(True).alias("passed"),
    )


def require_rows(name: str, df: DataFrame, expected: int | None = None) -> DataFrame:
    """Raise ``DataQualityError`` unless ``df`` has exactly ``expected`` rows, or at least one if ``expected`` is omitted."""
    if expected is None:
        if df.isEmpty():
            raise DataQualityError(f"{name} has no rows")
    elif (actual := df.count()) != expected:
        raise DataQualityError(f"{name} has {actual} rows instead of {expected}")
    return df


def require_columns(
    name: str, actual_cols: Collection[str], required_cols: Iterable[str]
) -> None:
    """Raise ``DataQualityError`` if any required column is missing."""
    if missing_cols := [
        column for column in required_cols if column not in actual_cols
    ]:
        raise DataQualityError(f"{name} lacks the columns {missing_cols}")


def require_schema(name: str, df: DataFrame, schema: StructType) -> None:
    """Raise ``DataQualityError`` unless the column names, order and types of ``df`` match ``schema`` exactly."""
    actual = df.schema.simpleString()
    expected = schema.simpleString()
    if actual != expected:
        raise DataQualityError(f"{name} is {actual} instead of {expected}")
