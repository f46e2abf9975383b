"""Performance comparisons between members of a team across a series of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lapledger.functions.numeric import round_float_noise
from lapledger.operators.ranking import top_n_per_group

TOP_MEMBER_COUNT = 2


def aggregate_event_totals(
    df: DataFrame, by: Sequence[str], event_col: str, value_col: str
) -> DataFrame:
    """Return the ``total`` of ``value_col`` and the number of distinct ``events`` per group.

    A member has about one row per event, so a plain distinct count would shuffle every row. Integer
    ids are first packed into 64-bit masks, which allows map-side aggregation of nearby ids before the shuffle.
    """
    total = F.zeroifnull(F.sum(value_col))
    if not isinstance(df.schema[event_col].dataType, IntegralType):
        return df.groupBy(*by).agg(
            total.alias("total"), F.count_distinct(event_col).alias("events")
        )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(event_col, F.lit(64)).cast("int")
    )
    masks = df.groupBy(*by, F.shiftright(event_col, 6)).agg(
        total.alias("total"), F.bit_or(bit).alias("mask")
    )
    return masks.groupBy(*by).agg(
        F.sum("total").alias("total"),
        F.zeroifnull(F.sum(F.bit_count("mask"))).alias("events"),
    )


def select_top_pair(
    totals: DataFrame, team_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Return each team's top two members by event count, then by total, with their rank in ``seat``."""
    order = [
        F.desc("events"),
        round_float_noise(F.col("total")).desc(),
        F.asc(member_col),
    ]
    return top_n_per_group(totals, team_cols, order, TOP_MEMBER_COUNT, place="seat")


def compute_pair_gap(
    top_members: DataFrame, team_cols: Sequence[str], per_event: bool = False
) -> DataFrame:
    """Return the ``high`` and ``low`` total (or per-event rate) of each team's top pair, and the ``gap`` between them.

    For a single-member team, ``high`` equals ``low``. The gap uses a single division over a common
    denominator, so mathematically equal gaps produce identical doubles and rank as ties.
    """
    exposure = F.col("events") if per_event else F.lit(1)
    total_a = F.min_by("total", "seat")
    total_b = F.max_by("total", "seat")
    exposure_a = F.min_by(exposure, "seat").cast("double")
    exposure_b = F.max_by(exposure, "seat")
    return top_members.groupBy(*team_cols).agg(
        F.max(F.col("total") / exposure).alias("high"),
        F.min(F.col("total") / exposure).alias("low"),
        (
            F.abs(total_a * exposure_b - total_b * exposure_a)
            / (exposure_a * exposure_b)
        ).alias("gap"),
    )
