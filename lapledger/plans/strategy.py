"""Race strategy analysis: pit stop timing and frequency, and position change decomposition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.operators.checks import check_counts, all_not_null
from lapledger.operators.joins import lookup
from lapledger.operators.regression import fit_fixed_effects
from lapledger.plans.pit_stops import ENTRY_KEY, is_service_stop
from lapledger.plans.results import TEAM_SEASON_KEY, era, is_finisher, is_pit_lane_start

_SIGN_BIT = 63


def get_latest_entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return the latest result (highest ``result_id``) for each entry in ``races``, with its ``year``."""
    latest_values = (
        F.max_by(name, "result_id").alias(name)
        for name in ("constructor_id", "grid", "position")
    )
    return lookup(
        results.groupBy(*ENTRY_KEY).agg(*latest_values),
        races.select("race_id", "year"),
        ["race_id"],
    )


def deduplicate_stops(stops: DataFrame) -> DataFrame:
    """Deduplicate stops, recording the number of occurrences in ``copies``."""
    return stops.groupBy(*ENTRY_KEY, "stop", "lap", "milliseconds").agg(
        F.count("*").alias("copies")
    )


def check_stops_have_entries(stops: DataFrame, entries: DataFrame) -> DataFrame:
    """Count stops with no matching entry. ``stops`` is the output of :func:`deduplicate_stops`."""
    joined = lookup(stops, entries.select(*ENTRY_KEY, "year"), ENTRY_KEY, "left")
    return check_counts(
        joined,
        F.col("copies"),
        {"stop_has_an_entry": F.when(~all_not_null("year"), F.col("copies"))},
    )


def build_pit_strategy(entries: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each entry's service stop laps, with first stop lap and total duration relative to the race medians.

    The built-in median keeps one counter per distinct value. Memory use per race is bounded because
    there are only so many laps and integer millisecond durations below the long-stop threshold.
    """
    service_stops = lookup(
        stops.filter(is_service_stop()),
        entries.select(*ENTRY_KEY),
        ENTRY_KEY,
        "left_semi",
    )
    first_lap = F.col("first_lap")
    stop_laps = F.col("stop_laps")
    entry_stops = service_stops.groupBy(*ENTRY_KEY).agg(
        F.sort_array(F.collect_list("lap")).alias("stop_laps"),
        F.min("lap").alias("first_lap"),
        F.sum(F.col("milliseconds").cast("double")).alias("service_ms"),
    )
    median_first_laps = entry_stops.groupBy("race_id").agg(
        F.median(first_lap).alias("median_lap")
    )
    median_durations = service_stops.groupBy("race_id").agg(
        F.median("milliseconds").alias("median_ms")
    )
    with_medians = lookup(
        entry_stops, median_first_laps.join(median_durations, "race_id"), ["race_id"]
    )
    return lookup(entries, with_medians, ENTRY_KEY, "left").select(
        *ENTRY_KEY,
        "year",
        "constructor_id",
        "grid",
        "position",
        F.coalesce(stop_laps, F.array()).alias("stop_laps"),
        (first_lap - F.col("median_lap")).alias("first_stop_offset"),
        (F.col("service_ms") - F.array_size(stop_laps) * F.col("median_ms")).alias(
            "excess_ms"
        ),
    )


def estimate_strategy_effects(strategy: DataFrame) -> DataFrame:
    """Regress finishing position on grid and strategy predictors per era, both pooled and with team-season fixed effects."""
    predictors = {
        "grid": F.col("grid"),
        "stops": F.size("stop_laps"),
        "first_stop_offset": F.col("first_stop_offset"),
        "excess_seconds": F.col("excess_ms") / 1000,
    }
    finishers_with_stops = strategy.filter(
        is_finisher() & (F.size("stop_laps") > 0)
    ).select("*", era())
    slopes = fit_fixed_effects(
        finishers_with_stops,
        F.col("position"),
        predictors,
        by="era",
        groups=TEAM_SEASON_KEY,
    )
    return slopes.withColumnsRenamed({"term": "lever", "groups": "team_seasons"})


def decompose_places_gained(entries: DataFrame) -> DataFrame:
    """Decompose each finisher's position change into places ``inherited`` from non-finishers, won and lost.

    Counts inversions without a self-join. For each bit of the grid position, cars sharing the
    higher-order bits form a partition, which that bit splits into front and back. Two distinct grid
    positions fall on opposite sides of exactly one split, at their most significant differing bit, so
    running counts in finishing order count each pair once. Cars with the same grid and finishing
    position are pre-aggregated. ``entries`` is scanned several times.
    """
    position = F.col("position")
    car_count = F.col("cars")
    is_back = F.col("is_back")
    outcome_key = ["race_id", "grid", "position"]
    splits = (
        entries.groupBy(*outcome_key)
        .agg(F.count("*").alias("cars"))
        .select("*", F.inline(_grid_bit_splits(entries)))
    )

    split_window = Window.partitionBy("race_id", "digit", "above")
    cumulative_window = split_window.orderBy(position.asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ahead_window = split_window.orderBy(
        position.asc_nulls_first(), is_back
    ).rowsBetween(Window.unboundedPreceding, 0)

    def count_cars_if(condition: Column) -> Column:
        return F.sum(F.when(condition, car_count).otherwise(0))

    components = {
        "inherited": F.when(
            is_back, count_cars_if(~is_back & position.isNull()).over(split_window)
        ),
        "places_won": F.when(
            is_back,
            count_cars_if(~is_back).over(split_window)
            - count_cars_if(~is_back).over(cumulative_window),
        ),
        "places_lost": F.when(
            ~is_back, count_cars_if(is_back & position.isNotNull()).over(ahead_window)
        ),
    }
    counts = (
        splits.withColumns(components)
        .groupBy(*outcome_key)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in components))
    )
    position_change = F.col("grid") - position
    residual = (
        position_change
        - F.col("inherited")
        - F.col("places_won")
        + F.col("places_lost")
    )
    return lookup(entries.filter(is_finisher()), counts, outcome_key).select(
        *ENTRY_KEY,
        "year",
        position_change.alias("position_change"),
        *components,
        residual.alias("unexplained"),
    )


def _grid_bit_splits(entries: DataFrame) -> Column:
    """Build an array with a car's side in each split. The first split puts pit lane starts behind the whole grid."""
    varying_bits = entries.agg(
        F.zeroifnull(F.bit_or("grid").bitwiseXOR(F.bit_and("grid")))
    ).first()[0]

    def build_split(bit: int, prefix: Column, is_back: Column) -> Column:
        return F.struct(
            F.lit(bit).alias("digit"),
            prefix.cast("long").alias("above"),
            is_back.alias("is_back"),
        )

    def split_on_bit(bit: int) -> Column:
        if bit == _SIGN_BIT:
            return build_split(bit, F.lit(0), F.col("grid") >= 0)
        return build_split(
            bit, F.shiftright("grid", bit + 1), F.bit_get("grid", F.lit(bit)) == 1
        )

    pit_lane_split = build_split(-1, F.lit(0), is_pit_lane_start())
    bit_splits = (
        split_on_bit(bit) for bit in range(_SIGN_BIT + 1) if varying_bits >> bit & 1
    )
    return F.when(is_pit_lane_start(), F.array(pit_lane_split)).otherwise(
        F.array(pit_lane_split, *bit_splits)
    )
