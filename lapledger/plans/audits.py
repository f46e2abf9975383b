"""Data quality audits that reconcile row counts and nulls between the raw tables and the analysis."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger import study
from lapledger.functions.text import decimal_number, is_decimal
from lapledger.operators import profiling
from lapledger.operators.checks import (
    check_referential_integrity,
    check_rows,
    all_not_null,
    implies,
)
from lapledger.operators.distribution import Distribution
from lapledger.operators.joins import lookup
from lapledger.operators.ranking import top_n_per_group, top_n_rows
from lapledger.operators.reshape import aggregate_to_rows, union_all
from lapledger.plans import pit_stops
from lapledger.plans.results import (
    TEAM_SEASON_KEY,
    era,
    is_finisher,
    is_pit_lane_start,
    is_start,
)
from lapledger.runtime.scratch import materialize

# Foreign keys between the raw tables, as (child table, parent table, join key).
FOREIGN_KEYS = {
    "results_races": ("race_results", "races", ["race_id"]),
    "results_drivers": ("race_results", "drivers", ["driver_id"]),
    "results_constructors": ("race_results", "constructors", ["constructor_id"]),
    "races_circuits": ("races", "circuits", ["circuit_id"]),
    "stops_races": ("pit_stops", "races", ["race_id"]),
    "stops_results": ("pit_stops", "race_results", ["race_id", "driver_id"]),
}


def profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each table and union the results, adding a ``table_name`` column."""
    return union_all(
        profile_fn(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def build_join_integrity_report(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows a join would drop or duplicate for each foreign key in the raw tables."""
    return union_all(
        check_referential_integrity(name, raw_tables[child], raw_tables[parent], key)
        for name, (child, parent, key) in FOREIGN_KEYS.items()
    )


def _has_outcome_code() -> Column:
    return F.col("position_text").isin(*study.OUTCOME_CODES).eqNullSafe(True)


def count_null_position_reasons(results: DataFrame) -> DataFrame:
    """Count null finishing positions by outcome code, reporting those without a known code as unexplained."""
    reason = F.when(_has_outcome_code(), F.col("position_text")).otherwise(
        "unexplained"
    )
    counts = {
        name: F.count_if(reason == name)
        for name in (*study.OUTCOME_CODES, "unexplained")
    }
    row_specs = (
        {
            "reason": F.lit(name),
            "result_rows": row_count,
            "share": F.try_divide(row_count, F.count("*")),
        }
        for name, row_count in counts.items()
    )
    return aggregate_to_rows(
        results.filter(~all_not_null("position")), row_specs
    ).filter(F.col("result_rows") > 0)


def reconcile_row_counts(results: DataFrame, races: DataFrame) -> DataFrame:
    """Reconcile result and finisher counts per era, including results outside the study or without a race."""
    position_is_null = ~all_not_null("position")
    era_label = F.when(~all_not_null("year"), "no_race").otherwise(
        F.coalesce(era(), F.lit("outside"))
    )
    return (
        lookup(results, races.select("race_id", "year"), ["race_id"], "left")
        .groupBy(era_label.alias("era"))
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("result_rows"),
            F.count_if(is_start()).alias("starts"),
            F.count_if(position_is_null).alias("null_positions"),
            F.count_if(is_pit_lane_start()).alias("pit_lane_starts"),
            F.count_if(position_is_null & is_pit_lane_start()).alias("overlap_rows"),
            F.count_if(is_finisher()).alias("finishers"),
        )
    )


def preview_null_position_changes(
    results: DataFrame, rows_per_case: int = 5
) -> DataFrame:
    """Return the first rows and the total row count for each case where ``position_change`` must be null."""
    cases = {
        "no_position": ~all_not_null("position"),
        "pit_lane": is_pit_lane_start(),
        "pit_lane_finisher": is_pit_lane_start() & all_not_null("position"),
    }
    case_names = F.explode(
        F.array(*(F.when(condition, name) for name, condition in cases.items()))
    )
    exploded_df = results.select(
        case_names.alias("case_name"),
        "result_id",
        "grid",
        "position",
        "position_change",
    )
    matched_df = exploded_df.filter(all_not_null("case_name"))
    case_counts = matched_df.groupBy("case_name").agg(F.count("*").alias("case_rows"))
    preview_df = top_n_per_group(
        matched_df, ["case_name"], [F.asc("result_id")], rows_per_case
    ).drop("place")
    return preview_df.join(F.broadcast(case_counts), "case_name")


def _filter_unparsed_durations(stops: DataFrame) -> DataFrame:
    return stops.filter(~is_decimal(F.col("duration")))


def summarize_unparsed_by_year(stops: DataFrame) -> DataFrame:
    """Summarize yearly counts and actual durations of stops whose duration string cannot be cast to a number."""
    unparsed_stops = materialize(
        _filter_unparsed_durations(stops).select("year", "race_id", "duration_seconds")
    )
    counts = unparsed_stops.groupBy("year").agg(
        F.count("*").alias("unparsed_stops"),
        F.count_distinct("race_id").alias("races_affected"),
        F.count("duration_seconds").alias("recoverable_stops"),
    )
    duration_stats = Distribution(
        unparsed_stops, "duration_seconds", ["year"]
    ).summary()
    yearly_stats = duration_stats.select(
        "year", *(F.col(name).alias(f"{name}_seconds") for name in ("median", "max"))
    )
    return counts.join(F.broadcast(yearly_stats), "year", "left")


def rank_races_by_unparsed_stops(
    stops: DataFrame, races: DataFrame, n: int = 20
) -> DataFrame:
    """Return the ``n`` races (by year and ``race_name``) with the most unparseable durations, which indicate stoppages."""
    race_counts = _filter_unparsed_durations(stops).groupBy("race_id").count()
    counts_by_name = (
        race_counts.join(races, "race_id")
        .groupBy("year", "race_name")
        .agg(F.sum("count").alias("unparsed_stops"))
    )
    return top_n_rows(
        counts_by_name, [F.desc("unparsed_stops"), F.asc("year"), F.asc("race_name")], n
    )


def build_data_quality_report(
    results: DataFrame, stops: DataFrame, pit_averages: DataFrame
) -> DataFrame:
    """Run completeness, range and consistency checks on results and stops, in one pass over each."""
    requires_pit_average = is_finisher() & (
        F.col("year") > study.SEASON_WITHOUT_PIT_DATA
    )
    result_rules = {
        "null_position_explained": all_not_null("position") | _has_outcome_code(),
        "code_has_no_position": implies(_has_outcome_code(), ~all_not_null("position")),
        "grid_in_range": F.col("grid").between(
            study.PIT_LANE_GRID, study.LAST_GRID_SLOT
        ),
        "pit_mean_present": implies(
            requires_pit_average, all_not_null("avg_pit_stop_duration")
        ),
    }
    # Compare against bounds instead of subtracting, so a duration that is off by exactly 0.5 ms still passes.
    milliseconds = F.col("milliseconds")
    duration_matches = decimal_number(F.col("duration")).between(
        (milliseconds - 0.5) / 1000, (milliseconds + 0.5) / 1000
    )
    stop_rules = {
        "duration_present": all_not_null("milliseconds"),
        **pit_stops.first_season_rule(),
        "duration_matches": F.coalesce(duration_matches, F.lit(True)),
    }
    joined_df = lookup(results, pit_averages, TEAM_SEASON_KEY, "left")
    return check_rows(joined_df, result_rules, allow_empty=False).unionByName(
        check_rows(stops, stop_rules, allow_empty=False)
    )


def estimate_cardinality(results: DataFrame) -> DataFrame:
    """Return approximate distinct counts of drivers, teams and entries per year, per era and overall."""
    periods = {"year": F.col("year"), "era": era(), "all": F.lit("all")}
    distinct_keys = {
        "approx_drivers": ["driver_id"],
        "approx_constructors": ["constructor_id"],
        "approx_entries": pit_stops.ENTRY_KEY,
    }
    return profiling.approx_distinct_rollup(
        results, "year", periods, distinct_keys
    ).withColumnRenamed("rows", "result_rows")
