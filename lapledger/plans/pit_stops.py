"""Pit stop metrics by team.

Stops have no team column, so each is assigned the minimum ``constructor_id`` among its entry's results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapledger import study
from lapledger.operators.checks import check_counts, check_rows, all_not_null
from lapledger.operators.distribution import Distribution
from lapledger.operators.joins import lookup
from lapledger.plans.cleaning import stop_duration_seconds
from lapledger.plans.results import TEAM_SEASON_KEY, era
from lapledger.runtime.scratch import materialize

ENTRY_KEY = ("race_id", "driver_id")

_STOP_TOTAL_COLUMNS = (
    "stops",
    "timed_stops",
    "timed_ms",
    "service_stops",
    "service_ms",
)
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# percentile_approx has a rank error of at most 1 / accuracy of the group's row count.
_QUANTILE_ACCURACY = 1000


def is_service_stop() -> Column:
    """Return whether a stop is a service stop: timed and below the long-stop threshold."""
    return F.col("milliseconds") < study.LONG_STOP_MS


def mean_seconds(total_ms: Column, stop_count: Column) -> Column:
    """Compute the mean in seconds from exact totals, dividing once so that equal means yield identical doubles."""
    return F.try_divide(total_ms, stop_count * 1000.0)


def _mean_service_seconds() -> Column:
    return mean_seconds(F.col("service_ms"), F.col("service_stops"))


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _entry_team_aggregates() -> list[Column]:
    return [
        F.min("constructor_id").alias("constructor_id"),
        F.count("constructor_id").alias("matching_results"),
    ]


def build_entry_team_lookup(results: DataFrame) -> DataFrame:
    """Return one row per entry with its ``constructor_id`` and ``matching_results`` count."""
    return results.groupBy(*ENTRY_KEY).agg(*_entry_team_aggregates())


def with_team(stops: DataFrame, results: DataFrame) -> DataFrame:
    """Left join each stop to its team. Unmatched stops are kept, and duplicate results cause no fan-out."""
    return lookup(stops, build_entry_team_lookup(results), ENTRY_KEY, "left").fillna(
        {"matching_results": 0}
    )


def match_rules() -> dict[str, Column]:
    """Return validation rules requiring each stop to match exactly one result."""
    match_count = F.col("matching_results")
    return {
        "stop_has_a_result": match_count > 0,
        "stop_has_no_second_result": match_count < 2,
    }


def _aggregate_per_entry(
    stops: DataFrame,
    results: DataFrame,
    *agg_exprs: Column,
    of_race: Sequence[str] = (),
) -> DataFrame:
    """Aggregate stops per entry, adding the team and the race-level ``of_race`` columns from ``results``.

    A union followed by one groupBy replaces the join. It needs a single shuffle, and each entry's
    rows are partially aggregated before that shuffle regardless of skew.
    """
    unioned = stops.unionByName(
        results.select(*ENTRY_KEY, "constructor_id", *of_race), allowMissingColumns=True
    )
    return unioned.groupBy(*ENTRY_KEY).agg(
        *_entry_team_aggregates(),
        *agg_exprs,
        *(F.max(name).alias(name) for name in of_race),
    )


def aggregate_entry_totals(
    stops: DataFrame, results: DataFrame, *race_columns: str
) -> DataFrame:
    """Return the team and stop totals for each entry that has a stop or a result.

    Counts all, timed and service stops, and sums the milliseconds of the last two.
    """
    milliseconds = F.col("milliseconds").cast("double")
    return _aggregate_per_entry(
        stops.select(*ENTRY_KEY, "milliseconds", F.lit(True).alias("is_stop")),
        results,
        F.count("is_stop").alias("stops"),
        F.count(milliseconds).alias("timed_stops"),
        F.sum(milliseconds).alias("timed_ms"),
        F.count_if(is_service_stop()).alias("service_stops"),
        F.sum(F.when(is_service_stop(), milliseconds)).alias("service_ms"),
        of_race=race_columns,
    )


def aggregate_team_totals(
    entries: DataFrame, races: DataFrame, *race_columns: str
) -> DataFrame:
    """Join entry totals to ``races`` and sum them by team and year."""
    return aggregate_season_totals(
        lookup(entries, races.select("race_id", "year", *race_columns), ["race_id"]),
        *race_columns,
    )


def aggregate_season_totals(entries: DataFrame, *race_columns: str) -> DataFrame:
    """Sum entry totals that already have ``year`` by team-season. Unmatched stops are grouped under a null team."""
    ambiguous_stops = F.sum(
        F.when(F.col("matching_results") > 1, F.col("stops"))
    ).alias("ambiguous_stops")
    return (
        entries.filter(F.col("stops") > 0)
        .groupBy(*TEAM_SEASON_KEY, *race_columns)
        .agg(*_sums(*_STOP_TOTAL_COLUMNS), ambiguous_stops)
    )


def compute_team_averages(totals: DataFrame) -> DataFrame:
    """Compute mean service time per team and year, excluding long stops (parked cars), which would skew it by minutes."""
    service_totals = totals.filter(
        all_not_null("constructor_id") & (F.col("service_stops") > 0)
    )
    return service_totals.select(
        *TEAM_SEASON_KEY, _mean_service_seconds().alias("avg_pit_stop_duration")
    )


def check_team_totals(totals: DataFrame) -> DataFrame:
    """Check that stops of any duration match exactly one result and that the season without pit data has no averages."""
    failure_counts = {
        "stop_has_a_result": F.when(~all_not_null("constructor_id"), F.col("stops")),
        "stop_has_no_second_result": F.col("ambiguous_stops"),
    }
    match_report = check_counts(totals, F.col("stops"), failure_counts)
    return match_report.unionByName(
        check_rows(compute_team_averages(totals), first_season_rule())
    )


def first_season_rule() -> dict[str, Column]:
    return {
        f"no_stops_in_{study.SEASON_WITHOUT_PIT_DATA}": F.col("year")
        != study.SEASON_WITHOUT_PIT_DATA
    }


def compute_long_stop_impact(totals: DataFrame) -> DataFrame:
    """Compute how much each team-season's mean duration would change if long stops were included."""
    mean_all = mean_seconds(F.col("timed_ms"), F.col("timed_stops"))
    return totals.filter(
        all_not_null("constructor_id") & (F.col("timed_stops") > 0)
    ).select(
        *TEAM_SEASON_KEY,
        "timed_stops",
        (F.col("timed_stops") - F.col("service_stops")).alias("long_stops"),
        mean_all.alias("mean_all"),
        _mean_service_seconds().alias("mean_service"),
        (mean_all - _mean_service_seconds()).alias("shift_seconds"),
    )


def compute_circuit_trend(entries: DataFrame, races: DataFrame) -> DataFrame:
    """Compute mean service time per team, circuit and year, and the change from the previous year with data."""
    circuit_totals = aggregate_team_totals(entries, races, "circuit_id").filter(
        all_not_null("constructor_id") & (F.col("service_stops") > 0)
    )
    circuit_window = Window.partitionBy("constructor_id", "circuit_id").orderBy("year")
    return circuit_totals.select(
        "constructor_id",
        "circuit_id",
        "year",
        "service_stops",
        _mean_service_seconds().alias("mean_seconds"),
        F.lag("year").over(circuit_window).alias("previous_year"),
        (
            _mean_service_seconds()
            - F.lag(_mean_service_seconds()).over(circuit_window)
        ).alias("change_seconds"),
    )


def compute_prior_form(
    entries: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute each team's season-to-date and previous-season pit metrics before each of its races.

    The windows run over one row per team and date, so partition size is bounded by the
    number of calendar days, regardless of how many races a team enters.
    """
    total_columns = ("service_stops", "service_ms")
    service_entries = entries.filter(
        all_not_null("constructor_id") & (F.col("service_stops") > 0)
    )
    team_race_keys = results.select("constructor_id", "race_id")
    team_races = (
        service_entries.unionByName(team_race_keys, allowMissingColumns=True)
        .groupBy(*team_race_keys.columns)
        .agg(*_sums(*total_columns))
    )
    dated_races = materialize(
        lookup(team_races, races.select("race_id", "year", "date"), ["race_id"])
    )

    prior_days_window = (
        Window.partitionBy(*TEAM_SEASON_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_season_window = (
        Window.partitionBy("constructor_id").orderBy("year").rangeBetween(-1, -1)
    )

    def mean_over(window: WindowSpec) -> Column:
        return mean_seconds(
            F.sum("service_ms").over(window), F.sum("service_stops").over(window)
        )

    team_day_key = [*TEAM_SEASON_KEY, "date"]
    prior_metrics = (
        dated_races.groupBy(*team_day_key)
        .agg(*_sums(*total_columns))
        .withColumn("previous_season_seconds", mean_over(previous_season_window))
        .withColumn(
            "prior_stops", F.zeroifnull(F.sum("service_stops").over(prior_days_window))
        )
        .withColumn("prior_mean_seconds", mean_over(prior_days_window))
        .drop(*total_columns)
    )
    return lookup(dated_races, prior_metrics, team_day_key).select(
        "constructor_id",
        "race_id",
        "year",
        "prior_stops",
        "prior_mean_seconds",
        "previous_season_seconds",
    )


def compare_to_race_median(
    stops: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Compare each team-season's service stops with their race medians to control for pit lane length.

    The built-in median keeps one counter per distinct value. Service durations are integer
    milliseconds below the long-stop threshold, so memory use per race is bounded.
    """
    service_stops = stops.filter(is_service_stop()).select(*ENTRY_KEY, "milliseconds")
    medians = service_stops.groupBy("race_id").agg(
        F.median("milliseconds").alias("median_ms")
    )
    stops_with_median = lookup(
        service_stops,
        medians.join(races.select("race_id", "year"), "race_id"),
        ["race_id"],
    )
    excess_ms = F.col("milliseconds") - F.col("median_ms")
    entries = _aggregate_per_entry(
        stops_with_median,
        results,
        F.max("year").alias("year"),
        F.count(excess_ms).alias("service_stops"),
        F.count_if(excess_ms < 0).alias("faster_stops"),
        F.sum(excess_ms).alias("excess_ms"),
    )
    mean_excess = mean_seconds(F.sum("excess_ms"), F.sum("service_stops"))
    return (
        entries.filter(all_not_null(*TEAM_SEASON_KEY))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            *_sums("service_stops", "faster_stops"),
            mean_excess.alias("mean_excess_seconds"),
        )
    )


def with_mid_ranks(stops: DataFrame) -> DataFrame:
    """Rank timed stops by duration, overall and within each year, assigning ties their average rank.

    Both rankings are computed on distinct durations and combined, so the stops are joined only once.
    """
    timed_stops = stops.filter(all_not_null("milliseconds")).select(
        *ENTRY_KEY, "stop", "year", "milliseconds"
    )
    all_years_sentinel = -1
    exploded = timed_stops.select(
        "milliseconds",
        F.explode(F.array("year", F.lit(all_years_sentinel))).alias("year"),
    )
    ranks = Distribution(exploded, "milliseconds", ["year"]).mid_ranks()
    overall_rank = F.max(
        F.when(F.col("year") == all_years_sentinel, F.col("rank"))
    ).over(Window.partitionBy("milliseconds"))
    rank_lookup = ranks.select(
        "milliseconds",
        "year",
        overall_rank.alias("rank_overall"),
        F.col("rank").alias("rank_in_year"),
    )
    return lookup(timed_stops, rank_lookup, ["milliseconds", "year"])


def estimate_service_quantiles(stops: DataFrame) -> DataFrame:
    """Estimate the quartiles and 95th percentile of service time per circuit and era using a mergeable sketch."""
    estimates = F.percentile_approx(
        stop_duration_seconds(), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        stops.filter(is_service_stop())
        .groupBy("circuit_id", era())
        .agg(
            F.count("*").alias("service_stops"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
