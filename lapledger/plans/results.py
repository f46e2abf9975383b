"""Race result features: position change, era, points per race and teammate gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger import study
from lapledger.operators import members
from lapledger.operators.checks import (
    check_group_size,
    check_rows,
    check_row_count_unchanged,
    all_not_null,
    implies,
)
from lapledger.operators.joins import PackedLookupTable, lookup
from lapledger.runtime.scratch import materialize

TEAM_SEASON_KEY = ("constructor_id", "year")
DRIVER_SEASON_KEY = ("driver_id", "year")


def is_start() -> Column:
    """Return whether a car started the race. An unknown or null outcome code counts as a start."""
    return ~F.col("position_text").isin(*study.NON_START_CODES).eqNullSafe(True)


def is_pit_lane_start() -> Column:
    return F.col("grid").eqNullSafe(study.PIT_LANE_GRID)


def is_finisher() -> Column:
    """Return whether a result has a finishing position and is not a pit lane start."""
    return F.col("position").isNotNull() & ~is_pit_lane_start()


def era() -> Column:
    return study.ERAS.label(F.col("year")).alias("era")


def with_row_features(results: DataFrame) -> DataFrame:
    """Add ``position_change`` and ``era`` to cleaned results that already have a ``year`` column."""
    position_change = F.when(~is_pit_lane_start(), F.try_subtract("grid", "position"))
    return results.select(
        *results.drop("year").columns,
        position_change.alias("position_change"),
        "year",
        era(),
    )


def enrich(results: DataFrame, races: DataFrame, *race_columns: str) -> DataFrame:
    """Add year, era and position change to cleaned results, dropping rows with no match in ``races``."""
    return with_row_features(
        lookup(results, races.select("race_id", "year", *race_columns), ["race_id"])
    )


def check_enrichment(cleaned: DataFrame, enriched: DataFrame) -> DataFrame:
    """Check that the row count is unchanged, every row has an era and only finishers have a position change."""
    return check_row_count_unchanged(
        "year_keeps_row_count", cleaned, enriched, **_enrichment_rules()
    )


def _enrichment_rules() -> dict[str, Column]:
    only_finishers = implies(all_not_null("position_change"), is_finisher())
    return {
        "era_present": all_not_null("era"),
        "change_only_for_finishers": only_finishers,
    }


def enrich_keeping_unmatched(results: DataFrame, races: DataFrame) -> DataFrame:
    """Like :func:`enrich`, but keep results with no matching race so :func:`check_enriched` can report them."""
    return with_row_features(
        PackedLookupTable(races.select("race_id", "year"), "race_id").lookup(results)
    )


def check_enriched(enriched: DataFrame, races: DataFrame) -> DataFrame:
    """Validate the output of :func:`enrich_keeping_unmatched` without rescanning the input results."""
    row_report = check_rows(
        enriched, {"result_has_a_race": all_not_null("year"), **_enrichment_rules()}
    )
    return row_report.unionByName(
        check_group_size("race_listed_once", races, ["race_id"], 1)
    )


def aggregate_driver_seasons(results: DataFrame) -> DataFrame:
    """Compute total points, races started and points per race for each driver and year, across teams."""
    return compute_season_rates(
        members.aggregate_event_totals(
            results.filter(is_start()), DRIVER_SEASON_KEY, "race_id", "points"
        )
    )


def compute_season_rates(totals: DataFrame) -> DataFrame:
    """Compute points per race from each driver-season's ``total`` and ``events``."""
    return totals.select(
        *DRIVER_SEASON_KEY,
        F.col("total").alias("total_points"),
        F.col("events").alias("races_started"),
        (F.col("total") / F.col("events")).alias("points_per_race"),
    )


def aggregate_team_driver_totals(results: DataFrame) -> DataFrame:
    """Aggregate points and races by team-season and driver. A driver who changed teams gets a row for each."""
    return members.aggregate_event_totals(
        results.filter(is_start()), [*TEAM_SEASON_KEY, "driver_id"], "race_id", "points"
    )


def select_lead_drivers(totals: DataFrame) -> DataFrame:
    """Return the two lead drivers of each team-season, along with its total driver count."""
    driver_counts = totals.groupBy(*TEAM_SEASON_KEY).agg(
        F.count("*").alias("drivers_used")
    )
    return (
        members.select_top_pair(totals, TEAM_SEASON_KEY, "driver_id")
        .join(driver_counts, list(TEAM_SEASON_KEY))
        .withColumnsRenamed({"events": "races_entered", "total": "season_points"})
        .select(
            *TEAM_SEASON_KEY,
            "seat",
            "driver_id",
            "races_entered",
            "season_points",
            "drivers_used",
        )
    )


def check_lead_drivers(lead_drivers: DataFrame) -> DataFrame:
    return check_group_size(
        "at_most_two_lead_drivers",
        lead_drivers,
        TEAM_SEASON_KEY,
        members.TOP_MEMBER_COUNT,
    )


def compute_teammate_gaps(totals: DataFrame) -> DataFrame:
    """Return the points of each team-season's two lead drivers and the gap between them."""
    lead_drivers = members.select_top_pair(totals, TEAM_SEASON_KEY, "driver_id")
    return members.compute_pair_gap(lead_drivers, TEAM_SEASON_KEY).toDF(
        *TEAM_SEASON_KEY, "points_high", "points_low", "teammate_gap"
    )


def team_season(results: DataFrame) -> DataFrame:
    """Compute the teammate gap per team and year. Teammates drive the same car, so the gap is a proxy for skill."""
    return compute_teammate_gaps(aggregate_team_driver_totals(results))


def build_season_breakdown(
    results: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Return one row per team-season and driver, with driver and team names and their season metrics.

    ``seat`` is null for substitute drivers, and a name is null if the id is missing from its lookup table.
    """
    totals = materialize(aggregate_team_driver_totals(results))
    team_driver_key = [*TEAM_SEASON_KEY, "driver_id"]
    seats = members.select_top_pair(totals, TEAM_SEASON_KEY, "driver_id").select(
        *team_driver_key, "seat"
    )
    rates = aggregate_driver_seasons(results)
    gaps = compute_teammate_gaps(totals)
    driver_names = drivers.select(
        "driver_id", F.concat("forename", F.lit(" "), "surname").alias("driver_name")
    )
    team_names = constructors.select(
        "constructor_id", F.col("name").alias("constructor_name")
    )

    breakdown = totals.withColumnsRenamed(
        {"total": "season_points", "events": "races_entered"}
    )
    for table, join_key in (
        (seats, team_driver_key),
        (rates, DRIVER_SEASON_KEY),
        (gaps, TEAM_SEASON_KEY),
    ):
        breakdown = lookup(breakdown, table, join_key, "left")
    with_names = lookup(
        lookup(breakdown, team_names, ["constructor_id"], "left"),
        driver_names,
        ["driver_id"],
        "left",
    )
    return with_names.select(
        *team_driver_key,
        "constructor_name",
        "driver_name",
        *breakdown.drop(*team_driver_key).columns,
    )


def compute_team_season_rates(results: DataFrame) -> DataFrame:
    """Compare each team-season's lead drivers by points per race to normalize for season length."""
    lead_drivers = members.select_top_pair(
        aggregate_team_driver_totals(results), TEAM_SEASON_KEY, "driver_id"
    )
    rate_gaps = members.compute_pair_gap(lead_drivers, TEAM_SEASON_KEY, per_event=True)
    return rate_gaps.select(
        *TEAM_SEASON_KEY,
        era(),
        *(F.col(name).alias(f"rate_{name}") for name in ("high", "low", "gap")),
    )


def join_team_points_to_pit_averages(
    gaps: DataFrame, pit_averages: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each team-season's points (summed over its two lead drivers) to its mean pit stop duration."""
    points = (F.col("points_high") + F.col("points_low")).alias("constructor_points")
    return gaps.join(pit_averages, list(TEAM_SEASON_KEY), how).select(
        *TEAM_SEASON_KEY, era(), points, "avg_pit_stop_duration"
    )


def with_points_per_race(teams: DataFrame, races_held: DataFrame) -> DataFrame:
    """Add the season's race count and the team's points per race held.

    ``races_held`` must have ``race_id`` and ``year`` columns and may contain duplicates.
    """
    season_race_counts = races_held.groupBy("year").agg(
        F.count_distinct("race_id").alias("season_races")
    )
    return teams.join(F.broadcast(season_race_counts), "year").select(
        *TEAM_SEASON_KEY,
        "era",
        "constructor_points",
        "season_races",
        (F.col("constructor_points") / F.col("season_races")).alias("points_per_race"),
        "avg_pit_stop_duration",
    )
