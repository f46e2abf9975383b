"""Shared SQL expressions and CTEs for the DuckDB queries, which reference the raw tables by name."""

DECIMAL_PATTERN = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"

ERA_SQL = """CASE WHEN year BETWEEN 2010 AND 2013 THEN '2010-2013' WHEN year BETWEEN 2014 AND 2020 THEN '2014-2020'
    WHEN year = 2021 THEN '2021' WHEN year BETWEEN 2022 AND 2024 THEN '2022-2024' END"""


def parse_integer_sql(expr: str) -> str:
    """Return a SQL expression that parses a string as an integer, or null if it is invalid."""
    return (
        rf"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT)"
    )


def correlation_sql(x: str, y: str) -> str:
    """Return a SQL expression for Pearson's r, which is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def teammate_gaps_sql(starts_table: str) -> str:
    """Return a SQL query that computes teammate gaps from a table of race starts."""
    return f"""
    SELECT constructor_id, year, max(total) AS points_high, min(total) AS points_low,
           max(total) - min(total) AS teammate_gap
    FROM (SELECT constructor_id, year, sum(points) AS total FROM {starts_table} GROUP BY constructor_id, year, driver_id
          QUALIFY row_number() OVER (PARTITION BY constructor_id, year
                                     ORDER BY count(DISTINCT race_id) DESC, sum(points) DESC) <= 2)
    GROUP BY constructor_id, year"""


STUDY_CTES = rf"""
WITH study_races AS (SELECT *, {ERA_SQL} AS era FROM races WHERE year BETWEEN 2010 AND 2024),
typed_results AS (
    SELECT result_id, race_id, driver_id, constructor_id, grid, {parse_integer_sql("position")} AS position,
           nullif(position_text, '\N') AS position_text, points, status_id
    FROM race_results),
results AS (
    SELECT t.*, CASE WHEN grid <> 0 THEN grid - position END AS position_change, year, era, circuit_id
    FROM typed_results t JOIN study_races USING (race_id)),
starts AS (SELECT * FROM results WHERE coalesce(position_text, '') NOT IN ('W', 'F', 'E')),
finishers AS (SELECT * FROM results WHERE grid <> 0 AND position IS NOT NULL),
gaps AS (SELECT *, {ERA_SQL} AS era FROM ({teammate_gaps_sql("starts")})),
stops AS (
    SELECT p.* REPLACE (nullif(duration, '\N') AS duration), milliseconds / 1000 AS duration_seconds,
           year, era, circuit_id, date, constructor_id, coalesce(matches, 0) AS matching_results
    FROM pit_stops p JOIN study_races USING (race_id)
    LEFT JOIN (SELECT race_id, driver_id, min(constructor_id) AS constructor_id, count(*) AS matches
               FROM race_results GROUP BY race_id, driver_id) USING (race_id, driver_id)),
service AS (SELECT * FROM stops WHERE milliseconds < 60000),
pit_means AS (
    SELECT constructor_id, year, sum(milliseconds) / (count(*) * 1000) AS avg_pit_stop_duration
    FROM service WHERE constructor_id IS NOT NULL GROUP BY constructor_id, year),
frame AS (
    SELECT result_id, year, grid, avg_pit_stop_duration, constructor_id, circuit_id, era, position
    FROM finishers JOIN pit_means USING (constructor_id, year)),
kept_races AS (SELECT * EXCLUDE (era) FROM study_races),
kept_race_results AS (SELECT * FROM race_results WHERE race_id IN (SELECT race_id FROM study_races)),
kept_pit_stops AS (SELECT * FROM pit_stops WHERE race_id IN (SELECT race_id FROM study_races)),
kept_drivers AS (SELECT * FROM drivers WHERE driver_id IN (SELECT driver_id FROM results)),
kept_constructors AS (SELECT * FROM constructors WHERE constructor_id IN (SELECT constructor_id FROM results))
"""
