"""DuckDB SQL equivalents of the cleaning and feature queries."""

from lapledger.queries.shared_sql import ERA_SQL, STUDY_CTES, parse_integer_sql

CLEAN_RESULTS = f"""{STUDY_CTES}
SELECT race_id, driver_id, constructor_id, grid, position, position_text, points, status_id FROM results"""

CLEAN_PIT_STOPS = f"{STUDY_CTES} SELECT race_id, driver_id, stop, lap, duration, milliseconds, duration_seconds FROM stops"

CLEAN_DRIVERS_ROUND_TRIP = rf"""{STUDY_CTES}
SELECT driver_id, nullif(nullif(driver_ref, '\N'), '') AS driver_ref, {parse_integer_sql("number")} AS number,
       nullif(nullif(code, '\N'), '') AS code, nullif(nullif(forename, '\N'), '') AS forename,
       nullif(nullif(surname, '\N'), '') AS surname, nullif(nullif(nationality, '\N'), '') AS nationality
FROM kept_drivers"""

ENRICHED_RESULTS = f"{STUDY_CTES} SELECT * EXCLUDE (result_id, circuit_id) FROM results"

DRIVER_SEASON_RATES = f"""{STUDY_CTES}
SELECT driver_id, year, sum(points) AS total_points, count(DISTINCT race_id) AS races_started,
       sum(points) / count(DISTINCT race_id) AS points_per_race
FROM starts GROUP BY driver_id, year"""

TEAM_LEAD_DRIVERS = f"""{STUDY_CTES}
SELECT constructor_id, year,
       row_number() OVER (team ORDER BY races_entered DESC, season_points DESC, driver_id) AS seat,
       driver_id, races_entered, season_points, count(*) OVER team AS drivers_used
FROM (SELECT constructor_id, year, driver_id, count(DISTINCT race_id) AS races_entered, sum(points) AS season_points
      FROM starts GROUP BY ALL)
WINDOW team AS (PARTITION BY constructor_id, year)
QUALIFY seat <= 2"""

TEAMMATE_GAP = f"{STUDY_CTES} SELECT * EXCLUDE (era) FROM gaps"

TEAMMATE_GAP_PER_RACE = f"""
SELECT constructor_id, year, {ERA_SQL} AS era, max(rate) AS rate_high, min(rate) AS rate_low,
       max(rate) - min(rate) AS rate_gap
FROM (SELECT *, season_points / races_entered AS rate FROM ({TEAM_LEAD_DRIVERS})) GROUP BY constructor_id, year"""

PIT_STOPS_WITH_TEAM = f"""{STUDY_CTES}
SELECT race_id, driver_id, stop, lap, duration_seconds, constructor_id, year, matching_results FROM stops"""

TEAM_PIT_AVERAGE = f"{STUDY_CTES} SELECT * FROM pit_means"

SEASON_SPOT_CHECK_JOB = f"""{STUDY_CTES}
SELECT constructor_id, year, driver_id, name AS constructor_name, forename || ' ' || surname AS driver_name,
       season_points, races_entered, seat, total_points, races_started, points_per_race,
       points_high, points_low, teammate_gap
FROM (SELECT constructor_id, year, driver_id, sum(points) AS season_points, count(DISTINCT race_id) AS races_entered
      FROM starts GROUP BY ALL)
LEFT JOIN (SELECT constructor_id, year, driver_id, seat FROM ({TEAM_LEAD_DRIVERS}))
    USING (constructor_id, year, driver_id)
JOIN ({DRIVER_SEASON_RATES}) USING (driver_id, year)
JOIN gaps USING (constructor_id, year)
LEFT JOIN drivers USING (driver_id)
LEFT JOIN constructors USING (constructor_id)"""
