"""DuckDB reference SQL for the chart data and drill-downs."""

from lapledger.queries.shared_sql import ERA_SQL, STUDY_CTES, correlation_sql

_GRID_FINISH_CORR = correlation_sql("grid", "position")

_FENCES_CTE = """
fences AS (
    SELECT era, count(*) AS n, quantile_cont(teammate_gap, 0.25) AS q1, median(teammate_gap) AS median_gap,
           quantile_cont(teammate_gap, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM gaps GROUP BY era)"""

_CIRCUIT_CTES = f"""
named AS (SELECT f.*, name AS circuit_name FROM finishers f JOIN circuits USING (circuit_id)),
supported AS (
    SELECT circuit_name, count(DISTINCT race_id) AS races_held, {_GRID_FINISH_CORR} AS corr_grid_finish
    FROM named GROUP BY circuit_name HAVING races_held >= 5 AND corr_grid_finish IS NOT NULL)"""

_GAP_AGGREGATES = """count(*) AS team_seasons, avg(teammate_gap) AS mean_gap, median(teammate_gap) AS median_gap,
    stddev_samp(teammate_gap) AS std_gap"""

GRID_FINISH_COUNTS = f"{STUDY_CTES} SELECT era, grid, position, count(*) AS finishers FROM finishers GROUP BY ALL"

POSITION_CHANGE_SUMMARY = f"""{STUDY_CTES}
SELECT era, count(*) AS n, avg(position_change) AS mean_change, stddev_samp(position_change) AS std_change,
       min(position_change) AS min_change, quantile_cont(position_change, 0.25) AS q1,
       median(position_change) AS median_change, quantile_cont(position_change, 0.75) AS q3,
       max(position_change) AS max_change
FROM finishers GROUP BY era"""

POSITION_CHANGE_DENSITY = f"""{STUDY_CTES},
shapes AS (
    SELECT era, stddev_samp(position_change) * pow(count(*), -0.2) AS bandwidth,
           min(position_change) - 2 * bandwidth AS low, max(position_change) + 2 * bandwidth AS high
    FROM finishers GROUP BY era HAVING count(DISTINCT position_change) > 1),
curve AS (SELECT *, low + (high - low) * point_no / 99 AS x FROM (SELECT *, unnest(range(100)) AS point_no FROM shapes))
SELECT era, point_no, x,
       avg(exp(-pow((x - position_change) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density, bandwidth
FROM curve JOIN finishers USING (era) GROUP BY era, point_no, x, bandwidth"""

TEAMMATE_GAP_BOX = f"""{STUDY_CTES}, {_FENCES_CTE}
SELECT era, n, q1, median_gap, q3,
       least(q1, min(teammate_gap) FILTER (teammate_gap >= low)) AS whisker_low,
       greatest(q3, max(teammate_gap) FILTER (teammate_gap <= high)) AS whisker_high,
       count(*) FILTER (teammate_gap NOT BETWEEN low AND high) AS outliers
FROM gaps JOIN fences USING (era) GROUP BY era, n, q1, median_gap, q3"""

TEAMMATE_GAP_OUTLIERS = f"""{STUDY_CTES}, {_FENCES_CTE}
SELECT constructor_id, year, name AS constructor_name, era, teammate_gap,
       CASE WHEN teammate_gap < low THEN low ELSE high END AS fence
FROM gaps JOIN fences USING (era) LEFT JOIN constructors USING (constructor_id)
WHERE teammate_gap NOT BETWEEN low AND high"""

TEAMMATE_GAP_BY_YEAR = (
    f"{STUDY_CTES} SELECT year, {_GAP_AGGREGATES} FROM gaps GROUP BY year"
)

TEAMMATE_GAP_BY_ERA = (
    f"{STUDY_CTES} SELECT era, {_GAP_AGGREGATES} FROM gaps GROUP BY era"
)

ONE_SEASON_GAP_LIST = f"""{STUDY_CTES}
SELECT row_number() OVER (ORDER BY gaps.teammate_gap, constructor_id) AS place, constructor_id,
       round_even(gaps.teammate_gap * 10, 0) / 10 AS teammate_gap
FROM gaps WHERE year = 2021"""

PIT_TIME_TREND = f"""{STUDY_CTES}
SELECT year, {ERA_SQL} AS era, count(*) AS teams, avg(avg_pit_stop_duration) AS mean_pit_seconds
FROM pit_means GROUP BY year"""

TEAM_POINTS_VS_PIT = f"""{STUDY_CTES}
SELECT constructor_id, year, era, points_high + points_low AS constructor_points, season_races,
       constructor_points / season_races AS points_per_race, avg_pit_stop_duration
FROM gaps JOIN (SELECT year, count(DISTINCT race_id) AS season_races FROM results GROUP BY year) USING (year)
LEFT JOIN pit_means USING (constructor_id, year)"""

ERA_REGRESSION_LINES = f"""{STUDY_CTES}
SELECT era, count(*) AS n, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       avg(y) - slope * avg(x) AS intercept, pow({correlation_sql("x", "y")}, 2) AS r_squared
FROM (SELECT era, avg_pit_stop_duration AS x, points_high + points_low AS y
      FROM gaps JOIN pit_means USING (constructor_id, year))
GROUP BY era"""

NON_FINISH_RATE_BY_ERA = f"""{STUDY_CTES}
SELECT era, count(*) AS total_starts, count(*) - count(position) AS total_dnfs,
       round_even(1000 * total_dnfs / total_starts, 0) / 10 AS dnf_rate_pct
FROM starts GROUP BY era"""

CIRCUIT_CORRELATION_RANKING = f"""{STUDY_CTES}, {_CIRCUIT_CTES},
ranked AS (
    SELECT row_number() OVER (ORDER BY round(corr_grid_finish, 12) DESC, circuit_name) AS place, * FROM supported)
SELECT 'strongest' AS list_name, * FROM ranked WHERE place <= 5
UNION ALL SELECT 'weakest', * FROM ranked WHERE place > (SELECT count(*) FROM ranked) - 5"""

CIRCUIT_TYPE_ERA_COMPARISON = f"""{STUDY_CTES}, {_CIRCUIT_CTES},
typed AS (
    SELECT circuit_name, CASE WHEN round(corr_grid_finish, 12) <= median(round(corr_grid_finish, 12)) OVER ()
                              THEN 'high_overtake' ELSE 'low_overtake' END AS circuit_type
    FROM supported)
SELECT circuit_type, era, count(DISTINCT circuit_name) AS circuit_names, count(*) AS finishers,
       avg(position_change) AS mean_position_change, {_GRID_FINISH_CORR} AS grid_finish_r
FROM named JOIN typed USING (circuit_name) GROUP BY circuit_type, era"""
