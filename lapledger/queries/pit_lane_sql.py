"""DuckDB SQL equivalents of the pit crew performance queries."""

from lapledger.queries.shared_sql import STUDY_CTES

LONG_STOP_IMPACT = f"""{STUDY_CTES}
SELECT constructor_id, year, count(*) AS timed_stops, count(*) FILTER (milliseconds >= 60000) AS long_stops,
       avg(milliseconds) / 1000 AS mean_all, avg(milliseconds) FILTER (milliseconds < 60000) / 1000 AS mean_service,
       mean_all - mean_service AS shift_seconds
FROM stops WHERE milliseconds IS NOT NULL AND constructor_id IS NOT NULL GROUP BY constructor_id, year"""

PIT_STOP_MID_RANKS = f"""{STUDY_CTES}
SELECT race_id, driver_id, stop, year, milliseconds,
       rank() OVER (ORDER BY milliseconds) + (count(*) OVER (PARTITION BY milliseconds) - 1) / 2 AS rank_overall,
       rank() OVER (PARTITION BY year ORDER BY milliseconds)
           + (count(*) OVER (PARTITION BY year, milliseconds) - 1) / 2 AS rank_in_year
FROM stops WHERE milliseconds IS NOT NULL"""

RACE_RELATIVE_PIT_TIMES = f"""{STUDY_CTES}
SELECT constructor_id, year, count(*) AS service_stops, count(*) FILTER (excess < 0) AS faster_stops,
       avg(excess) / 1000 AS mean_excess_seconds
FROM (SELECT *, milliseconds - median(milliseconds) OVER (PARTITION BY race_id) AS excess FROM service)
WHERE constructor_id IS NOT NULL GROUP BY constructor_id, year"""

TEAM_CIRCUIT_PIT_TREND = f"""{STUDY_CTES}
SELECT *, lag(year) OVER visits AS previous_year, mean_seconds - lag(mean_seconds) OVER visits AS change_seconds
FROM (SELECT constructor_id, circuit_id, year, count(*) AS service_stops, avg(milliseconds) / 1000 AS mean_seconds
      FROM service WHERE constructor_id IS NOT NULL GROUP BY ALL)
WINDOW visits AS (PARTITION BY constructor_id, circuit_id ORDER BY year)"""

PRIOR_PIT_FORM = f"""{STUDY_CTES},
days AS (SELECT constructor_id, year, date, count(*) AS n, sum(milliseconds) AS ms FROM service GROUP BY ALL)
SELECT e.constructor_id, e.race_id, e.year, coalesce(sum(n), 0)::BIGINT AS prior_stops,
       sum(ms) / sum(n) / 1000 AS prior_mean_seconds, max(avg_pit_stop_duration) AS previous_season_seconds
FROM (SELECT DISTINCT constructor_id, race_id, year, date FROM race_results JOIN study_races USING (race_id)) e
LEFT JOIN days d ON d.constructor_id = e.constructor_id AND d.year = e.year AND d.date < e.date
LEFT JOIN pit_means p ON p.constructor_id = e.constructor_id AND p.year = e.year - 1
GROUP BY e.constructor_id, e.race_id, e.year"""
