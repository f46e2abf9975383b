"""DuckDB SQL equivalents of the strategy queries."""

from lapledger.queries.shared_sql import STUDY_CTES

_ENTRY_CTES = f"""{STUDY_CTES},
entries AS (FROM results QUALIFY result_id = max(result_id) OVER (PARTITION BY race_id, driver_id))"""

PIT_STRATEGY_JOB = f"""{_ENTRY_CTES},
served AS (
    SELECT *, milliseconds - median(milliseconds) OVER (PARTITION BY race_id) AS excess
    FROM (SELECT DISTINCT race_id, driver_id, stop, lap, milliseconds FROM service WHERE matching_results > 0)),
stoppers AS (
    SELECT race_id, driver_id, list_sort(list(lap)) AS laps, sum(excess) AS excess_ms,
           min(lap) - median(min(lap)) OVER (PARTITION BY race_id) AS first_stop_offset
    FROM served GROUP BY race_id, driver_id)
SELECT race_id, driver_id, year, constructor_id, grid, position, coalesce(laps, []) AS stop_laps,
       first_stop_offset, excess_ms
FROM entries LEFT JOIN stoppers USING (race_id, driver_id)"""

PLACES_GAINED_SPLIT = f"""{_ENTRY_CTES}
SELECT *, position_change - inherited - places_won + places_lost AS unexplained
FROM (SELECT race_id, own.driver_id, own.year, own.position_change,
             count(*) FILTER (other.grid <> 0 AND other.grid < own.grid AND other.position IS NULL) AS inherited,
             count(*) FILTER (other.grid <> 0 AND other.grid < own.grid AND other.position > own.position)
                 AS places_won,
             count(*) FILTER ((other.grid = 0 OR other.grid > own.grid) AND other.position < own.position)
                 AS places_lost
      FROM entries own JOIN entries other USING (race_id)
      WHERE own.grid <> 0 AND own.position IS NOT NULL GROUP BY ALL)"""
