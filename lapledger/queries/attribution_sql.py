"""DuckDB reference SQL for the points variance decomposition."""

from lapledger.queries.shared_sql import STUDY_CTES

POINTS_VARIANCE_SPLIT = f"""{STUDY_CTES}
SELECT era, count(*) AS starts, sum(pow(points - of_era, 2)) AS total_squares,
       sum(pow(of_team - of_era, 2)) / nullif(total_squares, 0) AS team_share,
       sum(pow(of_driver - of_team, 2)) / nullif(total_squares, 0) AS driver_share,
       sum(pow(points - of_driver, 2)) / nullif(total_squares, 0) AS race_share
FROM (SELECT era, points, avg(points) OVER (PARTITION BY era) AS of_era,
             avg(points) OVER (PARTITION BY constructor_id, year) AS of_team,
             avg(points) OVER (PARTITION BY constructor_id, year, driver_id) AS of_driver
      FROM starts)
GROUP BY era"""
