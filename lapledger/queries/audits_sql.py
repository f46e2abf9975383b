"""DuckDB reference SQL for the data profiling and quality reports."""

from lapledger.plans.audits import FOREIGN_KEYS
from lapledger.queries.shared_sql import (
    DECIMAL_PATTERN,
    ERA_SQL,
    STUDY_CTES,
    parse_integer_sql,
)
from lapledger.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS, TEXT

_TABLES = [*CLEAN_SCHEMAS, "circuits"]
_HAS_OUTCOME_CODE = "coalesce(position_text IN ('R', 'W', 'D', 'N', 'F', 'E'), false)"

RAW_TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        (SELECT list(column_name) FROM (DESCRIBE {table})) AS column_names,
        (SELECT list(replace(lower(column_type), 'varchar', 'string')) FROM (DESCRIBE {table})) AS column_types,
        {" + ".join(f'count(*) - count("{name}")' for name in RAW_SCHEMAS[table].names)} AS null_cells
    FROM {table}""" for table in _TABLES
)

_CELL_COUNTS = " UNION ALL ".join(
    rf"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) FILTER (coalesce(cell, '') IN ('', '\N')) AS missing_cells, count({parse_integer_sql("cell")}) AS whole_cells,
        count(*) FILTER (regexp_full_match(cell, {DECIMAL_PATTERN})) - whole_cells AS fraction_cells
    FROM (SELECT "{field.name}" AS cell FROM {table})"""
    for table in _TABLES
    for field in RAW_SCHEMAS[table]
    if field.dataType == TEXT
)

RAW_TYPE_INFERENCE = f"""
SELECT *, row_count - missing_cells - whole_cells - fraction_cells AS text_cells,
       CASE WHEN text_cells > 0 OR missing_cells = row_count THEN 'string'
            WHEN fraction_cells > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM ({_CELL_COUNTS})"""

NULL_PROFILE = STUDY_CTES + " UNION ALL ".join(
    rf"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ("{name}"::VARCHAR = '\N') AS placeholder_count,
        count(*) FILTER (coalesce("{name}"::VARCHAR, '\N') = '\N') AS null_count
    FROM kept_{table}""" for table in CLEAN_SCHEMAS for name in RAW_SCHEMAS[table].names
)

NULL_POSITION_REASONS = f"""{STUDY_CTES}
SELECT CASE WHEN {_HAS_OUTCOME_CODE} THEN position_text ELSE 'unexplained' END AS reason,
       count(*) AS result_rows, count(*) / sum(count(*)) OVER () AS share
FROM results WHERE position IS NULL GROUP BY reason"""

ERA_ROW_ACCOUNTING = f"""{STUDY_CTES}
SELECT CASE WHEN year IS NULL THEN 'no_race' ELSE coalesce({ERA_SQL}, 'outside') END AS era,
       min(year) AS first_year, max(year) AS last_year, count(*) AS result_rows,
       count(*) FILTER (coalesce(position_text, '') NOT IN ('W', 'F', 'E')) AS starts,
       count(*) FILTER (position IS NULL) AS null_positions, count(*) FILTER (grid = 0) AS pit_lane_starts,
       count(*) FILTER (position IS NULL AND grid = 0) AS overlap_rows,
       count(*) FILTER (position IS NOT NULL AND grid <> 0) AS finishers
FROM typed_results LEFT JOIN races USING (race_id) GROUP BY 1"""

UNPARSED_DURATIONS_BY_YEAR = f"""{STUDY_CTES}
SELECT year, count(*) AS unparsed_stops, count(DISTINCT race_id) AS races_affected,
       count(milliseconds) AS recoverable_stops, median(duration_seconds) AS median_seconds,
       max(duration_seconds) AS max_seconds
FROM stops WHERE NOT regexp_full_match(duration, {DECIMAL_PATTERN}) GROUP BY year"""

UNPARSED_DURATIONS_TOP_RACES = f"""{STUDY_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, year, name) AS place, year, name AS race_name,
       count(*) AS unparsed_stops
FROM stops JOIN races USING (race_id, year) WHERE NOT regexp_full_match(duration, {DECIMAL_PATTERN})
GROUP BY year, name QUALIFY place <= 20"""

POSITION_CHANGE_SPOT_CHECKS = f"""{STUDY_CTES}
SELECT case_name, result_id, grid, position, position_change, count(*) OVER (PARTITION BY case_name) AS case_rows
FROM (SELECT 'no_position' AS case_name, * FROM results WHERE position IS NULL
      UNION ALL SELECT 'pit_lane', * FROM results WHERE grid = 0
      UNION ALL SELECT 'pit_lane_finisher', * FROM results WHERE grid = 0 AND position IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY case_name ORDER BY result_id) <= 5"""

_RULE_VIOLATIONS = {
    "null_position_explained": (
        "results",
        f"position IS NULL AND NOT {_HAS_OUTCOME_CODE}",
    ),
    "code_has_no_position": (
        "results",
        f"position IS NOT NULL AND {_HAS_OUTCOME_CODE}",
    ),
    "grid_in_range": ("results", "grid NOT BETWEEN 0 AND 25"),
    "pit_mean_present": (
        "results LEFT JOIN pit_means USING (constructor_id, year)",
        "position IS NOT NULL AND grid <> 0 AND year > 2010 AND avg_pit_stop_duration IS NULL",
    ),
    "duration_present": ("stops", "milliseconds IS NULL"),
    "no_stops_in_2010": ("stops", "year = 2010"),
    "duration_matches": (
        "stops",
        f"""regexp_full_match(duration, {DECIMAL_PATTERN})
        AND abs(TRY_CAST(duration AS DECIMAL(30, 12)) * 1000 - milliseconds) > 0.5""",
    ),
}

TABLE_RULE_CHECKS = STUDY_CTES + " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS checked_rows, count(*) FILTER ({violation}) AS failed_rows,
        checked_rows > 0 AND failed_rows = 0 AS passed
    FROM {source}"""
    for name, (source, violation) in _RULE_VIOLATIONS.items()
)

JOIN_INTEGRITY_REPORT = " UNION ALL ".join(
    f"""(WITH parents AS (SELECT {", ".join(key)}, count(*) AS n FROM {parent} GROUP BY ALL)
    SELECT '{name}' AS link_name, count(*) AS child_rows, count(*) FILTER (n IS NULL) AS orphan_rows,
        count(*) FILTER (n > 1) AS multiplied_rows, (SELECT count(*) FROM parents WHERE n > 1) AS repeated_parent_keys,
        coalesce(sum(n), 0)::BIGINT AS joined_rows, orphan_rows = 0 AND multiplied_rows = 0 AS passed
    FROM {child} LEFT JOIN parents USING ({", ".join(key)}))"""
    for name, (child, parent, key) in FOREIGN_KEYS.items()
)
