"""DuckDB SQL equivalents of the result file validation, upsert, refresh and dashboard queries."""

from lapledger.queries.shared_sql import (
    DECIMAL_PATTERN,
    STUDY_CTES,
    teammate_gaps_sql,
    parse_integer_sql,
)
from lapledger.sources.schemas import KEYED_RESULT_SCHEMA, RAW_SCHEMAS

_EXPECTED_COLUMNS = str(RAW_SCHEMAS["race_results"].names)
_VALUE_COLUMNS = KEYED_RESULT_SCHEMA.names
_REQUIRED_COLUMNS = (
    "result_id",
    "race_id",
    "driver_id",
    "constructor_id",
    "grid",
    "points",
    "status_id",
)


def _cast_column_sql(name: str) -> str:
    field_expr = f"fields[list_position(names, '{name}')]"
    if name == "points":
        return f"CASE WHEN regexp_full_match({field_expr}, {DECIMAL_PATTERN}) THEN TRY_CAST({field_expr} AS DOUBLE) END"
    if name == "position_text":
        return rf"nullif(nullif({field_expr}, ''), '\N')"
    return parse_integer_sql(field_expr)


DELIVERY_CTES = rf"""{STUDY_CTES},
file_lines AS (
    SELECT file_id, issued_at, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
    FROM (SELECT *, [line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n')
                     IF line <> ''] AS lines
          FROM result_files)),
file_fields AS (
    SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM file_lines),
headers AS (SELECT file_id, fields AS names FROM file_fields WHERE record_no = 0),
parsed AS (
    SELECT file_id, issued_at, record_no, names, fields, {", ".join(f"{_cast_column_sql(name)} AS {name}" for name in _VALUE_COLUMNS)}
    FROM file_fields JOIN headers USING (file_id) WHERE record_no > 0),
records AS (
    SELECT *, CASE WHEN NOT list_has_all(names, {_VALUE_COLUMNS}) THEN 'missing_column'
                   WHEN len(fields) <> len(names) THEN 'field_count'
                   WHEN {" OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS)} THEN 'bad_value'
                   ELSE 'ok' END AS verdict
    FROM parsed),
winners AS (
    SELECT {", ".join(_VALUE_COLUMNS)}, file_id AS source_file_id, count(*) OVER (PARTITION BY result_id) AS versions
    FROM records WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY issued_at DESC, file_id DESC, record_no DESC) = 1),
merged AS (
    SELECT * EXCLUDE (versions) FROM winners
    UNION ALL SELECT *, NULL FROM typed_results WHERE result_id NOT IN (SELECT result_id FROM winners))
"""

RESULT_FILES_SCHEMA_CHECK = f"""{DELIVERY_CTES}
SELECT file_id, record_count, [name FOR name IN {_EXPECTED_COLUMNS} IF NOT list_contains(names, name)] AS missing_columns,
       [name FOR name IN names IF NOT list_contains({_EXPECTED_COLUMNS}, name)] AS extra_columns,
       places = list_sort(list_distinct(places)) AS in_order, record_count > 0 AND names = {_EXPECTED_COLUMNS} AS passed
FROM (SELECT *, [list_position({_EXPECTED_COLUMNS}, name) FOR name IN names IF list_contains({_EXPECTED_COLUMNS}, name)] AS places
      FROM (SELECT file_id, coalesce(max(record_no), 0) AS record_count, coalesce(any_value(names), []) AS names
            FROM result_files LEFT JOIN file_lines USING (file_id) LEFT JOIN headers USING (file_id)
            GROUP BY file_id))"""

RESULT_FILES_UPSERT = f"{DELIVERY_CTES} SELECT * FROM merged"

TEAMMATE_GAP_REFRESH = f"""{DELIVERY_CTES},
merged_starts AS (
    SELECT * FROM merged JOIN study_races USING (race_id) WHERE coalesce(position_text, '') NOT IN ('W', 'F', 'E'))
SELECT new.*, old.teammate_gap AS previous_gap,
       CASE WHEN old.teammate_gap IS NULL THEN 'new'
            WHEN new.points_high = old.points_high AND new.points_low = old.points_low THEN 'same'
            ELSE 'changed' END AS change_kind
FROM ({teammate_gaps_sql("merged_starts")}) new LEFT JOIN gaps old USING (constructor_id, year)"""

RESULTS_DASHBOARD_EXTRACT = f"""{STUDY_CTES}
SELECT result_id, results.year, era, races.name AS race_name, circuits.name AS circuit_name,
       forename || ' ' || surname AS driver_name, constructors.name AS constructor_name, grid, position, points,
       coalesce(n, 0) AS service_stops, mean_pit_seconds
FROM results JOIN races USING (race_id, circuit_id) LEFT JOIN circuits USING (circuit_id)
LEFT JOIN drivers USING (driver_id) LEFT JOIN constructors USING (constructor_id)
LEFT JOIN (SELECT race_id, driver_id, count(*) AS n, avg(duration_seconds) AS mean_pit_seconds
           FROM service GROUP BY ALL) USING (race_id, driver_id)"""
