"""DuckDB SQL equivalents of the modeling frame and feature encoding queries."""

from lapledger.queries.shared_sql import STUDY_CTES

MODELING_FRAME = f"{STUDY_CTES} SELECT * FROM frame"

FEATURE_CARDINALITY = STUDY_CTES + " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, count(*) AS levels, coalesce(max(n), 0) AS largest_level_rows,
        coalesce(sum(n), 0)::BIGINT AS frame_rows
    FROM (SELECT count(*) AS n FROM frame GROUP BY {feature})"""
    for feature in ("constructor_id", "circuit_id", "era")
)

ONE_HOT_FEATURES = f"""{STUDY_CTES}
SELECT result_id, 2 + teams + circuits + eras AS width, grid::DOUBLE AS grid, avg_pit_stop_duration,
       [1 + team_no, 1 + teams + circuit_no, 1 + teams + circuits + era_no] AS hot_slots, position::DOUBLE AS label
FROM (SELECT *, max(team_no) OVER () AS teams, max(circuit_no) OVER () AS circuits, max(era_no) OVER () AS eras
      FROM (SELECT *, dense_rank() OVER (ORDER BY constructor_id) AS team_no,
                   dense_rank() OVER (ORDER BY circuit_id) AS circuit_no, dense_rank() OVER (ORDER BY era) AS era_no
            FROM frame))"""

FRAME_BEFORE_DROP = f"""{STUDY_CTES}
SELECT year, grid, avg_pit_stop_duration, constructor_id, circuit_id, era, position
FROM finishers LEFT JOIN pit_means USING (constructor_id, year)"""

RECORDED_SIZE_CHECKS = f"""{STUDY_CTES}
SELECT *, observed = expected AS passed
FROM (SELECT unnest(['rows_before_drop', 'rows_after_drop', 'feature_count', 'train_rows', 'test_rows']) AS check_name,
             unnest([(SELECT count(*) FROM finishers), n, width, n - (n + 4) // 5, (n + 4) // 5]) AS observed,
             unnest([5337, 4990, 64, 3992, 998])::BIGINT AS expected
      FROM (SELECT count(*) AS n,
                   2 + count(DISTINCT constructor_id) + count(DISTINCT circuit_id) + count(DISTINCT era) AS width
            FROM frame))"""
