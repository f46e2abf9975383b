"""DuckDB SQL for race attrition. Significance tests are omitted because SQL lacks the required distributions."""

from lapledger.queries.shared_sql import STUDY_CTES

RACE_ATTRITION = f"""{STUDY_CTES}
SELECT *, flagged_entries <= median_flagged AS low_attrition
FROM (SELECT *, median(flagged_entries) OVER () AS median_flagged
      FROM (SELECT race_id, year, count(*) AS entries, count(*) FILTER (status_id <> 1) AS flagged_entries
            FROM results GROUP BY race_id, year))"""
