"""DuckDB reference SQL for the ingestion and data quality queries."""

from gustline.queries.inputs_sql import (
    PRIOR_PREDICTIONS,
    FARM,
    FARM_COLUMNS,
    FARM_HOUR,
    FORECASTS,
    HOURS,
    IN_PERIOD,
    MERGED,
    READINGS,
    REQUESTED_HOURS,
    parse_hour_code,
)

MERGE_DATA = f"WITH {MERGED} SELECT * FROM merged"

QUARANTINE_RAW_ROWS = f"""
WITH raw_lines AS (
    SELECT 'wind_forecasts' AS source_table, line_id AS row_id, site_id, issue_date AS raw_date, hors
    FROM wind_forecasts
    UNION SELECT 'power_wide', line_id, site_id, valid_date, 1 FROM power_wide
    UNION SELECT 'test_hours', test_id, site_id, valid_date, 1 FROM test_hours
)
SELECT source_table, row_id, site_id, raw_date,
       CASE WHEN raw_date IS NULL THEN 'missing_date' WHEN {parse_hour_code("raw_date")} IS NULL THEN 'bad_date'
            WHEN hors IS NULL THEN 'missing_lead' WHEN hors NOT BETWEEN 1 AND 48 THEN 'bad_lead' END AS reason
FROM raw_lines WHERE reason IS NOT NULL
"""

PARSE_TEST_HOURS = f"SELECT test_id, site_id, {parse_hour_code('valid_date')} AS valid_at FROM test_hours"

UNPIVOT_POWER = f"""
WITH {READINGS}
SELECT {FARM_HOUR}, wp FROM readings UNPIVOT INCLUDE NULLS (wp FOR windfarm IN ({", ".join(FARM_COLUMNS)}))
"""

CHECK_FORECAST_CYCLES = f"""
WITH {FORECASTS}, per_hour AS (SELECT {FARM_HOUR}, count(*) AS n FROM forecasts WHERE {IN_PERIOD} GROUP BY ALL)
SELECT {FARM}, sum(n)::BIGINT AS n_forecasts, count(*) AS n_hours,
       count(*) FILTER (n < 4) AS n_short_hours, count(*) FILTER (n > 4) AS n_extra_hours,
       date_diff('hour', min(valid_at), max(valid_at)) + 1 - n_hours AS n_absent_hours,
       (n_forecasts % 336)::INT AS remainder, remainder = 0 AS whole_cycles
FROM per_hour GROUP BY {FARM}
"""

CHECK_DATE_ALIGNMENT = f"""
WITH {HOURS}, {PRIOR_PREDICTIONS}, predicted AS (
    SELECT {FARM_HOUR} FROM earlier UNPIVOT (wp FOR windfarm IN ({", ".join(FARM_COLUMNS)}))
), sides AS (
    SELECT {FARM_HOUR}, archived.site_id IS NOT NULL AS in_table, predicted.site_id IS NOT NULL AS is_predicted
    FROM archived FULL JOIN predicted USING ({FARM_HOUR})
)
SELECT {FARM}, count(*) FILTER (in_table AND is_predicted) AS n_both,
       count(*) FILTER (NOT is_predicted) AS n_only_table, count(*) FILTER (NOT in_table) AS n_only_predicted,
       min(valid_at) FILTER (in_table <> is_predicted) AS first_mismatch_at, n_both = count(*) AS aligned
FROM sides GROUP BY {FARM}
"""

_CONFLICT_COUNT = " + ".join(
    f"(count(DISTINCT coalesce({name}, 'NaN'::DOUBLE)) > 1)::INT"
    for name in FARM_COLUMNS
)

CHECK_REPEATED_TARGETS = f"""
WITH {READINGS}
SELECT site_id, valid_at, count(*) AS n_rows, count(DISTINCT line_id) AS n_lines, {_CONFLICT_COUNT} AS n_conflicting_farms,
       first(line_id ORDER BY received_at DESC, line_id DESC) AS winning_line_id
FROM meter_lines GROUP BY site_id, valid_at HAVING count(*) > 1
"""

CHECK_TEST_COVERAGE = f"""
WITH {FORECASTS}, {REQUESTED_HOURS}, farms AS (SELECT DISTINCT {FARM} FROM forecasts), covered AS (
    SELECT {FARM_HOUR}, min(hors) AS hors FROM forecasts WHERE ws IS NOT NULL GROUP BY ALL
)
SELECT {FARM}, count(valid_at) AS n_wanted, count(hors) AS n_covered,
       min(valid_at) FILTER (hors IS NULL) AS first_uncovered_at, max(hors) AS worst_lead
FROM farms LEFT JOIN wanted USING (site_id) LEFT JOIN covered USING ({FARM_HOUR})
GROUP BY {FARM}
"""
