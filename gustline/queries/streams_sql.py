"""DuckDB reference SQL for upload validation and the final output of the streams that don't use a model."""

from gustline.models.settings import STANDARD_INPUTS
from gustline.queries.deliveries_sql import MERGE_DATA
from gustline.queries.inputs_sql import (
    FARM_HOUR,
    FORECASTS,
    HOURS,
    SERIES_WINDOW,
    difference,
    format_each,
    rolling,
)

VALIDATE_UPLOADS = f"""
WITH files AS (
    SELECT upload_id, site_id, file_name,
           [line FOR line IN string_split(replace(coalesce(body, ''), chr(13) || chr(10), chr(10)), chr(10))
            IF line <> ''] AS lines,
           string_split(lines[1], ',') AS names, greatest(len(lines) - 1, 0)::INT AS n_lines
    FROM (SELECT DISTINCT * FROM score_uploads)
), data_lines AS (
    SELECT upload_id, names, unnest(range(1, n_lines + 1)) AS line_no, string_split(unnest(lines[2:]), ',') AS fields
    FROM files
), cells AS (
    SELECT upload_id, line_no, len(fields) = len(names) AS fits,
           fields[list_position(names, unnest({list(STANDARD_INPUTS)}))] AS cell
    FROM data_lines
), faults AS (
    SELECT upload_id, min(line_no)::INT AS line_no FROM cells
    WHERE NOT (fits AND regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false))
    GROUP BY upload_id
)
SELECT upload_id, site_id, n_lines,
       CASE WHEN file_name IS NULL OR NOT ends_with(file_name, '.csv') THEN 'not_csv' WHEN n_lines = 0 THEN 'empty'
            WHEN NOT list_has_all(names, {["windfarm", *STANDARD_INPUTS]}) THEN 'missing_columns'
            WHEN line_no IS NOT NULL THEN 'bad_line' ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'bad_line' THEN line_no END AS first_bad_line
FROM files LEFT JOIN faults USING (upload_id)
"""

STREAM_FRESHEST_FORECAST = f"""
WITH {FORECASTS}
SELECT {FARM_HOUR}, hors, u, v, ws, wd, line_id FROM forecasts WHERE ws IS NOT NULL
QUALIFY hors = min(hors) OVER (PARTITION BY {FARM_HOUR})
"""

STREAM_MERGE_DATA = MERGE_DATA

STREAM_SERIES_FEATURES = f"""
WITH {HOURS}
SELECT {FARM_HOUR}, ws, {format_each("lag(ws, {0}) OVER series AS ws_l{0}", 3, 24)}, {difference("ws", 2, 3)},
       {rolling("median", "ws", 24)} AS ws_med24, {rolling("stddev_pop", "ws", 168)} AS ws_std168
FROM archived WINDOW series AS ({SERIES_WINDOW}) QUALIFY row_number() OVER series > 168
"""
