"""DuckDB reference SQL for the example queries with user-defined operations."""

from gustline.queries.inputs_sql import (
    FARM,
    FARM_HOUR,
    FORECASTS,
    HOURS,
    SERIES_WINDOW,
    clamp,
)

CUSTOM_STRATEGIES = f"""
WITH {FORECASTS}, reduced AS (
    SELECT {FARM_HOUR}, count(*)::INT AS n_forecasts, sum(ws / hors) / sum(1 / hors) AS ws
    FROM forecasts WHERE ws IS NOT NULL GROUP BY {FARM_HOUR}
), farms AS (SELECT {FARM}, avg(ws) AS centre, 3 * stddev_pop(ws) AS margin FROM reduced GROUP BY {FARM})
SELECT reduced.*, {clamp("ws", "centre - margin", "centre + margin")} AS ws_clipped
FROM reduced JOIN farms USING ({FARM})
"""

CUSTOM_FEATURE_SPEC = f"""
WITH {HOURS}, loads AS (
    SELECT {FARM_HOUR}, ({clamp("ws", "0", "12")} / 12) ** 3 AS ws_load, sqrt(u * u + v * v) AS u_v_norm FROM archived
), slopes AS (
    SELECT *, (ws_load - lag(ws_load, 3) OVER ({SERIES_WINDOW})) / 3 AS ws_load_d1s3 FROM loads
)
SELECT *, CASE WHEN count(ws_load_d1s3) OVER day = 24 THEN list_avg(list_sort(list(ws_load_d1s3) OVER day)[3:22]) END
          AS ws_load_d1s3_trim24
FROM slopes WINDOW day AS ({SERIES_WINDOW} ROWS 23 PRECEDING) QUALIFY row_number() OVER ({SERIES_WINDOW}) > 27
"""
