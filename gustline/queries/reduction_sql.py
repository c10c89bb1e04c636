"""DuckDB reference SQL for the forecast reduction queries."""

from gustline.queries.inputs_sql import (
    CANDIDATES,
    FARM,
    FARM_HOUR,
    FORECASTS,
    IN_PERIOD,
    MERGED,
    REDUCED,
    SERIES_WINDOW,
)


def _thinned_cte(source: str) -> str:
    return f"""thinned AS (
    SELECT *, ((dense_rank() OVER ({SERIES_WINDOW}) - 1) % 84)::INT AS cycle_position FROM {source} WHERE {IN_PERIOD}
    QUALIFY hors > CASE WHEN cycle_position >= 72 THEN 36 WHEN cycle_position >= 60 THEN 24
                        WHEN cycle_position >= 48 THEN 12 ELSE 0 END
)"""


def _aggregate_exprs(agg_func: str) -> str:
    exprs = {
        "u": "u",
        "v": "v",
        "ws": "ws",
        "wd_sin": "sin(radians(wd))",
        "wd_cos": "cos(radians(wd))",
    }
    return ", ".join(
        [
            "count(*)::INT AS n_forecasts",
            *(f"{agg_func}({expr}) AS {name}" for name, expr in exprs.items()),
        ]
    )


AGGREGATE_WEATHER = f"WITH {REDUCED} SELECT * FROM reduced"

AGGREGATE_WEATHER_MEAN = f"""
WITH {MERGED}, {_thinned_cte("merged")}
SELECT {FARM_HOUR}, cycle_position, {_aggregate_exprs("mean")}, wp FROM thinned GROUP BY {FARM_HOUR}, cycle_position, wp
"""

AGGREGATE_WEATHER_SITE_DATES = f"""
WITH {CANDIDATES}
SELECT {FARM_HOUR}, 'known' AS pick, hors, u, v, ws, wd, wp
FROM candidates SEMI JOIN (FROM merged WHERE wp IS NOT NULL) USING (site_id, valid_at) WHERE forecast_order = 3
UNION ALL
SELECT {FARM_HOUR}, 'missing', hors, u, v, ws, wd, wp
FROM candidates SEMI JOIN (FROM merged WHERE wp IS NULL) USING (site_id, valid_at) WHERE is_freshest
"""

FRESHEST_FORECAST = f"""
WITH {FORECASTS}
SELECT {FARM_HOUR}, hors, u, v, ws, wd FROM forecasts WHERE ws IS NOT NULL
QUALIFY hors = min(hors) OVER (PARTITION BY {FARM_HOUR})
"""

FORECASTS_BY_ORDER = f"""
WITH {CANDIDATES} SELECT {FARM_HOUR}, forecast_order, hors, u, v, ws, wd, wp FROM candidates WHERE forecast_order < 4
"""

_PIVOT_EXPRS = ", ".join(
    f"list(coalesce({name}, 0) ORDER BY hors DESC)[{index + 1}] AS {name}_{index}"
    for name in ("u", "v", "ws", "wd")
    for index in range(4)
)

WIDE_FORECASTS = f"""
WITH {FORECASTS} SELECT {FARM_HOUR}, count(*)::INT AS n_forecasts, {_PIVOT_EXPRS} FROM forecasts GROUP BY {FARM_HOUR}
"""

AVERAGE_FORECASTS = f"""
WITH {FORECASTS}
SELECT {FARM_HOUR}, 'mean' AS statistic, {_aggregate_exprs("mean")} FROM forecasts GROUP BY {FARM_HOUR}
UNION ALL
SELECT {FARM_HOUR}, 'median', {_aggregate_exprs("median")} FROM forecasts GROUP BY {FARM_HOUR}
"""

THIN_FORECAST_HISTORY = f"""
WITH {FORECASTS}, {_thinned_cte("forecasts")} SELECT {FARM_HOUR}, hors, u, v, ws, wd, cycle_position FROM thinned
"""

PAD_FORECAST_TAIL = f"""
WITH {FORECASTS}, kept AS (FROM forecasts WHERE {IN_PERIOD}), cutoffs(pad, cutoff) AS (
    VALUES (1, TIMESTAMP '2012-06-23 13:00'), (2, TIMESTAMP '2012-06-24 01:00'), (3, TIMESTAMP '2012-06-24 13:00')
)
SELECT {FARM_HOUR}, hors, u, v, ws, wd, 0 AS pad FROM kept
UNION ALL
SELECT {FARM_HOUR}, (row_number() OVER (PARTITION BY {FARM}, pad ORDER BY valid_at))::INT, 0, 0, 0, 0, pad
FROM (SELECT DISTINCT {FARM_HOUR} FROM kept) JOIN cutoffs ON valid_at >= cutoff
"""

COMPARE_REDUCTION_STRATEGIES = f"""
WITH {CANDIDATES}, usable AS (
    FROM candidates WHERE wp IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {FARM_HOUR}) >= 4
), speeds AS (
    SELECT {FARM_HOUR}, wp, 'order_' || forecast_order AS strategy, ws FROM usable WHERE forecast_order < 4
    UNION ALL SELECT {FARM_HOUR}, wp, 'fresh', ws FROM usable WHERE is_freshest
    UNION ALL SELECT {FARM_HOUR}, wp, 'mean', avg(ws) FROM usable GROUP BY {FARM_HOUR}, wp
)
SELECT {FARM}, strategy, count(*) AS n_hours,
       CASE WHEN min(ws) < max(ws) AND min(wp) < max(wp) THEN corr(ws, wp) END AS correlation
FROM speeds GROUP BY {FARM}, strategy
"""
