"""DuckDB reference SQL for the profiling queries."""

from collections.abc import Sequence

from gustline.queries.inputs_sql import (
    PRIOR_PREDICTIONS,
    FARM,
    FARM_COLUMNS,
    FARM_HOUR,
    FEATURED,
    HOURS,
    HOURS_WITH_PREDICTION,
    SUBSETS,
    format_each,
)

_RAW_MEASURES = ["u", "v", "ws", "wd", "wp"]
_EXPLORED_COLUMNS = "hour ws wd_sin wd_cos side ws_wd_cos ws_frac ws_log ws_med24 ws_l3 ws_l12 wp".split()
_CORRELATION_EXPR = "CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END"


def _cells(source: str, columns: Sequence[str] | None = None) -> str:
    """Build the `cells` CTE, unpivoting `columns` (default: all non-key columns) to a row per farm, hour and column."""
    columns_expr = (
        f"COLUMNS(* EXCLUDE ({FARM_HOUR}))"
        if columns is None
        else f"COLUMNS({list(columns)})"
    )
    return f"""cells AS (
    FROM (SELECT {FARM_HOUR}, {columns_expr}::DOUBLE FROM {source}) UNPIVOT INCLUDE NULLS (value FOR measure IN ({columns_expr}))
)"""


def _pairs(column_order: Sequence[str] | None = None) -> str:
    """Build the `pairs` CTE: values `a` and `b` per row and column pair, both null if either is missing."""
    sort_key = (
        "{0}.measure"
        if column_order is None
        else f"list_position({list(column_order)}, {{0}}.measure)"
    )
    return f"""pairs AS (
    SELECT {FARM}, one.measure AS x, other.measure AS y,
           if(other.value IS NULL, NULL, one.value) AS a, if(one.value IS NULL, NULL, other.value) AS b
    FROM cells one JOIN cells other USING ({FARM_HOUR}) WHERE {sort_key.format("one")} < {sort_key.format("other")}
)"""


def _box_stats_ctes(source: str, group_keys: str) -> str:
    return f"""quartiles AS (
    SELECT {group_keys}, count(value) AS n_values, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM {source} GROUP BY ALL HAVING n_values > 0
), placed AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS is_near
    FROM {source} JOIN quartiles USING ({group_keys})
), boxes AS (
    SELECT {group_keys}, n_values, q1, median, q3,
           least(min(value) FILTER (is_near), q1) AS whisker_low,
           greatest(max(value) FILTER (is_near), q3) AS whisker_high,
           median - 1.57 * (q3 - q1) / sqrt(n_values) AS notch_low,
           median + 1.57 * (q3 - q1) / sqrt(n_values) AS notch_high,
           count(*) FILTER (NOT is_near) AS n_outliers
    FROM placed GROUP BY {group_keys}, n_values, q1, median, q3
)"""


EXPLORATORY_REPORT = f"""
WITH {FEATURED}, {SUBSETS}, {_cells("train", _EXPLORED_COLUMNS)}, {_pairs(_EXPLORED_COLUMNS)}, standardised AS (
    SELECT measure, (value - centre) / deviation AS value
    FROM cells JOIN (
        SELECT measure, avg(value) AS centre, stddev_samp(value) AS deviation
        FROM cells GROUP BY measure HAVING min(value) < max(value)
    ) USING (measure)
), {_box_stats_ctes("standardised", "measure")}
SELECT 'corr' AS section, coalesce(windfarm, 'all') AS category, y AS feature, x AS item,
       round({_CORRELATION_EXPR}, 2) AS value
FROM pairs GROUP BY x, y, ROLLUP (windfarm)
UNION ALL
SELECT 'box', 'all', measure, item, value
FROM (SELECT * EXCLUDE (n_values, n_outliers), n_outliers::DOUBLE AS outliers FROM boxes)
UNPIVOT (value FOR item IN (COLUMNS(* EXCLUDE (measure))))
"""

CORRELATION_ALL_FEATURES = f"""
WITH {FEATURED}, {SUBSETS}, {_cells("train")}, {_pairs()}
SELECT x, y, count(a) AS n_pairs, {_CORRELATION_EXPR} AS correlation FROM pairs GROUP BY x, y
"""

CORRELATION_BY_FARM = f"""
WITH {HOURS}, {_cells("archived")}, {_pairs(["hors", *_RAW_MEASURES])}
SELECT {FARM}, x, y, count(a) AS n_pairs, round({_CORRELATION_EXPR}, 2) AS correlation FROM pairs GROUP BY {FARM}, x, y
"""

BOX_STATISTICS = f"WITH {HOURS}, {_cells('archived', _RAW_MEASURES)}, {_box_stats_ctes('cells', f'{FARM}, measure')} FROM boxes"

PAIR_REGRESSIONS = f"""
WITH {HOURS}, {_cells("archived", _RAW_MEASURES)}, {_pairs(_RAW_MEASURES)}
SELECT windfarm, x, y, count(a) AS n_pairs,
       {format_each("CASE WHEN min(a) < max(a) THEN regr_{0}(b, a) END AS {0}", "slope", "intercept")},
       min(a) AS x_min, max(a) AS x_max
FROM pairs GROUP BY windfarm, x, y
"""

PREDICTIVE_POWER_BY_FARM = f"""
WITH {HOURS}, binned AS (
    SELECT {FARM}, x, wp, day(valid_at) % 2 AS fold, median(wp) OVER predictor AS overall,
           10 * (rank() OVER (predictor ORDER BY value) - 1) // count(*) OVER predictor AS bin
    FROM archived UNPIVOT (value FOR x IN (u, v, ws, wd)) WHERE wp IS NOT NULL
    WINDOW predictor AS (PARTITION BY {FARM}, x)
), steps AS (
    SELECT {FARM}, x, bin, 1 - binned.fold AS fold, median(wp) AS height
    FROM binned GROUP BY {FARM}, x, bin, binned.fold
)
SELECT {FARM}, x, count(*) AS n_rows, avg(abs(wp - coalesce(height, overall))) AS model_mae,
       avg(abs(wp - overall)) AS baseline_mae,
       CASE WHEN baseline_mae > 0 THEN greatest(0, 1 - model_mae / baseline_mae) ELSE 0 END AS score
FROM binned LEFT JOIN steps USING ({FARM}, x, bin, fold) GROUP BY {FARM}, x
"""

PREDICTION_ERRORS = f"""
WITH {HOURS_WITH_PREDICTION}
SELECT {FARM}, count(wp) AS n_metered, count(wp - prediction) AS n_compared,
       avg(abs(wp - prediction)) AS mae, avg((wp - prediction) ** 2) AS mse
FROM compared GROUP BY {FARM}
"""

PREDICTION_SUMMARY = f"""
WITH {PRIOR_PREDICTIONS}
SELECT {FARM}, count(*) AS n_predictions, min(valid_at) AS first_at, max(valid_at) AS last_at
FROM earlier UNPIVOT (wp FOR windfarm IN ({", ".join(FARM_COLUMNS)})) GROUP BY {FARM}
"""
