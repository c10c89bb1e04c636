"""DuckDB reference SQL for the feature queries."""

from gustline.queries.inputs_sql import (
    CANDIDATES,
    FARM,
    FARM_HOUR,
    FEATURED,
    FEATURED_FROM_RAW,
    HOURS,
    HOURS_WITH_PREDICTION,
    SERIES_WINDOW,
    SUBSETS,
    clipped,
    cp_exp,
    difference,
    format_each,
    featured,
    finite_or_null,
    rolling,
    sector,
)

_ANGLES = f"{HOURS}, angles AS (SELECT *, sin(radians(wd)) AS wd_sin, cos(radians(wd)) AS wd_cos FROM archived)"


def _build_hourly_query(*columns: str, skip: int = 0) -> str:
    return f"""
WITH {_ANGLES}
SELECT {FARM_HOUR}, {", ".join(columns)} FROM angles
WINDOW series AS ({SERIES_WINDOW}) QUALIFY row_number() OVER series > {skip}
"""


def _exponential_smoothing_sql(column: str) -> str:
    """Build a CTE with the exponentially weighted mean at each non-null row; weights underflow after 3,400 rows."""
    return f"""{column}_means AS (
    SELECT {FARM}, position,
           list(({column}, position)::STRUCT(x DOUBLE, place BIGINT)) OVER (
               PARTITION BY {FARM} ORDER BY position RANGE 3400 PRECEDING) AS past,
           list_sum([p.x * 0.8 ** (position - p.place) FOR p IN past])
               / list_sum([0.8 ** (position - p.place) FOR p IN past]) AS {column}_smth
    FROM numbered WHERE {column} IS NOT NULL
)"""


CREATE_FEATURES = f"WITH {FEATURED} SELECT * FROM featured"

SPLIT_TRAIN_PREDICT = f"WITH {FEATURED}, {SUBSETS} SELECT * FROM subsets"

RAW_TO_TRAIN_PREDICT = f"WITH {FEATURED_FROM_RAW}, {SUBSETS} SELECT * FROM subsets"

FEATURES_BY_FORECAST_ORDER = f"""
WITH {CANDIDATES}, first_four AS (FROM candidates WHERE forecast_order < 4),
     {clipped("first_four", f"forecast_order, {FARM}")}, {featured(f"forecast_order, {FARM}")}
SELECT * FROM featured WHERE wp IS NOT NULL
"""

CALENDAR_FEATURES = _build_hourly_query(
    format_each("{0}(valid_at)::INT AS {0}", "hour", "day", "week", "month")
)

_FORMULAS = {
    "ws_pr3": "ws ** 3",
    "ws_sqrt": "sqrt(ws)",
    "ws_frac": "1 / (ws + 1)",
    "ws_log": "ln(ws + 1)",
    "ws_exp": "exp(ws)",
    "u_sigmoid": "1 / (1 + exp(-u))",
    "ws_exp_sqrt": "exp(sqrt(ws))",
    "wd_sin": "sin(radians(wd))",
    "wd_cos40": "cos(radians(wd + 40))",
    "wd_sin_40": "sin(asin(sin(radians(wd))) + radians(40))",
}

MATH_FEATURES = _build_hourly_query(
    *(f"{finite_or_null(formula)} AS {name}" for name, formula in _FORMULAS.items())
)

DIRECTION_SECTORS = _build_hourly_query(
    "wd",
    f"{sector(12)} AS side",
    "'d' || side AS side_label",
    f"'d' || {sector(6)} AS side6_label",
)

INTERACTION_FEATURES = _build_hourly_query(
    "ws * wd_sin AS ws_wd_sin",
    "wd_cos * wd_sin AS wd_cos_wd_sin",
    "u + v AS u_v",
    *(
        f"{cp_exp(component)} AS ws_{component}_cp_exp"
        for component in ("wd_sin", "wd_cos")
    ),
)

LAG_FEATURES = _build_hourly_query(
    *(
        format_each(template, 1, 2, 3, 4)
        for column in ("ws", "wd_sin")
        for template in (
            f"lag({column}, {{0}}) OVER series AS {column}_l{{0}}",
            f"{column} - {column}_l{{0}} AS {column}_ld{{0}}",
        )
    )
)

FINITE_DIFFERENCES = _build_hourly_query(
    difference("ws", 1, 1),
    difference("ws", 3, 1),
    difference("ws", 3, 2),
    difference("wd_sin", 3, 1),
    difference("wd_sin", 3, 3),
)

ROLLING_FEATURES = _build_hourly_query(
    *(f"{rolling('avg', 'ws', n)} AS ws_mean{n}" for n in (3, 8, 12)),
    *(f"{rolling('median', 'wd_sin', n)} AS wd_sin_med{n}" for n in (3, 8, 12)),
    *(
        f"{rolling(agg_func, 'ws', n)} AS ws_{agg_func}{n}"
        for agg_func, n in (("min", 24), ("max", 24), ("sum", 168))
    ),
)

SHIFTED_ROLLING_FEATURES = _build_hourly_query(
    f"{rolling('avg', 'ws', 24, 8)} AS ws_rol8a24",
    f"{rolling('stddev_pop', 'u', 24, 8)} AS u_rol8a24",
    skip=32,
)

SMOOTH_EXPONENTIAL = f"""
WITH {_ANGLES}, numbered AS (SELECT *, row_number() OVER ({SERIES_WINDOW}) AS position FROM angles),
     {_exponential_smoothing_sql("ws")}, {_exponential_smoothing_sql("wd_sin")}
SELECT {FARM_HOUR}, ws_smth, wd_sin_smth
FROM numbered ASOF LEFT JOIN ws_means USING ({FARM}, position) ASOF LEFT JOIN wd_sin_means USING ({FARM}, position)
"""

_ROLLING_MEANS = [*(rolling("avg", "ws", 2**level) for level in range(5)), "0"]

DECOMPOSE_BANDS = _build_hourly_query(
    "ws",
    *(
        f"CASE WHEN {_ROLLING_MEANS[4]} IS NOT NULL THEN {_ROLLING_MEANS[i]} - {_ROLLING_MEANS[i + 1]} END AS ws_decomp_{i}"
        for i in range(5)
    ),
)

ATTACHED_TARGET_FEATURES = f"""
WITH {HOURS_WITH_PREDICTION}, filled AS (SELECT *, coalesce(wp, prediction) AS wp_pred FROM compared)
SELECT {FARM_HOUR}, wp, {format_each("lag(wp_pred, {0}) OVER series AS wp_pred_l{0}", 3, 24)},
       {rolling("avg", "wp_pred", 24, 8)} AS wp_pred_rol8a24
FROM filled WINDOW series AS ({SERIES_WINDOW}) QUALIFY row_number() OVER series > 32
"""
