"""DuckDB common table expressions (CTEs) for the input datasets shared by several queries.

They read the input tables through views of the same name and favour readability over performance.
"""

import math

FARM = "site_id, windfarm"
FARM_HOUR = "site_id, windfarm, valid_at"
SERIES_WINDOW = f"PARTITION BY {FARM} ORDER BY valid_at"
IN_PERIOD = (
    "valid_at BETWEEN TIMESTAMP '2009-07-02 13:00' AND TIMESTAMP '2012-06-25 00:00'"
)
FARM_COLUMNS = [f"wp{number}" for number in range(1, 7)]


def format_each(template: str, *values: object) -> str:
    """Format the template with each value and join the results with commas."""
    return ", ".join(template.format(value) for value in values)


def nan_to_null(*columns: str) -> str:
    """Build a select list that replaces NaN with null in each column."""
    return format_each("if(isnan({0}), NULL, {0}) AS {0}", *columns)


def finite_or_null(expr: str) -> str:
    """Wrap an expression so that undefined or infinite results become null."""
    return f"try(CASE WHEN isfinite({expr}) THEN {expr} END)"


def parse_hour_code(hour_code: str) -> str:
    """Build an expression that parses a yyyyMMddHH number as a timestamp, or null if it does not round-trip."""
    parsed = f"try_strptime({hour_code}::VARCHAR, '%Y%m%d%H')"
    return f"CASE WHEN {hour_code} >= 1000000000 AND strftime({parsed}, '%Y%m%d%H') = {hour_code}::VARCHAR THEN {parsed} END"


def farm_column_value(wide_table: str) -> str:
    """Build an expression that selects the column of `wide_table` matching each row's farm name."""
    return (
        "CASE windfarm "
        + " ".join(f"WHEN '{name}' THEN {wide_table}.{name}" for name in FARM_COLUMNS)
        + " END"
    )


def clamp(expr: str, lower: str, upper: str) -> str:
    """Build an expression that clamps `expr` between `lower` and `upper`."""
    return f"CASE WHEN {expr} < {lower} THEN {lower} WHEN {expr} > {upper} THEN {upper} ELSE {expr} END"


def sector(n_sectors: int) -> str:
    """Build an expression that bins wd into `n_sectors` compass sectors."""
    width = 360 / n_sectors
    cases = (
        f"WHEN wd > {(i - 0.5) * width} AND wd <= {(i + 0.5) * width} THEN {i}"
        for i in range(1, n_sectors)
    )
    return f"CASE {' '.join(cases)} ELSE 0 END"


def cp_exp(component: str) -> str:
    """Build the power-coefficient-style expression of ws and the sine or cosine of the wind direction."""
    cubic = f"(1 + {component} ** 3)"
    inverse = f"(1 / ws + 1 / {cubic})"
    damping = f"CASE WHEN ws = 0 OR {cubic} = 0 THEN 1 WHEN {inverse} = 0 THEN 0 ELSE exp(-1 / {inverse}) END"
    return finite_or_null(f"(ws - {component} ** 2) * {damping}")


def difference(column: str, order: int, step: int) -> str:
    """Build a backward finite difference over the named window `series`."""
    terms = (
        f"{(-1) ** i * math.comb(order, i)} * lag({column}, {i * step}) OVER series"
        for i in range(order + 1)
    )
    return f"({' + '.join(terms)}) / {step**order} AS {column}_d{order}s{step}"


def rolling(agg_func: str, column: str, window_size: int, shift: int = 0) -> str:
    """Build a rolling aggregate over the named window `series`; null unless the trailing frame is complete."""
    frame = f"OVER (series ROWS BETWEEN {shift + window_size - 1} PRECEDING AND {shift} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {window_size} THEN {agg_func}({column}) {frame} END"


def forecasts(cte_name: str = "forecasts", sort_order: str = "DESC") -> str:
    """Build a CTE with the latest (DESC) or earliest (ASC) valid forecast received per farm, run and lead time."""
    return f"""{cte_name} AS (
    SELECT {FARM}, {parse_hour_code("issue_date")} AS issued_at, hors, issued_at + to_hours(hors) AS valid_at,
           {nan_to_null("u", "v", "ws", "wd")}, line_id, received_at
    FROM wind_forecasts
    WHERE issued_at IS NOT NULL AND hors BETWEEN 1 AND 48
    QUALIFY row_number() OVER (
        PARTITION BY {FARM}, issue_date, hors ORDER BY received_at {sort_order}, line_id {sort_order}) = 1
)"""


def clipped(source_table: str, partition_keys: str = FARM, fitted: str = "true") -> str:
    """Build the `clipped` CTE, which clips u, v and ws to the 5% and 95% quantiles of each series."""
    fit_expr = f"CASE WHEN {fitted} THEN {{0}} END"
    lower, upper = (
        f"quantile_cont({fit_expr}, {q}) OVER (PARTITION BY {partition_keys})"
        for q in (0.05, 0.95)
    )
    clipped_columns = format_each(
        clamp("{0}", lower, upper) + " AS {0}", "u", "v", "ws"
    )
    return f"clipped AS (SELECT * REPLACE ({clipped_columns}) FROM {source_table})"


def featured(partition_keys: str = FARM) -> str:
    """Build the CTEs ending in `featured`, which compute the standard features from `clipped`."""
    speed_columns = ("ws", "ws_wd_sin", "ws_wd_cos")
    window_features = [
        *(
            difference(name, 2, step)
            for name in ("ws", "wd_sin", "wd_cos")
            for step in (1, 3)
        ),
        *(
            f"lag({name}, {k}) OVER series AS {name}_l{k}"
            for name in speed_columns
            for k in (3, 6, 9, 12, 24)
        ),
        *(
            f"{rolling('median', name, n)} AS {name}_med{n}"
            for name in ("ws", "ws_wd_cos")
            for n in (24, 168)
        ),
        *(
            f"{rolling('stddev_pop', name, n)} AS {name}_std{n}"
            for name in speed_columns
            for n in (24, 168)
        ),
    ]
    return f"""row_features AS (
    SELECT {partition_keys}, valid_at, ws, wp, hour(valid_at)::INT AS hour, month(valid_at)::INT AS month,
           sin(radians(wd)) AS wd_sin, cos(radians(wd)) AS wd_cos, {finite_or_null("ln(ws + 1)")} AS ws_log,
           {finite_or_null("1 / (ws + 1)")} AS ws_frac, {finite_or_null("exp(ws)")} AS ws_exp, {sector(12)} AS side
    FROM clipped
), interactions AS (
    SELECT *, {cp_exp("wd_sin")} AS ws_wd_sin_cp_exp, {cp_exp("wd_cos")} AS ws_wd_cos_cp_exp,
           ws * wd_sin AS ws_wd_sin, ws * wd_cos AS ws_wd_cos
    FROM row_features
), featured AS (
    SELECT *, {", ".join(window_features)}
    FROM interactions
    WINDOW series AS (PARTITION BY {partition_keys} ORDER BY valid_at)
    QUALIFY row_number() OVER series > 168
)"""


FORECASTS = forecasts()

READINGS = f"""meter_lines AS (
    SELECT site_id, {parse_hour_code("valid_date")} AS valid_at, {nan_to_null(*FARM_COLUMNS)}, line_id, received_at
    FROM power_wide WHERE valid_at IS NOT NULL
), readings AS (
    SELECT * FROM meter_lines
    QUALIFY row_number() OVER (PARTITION BY site_id, valid_at ORDER BY received_at DESC, line_id DESC) = 1
)"""

MERGED = f"""{FORECASTS}, {READINGS}, merged AS (
    SELECT {FARM_HOUR}, hors, u, v, ws, wd, {farm_column_value("readings")} AS wp
    FROM forecasts LEFT JOIN readings USING (site_id, valid_at)
    WHERE {IN_PERIOD}
)"""

CANDIDATES = f"""{MERGED}, candidates AS (
    SELECT *, (row_number() OVER (PARTITION BY {FARM_HOUR} ORDER BY hors DESC) - 1)::INT AS forecast_order,
           hors = min(hors) OVER (PARTITION BY {FARM_HOUR}) AS is_freshest
    FROM merged WHERE ws IS NOT NULL
)"""

REDUCED = f"""{CANDIDATES}, reduced AS (
    SELECT {FARM_HOUR}, hors, u, v, ws, wd, wp FROM candidates
    WHERE CASE WHEN wp IS NULL THEN is_freshest ELSE forecast_order = 3 END
)"""

REQUESTED_HOURS = f"""wanted AS (
    SELECT DISTINCT site_id, {parse_hour_code("valid_date")} AS valid_at FROM test_hours WHERE valid_at IS NOT NULL
)"""

HOURS = f"archived AS (SELECT DISTINCT {FARM_HOUR}, hors, {nan_to_null('u', 'v', 'ws', 'wd', 'wp')} FROM farm_hours)"

PRIOR_PREDICTIONS = f"earlier AS (SELECT DISTINCT site_id, valid_at, {nan_to_null(*FARM_COLUMNS)} FROM prior_predictions)"

HOURS_WITH_PREDICTION = f"""{HOURS}, {PRIOR_PREDICTIONS}, compared AS (
    SELECT archived.*, {farm_column_value("earlier")} AS prediction FROM archived LEFT JOIN earlier USING (site_id, valid_at)
)"""

FEATURED = f"{HOURS}, {clipped('archived')}, {featured()}"

FEATURED_FROM_RAW = f"{REDUCED}, {clipped('reduced')}, {featured()}"

SUBSETS = f"""train AS (
    SELECT * FROM featured WHERE wp IS NOT NULL AND {IN_PERIOD}
), predict AS (
    SELECT * FROM featured WHERE wp IS NULL AND {IN_PERIOD} AND valid_at >= TIMESTAMP '2011-01-01 01:00'
), subsets AS (
    SELECT 'train' AS subset, * FROM train UNION ALL SELECT 'predict', * FROM predict
)"""
