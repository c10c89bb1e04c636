"""DuckDB reference SQL for the clipping, imputation and row selection queries."""

from gustline.queries.inputs_sql import (
    FARM,
    FARM_HOUR,
    HOURS,
    HOURS_WITH_PREDICTION,
    IN_PERIOD,
    REQUESTED_HOURS,
    clipped,
    format_each,
    clamp,
)

CLIP_OUTLIERS = f"WITH {HOURS}, {clipped('archived')} SELECT * FROM clipped"

CLIP_FITTED_ON_KNOWN = f"WITH {HOURS}, {clipped('archived', fitted='wp IS NOT NULL')} SELECT * FROM clipped"

_Q1, _Q3 = (
    f"quantile_cont({{0}}, {q}) OVER (PARTITION BY {FARM})" for q in (0.25, 0.75)
)
_IQR_CLIP_TEMPLATE = (
    clamp("{0}", f"{_Q1} - 1.5 * ({_Q3} - {_Q1})", f"{_Q3} + 1.5 * ({_Q3} - {_Q1})")
    + " AS {0}"
)

CLIP_IQR = f"WITH {HOURS} SELECT * REPLACE ({format_each(_IQR_CLIP_TEMPLATE, 'u', 'v', 'ws')}) FROM archived"

ATTACH_PREDICTIONS = f"""
WITH {HOURS_WITH_PREDICTION}
SELECT {FARM_HOUR}, wp, coalesce(wp, prediction) AS wp_pred,
       CASE WHEN wp IS NOT NULL THEN 'metered' WHEN prediction IS NOT NULL THEN 'predicted' ELSE 'none' END AS origin
FROM compared
"""

ATTACH_ON_LISTED_HOURS = f"""
WITH {HOURS_WITH_PREDICTION}, {REQUESTED_HOURS}
SELECT {FARM_HOUR}, wanted.site_id IS NOT NULL AS listed, wp,
       coalesce(wp, CASE WHEN listed THEN prediction END) AS wp_pred
FROM compared LEFT JOIN wanted USING (site_id, valid_at)
"""

COMPLETE_NUMERIC_ROWS = f"""
WITH {HOURS}
SELECT {FARM_HOUR}, CASE WHEN regexp_full_match(windfarm[3:], '[0-9]{{1,9}}') THEN windfarm[3:]::INT END AS farm_number,
       ws, wd, wp
FROM archived WHERE {IN_PERIOD} AND ws IS NOT NULL AND wd IS NOT NULL AND wp IS NOT NULL
"""
