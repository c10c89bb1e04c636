"""DuckDB reference SQL for model input encoding. Fitted models are tested against NumPy."""

from gustline.queries.inputs_sql import FARM_HOUR, HOURS, format_each

_STANDARDIZE_TEMPLATE = (
    "({0} - (SELECT avg({0}) FROM fitted)) / (SELECT if(min({0}) < max({0}), stddev_pop({0}), 1) FROM fitted)"
    " AS {0}_scaled"
)

ENCODE_MODEL_INPUTS = f"""
WITH {HOURS}, fitted AS (FROM archived WHERE wp IS NOT NULL), named AS (
    SELECT *, (SELECT coalesce(list_sort(list(DISTINCT windfarm)), []) FROM fitted) AS known_names FROM archived
)
SELECT {FARM_HOUR}, {format_each(_STANDARDIZE_TEMPLATE, "u", "v", "ws", "wd")},
       [(known = windfarm)::INT FOR known IN known_names] AS indicators
FROM named
"""
