"""Parsing of the CSV files that a site delivers, in a folder whose name ends with the site ID.

    site-7/wp1.csv, wp2.csv, ...   a farm's forecasts: date, hors, u, v, ws, wd
    site-7/train.csv               the meter readings: date, wp1, ..., wp6
    site-7/test.csv                the hours to predict: date

Dates use the format yyyyMMddHH. Columns are resolved by name from each file's header, and only `date` is required.
Fields are never trimmed or unquoted. See `text_files` for how to specify file IDs and arrival times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    unix_micros,
    when,
)

from gustline.functions.numeric import total
from gustline.functions.text import parse_decimal, split_lines, parse_integer
from gustline.names import FARM_NAME, LEAD, MEASURES, METERED_FARMS, SITE
from gustline.sources.readers import INPUT_SCHEMAS
from gustline.sources.text_files import FILE_ID, FILE_NAME, PATH

TARGET = "target"
RAW_DATE = "raw_date"

# A file that is modified or appended to counts as a new delivery.
DELIVERY = "delivery"

_VALUE_COLUMNS_BY_TABLE = {
    "wind_forecasts": (LEAD, *MEASURES),
    "power_wide": METERED_FARMS,
}
_SITE_ID_PATTERN = r"\A[^/]*?((?:(?<![^=])-)?[0-9]+)/"


def add_delivery_metadata(files_df: DataFrame) -> DataFrame:
    """Add each file's site ID, parsed from its top-level folder name, and a key that identifies the delivery."""
    site_id = regexp_extract(PATH, _SITE_ID_PATTERN, 1).try_cast("bigint")
    return files_df.withColumns(
        {
            SITE: site_id,
            DELIVERY: concat_ws(" ", "n_bytes", unix_micros("modified_at"), PATH),
        }
    )


def reserve_line_id_ranges(deliveries_df: DataFrame, id_offset: int) -> DataFrame:
    """Reserve a range of line IDs for each delivery, in file ID order.

    The range is (`lines_after`, `lines_until`]. File size bounds the line count, so only the file listing is needed.
    """
    range_end = id_offset + F.sum(col("n_bytes") + 1).over(
        Window.orderBy(FILE_ID, PATH)
    )
    return deliveries_df.withColumns(
        {"lines_after": range_end - col("n_bytes") - 1, "lines_until": range_end}
    )


def parse_lines(deliveries_df: DataFrame) -> DataFrame:
    """Parse deliveries with reserved line IDs into one row per data line, with its target table and values.

    A skipped file yields one row with line number 0, and a line with the wrong field count has null values; both have
    a `reason`. Empty and NaN fields become null, as do non-numeric fields, which are counted in `n_unreadable`.
    """
    file_name = col(FILE_NAME)
    target_table = (
        when(file_name.rlike(r"\Awp[0-9]+\.csv\z"), "wind_forecasts")
        .when(file_name == "train.csv", "power_wide")
        .when(file_name == "test.csv", "test_hours")
    )
    all_lines = split_lines(regexp_replace("body", "\\A\ufeff", ""))
    files_df = deliveries_df.withColumns(
        {TARGET: target_table, "lines": all_lines}
    ).drop("body")
    files_df = files_df.withColumn("header", split(get("lines", 0), ","))

    def get_header_index(column: str) -> Column:
        return array_position("header", column).cast("int") - 1

    field_indexes = {RAW_DATE: get_header_index("date")}
    field_indexes |= {
        field: when(col(TARGET) == table, get_header_index(field))
        for table, fields in _VALUE_COLUMNS_BY_TABLE.items()
        for field in fields
    }
    skip_reason = (
        when(col(SITE).isNull(), "no_site")
        .when(col(TARGET).isNull(), "unknown_name")
        .when(size("lines") == 0, "empty")
        .when(get_header_index("date") < 0, "no_date_column")
    )
    files_df = files_df.withColumns(
        {
            "reason": skip_reason,
            "n_names": size("header"),
            **{f"_{field}": index for field, index in field_indexes.items()},
        }
    )
    data_lines = when(
        col("reason").isNull(), F.slice("lines", 2, size("lines"))
    ).otherwise(array(lit("")))
    lines_df = files_df.select("*", posexplode(data_lines).alias("index", "line"))
    lines_df = lines_df.withColumn("fields", split("line", ","))
    field_count_matches = size("fields") == col("n_names")
    lines_df = lines_df.withColumns(
        {
            "line_no": when(col("reason").isNull(), col("index") + 1).otherwise(0),
            "reason": coalesce("reason", when(~field_count_matches, "field_count")),
            **{
                f"_{field}": when(field_count_matches, get("fields", f"_{field}"))
                for field in field_indexes
            },
        }
    )
    parsed_values = {field: parse_decimal(col(f"_{field}")) for field in field_indexes}
    parsed_values |= {
        field: parse_integer(col(f"_{field}"), data_type)
        for field, data_type in ((RAW_DATE, "bigint"), (LEAD, "int"))
    }
    parse_error_flags = (
        when(col(field).isNull() & ~col(f"_{field}").isin("", "NaN"), 1).otherwise(0)
        for field in field_indexes
    )
    return lines_df.withColumns(parsed_values).select(
        FILE_ID,
        "line_no",
        TARGET,
        (col("lines_after") + col("line_no")).alias("line_id"),
        SITE,
        when(col(TARGET) == "wind_forecasts", substring_index(file_name, ".", 1)).alias(
            FARM_NAME
        ),
        *field_indexes,
        "received_at",
        total(*parse_error_flags).alias("n_unreadable"),
        PATH,
        "reason",
    )


def select_table_lines(lines_df: DataFrame, table_name: str) -> DataFrame:
    """Return the valid lines for one input table, projected to that table's columns."""
    source_columns = {
        "test_id": "line_id",
        "issue_date": RAW_DATE,
        "valid_date": RAW_DATE,
    }
    valid_df = lines_df.filter(col("reason").isNull() & (col(TARGET) == table_name))
    return valid_df.select(
        *(
            col(source_columns.get(name, name)).alias(name)
            for name in INPUT_SCHEMAS[table_name].names
        )
    )
