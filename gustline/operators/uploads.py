"""Parse and validate the CSV files that clients upload for scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    get,
    greatest,
    isnull,
    lit,
    posexplode_outer,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from gustline.functions.text import parse_decimal, split_lines
from gustline.names import SITE

UPLOAD = "upload_id"
LINE = "line_no"
VALIDATION_STATUS = "verdict"
ACCEPTED = "ok"

_UPLOAD_METADATA_COLUMNS = (UPLOAD, SITE, "received_at")


@dataclass(frozen=True)
class UploadSchema:
    """The required columns of an upload: numeric columns, and text columns that are read verbatim.

    Columns are matched by header name, in any order. Fields are never trimmed or unquoted.
    """

    numbers: Sequence[str]
    texts: Sequence[str]
    # Maps header aliases to their canonical column names.
    header_names: Mapping[str, str] = field(default_factory=dict)


def inspect_uploads(uploads_df: DataFrame, schema: UploadSchema) -> DataFrame:
    """Deduplicate uploads and return one row per data line, with parsed fields and the upload's validation status.

    An upload rejected for its file name or header yields a single row with a null line number.
    """
    lines_df = _split_lines(_parse_headers(uploads_df.dropDuplicates([UPLOAD]), schema))
    is_malformed = (col("n_fields") != col("n_names")) | exists("numbers", isnull)
    first_bad_line = F.min(when(is_malformed, col(LINE))).over(
        Window.partitionBy(UPLOAD)
    )
    status = coalesce(
        "refusal", when(col("first_bad_line").isNotNull(), "bad_line"), lit(ACCEPTED)
    )
    validated_df = lines_df.withColumn("first_bad_line", first_bad_line).withColumn(
        VALIDATION_STATUS, status
    )
    return validated_df.select(
        *_UPLOAD_METADATA_COLUMNS,
        "n_lines",
        VALIDATION_STATUS,
        "first_bad_line",
        LINE,
        "numbers",
        "texts"
    )


def verdicts(validated_df: DataFrame) -> DataFrame:
    """Return one row per upload with its validation status: accepted, or the rejection reason."""
    per_upload_df = validated_df.filter(coalesce(LINE, lit(1)) == 1)
    return per_upload_df.select(
        UPLOAD, SITE, "n_lines", VALIDATION_STATUS, "first_bad_line"
    )


def filter_rejected_uploads(status_df: DataFrame) -> DataFrame:
    """Return the status rows of uploads that failed validation and cannot be scored."""
    return status_df.filter(col(VALIDATION_STATUS) != ACCEPTED)


def get_accepted_lines(validated_df: DataFrame, schema: UploadSchema) -> DataFrame:
    """Return the lines of accepted uploads, with one column per schema field."""
    numeric_columns = (
        col("numbers")[index].alias(name) for index, name in enumerate(schema.numbers)
    )
    text_columns = (
        col("texts")[index].alias(name) for index, name in enumerate(schema.texts)
    )
    return validated_df.filter(col(VALIDATION_STATUS) == ACCEPTED).select(
        *_UPLOAD_METADATA_COLUMNS, LINE, *numeric_columns, *text_columns
    )


def _parse_headers(uploads_df: DataFrame, schema: UploadSchema) -> DataFrame:
    """Locate the schema's columns in each header, and flag errors detectable without parsing the data lines."""

    def find_column_indices(names: Sequence[str]) -> Column:
        required_names = lit(list(names)).cast("array<string>")
        return transform(
            required_names, lambda name: array_position("header", name).cast("int") - 1
        )

    header = split(get("lines", 0), ",")
    if schema.header_names:
        alias_map = create_map(
            *(lit(name) for pair in schema.header_names.items() for name in pair)
        )
        header = transform(
            header, lambda name: coalesce(try_element_at(alias_map, name), name)
        )
    headers_df = uploads_df.withColumn("lines", split_lines(col("body"))).withColumn(
        "header", header
    )
    indexed_df = headers_df.withColumns(
        {
            "n_lines": greatest(size("lines") - 1, lit(0)),
            "n_names": size("header"),
            "number_places": find_column_indices(schema.numbers),
            "text_places": find_column_indices(schema.texts),
        }
    )
    rejection_reason = (
        when(~coalesce(col("file_name").endswith(".csv"), lit(False)), "not_csv")
        .when(col("n_lines") == 0, "empty")
        .when(
            array_contains(concat("number_places", "text_places"), -1),
            "missing_columns",
        )
    )
    return indexed_df.withColumn("refusal", rejection_reason)


def _split_lines(headers_df: DataFrame) -> DataFrame:
    data_lines = when(col("refusal").isNull(), F.slice("lines", 2, col("n_lines")))
    lines_df = headers_df.select(
        "*", posexplode_outer(data_lines).alias("index", "line")
    )
    return lines_df.withColumn("fields", split("line", ",")).withColumns(
        {
            LINE: col("index") + 1,
            "n_fields": size("fields"),
            "numbers": transform(
                "number_places", lambda index: parse_decimal(get("fields", index))
            ),
            "texts": transform("text_places", lambda index: get("fields", index)),
        }
    )
