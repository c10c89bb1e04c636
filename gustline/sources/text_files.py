"""Read folders of text files into DataFrames, so that Spark can parse them like any other text.

A file may be named `<file_id>@<name>` or `<file_id>@<yyyyMMddTHHmmss.ffffff>@<name>`, with the name
percent-encoded. This lets multiple deliveries of the same name coexist, each with its own numeric ID and arrival time.
"""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    timestamp_add,
    try_url_decode,
    unix_micros,
    when,
)

from gustline.errors import DataError
from gustline.sources.files import exists, resolve_hadoop_path

PATH = "path"
FILE_ID = "file_id"
FILE_NAME = "file_name"

_FILE_NAME_PATTERN = r"(?:\A|/)(-?[0-9]+)@(?:([0-9]{8}T[0-9]{6}\.[0-9]{6})@)?([^/]*)\z"


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read one row per file: relative `path`, `file_id`, `file_name`, `received_at`, `n_bytes` and `body`.

    A file with no name prefix has a null ID, and its arrival time is its modification time (`modified_at`) in UTC.
    A zero-byte file has an empty body and a null modification time. File contents are read only if `body` is used.
    As with all Spark readers, names that start with a dot or an underscore are skipped.
    """
    if not exists(spark, folder):
        raise DataError(f"there is no folder at {folder}")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    root = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    binary_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )

    def to_relative_path(uri_column: str) -> Column:
        return substr(
            regexp_replace(uri_column, r"\A[^/]*:(//[^/]*)?", ""), lit(len(root) + 2)
        ).alias(PATH)

    non_empty_files_df = binary_df.select(
        to_relative_path("path"),
        col("modificationTime").alias("modified_at"),
        col("length").alias("n_bytes"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
    # Spark lists empty files but never scans them.
    listing_df = spark.createDataFrame(
        pa.table(
            {"address": pa.array(map(unquote, binary_df.inputFiles()), pa.string())}
        )
    )
    empty_files_df = listing_df.select(to_relative_path("address")).join(
        non_empty_files_df.select(PATH), PATH, "left_anti"
    )
    files_df = non_empty_files_df.unionByName(
        empty_files_df.withColumns({"n_bytes": lit(0), "body": lit("")}),
        allowMissingColumns=True,
    )

    raw_file_id, raw_received_at, encoded_name = (
        regexp_extract(PATH, _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    decoded_name = coalesce(
        try_url_decode(replace(encoded_name, lit("+"), lit("%2B"))), encoded_name
    )
    modified_at_utc = timestamp_add(
        "MICROSECOND",
        unix_micros("modified_at"),
        lit("1970-01-01").cast("timestamp_ntz"),
    )
    received_at_iso = regexp_replace(
        raw_received_at, "(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    )
    return files_df.withColumns(
        {
            FILE_ID: raw_file_id.try_cast("bigint"),
            FILE_NAME: when(raw_file_id != "", decoded_name).otherwise(
                substring_index(PATH, "/", -1)
            ),
            "received_at": coalesce(
                received_at_iso.try_cast("timestamp_ntz"), modified_at_utc
            ),
        }
    )
