"""Jobs that ingest raw file deliveries."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from gustline.names import SITE
from gustline.operators import quality
from gustline.plans.result import JobResult
from gustline.session import run_concurrently
from gustline.sources import site_files
from gustline.sources.files import VersionLog, exists, join_path
from gustline.sources.readers import DataFolder
from gustline.sources.scratch import materialize
from gustline.sources.site_files import DELIVERY
from gustline.sources.table import PartitionedTable, PartitionSpec, Table
from gustline.sources.text_files import FILE_ID, PATH, read_text_files

# Each partition of the `loaded_files` and `quarantine` tables covers this many bytes of source files.
_FOLDER_BYTES = 1 << 36


def load_site_files(
    spark: SparkSession, files_folder: str, input_folder: str
) -> JobResult:
    """Append the sites' CSV files to the raw tables that all other batch and streaming jobs read.

    Line IDs are ordered by file and by position within it, so later corrections take precedence. Skipped files and
    lines go to the `quarantine` table with a reason. The `loaded_files` manifest tracks each file, making reloads
    idempotent. It is written first, so a retry after a failure assigns the same IDs and only adds exact duplicates.
    """
    raw_data = DataFolder(spark, input_folder)
    load_log = VersionLog(spark, join_path(input_folder, "_loads"))
    manifest, quarantine = (
        PartitionedTable(
            spark,
            join_path(input_folder, name),
            [key],
            PartitionSpec(offset_column, f"{offset_column} div {_FOLDER_BYTES}"),
        )
        for name, key, offset_column in (
            ("loaded_files", DELIVERY, "lines_after"),
            ("quarantine", "line_id", "line_id"),
        )
    )
    files_df = site_files.add_delivery_metadata(read_text_files(spark, files_folder))
    max_reserved_id = (
        manifest.read().agg(F.max("lines_until")).first()[0]
        if manifest.exists()
        else None
    )
    new_files_df = manifest.unseen(
        files_df.select(DELIVERY, PATH, FILE_ID, "modified_at", "n_bytes")
    )
    manifest.replace(
        site_files.reserve_line_id_ranges(new_files_df, max_reserved_id or 0)
    )

    pending_df = manifest.read().filter(
        col("lines_until") > (load_log.last() or {}).get("lines_until", 0)
    )
    n_files, high_water_mark, min_modified_micros = pending_df.agg(
        count("*"), F.max("lines_until"), F.min(unix_micros("modified_at"))
    ).first()
    # This predicate is pushed down to the scan, so older files are never opened.
    is_recent = (
        col("modified_at") >= timestamp_micros(lit(min_modified_micros).cast("bigint"))
    ) | (col("n_bytes") == 0)
    lines_df = materialize(
        site_files.parse_lines(
            files_df.filter(is_recent).join(
                pending_df[DELIVERY, "lines_after"], DELIVERY
            )
        )
    )

    def append_to_table(table: str) -> None:
        df = site_files.select_table_lines(lines_df, table)
        path = raw_data.path(table)
        if table == "test_hours" and exists(spark, path):
            df = df.join(raw_data.test_hours(), "test_id", "left_anti")
        df.write.mode("append").parquet(path)

    skipped_df = lines_df.filter(col("reason").isNotNull()).select(
        PATH, FILE_ID, SITE, "line_no", "line_id", "reason"
    )
    readers = {
        "wind_forecasts": raw_data.forecast_lines,
        "power_wide": raw_data.meter_lines,
        "test_hours": raw_data.test_hours,
    }
    if n_files or load_log.last() is None:
        run_concurrently(
            spark,
            *(partial(append_to_table, table) for table in readers),
            partial(quarantine.add_new, skipped_df),
        )
        load_log.append({"lines_until": high_water_mark or 0})

    metrics_df = lines_df.agg(
        count_if(col("reason").isNull()).alias("n_lines"),
        count_if(col("line_no") == 0).alias("n_skipped_files"),
        count_if(col("reason") == "field_count").alias("n_skipped_lines"),
        zeroifnull(F.sum("n_unreadable")).alias("n_unreadable_cells"),
    )
    tables = {name: read() for name, read in readers.items()} | {
        "quarantine": quarantine.read()
    }
    loaded_df = lines_df.filter(col("reason").isNull()).drop(PATH, "reason")
    return JobResult(
        "load",
        tables,
        {"n_files": n_files, **metrics_df.first().asDict()},
        {"lines": loaded_df},
    )


def quarantine_lines(spark: SparkSession, input_folder: str, output: str) -> JobResult:
    """Quarantine raw lines with an invalid date or lead time, so they neither fail a run nor get silently dropped."""
    raw_data = DataFolder(spark, input_folder)
    invalid_df = quality.unusable_lines(
        raw_data.forecast_lines(), raw_data.meter_lines(), raw_data.test_hours()
    )
    quarantine_df = Table(spark, output).write(invalid_df)
    return JobResult(
        "quarantine",
        {"quarantine": quarantine_df},
        {"n_unusable_lines": quarantine_df.count()},
    )
