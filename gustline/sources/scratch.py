"""Intermediate results that survive executor loss, either cached with their lineage or written to the shared folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from gustline.errors import require
from gustline.sources.files import resolve_hadoop_path, join_path
from gustline.sources.formats import load, save

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave that unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        require(
            context.master.startswith("local"),
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach",
        )
        folder = _create_temp_folder(
            spark, f"file://{tempfile.gettempdir()}", "session"
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    return _create_temp_folder(spark, get_shared_folder(spark), purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, as_parquet: bool = False) -> Iterator[DataFrame]:
    """Persist the DataFrame to executor memory and disk for the duration of the block.

    Prefer `as_parquet` for wide rows: writing to the shared folder uses no heap and frees shuffle files immediately.
    """
    with ExitStack() as stack:
        if as_parquet:
            with releasing_shuffles(rows.sparkSession):
                rows = stack.enter_context(materialized(rows, tight=True))
        else:
            stack.callback(rows.persist().unpersist)
        yield rows


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to temporary Parquet and read it back, for workloads that repeatedly scan a few columns."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def materialized(rows: DataFrame, tight: bool = False) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits."""
    folder = create_scratch_folder(rows.sparkSession, "table")
    try:
        yield _write_and_reload(rows, folder, tight)
    finally:
        fs, scratch_path = resolve_hadoop_path(rows.sparkSession, folder)
        fs.delete(scratch_path, True)
        fs.cancelDeleteOnExit(scratch_path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _write_and_reload(rows: DataFrame, folder: str, tight: bool = False) -> DataFrame:
    path = join_path(folder, "rows")
    save(rows, path, tight=tight)
    return load(rows.sparkSession, [path], rows.schema)


def _create_temp_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    folder = join_path(parent, f"gustline-{purpose}-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
