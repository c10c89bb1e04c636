"""Shared test helpers: DuckDB reference queries, small DataFrames and query plan inspection."""

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gustline.operators.skew import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from gustline.sources.readers import INPUT_SCHEMAS

# Low thresholds force small tables to use the plans for skewed series and for tables too large to broadcast.
LOW_THRESHOLD_CONF = {GROUP_ROWS_SETTING: 100, BROADCAST_BYTES_SETTING: 0}


def get_fixture_folder(scale: str) -> str:
    """Return the path to the shared test tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_hourly_series(
    spark: SparkSession, column: str = "ws", **values_by_farm: Sequence[float | None]
) -> DataFrame:
    """Build a multi-partition DataFrame with one hourly series per farm at site 1. NaN is converted to null."""
    farm_tables = [
        pa.table(
            {
                "site_id": [1] * len(values),
                "windfarm": [farm] * len(values),
                "valid_at": [
                    datetime(2011, 1, 1) + timedelta(hours=hour)
                    for hour in range(len(values))
                ],
                column: pa.array(values, pa.float64(), from_pandas=True),
            }
        )
        for farm, values in values_by_farm.items()
    ]
    schema = f"site_id bigint, windfarm string, valid_at timestamp_ntz, {column} double"
    return spark.createDataFrame(pa.concat_tables(farm_tables), schema).repartition(3)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the session's cumulative shuffle write size in bytes."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false; SET temp_directory = ''")
        for table in INPUT_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. The tolerance is both relative and absolute."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in non_float_columns
        if not pa.types.is_nested(actual[name].type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if name in non_float_columns:
            assert actual_col.equals(expected_col), name
        else:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
