"""Shared DataFrame helpers for corpus operators: materialization, size-aware joins and bounded sampling."""

import math
import operator
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from gustline.operators.skew import get_max_broadcast_bytes
from gustline.sources.scratch import materialize, materialized, releasing_shuffles

DOC_ID = "doc_id"
TEXT = "text"
LANG = "lang"
SOURCE = "source"
N_CHARS = "n_chars"

# The ISO 639 code for an undetermined language.
UNDETERMINED_LANG = "und"

KEY_COLUMNS = ["key_high", "key_low"]

# Upper bound on the per-entry overhead of a broadcast hash table, excluding the values.
_BROADCAST_ENTRY_BYTES = 96

# Intermediate tables materialized within the innermost `materialize_with_cleanup` call.
_intermediate_tables: ContextVar[ExitStack | None] = ContextVar(
    "tables on the way", default=None
)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss."""
    with releasing_shuffles(df.sparkSession):
        cleanup_stack = _intermediate_tables.get()
        return (
            materialize(df)
            if cleanup_stack is None
            else cleanup_stack.enter_context(materialized(df))
        )


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate tables it materialized."""
    with ExitStack() as cleanup_stack:
        reset_token = _intermediate_tables.set(cleanup_stack)
        try:
            df = build_df()
        finally:
            _intermediate_tables.reset(reset_token)
        return stored(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is within the broadcast limit.

    A larger DataFrame is shuffled. Since it is a plain scan, adaptive query execution can then split skewed keys.
    """
    max_bytes = get_max_broadcast_bytes(df.sparkSession)
    n_bytes = df.count() * (_BROADCAST_ENTRY_BYTES + 8 * len(df.columns))
    wide_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    if wide_cols and 0 < n_bytes <= max_bytes:
        n_bytes += df.agg(F.sum(2 * octet_length(to_json(struct(*wide_cols))))).first()[
            0
        ]
    return broadcast(df) if n_bytes <= max_bytes else df


def row_key_columns() -> dict[str, Column]:
    """Return a composite key that identifies a document by id and text, even if ids are null or duplicated."""
    return dict(
        zip(
            KEY_COLUMNS,
            (coalesce(DOC_ID, lit(0)).cast("bigint"), xxhash64(DOC_ID, TEXT)),
            strict=True,
        )
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    struct_col: str,
) -> DataFrame:
    """Left join a materialized lookup table, adding the matching row as the struct `struct_col`, or null.

    `join_keys` maps the key columns of `lookup_df` to expressions on `df`. Nesting the lookup columns in a
    struct means that only `struct_col` can collide with an existing column.
    """
    nested_df = broadcast_if_small(lookup_df).select(struct("*").alias(struct_col))
    return df.join(
        nested_df,
        reduce(
            operator.and_,
            (col(struct_col)[key] == value for key, value in join_keys.items()),
        ),
        "left",
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text column and recompute `n_chars` if that column exists."""
    docs = docs.withColumn(TEXT, text)
    return (
        docs.withColumn(N_CHARS, length(TEXT).cast("bigint"))
        if N_CHARS in docs.columns
        else docs
    )


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def compute_shard_count(
    spark: SparkSession, total_size: int, max_shard_size: int
) -> int:
    """Return a shard count that respects `max_shard_size` and uses all cores unless the shards would be tiny."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, 16 * total_size // max_shard_size
    )
    return max(1, parallelism, math.ceil(total_size / max_shard_size))


def hash_shard_id(n_shards: int | Column, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic shard id, so that a retried task partitions its rows identically."""
    return pmod(xxhash64(*columns), lit(n_shards))


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sampling_threshold(sample_size: int, total_rows: int) -> float:
    """Return the cutoff on a uniform hash that selects at least `sample_size` rows with high probability."""
    return (sample_size + 6 * math.sqrt(sample_size) + 20) / max(total_rows, 1)
