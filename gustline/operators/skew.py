"""Size thresholds for choosing execution plans, and a join that handles skewed keys."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from gustline.names import TIME
from gustline.sources.scratch import checkpoint

GROUP_ROWS_SETTING = "spark.gustline.maxGroupRows"
BROADCAST_BYTES_SETTING = "spark.gustline.maxBroadcastBytes"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Minimum target size of a salt bucket as a fraction of all rows, so fewer than 1 / fraction keys are salted.
_MIN_SALT_BUCKET_FRACTION = 1e-5

# Expensive per-row work is spread across all cores, as long as task sizes stay within these bounds.
_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 1_000_000

# Skew detection counts rows in this many hash buckets; a skewed key shows up as an oversized bucket.
_HASH_BUCKETS = 1 << 12

_SALT_BUCKETS = "_pieces"
_SALT = "_salt"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group per task. The default of 250,000 is 28 years of hourly data."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "250000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 << 20)))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count for a step that widens narrow rows, where Spark's size-based count is too low."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))


@contextmanager
def scaled_shuffle_partitions(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily increase the shuffle partition count if the session's setting is too low for `n_rows`."""
    original_partitions = spark.conf.get(_PARTITIONS_SETTING)
    spark.conf.set(
        _PARTITIONS_SETTING,
        max(int(original_partitions), math.ceil(n_rows / get_max_group_rows(spark))),
    )
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS_SETTING, original_partitions)


def has_skewed_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate whether any group is too large for one task. Runs a small job regardless of key cardinality."""
    bucket_counts_df = df.groupBy(pmod(xxhash64(*keys), lit(_HASH_BUCKETS))).count()
    excess_rows = bucket_counts_df.agg(
        F.max("count") - F.sum("count") / _HASH_BUCKETS
    ).first()[0]
    return (excess_rows or 0) > get_max_group_rows(df.sparkSession)


def join_groups(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    size_column: str,
    salt_column: str = TIME,
) -> DataFrame:
    """Left-join group-level attributes onto the rows of each group.

    `groups_df` is scanned more than once, so materialize it first. Its `size_column` holds each group's row count.
    It is broadcast if it fits within the broadcast threshold. Otherwise skewed keys are salted with a hash of
    `salt_column`, and only their rows in `groups_df` are replicated.
    """
    spark, keys = df.sparkSession, list(keys)
    # Twice a row's JSON length is an upper bound on its size in Spark, even with strings and arrays.
    row_bytes = 2 * octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
    n_bytes, n_rows = groups_df.agg(
        zeroifnull(F.sum(row_bytes)), F.sum(size_column)
    ).first()
    if n_bytes <= get_max_broadcast_bytes(spark):
        return df.join(broadcast(groups_df), keys, "left")

    rows_per_bucket = max(
        get_max_group_rows(spark), math.ceil(n_rows * _MIN_SALT_BUCKET_FRACTION)
    )
    n_buckets = ceil(col(size_column) / rows_per_bucket)
    skewed_keys_df = (
        groups_df.filter(n_buckets > 1)
        .select(*keys, n_buckets.alias(_SALT_BUCKETS))
        .distinct()
    )
    salt = pmod(xxhash64(salt_column), coalesce(_SALT_BUCKETS, lit(1)))
    salted_df = df.join(broadcast(skewed_keys_df), keys, "left").withColumn(_SALT, salt)
    replicated_df = groups_df.withColumn(
        _SALT, explode(sequence(lit(0), greatest(n_buckets - 1, lit(0))))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], "left").drop(
        _SALT_BUCKETS, _SALT
    )


def split_by_groups(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], size_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split hourly rows into (unmatched, matched) against `groups_df`, so each can use its own execution plan."""
    joined_df = join_groups(df, checkpoint(groups_df), keys, size_column)
    is_matched = col(size_column).isNotNull()
    return joined_df.filter(~is_matched).select(*df.columns), joined_df.filter(
        is_matched
    ).select(*df.columns)
