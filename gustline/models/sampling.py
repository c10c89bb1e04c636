"""Exact-size random sampling that is independent of row order and partitioning.

Each row gets a sample key (`ticket`), a hash of its row key and the sample name, and the rows with the
lowest keys are selected. A sample is therefore defined by a single threshold, found with histograms rather
than a sort. Membership is then a deterministic expression that is stable across passes and task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
)

from gustline.models.settings import SplitterSettings
from gustline.names import FARM_HOUR

ROW_HASH = "_row_hash"

_SAMPLE_KEY_RANGE = 1 << 62
_HISTOGRAM_BUCKETS = 1 << 15


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add the hash of farm and hour from which all sample keys are derived."""
    return df.withColumn(ROW_HASH, xxhash64(*FARM_HOUR))


def ticket(seed: int, sample_name: str) -> Column:
    """Return each row's key for the named sample: uniform on [0, 2^62) and independent across names and seeds."""
    return shiftrightunsigned(
        xxhash64(xxhash64(lit(f"{seed} {sample_name}")), ROW_HASH), 2
    )


def exact_fraction_of(fraction: float, count: int) -> Fraction:
    """Multiply a count by a fraction without floating-point error, so that 0.1 of 30 is exactly 3."""
    return Fraction(str(fraction)) * count


@dataclass(frozen=True)
class SampleSpec:
    """A sample of `size` rows from the `population` rows with a non-null sample key (`ticket`)."""

    ticket: Column
    population: int
    size: int


def build_exact_sample_masks(
    df: DataFrame, samples: Sequence[SampleSpec], n_buckets: int = _HISTOGRAM_BUCKETS
) -> list[Column]:
    """Return a boolean mask per sample. All samples share their passes: usually one, or two for billions of rows."""
    # Narrow the search range for each sample's threshold until it contains a single key.
    ranges = [_estimate_threshold_range(sample) for sample in samples]
    while pending := [
        sample_idx for sample_idx, (low, high) in enumerate(ranges) if low < high
    ]:
        histograms = _compute_histograms(
            df,
            [samples[i].ticket for i in pending],
            [ranges[i] for i in pending],
            n_buckets,
        )
        for sample_idx, histogram in zip(pending, histograms, strict=True):
            ranges[sample_idx] = _narrow_threshold_range(
                samples[sample_idx].size, *histogram
            )
    return [
        coalesce(sample.ticket <= threshold, lit(False))
        for sample, (_, threshold) in zip(samples, ranges, strict=True)
    ]


def build_holdout_masks(
    df: DataFrame, n_rows: int, splits: SplitterSettings, seed: int
) -> tuple[list[Column], int]:
    """Return a holdout mask for each split and the number of holdout rows per split."""
    n_test = math.ceil(exact_fraction_of(splits.test_share, n_rows))
    samples = [
        SampleSpec(ticket(seed, f"split {i}"), n_rows, n_test)
        for i in range(splits.count)
    ]
    return build_exact_sample_masks(df, samples), n_test


def assign_splits(
    df: DataFrame, splits: SplitterSettings = SplitterSettings(), seed: int = 42
) -> DataFrame:
    """Return one row per farm hour and split with an `is_test` flag. `df` should be materialized, as it is rescanned."""
    hashed_df = with_row_hash(df)
    holdout_masks, n_test = build_holdout_masks(hashed_df, df.count(), splits, seed)
    exploded_df = hashed_df.select(
        *FARM_HOUR, posexplode(array(*holdout_masks)).alias("index", "is_test")
    )
    split_no = (col("index") + 1).alias("split_no")
    return exploded_df.select(
        *FARM_HOUR, split_no, lit(n_test).cast("bigint").alias("n_test"), "is_test"
    )


def _estimate_threshold_range(sample: SampleSpec) -> tuple[int, int]:
    """Return the expected threshold plus or minus five standard deviations. A miss only costs an extra pass."""
    if not 0 < sample.size < sample.population:
        return (-1, -1) if sample.size <= 0 else (_SAMPLE_KEY_RANGE, _SAMPLE_KEY_RANGE)
    fraction = sample.size / sample.population
    margin = 5 * math.sqrt(fraction * (1 - fraction) / sample.population)
    return int(max(fraction - margin, 0) * _SAMPLE_KEY_RANGE), int(
        min(fraction + margin, 1) * _SAMPLE_KEY_RANGE
    )


def _narrow_threshold_range(
    size: int, counts: np.ndarray, min_keys: np.ndarray, max_keys: np.ndarray
) -> tuple[int, int]:
    """Return the key range of the bucket holding the `size`-th smallest key, or just that key if it is at either end."""
    cumulative_counts = np.cumsum(counts)
    bucket = np.searchsorted(cumulative_counts, size)
    low = int(min_keys[bucket])
    high = int(max_keys[bucket])
    if size == cumulative_counts[bucket]:
        return high, high
    return (
        (low, low)
        if size == cumulative_counts[bucket] - counts[bucket] + 1
        else (low, high)
    )


def _compute_histograms(
    df: DataFrame,
    sample_keys: Sequence[Column],
    ranges: Sequence[tuple[int, int]],
    n_buckets: int,
) -> list[np.ndarray]:
    """For each sample, return the count, minimum key and maximum key of every non-empty bucket, in key order.

    Keys below and above the sample's search range go into an underflow and an overflow bucket.
    """
    exploded_df = df.select(
        posexplode(array(*sample_keys)).alias("draw", "ticket")
    ).dropna()
    low, high = (
        lit(list(bounds)).cast("array<bigint>")[col("draw")]
        for bounds in zip(*ranges, strict=True)
    )
    in_range_bucket = floor((col("ticket") - low) / (high - low + 1) * n_buckets)
    bucket = (
        when(col("ticket") < low, -1)
        .when(col("ticket") > high, n_buckets + 1)
        .otherwise(in_range_bucket)
    )
    table = (
        exploded_df.groupBy("draw", bucket)
        .agg(F.count("*"), F.min("ticket"), F.max("ticket"))
        .toArrow()
    )
    sample_ids, _, counts, min_keys, max_keys = (
        column.to_numpy() for column in table.columns
    )
    order = np.argsort(min_keys)
    return [
        np.stack([counts, min_keys, max_keys])[:, order[sample_ids[order] == i]]
        for i in range(len(ranges))
    ]
