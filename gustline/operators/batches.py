"""Matrix aggregation over Arrow batches, for statistics with too many terms for SQL aggregates."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

Batch = pa.RecordBatch | pa.Table

PACKED = "_packed"


def pack_columns(names: Sequence[str]) -> Column:
    """Pack numeric columns into an array of doubles, which Spark sends to Python 4x as fast as separate columns."""
    return (
        expr(f"array({', '.join(f'`{name}`' for name in names)})")
        .cast("array<double>")
        .alias(PACKED)
    )


def as_matrix(batch: Batch) -> np.ndarray:
    """Convert the packed columns of a non-empty batch to a matrix with one row per record. Nulls become NaN."""
    values = pc.list_flatten(batch[PACKED]).to_numpy(zero_copy_only=False)
    return values.reshape(len(batch), len(values) // len(batch))


def group_row_indices(column: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Return a (value, row indices) pair for each distinct value in the column, including null."""
    encoded = column.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), groups, strict=False)


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `batch_fn` to each Arrow batch and sum the resulting fixed-shape arrays.

    Each task computes a partial sum for its partition, and Spark then adds the partial sums element-wise.
    """
    size = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            total += batch_fn(batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total.ravel()[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, amount double")
    sums = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    result = np.zeros(size)
    result[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return result.reshape(shape)
