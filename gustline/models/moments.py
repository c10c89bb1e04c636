"""Compute sufficient statistics for linear regression over many subsets or groups in one pass.

The statistics take a few kilobytes regardless of row count. They are enough to scale features and
to fit with any penalty or feature subset without rescanning the data.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from gustline.errors import DataError
from gustline.models.encoding import Design
from gustline.models.training_set import TrainingSet, log_power, get_subset_masks
from gustline.operators.batches import Batch, group_row_indices

KEY = "key"

# Maximum number of partial aggregates per key that reach the final merge.
FAN_IN = 64

# Maximum size of the partial aggregates collected to the driver in one pass.
_MAX_COLLECT_BYTES = 512 << 20

# A task flushes its least recently updated group once it buffers more than this many.
_MAX_BUFFERED_GROUPS = 512

_ARRAY_COLUMNS = ("mean", "scatter", "low", "high")
_SCHEMA = f"{KEY} string, n_rows bigint, " + ", ".join(
    f"{name} array<double>" for name in _ARRAY_COLUMNS
)


class Moments(NamedTuple):
    """Means, scatter matrix, minima and maxima of the features and the target, which comes last."""

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with one row per variable."""
        mean = matrix.mean(axis=1)
        centred = matrix - mean[:, None]
        return cls(
            matrix.shape[1],
            mean,
            centred @ centred.T,
            matrix.min(axis=1),
            matrix.max(axis=1),
        )

    def with_constants(self, values: Sequence[float]) -> "Moments":
        """Return the moments with constant features inserted before the target."""
        positions = [len(self.mean) - 1] * len(values)
        mean, low, high = (
            np.insert(stat, positions, values)
            for stat in (self.mean, self.low, self.high)
        )
        scatter = np.insert(
            np.insert(self.scatter, positions, 0, axis=0), positions, 0, axis=1
        )
        return Moments(self.n_rows, mean, scatter, low, high)

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
        delta = other.mean - self.mean
        weight = other.n_rows / (self.n_rows + other.n_rows)
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n_rows * weight)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            self.n_rows + other.n_rows, self.mean + delta * weight, scatter, low, high
        )


def pooled(partials: Iterable[Moments]) -> Moments:
    """Merge the moments of one or more disjoint sets of rows."""
    return reduce(Moments.merged, partials)


def deserialize_moments(batches: Iterable[Batch]) -> Iterator[Moments]:
    """Yield a `Moments` for each row in the batches of partial aggregates."""
    for batch in batches:
        for i in range(len(batch)):
            mean, scatter, low, high = (
                batch[name][i].values.to_numpy() for name in _ARRAY_COLUMNS
            )
            yield Moments(
                batch["n_rows"][i].as_py(),
                mean,
                scatter.reshape(len(mean), -1),
                low,
                high,
            )


def compute_subset_moments(
    data: TrainingSet, subsets: Sequence[Column], fan_in: int = FAN_IN
) -> list[Moments | None]:
    """Return the moments of each subset, or None for an empty subset. Subsets may overlap."""
    n_variables = len(data.design.names) + 1
    fan_in = min(fan_in, _MAX_COLLECT_BYTES // (8 * n_variables**2 * len(subsets)))
    if not fan_in:
        raise DataError(
            f"{len(subsets)} fits of {n_variables - 1} inputs are too many for one pass"
        )

    def get_subset_indices(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        return (
            (str(i), np.flatnonzero(mask))
            for i, mask in enumerate(get_subset_masks(batch))
        )

    partials = _compute_partial_moments(
        data.for_tasks(subsets), data.design, get_subset_indices, fan_in
    ).toArrow()
    by_subset = (
        partials.filter(partials[KEY].to_numpy() == str(i)) for i in range(len(subsets))
    )
    return [
        pooled(deserialize_moments([table])) if len(table) else None
        for table in by_subset
    ]


def compute_partial_moments_by_group(
    data: TrainingSet, group_key: Column, fan_in: int = FAN_IN
) -> DataFrame:
    """Compute partial moments grouped by a string key of any cardinality."""
    df = data.for_tasks((), group_key.alias("_group"))
    return _compute_partial_moments(
        df, data.design, lambda batch: group_row_indices(batch["_group"]), fan_in
    )


def _compute_partial_moments(
    df: DataFrame,
    design: Design,
    get_group_indices: Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]],
    fan_in: int,
) -> DataFrame:
    """Return at most `fan_in` rows of partial moments per key, even if the key appears in every partition."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: dict[str, Moments] = {}
        for batch in filter(len, batches):
            matrix = design.by_input(batch, log_power(batch))
            for key, indices in get_group_indices(batch):
                if len(indices):
                    moments = Moments.of(
                        matrix
                        if len(indices) == len(batch)
                        else matrix.take(indices, axis=1)
                    )
                    buffer[key] = (
                        buffer.pop(key).merged(moments) if key in buffer else moments
                    )
                if len(buffer) > _MAX_BUFFERED_GROUPS:
                    lru_key = next(iter(buffer))
                    yield _packed(lru_key, buffer.pop(lru_key))
        yield from (_packed(*group) for group in buffer.items())

    def merge_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _packed(key[0].as_py(), pooled(deserialize_moments(batches)))

    partials_df = df.mapInArrow(aggregate_partition, _SCHEMA)
    if df.rdd.getNumPartitions() <= fan_in:
        return partials_df
    salted_df = partials_df.withColumn("_salt", spark_partition_id() % fan_in)
    return salted_df.groupBy(KEY, "_salt").applyInArrow(merge_partials, _SCHEMA)


def _packed(key: str, moments: Moments) -> pa.RecordBatch:
    arrays = {
        name: pa.array([getattr(moments, name).ravel()]) for name in _ARRAY_COLUMNS
    }
    return pa.record_batch({KEY: [key], "n_rows": [moments.n_rows], **arrays})
