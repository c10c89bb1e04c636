"""Apply NumPy sliding window functions to sorted partitions, one Arrow batch at a time."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, row_number
from pyspark.sql.types import DoubleType, StructField, StructType

from gustline.functions.sliding import SlidingFunction
from gustline.names import TIME

_LOOKBACK_COLUMN = "_rows_before"
_RESULTS_COLUMN = "_results"


@dataclass(frozen=True)
class SlidingWindowSpec:
    """A function applied to a column over a window of `length` rows ending `shift` rows before the current row."""

    column: str
    outputs: tuple[str, ...]
    function: SlidingFunction
    length: int
    shift: int = 0

    @property
    def reach(self) -> int:
        """The lookback, in rows, from the current row to the start of the window."""
        return self.length - 1 + self.shift


def add_sliding_window_columns(
    df: DataFrame, keys: Sequence[str], specs: Sequence[SlidingWindowSpec]
) -> DataFrame:
    """Add each spec's output columns, which are null if the window is incomplete or has missing values.

    Only the columns the specs need are serialized to and from Python. A full series is never held in memory:
    only the trailing values of each batch are carried over to the next.
    """
    outputs = [name for spec in specs for name in spec.outputs]
    inputs = list(dict.fromkeys(spec.column for spec in specs))
    max_lookback = max(spec.reach for spec in specs)

    @arrow_udf(StructType([StructField(name, DoubleType()) for name in outputs]))
    def sliding_window_udf(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        buffers = dict.fromkeys(inputs, np.full(max_lookback, np.nan))
        for row_indices, *columns in batches:
            for name, column in zip(inputs, columns, strict=True):
                tail = buffers[name][len(buffers[name]) - max_lookback :]
                buffers[name] = np.concatenate(
                    [tail, column.to_numpy(zero_copy_only=False)]
                )
            arrays = []
            for spec in specs:
                arrays += _results(
                    spec,
                    buffers[spec.column][max_lookback - spec.reach :],
                    row_indices.to_numpy(),
                )
            yield pa.StructArray.from_arrays(arrays, outputs)

    indexed_df = df.withColumn(
        _LOOKBACK_COLUMN, row_number().over(Window.partitionBy(*keys).orderBy(TIME)) - 1
    )
    # Results depend on preceding rows, so mark the UDF nondeterministic to prevent filter pushdown past it.
    results = sliding_window_udf.asNondeterministic()(_LOOKBACK_COLUMN, *inputs)
    result_df = indexed_df.sortWithinPartitions(*keys, TIME).withColumn(
        _RESULTS_COLUMN, results
    )
    return result_df.withColumns(
        {name: col(f"{_RESULTS_COLUMN}.`{name}`") for name in outputs}
    ).drop(_LOOKBACK_COLUMN, _RESULTS_COLUMN)


def _results(
    spec: SlidingWindowSpec, values: np.ndarray, row_indices: np.ndarray
) -> list[pa.Array]:
    """Return one array per output, masking windows that have missing values or cross a series boundary."""
    values = values[: len(values) - spec.shift]
    is_missing = ~np.isfinite(values)
    missing_counts = np.concatenate([[0], np.cumsum(is_missing)])
    is_invalid = (missing_counts[spec.length :] > missing_counts[: -spec.length]) | (
        row_indices < spec.reach
    )
    with np.errstate(all="ignore"):
        results = np.asarray(
            spec.function(np.where(is_missing, 0.0, values), spec.length), float
        )
    return [
        pa.array(out, mask=is_invalid | ~np.isfinite(out))
        for out in results.reshape(len(row_indices), -1).T
    ]
