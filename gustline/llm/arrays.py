"""Utilities for processing Arrow batches in size-bounded slices inside Spark tasks."""

import ctypes
import pickle
import platform
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 4 << 20

# For operations whose temporary arrays are dozens of times larger than the input text.
SMALL_SLICE_BYTES = SLICE_BYTES // 4

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Records the last limit set by an operator, to distinguish it from a user-configured limit.
_APPLIED_BATCH_BYTES_CONF_KEY = "spark.gustline.chosenBatchBytes"


def limit_arrow_batch_size(spark: SparkSession, slice_bytes: int = SLICE_BYTES) -> None:
    """Cap Arrow batches at just under two slices, unless the session has a user-configured limit.

    With text data, Spark's default fills several 64 MB buffers in both the JVM and Python. The setting cannot
    be restored afterwards, because results are evaluated lazily after the operator returns.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) in (
        None,
        spark.conf.get(_APPLIED_BATCH_BYTES_CONF_KEY, None),
    ):
        for conf_key in (_BATCH_BYTES_CONF_KEY, _APPLIED_BATCH_BYTES_CONF_KEY):
            spark.conf.set(conf_key, str(15 * max(slice_bytes, SMALL_SLICE_BYTES) // 8))


def release_memory() -> None:
    """Return freed memory to the OS. Otherwise Arrow and libc each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `factory` once per Python worker and caches the result."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_instance() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]

    return get_instance


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of about `slice_size` string bytes or list elements."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_weight(value_lengths(batch), slice_size):
                release_memory()
                yield func(batch[batch_slice])
        release_memory()

    limit_arrow_batch_size(spark, slice_size)
    return arrow_udf(apply_in_slices, return_type)


def value_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for null."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> list[slice]:
    """Split a sequence into balanced slices, each weighing at most `max_weight` plus its last item."""
    offsets = lengths_to_offsets(weights)
    n_slices = max(1, -(-int(offsets[-1]) // max_weight))
    starts = np.searchsorted(
        offsets[:-1], np.arange(n_slices) * (offsets[-1] / n_slices)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise(np.unique([*starts, len(weights)]).tolist())
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return segment_ids, np.arange(len(segment_ids)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lookup_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in `sorted_values`, and the indices of the matching values."""
    if not len(sorted_values):
        return np.zeros(len(queries), bool), np.zeros(0, np.int64)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    is_found = sorted_values[indices] == queries
    return is_found, indices[is_found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and the offsets of the strings within it."""
    _, offsets, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(value_lengths(word_lists))
    is_word = value_lengths(words) > 0
    return (
        (words, offsets)
        if is_word.all()
        else (words.filter(is_word), lengths_to_offsets(is_word)[offsets])
    )
