"""Compact binary serialization of numeric arrays, for shuffles where one row per value costs several times more."""

from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import zstandard

from gustline.llm.arrays import find_run_boundaries


def pack(values: np.ndarray) -> bytes:
    """Compress the values one byte plane at a time, since high and low bytes have different distributions."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    blocks = (
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    )
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes, dtype: type[np.generic]) -> np.ndarray:
    """Decompress the output of `pack`. `dtype` must match that of the original array."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode and compress ascending uint64 keys."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_sorted`."""
    return np.cumsum(unpack(packed, np.uint64))


def pack_dictionary_encoded(values: np.ndarray) -> bytes:
    """Dictionary-encode low-cardinality values as float32, storing the dictionary size, dictionary and indices."""
    dictionary, indices = np.unique(values.astype(np.float32), return_inverse=True)
    return pack(
        np.concatenate([[len(dictionary)], dictionary.view(np.uint32), indices]).astype(
            np.uint32
        )
    )


def unpack_dictionary_encoded(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_dictionary_encoded`."""
    payload = unpack(packed, np.uint32)
    dictionary, indices = np.split(payload[1:], payload[:1])
    return dictionary.view(np.float32)[indices]


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with the indices at which it occurs, in ascending order."""
    sort_order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for start, stop in pairwise(find_run_boundaries(shards[sort_order]).tolist()):
        yield int(shards[sort_order[start]]), sort_order[start:stop]


def group_by_selected_shards(
    shards: np.ndarray, selected_shards: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Like `group_by_shard`, but filter to `selected_shards` before sorting."""
    is_selected = (
        np.bincount(list(selected_shards), minlength=int(shards.max(initial=0)) + 1) > 0
    )
    selected_indices = np.flatnonzero(is_selected.take(shards.view(np.int64)))
    return (
        (shard, selected_indices[indices])
        for shard, indices in group_by_shard(shards[selected_indices])
    )
