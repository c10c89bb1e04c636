"""Hashing words and finding hashes inside tasks, in bulk and without sorting."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gustline.llm.arrays import to_byte_buffer, mix64

NOT_FOUND = -1

_CACHE_BLOCK_SIZE = 1 << 14

# Words of up to this many bytes are read as two numbers. The few longer ones are hashed one by one.
_SHORT_WORD_BYTES = 16
_PREFIX_MASKS = np.array(
    [(1 << 8 * min(length, 8)) - 1 for length in range(_SHORT_WORD_BYTES + 1)],
    np.uint64,
)
_LENGTH_SEEDS = mix64(np.arange(1, _SHORT_WORD_BYTES + 2, dtype=np.uint64))


def iter_cache_blocks(count: int) -> Iterator[slice]:
    """Stretches of a long array that are short enough to stay in the processor's cache."""
    return (
        slice(start, start + _CACHE_BLOCK_SIZE)
        for start in range(0, count, _CACHE_BLOCK_SIZE)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each run of anything but ASCII white space, and the offsets of each text's words."""
    padding = pa.scalar(" " * 8, texts.type)
    nothing = pa.scalar("", texts.type)
    data, offsets = to_byte_buffer(pc.binary_join_element_wise(texts, padding, nothing))
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    edges = np.flatnonzero(np.diff(is_space, prepend=True))
    hashes = np.empty(len(edges) // 2, np.uint64)
    for part in iter_cache_blocks(len(hashes)):
        hashes[part] = _hash_byte_ranges(data, edges[::2][part], edges[1::2][part])
    return hashes, np.searchsorted(edges, offsets) // 2


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    eight_from = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    heads = eight_from[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    hashes = mix64(heads ^ _LENGTH_SEEDS.take(lengths, mode="clip"))
    with_tail = np.flatnonzero(lengths > 8)
    hashes[with_tail] = mix64(hashes[with_tail] + eight_from[ends[with_tail] - 8])
    long = with_tail[lengths[with_tail] > _SHORT_WORD_BYTES]
    view = data.data
    words = (
        view[start:end]
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True)
    )
    hashes[long] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(long)
    )
    return hashes


class HashIndex:
    """The places of some 64-bit hashes. Of equal ones a single one stands for all; `standing_for` has its place."""

    def __init__(self, keys: np.ndarray) -> None:
        self._bits = max(3 * len(keys), 1).bit_length()
        # One more key gives empty slots something to be compared with.
        self._keys, self._slots = np.append(keys, np.uint64(0)), np.full(
            1 << self._bits, NOT_FOUND, np.int32
        )
        at = self._first_slots(keys)
        self._slots[at] = np.arange(len(keys), dtype=np.int32)
        self.standing_for = self._slots.take(at).astype(np.intp)
        waiting = np.flatnonzero(keys.take(self.standing_for) != keys)
        while len(waiting):
            at[waiting] = slots = self._next_slots(at[waiting])
            is_free = self._slots[slots] == NOT_FOUND
            self._slots[slots[is_free]] = waiting[is_free]
            self.standing_for[waiting] = holders = self._slots[slots]
            waiting = waiting[keys[holders] != keys[waiting]]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted hash, or ABSENT."""
        at = self._first_slots(wanted)
        places = self._slots.take(at).astype(np.intp)
        waiting = np.flatnonzero(
            (places != NOT_FOUND) & (self._keys.take(places) != wanted)
        )
        while len(waiting):
            at[waiting] = slots = self._next_slots(at[waiting])
            places[waiting] = holders = self._slots[slots]
            waiting = waiting[
                (holders != NOT_FOUND) & (self._keys[holders] != wanted[waiting])
            ]
        return places

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 64 - self._bits).view(np.int64)

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)
