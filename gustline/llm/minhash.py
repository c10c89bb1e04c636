"""Shingle sets and their MinHash signatures."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gustline.llm import arrays

SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"

# The low bits of a signature value encode its coordinate, so the value alone can serve as a posting list key.
COORDINATE_BITS = 10

_SHINGLE_BLOCK_SIZE = 1 << 15


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    encoded_words = words.dictionary_encode()
    n_words = np.diff(offsets)
    vocabulary = encoded_words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that short texts fill a shingle and no shingle crosses a text boundary.
    padded = np.insert(
        word_hashes[encoded_words.indices.to_numpy()],
        np.repeat(offsets[1:], width - 1),
        0,
    )
    hashes = padded
    for shift in range(1, width):
        hashes = arrays.mix64(hashes[:-1] * 0x9E3779B97F4A7C15 + padded[shift:])
    starts = offsets[:-1] + (width - 1) * np.arange(len(texts))
    stops = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        _sorted_distinct(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]


def compute_signatures(
    shingle_sets: list[np.ndarray], n_coordinates: int
) -> np.ndarray:
    """Return one MinHash signature row per shingle set. The sets must be non-empty.

    Each coordinate permutes the shingle hashes with its own odd multiplier and encodes the minimum.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    multipliers = arrays.mix64(np.arange(1, n_coordinates + 1, dtype=np.uint64)) | 1
    minima = np.empty((n_coordinates, len(shingle_sets)), np.uint64)
    for batch in arrays.slice_by_weight(sizes, _SHINGLE_BLOCK_SIZE):
        shingles = np.concatenate(shingle_sets[batch])
        starts = arrays.lengths_to_offsets(sizes[batch])[:-1]
        permuted = np.empty_like(shingles)
        for coordinate, multiplier in enumerate(multipliers):
            minima[coordinate, batch] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
    values = arrays.mix64(minima.T) << COORDINATE_BITS | np.arange(
        n_coordinates, dtype=np.uint64
    )
    return np.ascontiguousarray(values).view(np.int64)


def compute_sketches(texts: pa.Array, width: int, n_coordinates: int) -> pa.StructArray:
    """Return the size, 128-bit digest and signature of each text's shingle set. An empty set has an empty signature."""
    shingle_sets = compute_shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    signatures = compute_signatures(
        [shingles for shingles in shingle_sets if len(shingles)], n_coordinates
    )
    return arrays.to_struct_array(
        n_shingles=sizes,
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        ),
        signature=arrays.to_list_array(
            n_coordinates * arrays.lengths_to_offsets(sizes > 0), signatures.ravel()
        ),
    )


def match_threshold(n_coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the highest threshold on matching coordinates with a false negative rate of at most `miss_rate` at `similarity`."""
    cdf = 0.0
    for matches in range(n_coordinates):
        cdf += (
            math.comb(n_coordinates, matches)
            * similarity**matches
            * (1 - similarity) ** (n_coordinates - matches)
        )
        if cdf > miss_rate:
            return matches
    return n_coordinates


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
