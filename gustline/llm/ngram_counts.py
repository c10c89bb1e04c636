"""Sharded, full-vocabulary n-gram counts for a modified Kneser-Ney model (Chen and Goodman, 1998).

Frequent words are encoded as short ids and all other words as 64-bit hashes. N-grams are stored as the columns of
a code matrix, with their first words in the first row. Higher orders are sharded by context, so each shard can be
normalised independently. Unigrams are sharded by code and normalised using global totals.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from gustline.errors import require
from gustline.llm import arrays
from gustline.llm.frames import TEXT, compute_shard_count, stored, sum_column
from gustline.llm.hashed_keys import iter_cache_blocks, hash_words
from gustline.llm.packed_arrays import (
    group_by_shard,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)

BEGIN, END, HASHED, FIRST_WORD = range(4)

# Discounts for counts of 1, 2, and 3 or more, used when the counts of counts are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_COUNTS_SCHEMA = "shard bigint, order bigint, keys binary, hashes binary, counts binary"

_SPARE_SLOT_BITS = 4
_SHARD_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class NgramSettings:
    """Settings for n-gram counting and scoring. Words are split on ASCII whitespace, and rare words are not pruned.

    Up to `2 ** word_bits - 3` frequent words are encoded as short ids, which compress better than hashes.
    `shard_ngrams` is the target number of n-grams per task. Scoring processes the shards in up to `passes` passes,
    each of which rereads the texts but shuffles only its own shards' data. These three settings do not affect results.
    """

    order: int = 3
    word_bits: int = 15
    shard_ngrams: int = 2_000_000
    passes: int = 6

    def __post_init__(self) -> None:
        require(
            self.order >= 2 and 2 <= self.word_bits <= 21,
            "the order starts at 2, and word_bits is 2 to 21",
        )
        require(
            self.order * self.word_bits <= 64,
            "order times word_bits must not exceed 64",
        )
        require(self.passes >= 1, "passes must be at least 1")


@dataclass(frozen=True)
class NgramCodec:
    """Encodes texts as n-grams, serializes n-grams, and assigns them to shards."""

    settings: NgramSettings
    frequent_words: pa.Array
    n_shards: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams ending at each BEGIN marker, word and END marker, and the text index of each n-gram.

        Texts without words are skipped. The first n-grams of a text are left-padded with BEGIN markers.
        """
        hashes, offsets = hash_words(texts)
        n_words = np.diff(offsets)
        text_indices = np.flatnonzero(n_words)
        bounds = arrays.lengths_to_offsets(n_words[text_indices] + 2)
        starts, ends = bounds[:-1], bounds[1:] - 1
        ngrams = np.empty((self.settings.order, bounds[-1]), np.uint64)
        is_word = np.ones(bounds[-1], bool)
        is_word[starts] = is_word[ends] = False
        ngrams[-1][starts], ngrams[-1][is_word], ngrams[-1][ends] = (
            BEGIN,
            self._codes(hashes),
            END,
        )
        for row in reversed(range(self.settings.order - 1)):
            ngrams[row, 1:] = ngrams[row + 1, :-1]
            ngrams[row, starts] = BEGIN
        return ngrams, np.repeat(text_indices, np.diff(bounds))

    def is_hashed(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the codes that are hashes rather than short ids."""
        return codes >= 1 << self.settings.word_bits

    def shards(self, ngrams: Iterable[np.ndarray]) -> np.ndarray:
        """Return each n-gram's shard id, using a hash independent of the one used for lookups within a shard."""
        hashes = 0
        for codes in ngrams:
            hashes = (hashes + codes) * _SHARD_HASH_MULTIPLIER
        return (hashes >> 32) * self.n_shards >> 32

    def scoring_shards(self, ngrams: np.ndarray) -> np.ndarray:
        """Co-locate n-grams with their suffixes: shard by the last word if it is hashed, otherwise by the last two."""
        shards = np.empty(ngrams.shape[1], np.uint64)
        for block in iter_cache_blocks(len(shards)):
            previous = ngrams[-2:-1, block]
            last = ngrams[-1, block]
            shards[block] = self.shards([*previous * ~self.is_hashed(last), last])
        return shards

    def pack(
        self, ngrams: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, dict[str, bytes]]:
        """Return `indices` in packed order, and their n-grams serialized as short-id `keys` and remaining `hashes`."""
        codes = ngrams.take(indices, axis=1)
        keys = np.bitwise_or.reduce(
            np.where(self.is_hashed(codes), HASHED, codes) << self._shifts(len(codes))
        )
        codes = codes.take(
            sort_order := _argsort_keys(keys, len(codes) * self.settings.word_bits),
            axis=1,
        )
        hashes = zstandard.compress(
            codes.compress(self.is_hashed(codes).ravel()).tobytes()
        )
        return indices[sort_order], {
            "keys": pack_sorted(keys[sort_order]),
            "hashes": hashes,
        }

    def unpack(self, packed: dict, order: int) -> np.ndarray:
        """Deserialize n-grams of length `order` written by `pack`, keeping them in packed order."""
        codes = (
            unpack_sorted(packed["keys"]) >> self._shifts(order)
            & (1 << self.settings.word_bits) - 1
        )
        codes[codes == HASHED] = np.frombuffer(
            zstandard.decompress(packed["hashes"]), np.uint64
        )
        return codes

    def _shifts(self, order: int) -> np.ndarray:
        return np.arange(order, dtype=np.uint64)[:, None] * self.settings.word_bits

    @cached_property
    def _short_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Slot-to-id and id-to-hash lookup tables. On a slot collision, only the most frequent word gets an id."""
        hashes = np.append(
            np.zeros(FIRST_WORD, np.uint64),
            self._as_code(hash_words(self.frequent_words)[0]),
        )
        slots, word_indices = np.unique(
            self._slots(hashes[FIRST_WORD:]), return_index=True
        )
        ids = np.zeros(
            1 << self.settings.word_bits + _SPARE_SLOT_BITS,
            np.min_scalar_type(len(hashes)),
        )
        ids[slots] = FIRST_WORD + word_indices
        return ids, hashes

    def _as_code(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum(hashes, 1 << self.settings.word_bits)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self.settings.word_bits - _SPARE_SLOT_BITS).view(
            np.int64
        )

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        (ids, known_hashes), codes = self._short_ids, self._as_code(hashes)
        for block in iter_cache_blocks(len(codes)):
            candidate_ids = ids.take(self._slots(codes[block]))
            codes[block] = np.where(
                known_hashes.take(candidate_ids) == codes[block],
                candidate_ids,
                codes[block],
            )
        return codes


@dataclass(frozen=True)
class NgramCounts:
    """The materialized n-gram count shards and the three discounts for each order.

    Highest-order n-grams and n-grams at the start of a text use raw counts. All others use continuation counts:
    the number of distinct words that precede them.
    """

    coder: NgramCodec
    n_words: int
    n_types: int
    shards: dict[int, DataFrame]
    discounts: dict[int, tuple[float, ...]]


def count_ngrams(
    trusted_docs: DataFrame, settings: NgramSettings = NgramSettings()
) -> NgramCounts:
    """Count all n-grams in the trusted texts. Null and wordless texts are skipped; duplicates count each time.

    Only the words with short ids and four numbers per order are collected to the driver. Words, and n-grams within
    a shard, are treated as equal if their 64-bit hashes match.
    """
    arrays.limit_arrow_batch_size(trusted_docs.sparkSession)
    texts = trusted_docs.select(arrays.sanitize_text(TEXT).alias(TEXT))
    n_ids = (1 << settings.word_bits) - FIRST_WORD
    partial_counts = texts.mapInArrow(
        lambda batches: _count_words(batches, n_ids), "word string, n bigint"
    )
    frequencies = stored(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_words = sum_column(frequencies, "n")
    frequent_words = (
        frequencies.dropna().orderBy(desc("n"), "word").limit(n_ids).toArrow()["word"]
    )
    n_shards = compute_shard_count(
        trusted_docs.sparkSession, n_words, settings.shard_ngrams
    )
    # The largest pass determines peak disk usage during scoring, so give every pass the same number of shards.
    codec = NgramCodec(
        settings,
        frequent_words.combine_chunks(),
        n_shards + -n_shards % min(settings.passes, n_shards),
    )

    def count_occurrences(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in arrays.slice_by_weight(
            arrays.value_lengths(batch[TEXT]), arrays.SLICE_BYTES
        ):
            ngrams, _ = codec.encode(batch[TEXT][chunk])
            ngrams = ngrams.compress(ngrams[-1] != BEGIN, axis=1)
            yield _merge_counts([(ngrams, np.ones(ngrams.shape[1], np.int64))])

    def count_continuations(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for ngrams, counts in unpack_counts(batch, codec):
            yield _merge_counts([(ngrams[1:], np.where(ngrams[1] == BEGIN, counts, 1))])

    shards = {
        settings.order: _aggregate_counts(
            texts, count_occurrences, codec, settings.order
        )
    }
    for order in range(settings.order - 1, 0, -1):
        shards[order] = _aggregate_counts(
            shards[order + 1], count_continuations, codec, order
        )
    discounts = {
        order: _estimate_discounts(counts_df) for order, counts_df in shards.items()
    }
    # Exclude the END marker, which is counted as a unigram.
    n_types = max(sum_column(shards[1], "size") - 1, 0)
    return NgramCounts(codec, n_words, n_types, shards, discounts)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, used as its sort and lookup key."""
    seed = arrays.mix64(np.ones(1, np.uint64))
    result = np.empty(ngrams.shape[1], np.uint64)
    for block in iter_cache_blocks(len(result)):
        hashes = seed
        for codes in ngrams[:, block]:
            hashes = arrays.mix64(hashes + codes)
        result[block] = hashes
    return result


def unpack_counts(
    batch: pa.RecordBatch, codec: NgramCodec
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the deserialized n-grams and counts of each row."""
    for i in range(len(batch)):
        (row,) = batch.slice(i, 1).to_pylist()
        yield codec.unpack(row, row["order"]), unpack(row["counts"], np.int64)


def _argsort_keys(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Argsort the keys. If key and index fit in 64 bits together, use a plain sort, which is twice as fast."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 64:
        return np.argsort(keys)
    indexed_keys = np.sort(keys << index_bits | np.arange(len(keys), dtype=np.uint64))
    return (indexed_keys & (1 << index_bits) - 1).view(np.int64)


def _count_words(
    batches: Iterator[pa.RecordBatch], n_ids: int
) -> Iterator[pa.RecordBatch]:
    """Yield the counts of each slice's top `n_ids` words, plus the total of its other words under a null key."""
    for batch in batches:
        for chunk in arrays.slice_by_weight(
            arrays.value_lengths(batch[TEXT]), 4 * arrays.SLICE_BYTES
        ):
            word_counts = pc.value_counts(arrays.split_words(batch[TEXT][chunk])[0])
            counts = word_counts.field("counts").to_numpy()
            top, rest = np.split(np.argsort(-counts, kind="stable"), [n_ids])
            words = pa.concat_arrays(
                [word_counts.field("values").take(top), pa.nulls(1, batch[TEXT].type)]
            )
            yield pa.record_batch(
                {"word": words, "n": np.append(counts[top], counts[rest].sum())}
            )


def _aggregate_counts(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterator[tuple]],
    codec: NgramCodec,
    order: int,
) -> DataFrame:
    """Pre-aggregate each batch, shard the counts by context (by word for unigrams), and sum to one row per shard."""

    def build_row(
        shard: int, ngrams: np.ndarray, counts: np.ndarray, indices: np.ndarray
    ) -> dict:
        indices, packed = codec.pack(ngrams, indices)
        return {
            "shard": shard,
            "order": order,
            **packed,
            "counts": pack(counts[indices]),
        }

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams, counts in (
            partial for batch in batches for partial in count_fn(batch)
        ):
            shard_groups = group_by_shard(codec.shards(ngrams[: max(order - 1, 1)]))
            if rows := [
                build_row(shard, ngrams, counts, indices)
                for shard, indices in shard_groups
            ]:
                yield pa.RecordBatch.from_pylist(rows)
        arrays.release_memory()

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending, n_unmerged = [], 0
        for ngrams, counts in (
            partial for batch in batches for partial in unpack_counts(batch, codec)
        ):
            pending.append((ngrams, counts))
            if (n_unmerged := n_unmerged + len(counts)) > codec.settings.shard_ngrams:
                pending, n_unmerged = [_merge_counts(pending)], 0
        ngrams, counts = _merge_counts(pending)
        counts_of_counts = np.bincount(counts[counts <= 4], minlength=5)[1:].tolist()
        totals = {
            "rare": counts_of_counts,
            "size": len(counts),
            "total": int(counts.sum()),
        }
        yield pa.RecordBatch.from_pylist(
            [build_row(key[0].as_py(), ngrams, counts, np.arange(len(counts))) | totals]
        )

    shards = df.mapInArrow(partition_counts, _COUNTS_SCHEMA).groupBy("shard")
    return stored(
        shards.applyInArrow(
            merge_shard,
            f"{_COUNTS_SCHEMA}, rare array<bigint>, size bigint, total bigint",
        )
    )


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = (
        np.concatenate(chunks, axis=-1) for chunks in zip(*partials, strict=True)
    )
    sort_order = np.argsort(keys := hash_ngrams(ngrams))
    run_starts = arrays.find_run_boundaries(keys[sort_order])[:-1]
    return ngrams.take(sort_order[run_starts], axis=1), np.add.reduceat(
        counts[sort_order], run_starts
    )


def _estimate_discounts(shards: DataFrame) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with each count from 1 to 4."""
    count_freqs = shards.agg(*(F.sum(col("rare")[i]) for i in range(4))).first()
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    base = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = tuple(
        count - (count + 1) * base * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS
