"""Exact deduplication of long substrings across a corpus, using one suffix array per shard.

A window is a substring of the minimum length. Its anchor (minimizer) is the smallest hash of its k-grams, so equal
windows have equal anchors. A segment is a run of consecutive windows with the same anchor. Partitioning segments
by anchor therefore puts all occurrences of a window in the same suffix array, regardless of the shard count.

Only segments whose anchor occurs more than once are shuffled, and identical segments are first deduplicated and
counted. To handle skew, the segments of a hot anchor (too frequent for one shard) are split recursively using
longer k-grams, up to the full window length.

A passage of many short words can be shorter than a window. Such passages occur only in the few word-dense
regions, so only those regions are searched again with a shorter window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    length,
    lit,
    regexp_count,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from gustline.errors import require
from gustline.llm import arrays
from gustline.llm.frames import (
    DOC_ID,
    KEY_COLUMNS,
    TEXT,
    attach,
    broadcast_if_small,
    row_key_columns,
    compute_shard_count,
    hash_shard_id,
    stored,
    materialize_with_cleanup,
    replace_text,
)
from gustline.llm.spans import find_gaps, let, merged, span
from gustline.llm.suffix_array import compute_permuted_lcp, build_suffix_array

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SEGMENT_SCHEMA = (
    "key_high bigint, key_low bigint, start int, length int, anchor bigint, recurs boolean, "
    "digest_high bigint, digest_low bigint"
)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_CONTINUATION_BYTES = (b"\x80", b"\xbf")
_SEPARATOR = 256
_MAX_SEGMENT_WINDOWS = 1024

# Anchors are computed in chunks that fit in the CPU cache. The low bits of each hash are replaced by its position.
_CHUNK_BYTES = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


def find_repeats(
    docs: DataFrame,
    min_length: int = 400,
    shard_bytes: int = 2 << 20,
    min_words: int | None = None,
) -> DataFrame:
    """Add `repeats`, the merged UTF-8 byte spans covered by repeated windows, and `kept_bytes`, the remaining bytes.

    A window is repeated if it also occurs at any other position in the same or another document, including
    overlapping positions. Every occurrence is marked, so a duplicated row of at least `min_length` bytes loses all
    of its text. Null text is treated as empty. Rows with null or duplicate ids are processed like any other.
    Segments are considered equal if their 128-bit hashes match.

    If `min_words` is set, repeated passages of at least that many words (split on ASCII whitespace) are also
    marked, regardless of their byte length.
    """
    require(
        0 < min_length <= _CHUNK_BYTES // 2,
        f"min_length must be from 1 to {_CHUNK_BYTES // 2}",
    )
    require(min_words is None or min_words >= 2, "min_words must be at least 2")
    arrays.limit_arrow_batch_size(docs.sparkSession, arrays.SMALL_SLICE_BYTES)
    data = coalesce(TEXT, lit("")).cast("binary")
    texts = docs.select(
        *(value.alias(name) for name, value in row_key_columns().items()),
        data.alias("data"),
    )

    def compute_merged_spans() -> DataFrame:
        spans = _find_repeated_byte_spans(
            texts, min_length, min_length * 5 // 6, shard_bytes
        )
        if min_words and 2 * min_words - 1 < min_length:
            spans = spans.unionByName(
                _find_repeated_word_spans(texts, min_length, min_words, shard_bytes)
            )
        return _merge_spans_by_key(spans)

    merged_spans = materialize_with_cleanup(compute_merged_spans)
    annotated = attach(docs.drop("repeats"), merged_spans, row_key_columns(), "repeats")
    annotated = annotated.withColumn(
        "repeats", coalesce(col("repeats")["runs"], array().cast(_SPANS_SCHEMA))
    )
    return annotated.withColumn(
        "kept_bytes",
        _concat_spans(data, find_gaps(col("repeats"), length(data))).cast("binary"),
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove repeated substrings from the documents, including any multi-byte character split by a span boundary.

    Documents left with only whitespace are dropped. Documents without repeats are unchanged.
    """
    annotated = find_repeats(
        docs.select(struct("*").alias("row"), DOC_ID, TEXT),
        min_length,
        min_words=min_words,
    )

    def strip_repeats(data: Column) -> Column:
        def align_to_char(offset: Column, step: int) -> Column:
            candidates = array(*(offset + step * distance for distance in range(4)))
            boundaries = F.filter(
                candidates,
                lambda pos: ~substring(data, pos + 1, 1).between(*_CONTINUATION_BYTES),
            )
            return coalesce(get(boundaries, 0), offset)

        gaps = find_gaps(col("repeats"), length(data))
        return _concat_spans(
            data,
            transform(
                gaps,
                lambda gap: span(
                    align_to_char(gap["start"], 1), align_to_char(gap["end"], -1)
                ),
            ),
        )

    has_repeats = size("repeats") > 0
    deduped_text = when(
        has_repeats, let(col(TEXT).cast("binary"), strip_repeats)
    ).otherwise(col(TEXT))
    retained = annotated.filter(~has_repeats | deduped_text.rlike(r"\S")).select(
        col("row").withField(TEXT, deduped_text).alias("row")
    )
    return replace_text(retained.select("row.*"), col(TEXT))


def _concat_spans(data: Column, spans: Column) -> Column:
    def extract_spans(source: Column) -> Column:
        return transform(
            spans, lambda s: substring(source, s["start"] + 1, s["end"] - s["start"])
        )

    return array_join(let(data, extract_spans).cast("array<string>"), "")


def _merge_spans_by_key(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*KEY_COLUMNS).agg(
        merged(collect_list(struct("start", "end"))).alias("runs")
    )


def _find_repeated_word_spans(
    texts: DataFrame, min_length: int, min_words: int, shard_bytes: int
) -> DataFrame:
    """Return the row key, `start` and `end` of repeated passages of at least `min_words` words.

    Only regions where that many words fit in fewer than `min_length` bytes are searched.
    """
    schema = "text_high bigint, text_low bigint, base int, data binary"
    dense_spans = texts.mapInArrow(
        lambda batches: _find_word_dense_spans(batches, min_length, min_words), schema
    )
    region_key = (col("text_high"), xxhash64("text_low", "base"))
    regions = stored(
        dense_spans.withColumns(dict(zip(KEY_COLUMNS, region_key, strict=True)))
    )
    window_size = 2 * min_words - 1
    repeats = stored(
        _merge_spans_by_key(
            _find_repeated_byte_spans(
                regions.select(*KEY_COLUMNS, "data"),
                window_size,
                window_size * 5 // 6,
                shard_bytes,
            )
        )
    )

    def has_min_words(repeat: Column) -> Column:
        passage = substring(
            "data", repeat["start"] + 1, repeat["end"] - repeat["start"]
        ).cast("string")
        return regexp_count(passage, lit(r"\S+")) >= min_words

    word_spans = regions.join(broadcast_if_small(repeats), KEY_COLUMNS).select(
        "text_high", "text_low", "base", inline(F.filter("runs", has_min_words))
    )
    absolute_bounds = (col("base") + col(bound) for bound in ("start", "end"))
    return word_spans.select("text_high", "text_low", *absolute_bounds).toDF(
        *KEY_COLUMNS, "start", "end"
    )


def _find_word_dense_spans(
    batches: Iterator[pa.RecordBatch], min_length: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal word-aligned regions overlapped by substrings of `min_words` words under `min_length` bytes."""
    for batch in batches:
        for row_slice in arrays.slice_by_weight(
            arrays.value_lengths(batch["data"]), arrays.SMALL_SLICE_BYTES
        ):
            data, offsets = arrays.to_byte_buffer(batch["data"][row_slice])
            in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
            continues_word = np.zeros(len(data) + 1, bool)
            continues_word[1:-1] = in_word[:-1] & in_word[1:]
            continues_word[offsets] = False
            word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
            word_ends = np.flatnonzero(in_word & ~continues_word[1:])

            first_words = np.flatnonzero(
                word_starts[min_words - 1 :] + 1 - word_ends[: 1 - min_words]
                < min_length
            )
            rows = np.searchsorted(offsets, word_starts[first_words], "right") - 1
            starts, ends = (
                word_starts[first_words],
                word_ends[first_words + min_words - 1] + 1,
            )
            if not (within_row := ends <= offsets[rows + 1]).any():
                continue
            rows, starts, ends = rows[within_row], starts[within_row], ends[within_row]
            is_region_start = np.append(True, starts[1:] >= ends[:-1])
            rows, starts, ends = (
                rows[is_region_start],
                starts[is_region_start],
                ends[np.roll(is_region_start, -1)],
            )
            regions = pa.array(
                [
                    data[start:end].tobytes()
                    for start, end in zip(starts, ends, strict=True)
                ]
            )
            keys = (batch[name][row_slice].take(rows) for name in KEY_COLUMNS)
            base_offsets = pa.array(starts - offsets[rows], pa.int32())
            yield pa.record_batch(
                [*keys, base_offsets, regions],
                names=["text_high", "text_low", "base", "data"],
            )


def _find_repeated_byte_spans(
    texts: DataFrame, window_size: int, slack: int, shard_bytes: int
) -> DataFrame:
    """Return the row key, `start` and `end` of spans that together cover all repeated windows.

    Anchors are hashes of k-grams of `window_size - slack` bytes.
    """
    segments = stored(
        texts.mapInArrow(
            lambda batches: _segment_batches(batches, window_size, slack),
            _SEGMENT_SCHEMA,
        )
    )
    occurrences = F.sum(1 + col("recurs").cast("int"))
    repeated_anchors = stored(
        segments.groupBy("anchor")
        .agg(occurrences.alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    candidates = stored(
        segments.join(broadcast_if_small(repeated_anchors), "anchor", "left_semi")
    )
    distinct_segments = stored(
        candidates.groupBy("anchor", *_DIGEST_COLUMNS, "length")
        .agg(
            (count("*") > 1).alias("is_copied"),
            F.min(struct(*KEY_COLUMNS, "start")).alias("first"),
        )
        .select("anchor", *_DIGEST_COLUMNS, "length", "is_copied", "first.*")
    )
    # Every window of a duplicated segment is repeated, so anchors with only duplicated segments need no suffix array.
    duplicate_spans = distinct_segments.filter("is_copied").select(
        *_DIGEST_COLUMNS, lit(0).alias("start"), col("length").alias("end")
    )
    unresolved_anchors = stored(
        distinct_segments.groupBy("anchor")
        .agg(
            F.sum("length").alias("n_bytes"), bool_and("is_copied").alias("is_decided")
        )
        .filter(~col("is_decided"))
        .select(
            "anchor",
            "n_bytes",
            ((col("n_bytes") > shard_bytes // 2) & lit(slack > 0)).alias("is_hot"),
        )
    )
    unresolved_segments = distinct_segments.join(
        broadcast_if_small(unresolved_anchors), "anchor"
    )
    bytes_by_hot_flag = dict(
        unresolved_anchors.groupBy("is_hot").agg(F.sum("n_bytes")).collect()
    )

    spans = duplicate_spans
    if False in bytes_by_hot_flag:
        shard_id = hash_shard_id(
            compute_shard_count(
                texts.sparkSession, bytes_by_hot_flag[False], shard_bytes
            ),
            "anchor",
        )
        shards = (
            _attach_segment_bytes(unresolved_segments.filter(~col("is_hot")), texts)
            .withColumn("shard", shard_id)
            .groupBy("shard")
        )
        schema = "digest_high bigint, digest_low bigint, start int, end int"
        spans = spans.unionByName(
            shards.applyInArrow(
                lambda shard: _find_shard_repeats(shard, window_size), schema
            )
        )
    if True in bytes_by_hot_flag:
        hot_segments = stored(
            _attach_segment_bytes(unresolved_segments.filter("is_hot"), texts).select(
                *_DIGEST_COLUMNS, "data"
            )
        ).toDF(*KEY_COLUMNS, "data")
        spans = spans.unionByName(
            _find_repeated_byte_spans(
                hot_segments, window_size, slack // 16, shard_bytes
            ).toDF(*_DIGEST_COLUMNS, "start", "end")
        )

    joined = candidates.withColumnRenamed("start", "base").join(
        broadcast_if_small(stored(spans)), _DIGEST_COLUMNS
    )
    return joined.select(
        *KEY_COLUMNS,
        *((col("base") + col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _attach_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each segment's anchor, digest and bytes. Duplicate rows emit their segments again, which is harmless."""
    locations = broadcast_if_small(
        stored(
            segments.select(*KEY_COLUMNS, "start", "length", "anchor", *_DIGEST_COLUMNS)
        )
    )
    data = substring("data", col("start") + 1, col("length"))
    return texts.join(locations, KEY_COLUMNS).select(
        "anchor", *_DIGEST_COLUMNS, data.alias("data")
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window_size: int, slack: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.slice_by_weight(
            arrays.value_lengths(batch["data"]), arrays.SMALL_SLICE_BYTES
        ):
            data, offsets = arrays.to_byte_buffer(batch["data"][row_slice])
            rows, starts, lengths, anchors, anchor_recurs = _split_into_segments(
                data, offsets, window_size, slack
            )
            view, bounds = data.data, zip(
                starts.tolist(), (starts + lengths).tolist(), strict=True
            )
            digests = np.frombuffer(
                b"".join(
                    xxhash.xxh3_128_digest(view[start:end]) for start, end in bounds
                ),
                np.int64,
            )
            yield pa.record_batch(
                {name: batch[name][row_slice].take(rows) for name in KEY_COLUMNS}
                | {
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "length": lengths.astype(np.int32),
                }
                | {"anchor": anchors.view(np.int64), "recurs": anchor_recurs}
                | dict(zip(_DIGEST_COLUMNS, (digests[::2], digests[1::2]), strict=True))
            )


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Split concatenated texts into segments.

    Return each segment's row index, start, length and anchor, and whether the anchor recurs within it.
    """
    change_points, positions, hashes = _compute_minimizers(data, window_size, slack)
    split_points = np.unique(
        np.concatenate(
            [change_points, offsets, np.maximum(offsets[1:] - window_size + 1, 0)]
        )
    )
    rows = np.searchsorted(offsets, split_points[:-1], "right") - 1
    within_row = split_points[:-1] + window_size <= offsets[rows + 1]
    rows = rows[within_row]
    range_starts = split_points[:-1][within_row]
    range_stops = split_points[1:][within_row]
    minimizer_indices = np.searchsorted(change_points, range_starts, "right") - 1
    positions = positions[minimizer_indices]
    anchors = hashes[minimizer_indices]

    run_bounds = arrays.find_run_boundaries(rows, anchors)
    first_ranges = run_bounds[:-1]
    last_ranges = run_bounds[1:] - 1
    run_indices, segment_indices = arrays.spread(
        -(
            (range_starts[first_ranges] - range_stops[last_ranges])
            // _MAX_SEGMENT_WINDOWS
        )
    )
    first_ranges = first_ranges[run_indices]
    last_ranges = last_ranges[run_indices]
    starts = range_starts[first_ranges] + segment_indices * _MAX_SEGMENT_WINDOWS
    lengths = (
        np.minimum(range_stops[last_ranges] - starts, _MAX_SEGMENT_WINDOWS)
        + window_size
        - 1
    )
    return (
        rows[first_ranges],
        starts,
        lengths,
        anchors[first_ranges],
        positions[first_ranges] != positions[last_ranges],
    )


def _compute_minimizers(
    data: np.ndarray, window_size: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets at which the minimizer may change, with the minimizer's position and hash at each."""
    kgram_size = window_size - slack
    position_mask = np.uint64(_CHUNK_BYTES - 1)
    powers = np.cumprod(np.full(_CHUNK_BYTES, _HASH_BASE, np.uint64))
    inverse_powers = (
        np.cumprod(np.full(_CHUNK_BYTES, pow(_HASH_BASE, -1, 1 << 64), np.uint64))
        * _HASH_BASE
    )
    indices = np.arange(_CHUNK_BYTES, dtype=np.uint64)
    prefix_hashes = np.zeros(_CHUNK_BYTES + 1, np.uint64)
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for chunk_start in range(
        0, len(data) - window_size + 1, _CHUNK_BYTES - window_size + 1
    ):
        chunk = data[chunk_start : chunk_start + _CHUNK_BYTES]
        n_kgrams = len(chunk) - kgram_size + 1
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_hashes[1 : len(chunk) + 1])
        hashes = (
            prefix_hashes[kgram_size : kgram_size + n_kgrams] - prefix_hashes[:n_kgrams]
        ) * inverse_powers[:n_kgrams]
        minima = hashes & ~position_mask | indices[:n_kgrams]
        covered = 0
        while step := min(covered + 1, slack - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        change_points = arrays.find_run_boundaries(minima)[:-1]
        positions = (minima[change_points] & position_mask).view(np.int64)
        results.append(
            (chunk_start + change_points, chunk_start + positions, hashes[positions])
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _find_shard_repeats(segments: pa.Table, window_size: int) -> pa.Table:
    """Return the spans of repeated windows in each segment, using one suffix array over the whole shard."""
    arrays.release_memory()
    high, low = (segments[name].to_numpy() for name in _DIGEST_COLUMNS)
    digest_order = np.lexsort([low, high])
    segments = segments.take(
        digest_order[
            arrays.find_run_boundaries(high[digest_order], low[digest_order])[:-1]
        ]
    )
    data, offsets = arrays.to_byte_buffer(segments["data"].combine_chunks())
    symbols = np.insert(data.astype(np.uint16), offsets[1:], _SEPARATOR)
    offsets = offsets + np.arange(len(offsets))

    predecessors, plcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))
    is_repeated = plcp >= window_size
    is_repeated[predecessors[is_repeated]] = True
    mask_run_lengths = np.column_stack(
        [np.diff(offsets) - window_size, np.full(len(segments), window_size)]
    )
    is_repeated &= np.repeat(
        np.tile([True, False], len(segments)), mask_run_lengths.ravel()
    )

    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
    rows = np.searchsorted(offsets, boundaries[::2], "right") - 1
    starts = boundaries[::2] - offsets[rows]
    ends = boundaries[1::2] - offsets[rows] + window_size - 1
    spans = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.table(
        {name: segments[name].take(rows) for name in _DIGEST_COLUMNS} | spans
    )
