"""Sequence packing by power-of-two decomposition.

Each document is split into pieces according to the binary representation of its length. Every piece is a separate
training sequence, so sequences never cross document boundaries or need padding. Pieces of equal length form a
bucket, and each batch draws a fixed number of tokens from a single bucket.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    desc,
    floor,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from gustline.errors import require
from gustline.llm import arrays
from gustline.llm.arrays import SMALL_SLICE_BYTES
from gustline.llm.frames import DOC_ID, TEXT, stored
from gustline.llm.tokenization import TextEncoder

_ID_BYTES = 4
_PIECES_SCHEMA = (
    "array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>"
)

# Each bucket is numbered in at most 2 ** 16 hash ranges, which limits the size of the broadcast offsets table.
_MAX_RANGE_BITS = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Split documents into pieces and bucket them by length; see `decompose` and `bucket_pieces`."""
    require(
        batch_tokens % max_length == 0,
        "a batch must hold a whole number of the longest sequences",
    )
    return bucket_pieces(
        decompose(docs, tokenizer_path, end_id, max_length), batch_tokens
    )


def decompose(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Return one row per piece: `doc_id`, `start`, `length`, `doc_tokens`, and `ids` as little-endian uint32 values.

    `end_id` is appended to each document's token ids, so a null or empty text yields one piece of length 1.
    Pieces of `max_length` come first, followed by the rest in decreasing length. Every input row is split
    independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    require(
        max_length > 0 and max_length.bit_count() == 1,
        "max_length must be a power of two",
    )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = arrays.cache_per_worker(
        docs.sparkSession, lambda: TextEncoder(tokenizer_json)
    )
    split_udf = arrays.sliced_udf(
        docs.sparkSession,
        lambda texts: _split_into_pieces(
            get_encoder().encode(texts), end_id, max_length
        ),
        _PIECES_SCHEMA,
        SMALL_SLICE_BYTES,
    )
    return docs.select(DOC_ID, inline(split_udf(arrays.sanitize_text(TEXT))))


def bucket_pieces(
    pieces: DataFrame, batch_tokens: int = 1 << 19, seed: int = 0
) -> DataFrame:
    """Add `sequence_id`, `offset` (always 0), `bucket` (log2 of the length) and `batch` (index within the bucket).

    Sequence ids are contiguous from 0, starting with the longest sequences. The order within a bucket is
    pseudorandom and depends only on the seed and the pieces. Ids are assigned per hash range to avoid skew: even
    a bucket holding most of the corpus is spread across all tasks.
    """
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = xxhash64(DOC_ID, "start", lit(seed))
    hash_range = shiftright(
        sort_key, 64 - min(_MAX_RANGE_BITS, n_partitions.bit_length() + 3)
    )
    hashed_df = stored(pieces).select(
        struct("*").alias("piece"),
        "length",
        sort_key.alias("lot"),
        hash_range.alias("stretch"),
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("count").over(window.orderBy(desc("length"), "stretch")) - col(
            "count"
        )

    offsets_df = (
        hashed_df.groupBy("length", "stretch")
        .count()
        .withColumn("first_id", count_preceding(Window.partitionBy()))
        .withColumn("first_in_bucket", count_preceding(Window.partitionBy("length")))
    )
    row_index = (
        row_number().over(
            Window.partitionBy("length", "stretch").orderBy("lot", xxhash64("piece"))
        )
        - 1
    )
    indexed_df = hashed_df.withColumn("place", row_index).join(
        broadcast(offsets_df), ["length", "stretch"]
    )
    token_offset = (col("first_in_bucket") + col("place")) * col("length")
    piece = (
        col("piece")
        .withField("sequence_id", col("first_id") + col("place"))
        .withField("offset", lit(0).cast("bigint"))
        .withField("bucket", bit_count(col("length") - 1))
        .withField("batch", floor(token_offset / batch_tokens))
    )
    return indexed_df.select(piece.alias("piece")).select("piece.*")


def _split_into_pieces(
    encoded: pa.ListArray, end_id: int, max_length: int
) -> pa.ListArray:
    doc_lengths = arrays.value_lengths(encoded) + 1
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), end_id
    ).astype("<u4")
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    n_pieces = doc_lengths[:, None] // bucket_lengths
    n_pieces[:, 1:] %= 2
    piece_lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), n_pieces.ravel()
    )
    bounds = arrays.lengths_to_offsets(piece_lengths)
    doc_indices = arrays.spread(n_pieces.sum(axis=1))[0]
    pieces = arrays.to_struct_array(
        start=bounds[:-1] - arrays.lengths_to_offsets(doc_lengths)[doc_indices],
        length=piece_lengths,
        doc_tokens=doc_lengths[doc_indices],
        ids=arrays.from_byte_buffer(
            ids.view(np.uint8), _ID_BYTES * bounds, pa.binary()
        ),
    )
    return arrays.to_list_array(arrays.lengths_to_offsets(n_pieces.sum(axis=1)), pieces)
