"""Byte-level BPE using dynamic programming over prefixes, producing the same ids as rank-ordered merging.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own
text. Each prefix therefore has exactly one possible last token: among the tokens ending at that position,
found with an Aho-Corasick automaton, the one compatible with the preceding last token. Backtracking through
these tokens from the end yields the encoding in time linear in the text length.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from gustline.errors import require
from gustline.llm import arrays
from gustline.llm.frames import TEXT, unused_column_name
from gustline.llm.tokenization import (
    CachedWordEncoder,
    to_token_id_array,
    encode_in_batches,
)

# The second-to-last byte of every multibyte UTF-8 whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Captures the pre-tokens of a Latin-script word: a leading line break or tab, the letters, and trailing punctuation.
_LATIN_WORD_PATTERN = re.compile(r"([\t\n\r]?)( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]*)")

_PAIR_CACHE_SIZE = 1 << 18
_UNMERGED = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, (left, right, merged) id triples in rank order, and special tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file, rejecting options that would change the token ids."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config, path)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        special = {
            added_token["content"]: added_token["id"]
            for added_token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in special
        }
        id_to_bytes |= {token_id: token.encode() for token, token_id in special.items()}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        require(
            all(char in vocab for char in char_to_byte),
            f"{path} lacks a token for some byte",
        )
        seen_ids = {vocab[char] for char in char_to_byte}
        for left, right, merged in merges:
            require(
                {left, right} <= seen_ids and merged not in seen_ids,
                f"the merges of {path} are not in learned order",
            )
            seen_ids.add(merged)
        return cls(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            merges,
            special,
        )


class PrefixEncoder:
    """A BPE encoder backed by a vocabulary's Aho-Corasick automaton and merge tables."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._pair_ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._parts = {
            merged: (left, right) for left, right, merged in vocabulary.merges
        }
        self._never = len(vocabulary.merges)
        self._special = vocabulary.special
        # Letter classes vary by Unicode version, so pre-tokenize with the `tokenizers` library's own tables.
        self._splitter = ByteLevel(add_prefix_space=False)
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self._stay_apart(left, right, self._never)
        )

        single_byte_tokens = {
            token for token, length in enumerate(self._lengths) if length == 1
        }
        self._ranks = dict.fromkeys(
            single_byte_tokens - set(self._special.values()), _UNMERGED
        )
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            # Skip unreachable tokens: a token that isn't the encoding of its own text is never emitted.
            if (
                left in self._ranks
                and right in self._ranks
                and self._stay_apart(left, right, rank)
            ):
                self._ranks[merged] = rank
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(
                vocabulary.tokens[token].decode("latin-1"),
                (token, self._lengths[token]),
            )
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Encode text into token ids. Special tokens in the text map to their own ids."""
        ids = []
        for i, segment in enumerate(self._special_tokens.split(text)):
            if i % 2:
                ids.append(self._special[segment])
            else:
                for piece in self._pieces(segment):
                    ids += self._encode_piece(piece.encode().decode("latin-1"))
        return ids

    def _pieces(self, text: str) -> Iterator[str]:
        if word_match := _LATIN_WORD_PATTERN.fullmatch(text):
            return filter(None, word_match.groups())
        return (
            text[start:stop]
            for _, (start, stop) in self._splitter.pre_tokenize_str(text)
        )

    def _encode_piece(self, piece: str) -> list[int]:
        last_tokens = []
        prefix_length = 0
        is_compatible = self._compatible
        for end, (token, length) in self._automaton.iter(piece):
            if end == prefix_length and (
                length > end or is_compatible(last_tokens[end - length], token)
            ):
                last_tokens.append(token)
                prefix_length += 1
        ids = []
        while prefix_length:
            ids.append(last_tokens[prefix_length - 1])
            prefix_length -= self._lengths[ids[-1]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge with a rank below `rank_limit` would cross the boundary between two tokens.

        Undoes the merges that built the tokens in reverse order. At each step, the pair at the boundary must
        not have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        while self._pair_ranks.get((left, right), self._never) >= rank_limit:
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            if left_rank > right_rank:
                left, rank_limit = self._parts[left][1], left_rank
            elif right_rank != _UNMERGED:
                right = self._parts[right][0]
                rank_limit = right_rank + 1
            else:
                return True
        return False


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = TEXT, ids_col: str = "ids"
) -> DataFrame:
    """Add a column with the token ids of each full text, without a shuffle.

    Null or empty text yields an empty array. Rows are encoded independently, so duplicates are preserved.
    """
    encode_udf = arrays.sliced_udf(
        docs.sparkSession,
        _make_batch_encoder(docs.sparkSession, vocabulary),
        "array<int>",
    )
    return docs.withColumn(ids_col, encode_udf(arrays.sanitize_text(text_col)))


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including special tokens.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_udf = arrays.sliced_udf(
        df.sparkSession,
        _make_batch_decoder(vocabulary),
        "string",
        arrays.SLICE_BYTES // 4,
    )
    return df.withColumn(text_col, decode_udf(col(ids_col)))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids` and `decoded` in a single Python UDF. Equivalent to `encode_texts` followed by `decode_ids`."""
    encode = _make_batch_encoder(docs.sparkSession, vocabulary)
    decode = _make_batch_decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encode(texts)
        return arrays.to_struct_array(ids=ids, decoded=decode(ids))

    temp_col = unused_column_name(docs)
    result = arrays.sliced_udf(
        docs.sparkSession, encode_and_decode, "ids array<int>, decoded string"
    )(arrays.sanitize_text(TEXT))
    return (
        docs.withColumn(temp_col, result)
        .withColumns({field: col(temp_col)[field] for field in ("ids", "decoded")})
        .drop(temp_col)
    )


def _make_batch_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.ListArray]:
    def build_encoder() -> CachedWordEncoder:
        encoder = PrefixEncoder(vocabulary)
        return CachedWordEncoder(
            partial(
                encode_in_batches,
                lambda words: to_token_id_array(
                    [encoder.encode(word) for word in words]
                ),
            )
        )

    get_encoder = arrays.cache_per_worker(spark, build_encoder)
    return lambda texts: get_encoder().encode(*_split_before_whitespace(texts))


def _make_batch_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.Array]:
    token_bytes = pa.array([*vocabulary.tokens, b""])
    unknown_id = len(vocabulary.tokens)

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, offsets = arrays.to_byte_buffer(
            token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        raw_texts = arrays.from_byte_buffer(
            data,
            offsets[arrays.lengths_to_offsets(arrays.value_lengths(id_lists))],
            pa.binary(),
        )
        return pa.array(
            [raw_text.decode(errors="replace") for raw_text in raw_texts.to_pylist()],
            pa.string(),
        )

    return decode


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at unambiguous whitespace starts, which no pre-token spans. Return chunks and per-text offsets."""
    data, offsets = arrays.to_byte_buffer(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    space_starts = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_starts[~np.isin(data[space_starts - 2], _MULTIBYTE_SPACE_BYTES)]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.from_byte_buffer(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 maps to itself; other bytes use code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            added_token["single_word"]
            or added_token["lstrip"]
            or added_token["rstrip"]
            or re.search(r"\s", added_token["content"])
            for added_token in config["added_tokens"]
        )
    )
    require(is_supported, f"{path} is not a plain byte-level BPE tokenizer")
