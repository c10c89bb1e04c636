"""Text tokenization with a per-worker cache of token ids for recently seen words."""

import json
import os
import weakref
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gustline.errors import require
from gustline.llm import arrays
from gustline.llm.plain_words import PlainWordEncoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256

# When cache misses are BPE-encoded in bulk, scanning a larger cache would cost more than it saves.
_BULK_CACHE_BYTES = 16 << 20

# Words separated by every kind of ASCII whitespace, used to check whether a tokenizer encodes words independently.
_PROBE_TEXT = " It's a\ttest,  1 2\r\n\nof the\x0bwords\x0c. "


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under TOKENIZER_DIR. Executors do not need a copy of the file."""
    require(
        TOKENIZER_DIR_ENV_VAR in os.environ,
        f"set {TOKENIZER_DIR_ENV_VAR} to the folder of {name}",
    )
    return str(Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / name)


def to_token_id_array(token_ids: list[list[int]]) -> pa.ListArray:
    """Convert lists of token ids to an Arrow list array."""
    offsets = arrays.lengths_to_offsets(
        np.fromiter(map(len, token_ids), np.int64, len(token_ids))
    )
    return arrays.to_list_array(
        offsets, np.fromiter(chain.from_iterable(token_ids), np.int32, offsets[-1])
    )


def encode_in_batches(
    encode: Callable[[list[str]], pa.ListArray], words: pa.Array
) -> pa.ListArray:
    """Return the token ids of each word, converting only one small batch to Python objects at a time."""
    batches = (
        words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words), _WORDS_PER_CALL)
    )
    return pa.concat_arrays(
        [
            to_token_id_array([]),
            *(
                encode(batch.to_numpy(zero_copy_only=False).tolist())
                for batch in batches
            ),
        ]
    )


class CachedWordEncoder:
    """Encodes texts that are pre-split into independent words, keeping each word's token ids in a size-bounded cache."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int = _CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = to_token_id_array([])

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where text i consists of `words[offsets[i]:offsets[i + 1]]`."""
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return arrays.to_list_array(ids.offsets.to_numpy()[offsets], ids.values)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        # Building the hash table from the batch and probing it with the cached words is cheaper than the reverse.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        new_ids = self._encode_words(new_words)
        # Arrow's default allocator retains large freed blocks, which would double the cache's memory usage.
        self._words = pa.concat_arrays(
            [self._words, new_words], pa.system_memory_pool()
        )
        self._ids = pa.concat_arrays([self._ids, new_ids], pa.system_memory_pool())
        arrays.release_memory()
        batch_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._words, self._ids = distinct_words, batch_ids
        return batch_ids


class TextEncoder:
    """Wraps any tokenizer from the `tokenizers` library, without adding special tokens, truncating or padding.

    Tokenizers that discard whitespace run on distinct words only, and plain words use the bulk `PlainWordEncoder`
    if it produces the same ids. All other tokenizers run on full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        drops_whitespace = (
            self._encode_text(_PROBE_TEXT)
            == self._encode_words(_PROBE_TEXT.split()).values.to_pylist()
        )
        self._plain = (
            self._plain_word_encoder(json.loads(tokenizer_json)["model"])
            if drops_whitespace
            else None
        )
        capacity = _BULK_CACHE_BYTES if self._plain else _CACHE_BYTES
        # A reference cycle would keep the tokenizer and cache alive in a reused worker through the next job's first task.
        weak_self = weakref.proxy(self)
        self._memo = (
            CachedWordEncoder(lambda words: weak_self._encode_distinct(words), capacity)
            if drops_whitespace
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._memo:
            return self._memo.encode(*arrays.split_words(texts))
        return to_token_id_array(
            [self._encode_text(text) for text in texts.to_pylist()]
        )

    def _plain_word_encoder(self, model: dict) -> PlainWordEncoder | None:
        has_unsupported_options = any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        if (
            model.get("type") != "BPE"
            or has_unsupported_options
            or self._tokenizer.pre_tokenizer is None
        ):
            return None
        encoder = PlainWordEncoder(self._tokenizer, model)
        probe_words = encoder.probe()
        matches_tokenizer = encoder.accepts(probe_words).all() and encoder.encode(
            probe_words
        ).equals(encode_in_batches(self._encode_words, probe_words))
        return encoder if matches_tokenizer else None

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        if not self._plain:
            return encode_in_batches(self._encode_words, words)
        is_plain = self._plain.accepts(words)
        plain_ids = self._plain.encode(words.filter(is_plain))
        fallback_ids = encode_in_batches(self._encode_words, words.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(words) + 1)
        )
        return arrays.to_list_array(offsets, np.array(encoding.ids, np.int32))
