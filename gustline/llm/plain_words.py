"""Vectorized BPE encoding for plain words.

Most distinct words in a corpus are rare, and the `tokenizers` library spends more time tracking their offsets
than applying merges. Plain words need no offset tracking: they consist of Latin, Greek or Cyrillic letters with
optional trailing punctuation, and each character maps to the same base symbols regardless of its position.
"""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gustline.llm import arrays

_PUNCTUATION = ".,;:!?"
_CYRILLIC_END_CODE_POINT = 0x530

# Each merge in a word takes one iteration, so long words are better handled by the library.
_MAX_WORD_BYTES = 64
_POSITION_BITS = 32


class PlainWordEncoder:
    """Applies the merges of a BPE `model` from a tokenizer file, using that tokenizer's character-to-symbol mapping.

    Only valid for tokenizers that split plain words between letters and punctuation and nowhere else. To check
    compatibility, compare the output of this encoder and the tokenizer on `probe()`.
    """

    def __init__(self, tokenizer: Tokenizer, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._closing = np.zeros(max(vocab.values()) + 1, np.int64)
        self._letters = ""
        symbol_ids = [[] for _ in range(_CYRILLIC_END_CODE_POINT)]
        for code_point, character in enumerate(
            map(chr, range(_CYRILLIC_END_CODE_POINT))
        ):
            normalized = (
                character
                if tokenizer.normalizer is None
                else tokenizer.normalizer.normalize_str(character)
            )
            pieces = [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]
            if len(pieces) == 1 and all(
                symbol in vocab and symbol + suffix in vocab for symbol in pieces[0]
            ):
                symbol_ids[code_point] = [vocab[symbol] for symbol in pieces[0]]
                self._closing[symbol_ids[code_point]] = [
                    vocab[symbol + suffix] for symbol in pieces[0]
                ]
                if unicodedata.category(character) in ("Ll", "Lu"):
                    self._letters += character
        self._spellings = pa.array(symbol_ids, pa.list_(pa.int64()))

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] * len(self._closing) + vocab[right] for left, right in pairs],
            np.int64,
        )
        self._results = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )

    def probe(self) -> pa.Array:
        """Return test words covering each letter in initial, middle and final position, and each punctuation mark."""
        words = [
            word
            for letter in self._letters
            for word in (letter, f"{letter}he{letter}{letter}re{letter}")
        ]
        return pa.array(
            words
            + [
                f"Word{first}{second}"
                for first in _PUNCTUATION
                for second in ("", *_PUNCTUATION)
            ]
        )

    def accepts(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that are plain and within the length limit."""
        is_plain = pc.match_substring_regex(
            words, f"^[{self._letters}]+[{_PUNCTUATION}]*$"
        ).to_numpy(zero_copy_only=False)
        return is_plain & (arrays.value_lengths(words) <= _MAX_WORD_BYTES)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each plain word, encoding its letters and its punctuation as separate pieces."""
        code_points = np.frombuffer(
            arrays.to_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        word_bounds = arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy())
        symbol_ids = self._spellings.take(code_points)
        piece_bounds = arrays.find_run_boundaries(
            arrays.spread(np.diff(word_bounds))[0],
            np.isin(code_points, [*map(ord, _PUNCTUATION)]),
        )
        offsets = symbol_ids.offsets.to_numpy()
        tokens = self._merge(symbol_ids.values.to_numpy().copy(), offsets[piece_bounds])
        is_token = tokens >= 0
        return arrays.to_list_array(
            arrays.lengths_to_offsets(is_token)[offsets[word_bounds]],
            tokens[is_token].astype(np.int32),
        )

    def _merge(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the token starting at each symbol, or -1. Each step merges every piece's leftmost lowest-rank pair."""
        piece_ends = bounds[1:] - 1
        no_merge_rank = len(self._results)
        symbols[piece_ends] = self._closing[symbols[piece_ends]]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[piece_ends] = no_merge_rank
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        while len(symbols):
            best_pairs = np.minimum.reduceat(
                ranks << _POSITION_BITS | np.arange(len(ranks)), bounds[:-1]
            )
            can_merge = best_pairs >> _POSITION_BITS < no_merge_rank
            lengths = np.diff(bounds)
            merge_at = best_pairs[can_merge] & ((1 << _POSITION_BITS) - 1)
            tokens[positions[merge_at]] = symbols[merge_at] = self._results[
                ranks[merge_at]
            ]
            tokens[positions[merge_at + 1]], ranks[merge_at] = -1, no_merge_rank

            with_prev = merge_at[merge_at > bounds[:-1][can_merge]]
            with_next = merge_at[merge_at + 2 < bounds[1:][can_merge]]
            ranks[with_prev - 1] = self._ranks(
                symbols[with_prev - 1], symbols[with_prev]
            )
            ranks[with_next] = self._ranks(symbols[with_next], symbols[with_next + 2])

            is_active = np.repeat(can_merge, lengths)
            is_active[merge_at + 1] = False
            remaining = np.flatnonzero(is_active)
            bounds = arrays.lengths_to_offsets(lengths[can_merge] - 1)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            positions = positions[remaining]
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * len(self._closing) + right)
        return np.where(ranks < 0, len(self._results), ranks)
