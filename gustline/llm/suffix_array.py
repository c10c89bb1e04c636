"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP arrays."""

import numpy as np

# Markers for empty suffix array slots: the current pass fills _PENDING slots and skips _UNUSED ones.
_PENDING = -2
_UNUSED = -1

_MAX_BLOCK_SIZE = 1 << 15


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. Requires fewer than 2 ** 31 non-negative integers."""
    text = np.zeros(len(symbols) + 1, np.int32)
    np.add(symbols, 1, out=text[:-1], dtype=np.int32)
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their longest common prefix (LCP) length, in text order.

    The predecessor of the smallest suffix is the empty suffix. Symbols are compared only at irreducible positions;
    elsewhere the LCP is the previous position's minus one (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)
    text = np.append(symbols.astype(np.int32), np.int32(-1))
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array] = np.append(np.int32(size), suffix_array[:-1])[:size]
    match_ends = np.zeros(size, np.int32)
    positions = np.flatnonzero(
        (np.roll(text, 1)[:-1] != text[predecessors - 1]) | (predecessors == size)
    ).astype(np.int32)
    pred_positions, lcp = predecessors[positions], 0
    while len(positions):
        is_match = text[lcp:][positions] == text[lcp:][pred_positions]
        mismatched = positions[~is_match]
        match_ends[mismatched] = mismatched + lcp
        positions = positions[is_match]
        pred_positions = pred_positions[is_match]
        lcp = lcp + 1
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(
        size, dtype=np.int32
    )


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique 0 sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text).astype(np.int32)
    is_s_type = _classify_suffixes(text)
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    reduced_text = _rank_lms_substrings(
        text, lms_positions, _induced_sort(text, is_s_type, counts, lms_positions)
    )
    return _induced_sort(
        text, is_s_type, counts, lms_positions[_sort_suffixes(reduced_text)]
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes its last position's type."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    run_positions = np.flatnonzero(text[:-1] == text[1:])
    run_ends = run_positions[np.diff(run_positions, append=-1) != 1] + 1
    is_s_type[run_positions] = is_s_type[
        run_ends[np.searchsorted(run_ends, run_positions)]
    ]
    return is_s_type


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from an order of the leftmost S-type (LMS) suffixes: L-type, then S-type.

    The right-to-left pass is implemented as a left-to-right pass over the reversed array and alphabet.
    """
    max_symbol = len(counts) - 1
    tails = np.cumsum(counts)
    heads = tails - counts
    reversed_heads = (len(text) - tails)[::-1]
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(counts))
    is_s_slot = np.repeat(
        np.tile([False, True], len(counts)),
        np.column_stack([l_type_counts, counts - l_type_counts]).ravel(),
    )

    suffix_array = np.where(is_s_slot, np.int32(_UNUSED), np.int32(_PENDING))
    _append_to_buckets(
        suffix_array[::-1],
        reversed_heads.copy(),
        lms_order[::-1],
        max_symbol - text[lms_order[::-1]],
    )
    _scan(suffix_array, heads, np.where(is_s_type, -1, text))
    suffix_array[is_s_slot] = _PENDING
    suffix_array[0] = len(text) - 1
    _scan(
        suffix_array[::-1],
        reversed_heads.copy(),
        np.where(is_s_type, max_symbol - text, -1),
    )
    return suffix_array


def _scan(suffix_array: np.ndarray, heads: np.ndarray, buckets: np.ndarray) -> None:
    """Run one induction pass: for each suffix i in the array, append suffix i - 1 to its bucket unless that is -1.

    All entries before the first pending slot are final, so they are processed as one block.
    """
    prev_buckets = np.concatenate(
        [[-1], buckets[:-1], [-1]], dtype=np.min_scalar_type(-len(heads))
    )
    offset, block_size = 0, _MAX_BLOCK_SIZE
    while offset < len(suffix_array):
        block = suffix_array[offset : offset + block_size]
        if block[stop := block.argmin()] == _PENDING:
            block = block[:stop]
        offset = offset + len(block)
        block_size = min(2 * len(block) + 512, _MAX_BLOCK_SIZE)
        target_buckets = prev_buckets.take(block)
        valid_indices = (target_buckets >= 0).nonzero()[0]
        if len(valid_indices):
            _append_to_buckets(
                suffix_array,
                heads,
                block.take(valid_indices) - 1,
                target_buckets.take(valid_indices),
            )


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
) -> None:
    """Write the suffixes at their bucket heads, preserving input order, and advance the head pointers."""
    indices = np.arange(len(buckets))
    sort_keys = buckets.astype(np.int64) << 32 | indices
    sort_keys.sort()
    buckets = sort_keys >> 32
    group_starts = indices.copy()
    group_starts[1:] *= buckets[1:] != buckets[:-1]
    slots = heads.take(buckets) + indices - np.maximum.accumulate(group_starts)
    suffix_array[slots] = suffixes.take(sort_keys & 0xFFFFFFFF)
    heads[buckets] = slots + 1


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Return the reduced text, which holds the rank of each LMS substring. Equal substrings share a rank."""
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions), dtype=np.int32)
    sorted_lms = lms_indices[suffix_array]
    sorted_lms = sorted_lms[sorted_lms >= 0]
    starts = lms_positions[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[sorted_lms]

    differs = np.append(False, lengths[1:] != lengths[:-1])
    unresolved = np.flatnonzero(~differs)[1:]
    offset = 0
    while len(unresolved):
        is_match = (
            text[offset:][starts[unresolved]] == text[offset:][starts[unresolved - 1]]
        )
        differs[unresolved[~is_match]] = True
        unresolved = unresolved[is_match & (lengths[unresolved] > offset)]
        offset = offset + 1
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[sorted_lms] = np.cumsum(differs)
    return ranks
