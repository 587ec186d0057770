"""Suffix array (SA-IS) and permuted LCP array construction for a shard.

Based on Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting"
(2009), and Karkkainen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009). A suffix
is *S-type* if it sorts before the next suffix and *L-type* otherwise. An *LMS* (leftmost S-type)
suffix is an S-type suffix that follows an L-type suffix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from martwright.llm.kernels.arrays import run_offsets

_EMPTY = -1


def suffix_array(content: bytes) -> np.ndarray:
    """Return the start offsets of all non-empty suffixes in lexicographic order."""
    symbols = np.zeros(len(content) + 1, np.uint16)
    symbols[:-1] = np.frombuffer(content, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def permuted_lcp(content: bytes, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its lexicographic predecessor, in text order.

    If both suffixes are preceded by the same byte, the value is the previous position's minus one.
    Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(content)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    prev_bytes = np.frombuffer(b"\0" + content, np.uint8)
    is_irreducible = (
        (prev_bytes[:-1] != prev_bytes[predecessors])
        | (predecessors == 0)
        | (predecessors == size)
    )
    is_irreducible[:1] = True
    positions = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[positions] = positions + _common_prefix_lengths(
        content, positions, predecessors[positions]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _common_prefix_lengths(
    content: bytes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    uint64_view = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))
    byte_thresholds = np.array([1 << 8 * i for i in range(1, 8)], np.uint64)
    max_lengths = len(content) - np.maximum(left, right)
    lengths = max_lengths.copy()
    active_pairs = np.arange(len(left))
    offset = 0
    while len(active_pairs):
        xor = (
            uint64_view[left[active_pairs] + offset]
            ^ uint64_view[right[active_pairs] + offset]
        )
        mismatch = xor != 0
        lowest_bit = (xor & -xor)[mismatch]
        lengths[active_pairs[mismatch]] = offset + np.searchsorted(
            byte_thresholds, lowest_bit, "right"
        )
        offset += 8
        active_pairs = active_pairs[~mismatch & (max_lengths[active_pairs] > offset)]
    return np.minimum(lengths, max_lengths)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique 0 sentinel."""
    counts = np.bincount(symbols)
    if counts.max() == 1:
        order = np.empty(len(symbols), np.int32)
        order[np.cumsum(counts)[symbols] - 1] = np.arange(len(symbols))
        return order

    is_s_type = _classify_suffixes(symbols)
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    sorted_lms = lms_starts[
        _sort_suffixes(_rank_lms_substrings(symbols, lms_starts, len(counts)))
    ]
    return _induced_sort(symbols, is_s_type, counts, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the S-type mask. A run of equal symbols is classified by the next different symbol."""
    is_s_type = np.append(symbols[:-1] < symbols[1:], True)
    ties = np.flatnonzero(symbols[:-1] == symbols[1:])
    runs = run_offsets(ties - np.arange(len(ties)))
    is_s_type[ties] = np.repeat(is_s_type[ties[runs[1:] - 1] + 1], np.diff(runs))
    return is_s_type


def _rank_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Rank the LMS substrings, each of which spans one LMS position to the next, inclusive.

    Uses a radix sort in which each digit packs as many symbols as fit in an integer. A substring
    must sort after any longer one that it is a prefix of, so digits are padded with a symbol
    greater than all others.
    """
    bits = alphabet_size.bit_length()
    digit_width = 63 // bits
    lengths = np.diff(lms_starts, append=lms_starts[-1]) + 1
    active_by_digit = [np.arange(len(lms_starts))]
    while len(
        longer := active_by_digit[-1][
            lengths[active_by_digit[-1]] > len(active_by_digit) * digit_width
        ]
    ):
        active_by_digit.append(longer)

    ranks = np.zeros(len(lms_starts), np.int64)
    for digit_idx, active in reversed(list(enumerate(active_by_digit))):
        starts = lms_starts[active] + digit_idx * digit_width
        digits = np.zeros(len(active), np.int64)
        for offset in range(digit_width):
            digits = digits << bits | symbols.take(starts + offset, mode="clip")
        digits |= (
            1 << bits * np.maximum((digit_idx + 1) * digit_width - lengths[active], 0)
        ) - 1
        ranks[active] = _dense_ranks(
            _dense_ranks(digits) * len(lms_starts) + ranks[active]
        )
    return ranks.astype(np.min_scalar_type(ranks.max()))


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return zero-based dense ranks, sorting only the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    ranks = np.empty(len(encoded.dictionary), np.int64)
    ranks[encoded.dictionary.to_numpy().argsort()] = np.arange(len(ranks))
    return ranks.take(encoded.indices.to_numpy())


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    counts: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Induce the order of all suffixes from the sorted LMS suffixes: L-type first, then S-type.

    Slots are bucketed by first symbol, with L-type suffixes at the front of each bucket.
    """
    bucket_ends = np.cumsum(counts)
    s_type_counts = np.bincount(symbols.compress(is_s_type), minlength=len(counts))
    sub_bucket_sizes = np.column_stack([counts - s_type_counts, s_type_counts]).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(counts)), sub_bucket_sizes)

    # Position 0 has no predecessor, so it is a safe placeholder for slots the first pass must skip.
    slots = np.where(is_l_slot, np.int32(_EMPTY), np.int32(0))
    first_symbols = symbols.take(sorted_lms)
    lms_cumsum = np.cumsum(np.bincount(first_symbols, minlength=len(counts)))
    slots[
        (bucket_ends - lms_cumsum).take(first_symbols) + np.arange(len(sorted_lms))
    ] = sorted_lms
    _induce_pass(
        symbols, slots, bucket_ends - counts, wanted=np.append(False, ~is_s_type[:-1])
    )

    slots = np.where(is_l_slot, slots, np.int32(_EMPTY))[::-1].copy()
    slots[-1] = len(slots) - 1
    _induce_pass(
        symbols,
        slots,
        len(slots) - bucket_ends,
        wanted=np.append(False, is_s_type[:-1]),
    )
    return slots[::-1].copy()


def _induce_pass(
    symbols: np.ndarray, slots: np.ndarray, bucket_heads: np.ndarray, wanted: np.ndarray
) -> None:
    """Scan the slots once, appending the predecessor of each ``wanted`` suffix to its bucket.

    Slots before the next empty one are final, so each iteration processes them as one batch.
    """
    cursor = 0
    lookahead = 64
    indices = np.arange(len(slots))
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        min_idx = batch.argmin()
        if batch[min_idx] == _EMPTY:
            batch = batch[:min_idx]
        cursor += len(batch)
        lookahead = max(4 * len(batch), lookahead // 2, 64)

        induced = batch.compress(wanted.take(batch)) - 1
        first_symbols = symbols.take(induced)
        order = first_symbols.argsort(kind="stable")
        first_symbols = first_symbols.take(order)
        runs = run_offsets(first_symbols)
        run_starts = runs[:-1]
        sizes = runs[1:] - runs[:-1]
        buckets = first_symbols.take(run_starts)
        next_free = bucket_heads.take(buckets)
        slots[(next_free - run_starts).repeat(sizes) + indices[: len(induced)]] = (
            induced.take(order)
        )
        bucket_heads[buckets] = next_free + sizes
