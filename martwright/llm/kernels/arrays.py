"""NumPy utilities for ragged arrays and for hashing words and n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(count)`` for each count."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def slice_hashes(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty slice, reading it in 8-byte chunks."""
    chunks = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))
    lengths = ends - starts
    seeds = lengths.astype(np.uint64) * _GOLDEN_RATIO_64
    hashes = mix64((chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + seeds)
    long_slices = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_slices] - 1) // 8
    idx = np.repeat(long_slices, n_tail_chunks)
    offsets = 8 * concat_ranges(n_tail_chunks) + 8
    tails = (
        chunks[starts[idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[idx] - offsets, 8)]
    )
    np.add.at(hashes, idx, mix64(tails + mix64(offsets.astype(np.uint64))))
    return hashes


def word_bounds(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace."""
    codes = np.frombuffer(content, np.uint8)
    return true_runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))


def word_hashes(texts: Sequence[bytes]) -> RaggedArray:
    """Hash every word, returning one sequence of hashes per text."""
    content = b" ".join(texts)
    starts, ends = word_bounds(content)
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return RaggedArray(
        slice_hashes(content, starts, ends), np.searchsorted(starts, text_starts)
    )


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` symbols in about log2(length) passes."""
    hashes = symbols.astype(np.uint64, copy=False)
    steps = _doubling_steps(length)
    multipliers = mix64(np.arange(1, len(steps) + 1, dtype=np.uint64)) | np.uint64(3)
    for step, multiplier in zip(steps, multipliers):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(window_size: int) -> list[int]:
    """Return shifts that grow a window from 1 to ``window_size``, at most doubling it each time."""
    return [
        min(1 << n, window_size - (1 << n))
        for n in range((window_size - 1).bit_length())
    ]
