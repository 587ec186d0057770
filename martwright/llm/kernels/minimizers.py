"""Split texts into segments so that identical windows fall in segments with the same minimizer.

A window's minimizer (``anchor``) is the minimum hash of its shorter n-grams (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004), so it depends only on the
window's content. Adjacent windows usually share a minimizer, and a segment is a run of such windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from martwright.llm.kernels.arrays import (
    RaggedArray,
    concat_ranges,
    ngram_hashes,
    sliding_min,
)

_WINDOWS_PER_BATCH = 1 << 16


class SegmentBatch(NamedTuple):
    """Parallel arrays of each segment's text index, start offset, length and minimizer.

    ``periodic`` flags segments that may contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def split_into_segments(
    texts: RaggedArray, window_size: int, ngram_size: int
) -> Iterator[SegmentBatch]:
    """Yield batches of segments that cover every window exactly once.

    Each segment is shorter than ``2 * window_size``.
    """
    ngrams_per_window = window_size - ngram_size + 1
    for batch_start in range(
        0, len(texts.values) - window_size + 1, _WINDOWS_PER_BATCH
    ):
        hashes = ngram_hashes(
            texts.values[
                batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1
            ],
            ngram_size,
        )
        minimizers = sliding_min(hashes, ngrams_per_window)
        num_windows = len(minimizers)
        offsets = texts.offsets - batch_start
        same_minimizer = minimizers[1:] == minimizers[:-1]

        text_boundaries = np.concatenate([offsets, offsets - window_size + 1]).clip(
            0, num_windows
        )
        split_points = np.union1d(np.flatnonzero(~same_minimizer) + 1, text_boundaries)
        segment_counts = -(-np.diff(split_points) // ngrams_per_window)
        starts = np.repeat(
            split_points[:-1], segment_counts
        ) + ngrams_per_window * concat_ranges(segment_counts)
        lengths = np.diff(starts, append=num_windows) + window_size - 1

        # A segment can only contain duplicate windows if its minimizer slides out of the window
        # and is replaced by an n-gram with the same hash.
        minimizer_repeats = np.flatnonzero(
            same_minimizer & (hashes[: num_windows - 1] == minimizers[:-1])
        )
        periodic = np.zeros(len(starts), bool)
        periodic[np.searchsorted(starts, minimizer_repeats, "right") - 1] = True

        text_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + window_size <= offsets[text_idx + 1]
        columns = (
            text_idx,
            starts - offsets[text_idx],
            lengths,
            minimizers[starts].view(np.int64),
            periodic,
        )
        yield SegmentBatch(*(column[in_bounds] for column in columns))
