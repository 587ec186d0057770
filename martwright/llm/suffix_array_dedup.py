"""Substring deduplication at the byte level, using suffix arrays built by induced sorting."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import passages
from martwright.llm.kernels.arrays import lengths_to_offsets, true_runs
from martwright.llm.kernels.induced_sorting import permuted_lcp, suffix_array
from martwright.llm.passages import Segment, Spans
from martwright.llm.rows import ROW_COLUMN, unwrap_rows
from martwright.llm.runtime import stored

# Indexing takes about 70 bytes of memory per byte of the shard.
SHARD_BYTES = 1_500_000


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = True,
    shard_bytes: int = SHARD_BYTES,
    max_pieces_per_anchor: int = passages.MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. Duplicates are detected on the original input.
    They may overlap or occur within one document, but never span documents. The last two parameters
    limit memory use per task and don't affect the result.

    All rows and other columns are preserved. These columns are added or overwritten:

    - ``text``: the remaining text. With ``whole_characters``, partially removed UTF-8 characters
      are dropped entirely. Otherwise, the column is binary and holds exactly the remaining bytes.
    - ``removed_spans``: the ``start`` and ``end`` byte offsets of each maximal duplicate span.
    - ``n_removed``: the number of bytes in those spans.

    Text that is null, empty or shorter than ``min_bytes`` is unchanged, except that null becomes
    empty in binary output. Duplicate rows count as separate occurrences. ``doc_id`` may be null or
    non-unique. Empty input returns an empty result.
    """
    spans = _repeated_spans(documents, min_bytes, shard_bytes, max_pieces_per_anchor)
    deduplicated = passages.remove_spans(
        documents, spans, partial(_remove_byte_spans, whole_characters)
    )
    text = F.col("kept")
    if whole_characters:
        text = F.when(F.col(ROW_COLUMN)["text"].isNotNull(), text.cast("string"))
    return unwrap_rows(
        deduplicated,
        text=text,
        removed_spans=F.col("spans"),
        n_removed=F.col("n_removed"),
    )


@stored
def _repeated_spans(
    documents: DataFrame, min_bytes: int, shard_bytes: int, max_per_anchor: int
) -> DataFrame:
    segments = passages.find_shared_segments(
        documents, passages.BYTES, min_bytes, max_per_anchor
    )
    matches = passages.map_shards(
        segments.distinct, partial(_search_shard, min_bytes), shard_bytes
    )
    return passages.group_spans_by_document(segments.locate(matches))


def _search_shard(min_bytes: int, shard: list[Segment]) -> Iterator[tuple]:
    """Yield the spans of each segment covered by substrings that occur at least twice."""
    content = b"".join(segment.content + b"\xff" for segment in shard)
    lengths = np.array([len(segment.content) + 1 for segment in shard])
    offsets = lengths_to_offsets(lengths)

    # Count a position once per copy of its segment, unless its substring crosses the segment's end.
    in_bounds = np.arange(len(content)) + min_bytes < np.repeat(offsets[1:], lengths)
    weights = (
        np.repeat([min(segment.copies, 2) for segment in shard], lengths).astype(
            np.int8
        )
        * in_bounds
    )

    suffixes = suffix_array(content)
    group_starts = np.flatnonzero(
        (permuted_lcp(content, suffixes) < min_bytes)[suffixes]
    )
    occurrences = np.add.reduceat(weights[suffixes], group_starts, dtype=np.int32)
    is_repeated = np.empty(len(content), bool)
    is_repeated[suffixes] = np.repeat(
        occurrences > 1, np.diff(group_starts, append=len(content))
    )

    starts, ends = true_runs(is_repeated & in_bounds)
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    starts = starts - offsets[segment_indices]
    ends = ends - offsets[segment_indices] + min_bytes - 1
    for index, start, end in zip(
        segment_indices.tolist(), starts.tolist(), ends.tolist()
    ):
        yield shard[index].anchor, shard[index].digest, start, end


def _remove_byte_spans(whole_characters: bool, text: bytes, spans: Spans) -> bytes:
    parts = (text[start:end] for start, end in passages.between(spans, len(text)))
    if whole_characters:
        parts = (part.decode(errors="ignore").encode() for part in parts)
    return b"".join(parts)
