"""Substring deduplication at the word level, using suffix automata built over reference shards.

The reference is the corpus itself, reduced to the distinct segments that may contain a duplicate.
The shards of the most frequent segments are broadcast, up to a size limit, and matched against the
documents map-side, so boilerplate, the hottest key of a corpus, needs no join. The reference grows
with the corpus and cannot be broadcast in full, so each remaining automaton stays in the task that
built it, and the candidate text is shuffled to that task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import passages
from martwright.llm.kernels.arrays import word_bounds
from martwright.llm.kernels.suffix_automaton import SuffixAutomaton
from martwright.llm.passages import Segment, SharedSegments, Spans
from martwright.llm.rows import DOCUMENT_KEY, ROW_COLUMN, unwrap_rows
from martwright.llm.runtime import map_rows, stored

# Both limits are in bytes of text. An automaton is about 60x that size in memory and 6x serialized.
SHARD_BYTES = 1 << 16
BROADCAST_BYTES = 1 << 19

_MAX_BROADCAST_ANCHORS = 2000


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 35,
    broadcast_bytes: int = BROADCAST_BYTES,
    shard_bytes: int = SHARD_BYTES,
    max_pieces_per_anchor: int = passages.MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first. Duplicates are detected on the original input. They may overlap or occur within one
    document, but never span documents. The last three parameters limit memory use and don't affect
    the result.

    All rows and other columns are preserved. These columns are added or overwritten:

    - ``text``: the remaining text. Each word is removed together with its trailing whitespace.
    - ``removed_spans``: the ``start`` and ``end`` word offsets of each maximal removed span.
    - ``n_removed``: the number of removed words.

    Text that is null, empty or shorter than ``min_words`` is unchanged. Duplicate rows count as
    separate occurrences. ``doc_id`` may be null or non-unique. Empty input returns an empty result.
    """
    spans = _repeated_spans(
        documents, min_words, broadcast_bytes, shard_bytes, max_pieces_per_anchor
    )
    deduplicated = passages.remove_spans(documents, spans, _remove_word_spans)
    text = F.when(F.col(ROW_COLUMN)["text"].isNotNull(), F.col("kept").cast("string"))
    return unwrap_rows(
        deduplicated,
        text=text,
        removed_spans=F.col("spans"),
        n_removed=F.col("n_removed"),
    )


@stored
def _repeated_spans(
    documents: DataFrame,
    min_words: int,
    broadcast_bytes: int,
    shard_bytes: int,
    max_per_anchor: int,
) -> DataFrame:
    segments = passages.find_shared_segments(
        documents, passages.WORDS, min_words, max_per_anchor
    )
    anchors = _select_broadcast_anchors(segments.distinct, broadcast_bytes)
    is_hot = (
        F.expr(f"anchor IN ({', '.join(map(str, anchors))})")
        if anchors
        else F.lit(False)
    )
    hot, cold = (
        SharedSegments(
            segments.distinct.filter(condition), segments.places.filter(condition)
        )
        for condition in (is_hot, ~is_hot)
    )
    matches = passages.map_shards(
        cold.distinct, partial(_match_shard, min_words), shard_bytes
    )
    spans = _match_broadcast(hot, min_words, shard_bytes).unionByName(
        cold.locate(matches)
    )
    return passages.group_spans_by_document(spans)


def _select_broadcast_anchors(
    distinct_segments: DataFrame, max_bytes: int
) -> list[int]:
    """Return the anchors with the most copies per byte, up to ``max_bytes`` of segment content."""
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.sum("copies").alias("copies"), F.sum(F.length("content")).alias("size")
    )
    ranked = anchor_stats.orderBy((F.col("copies") / F.col("size")).desc(), "anchor")
    top_anchors = ranked.limit(_MAX_BROADCAST_ANCHORS).collect()
    cumulative_sizes = accumulate(row.size for row in top_anchors)
    return [
        row.anchor
        for row, total in zip(top_anchors, cumulative_sizes)
        if total <= max_bytes
    ]


def _match_broadcast(
    segments: SharedSegments, min_words: int, shard_bytes: int
) -> DataFrame:
    """Build the shard automata on the executors, broadcast them, and match segments map-side."""
    automata_df = passages.map_shards(
        segments.distinct,
        _build_serialized_automaton,
        shard_bytes,
        "anchors array<long>, automaton binary",
    )
    shards = automata_df.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in automata_df.collect()]
    )

    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        shard_by_anchor = {
            anchor: i
            for i, (anchors, _) in enumerate(shards.value)
            for anchor in anchors
        }
        automata: dict[int, SuffixAutomaton] = {}
        for *key, position, anchor, content in rows:
            shard = shard_by_anchor[anchor]
            if shard not in automata:
                automata[shard] = pickle.loads(shards.value[shard][1])
            for start, end in automata[shard].repeated_spans(
                content.split(), min_words
            ):
                yield *key, position + start, position + end

    occurrences = segments.places.select(*DOCUMENT_KEY, "position", "anchor", "content")
    return map_rows(
        occurrences,
        lambda rows: _merge_adjacent_spans(match_partition(rows)),
        passages.SPAN_SCHEMA,
    )


def _merge_adjacent_spans(spans: Iterator[tuple]) -> Iterator[tuple]:
    """Merge each document's spans before the shuffle, as its segments are stored contiguously."""
    for key, document_spans in groupby(spans, lambda span: span[:2]):
        starts, ends = np.array(sorted({span[2:] for span in document_spans})).T
        for span in passages.merge_spans(starts, ends):
            yield *key, *span


def _build_automaton(shard: list[Segment]) -> SuffixAutomaton:
    return SuffixAutomaton(
        (segment.content.split(), segment.copies) for segment in shard
    )


def _build_serialized_automaton(shard: list[Segment]) -> Iterator[tuple]:
    yield sorted({segment.anchor for segment in shard}), pickle.dumps(
        _build_automaton(shard)
    )


def _match_shard(min_words: int, shard: list[Segment]) -> Iterator[tuple]:
    automaton = _build_automaton(shard)
    for segment in shard:
        for start, end in automaton.repeated_spans(segment.content.split(), min_words):
            yield segment.anchor, segment.digest, start, end


def _remove_word_spans(text: bytes, spans: Spans) -> bytes:
    word_starts = np.append(word_bounds(text)[0], len(text))
    byte_spans = word_starts[np.array(spans)].tolist()
    return b"".join(
        text[start:end] for start, end in passages.between(byte_spans, len(text))
    )
