"""Shard a corpus for exact substring search and remove the matched spans.

A shard's index only finds duplicates within that shard, and searching every shard for every
document takes quadratic time. Instead, texts are split into overlapping segments such that all
occurrences of a window fall in segments with the same *anchor*, and segments are sharded by anchor.
This finds every duplicate while keeping each index small:

- A segment whose anchor occurs only once cannot contain a duplicate and is never shuffled.
- Identical segments are deduplicated before the shuffle, with their count stored in ``copies``.
- A skewed anchor, shared by too many distinct segments, is replaced by longer, rarer anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.kernels.arrays import RaggedArray, lengths_to_offsets, word_hashes
from martwright.llm.kernels.minimizers import split_into_segments
from martwright.llm.rows import (
    DOCUMENT_KEY,
    ROW_COLUMN,
    document_key,
    encode_utf8,
    wrap_rows,
)
from martwright.llm.runtime import (
    arrow_schema,
    batch_by_size,
    map_rows,
    map_to_columns,
    store,
    stored,
    distribute_package,
)
from martwright.operators.joins import lookup, union_all

MAX_SEGMENTS_PER_ANCHOR = 2000

_KEY_SCHEMA = "id_hash long, text_hash long"

SPAN_SCHEMA = f"{_KEY_SCHEMA}, start int, end int"
MATCH_SCHEMA = "anchor long, digest long, start int, end int"

_SEGMENT_SCHEMA = f"{_KEY_SCHEMA}, position int, anchor long, content binary"
_SEGMENT_METADATA_SCHEMA = (
    f"{_KEY_SCHEMA}, position int, length int, anchor long, periodic boolean"
)
_SPAN_REMOVAL_SCHEMA = (
    "kept binary, spans array<struct<start: long, end: long>>, n_removed long"
)
_TEXT_BYTES_PER_BATCH = 1 << 19

Spans = list[tuple[int, int]]


@dataclass(frozen=True)
class TextUnit:
    """The unit of window length, with functions to encode text as symbols, split it and join it."""

    symbols: Callable[[Sequence[bytes]], RaggedArray]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]


def _byte_symbols(texts: Sequence[bytes]) -> RaggedArray:
    return RaggedArray(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets([len(t) for t in texts]),
    )


BYTES = TextUnit(_byte_symbols, bytes, bytes)
WORDS = TextUnit(word_hashes, bytes.split, b" ".join)


class Segment(NamedTuple):
    """A deduplicated segment, identified by its anchor and digest."""

    anchor: int
    digest: int
    content: bytes
    copies: int


@dataclass(frozen=True)
class SharedSegments:
    """Candidate segments: deduplicated in ``distinct``, with every occurrence in ``places``."""

    distinct: DataFrame
    places: DataFrame

    def locate(self, matches: DataFrame) -> DataFrame:
        """Map spans within distinct segments to spans in every document that contains them."""
        joined = lookup(
            self.places.drop("content"), store(matches), ["anchor", "digest"], "inner"
        )
        bounds = [
            (F.col("position") + F.col(name)).alias(name) for name in ("start", "end")
        ]
        return joined.select(*DOCUMENT_KEY, *bounds)


def find_shared_segments(
    documents: DataFrame,
    unit: TextUnit,
    window: int,
    max_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> SharedSegments:
    """Find the segments of ``documents`` that may contain a duplicate run of ``window`` units."""
    if window < 1:
        raise ValueError("A window must be at least 1 long")
    initial_length, *longer_lengths = sorted(
        {max(1, window // 3), window - window // 12, window}
    )
    occurrences = [_candidate_pieces(documents, unit, window, initial_length)]
    distinct = [_deduplicate_segments(occurrences[-1])]
    # Once the anchor covers the whole window, only identical segments share an anchor.
    for anchor_length in longer_lengths:
        anchor_counts = distinct[-1].groupBy("anchor").count()
        skewed_anchors = store(
            anchor_counts.filter(F.col("count") > max_per_anchor).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        distinct[-1] = lookup(distinct[-1], skewed_anchors, ["anchor"], "left_anti")
        segments = lookup(
            occurrences[-1], skewed_anchors, ["anchor"], "left_semi"
        ).drop("anchor", "digest")
        resplit = partial(_resplit_segments, unit, window, anchor_length)
        occurrences.append(
            store(_with_digest(map_rows(segments, resplit, _SEGMENT_SCHEMA)))
        )
        distinct.append(_deduplicate_segments(occurrences[-1]))
    return SharedSegments(union_all(distinct), union_all(occurrences))


def map_shards(
    segments: DataFrame,
    search: Callable[[list[Segment]], Iterable[tuple]],
    shard_bytes: int,
    schema: str = MATCH_SCHEMA,
) -> DataFrame:
    """Apply ``search`` to shards of distinct segments.

    An anchor is never split across shards, so a shard's last anchor may push it past ``shard_bytes``.
    """

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        anchor_groups = (
            list(group)
            for _, group in groupby(map(Segment._make, rows), lambda s: s.anchor)
        )
        for shard in batch_by_size(
            anchor_groups, lambda g: sum(len(s.content) for s in g), shard_bytes
        ):
            yield from search(list(chain.from_iterable(shard)))

    by_anchor = (
        segments.select(*Segment._fields)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_rows(by_anchor, search_partition, schema)


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` into a sorted array, bounded by the document's length."""
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    return spans.groupBy(*DOCUMENT_KEY).agg(sorted_spans.alias("spans"))


def remove_spans(
    documents: DataFrame, spans: DataFrame, remove: Callable[[bytes, Spans], bytes]
) -> DataFrame:
    """Wrap each document and add its merged ``spans``, ``n_removed`` and the bytes ``kept``.

    ``remove`` deletes the merged spans from a text. Texts without spans are not sent to Python.
    """
    distribute_package(documents.sparkSession)
    result_type = pa.struct(arrow_schema(_SPAN_REMOVAL_SCHEMA))

    @F.arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        def remove_from_text(
            text: pa.Scalar, starts: pa.Scalar, ends: pa.Scalar
        ) -> tuple:
            if not starts.is_valid:
                return None, [], 0
            merged = merge_spans(starts.values.to_numpy(), ends.values.to_numpy())
            return (
                remove(text.as_py(), merged),
                merged,
                sum(end - start for start, end in merged),
            )

        return pa.array(
            map(remove_from_text, texts, starts, ends), result_type, size=len(texts)
        )

    # Only duplicate rows share a join key, and adaptive query execution handles any resulting skew.
    joined = wrap_rows(documents, *document_key()).join(spans, DOCUMENT_KEY, "left")
    text = encode_utf8(F.col(ROW_COLUMN)["text"])
    spans_col = F.col("spans")
    # Mark the UDF nondeterministic so a filter on its result doesn't make Spark evaluate it twice.
    result = remove_spans_udf.asNondeterministic()(
        F.when(spans_col.isNotNull(), text), spans_col["start"], spans_col["end"]
    )
    cleaned = joined.select(ROW_COLUMN, result.alias("cut")).select(ROW_COLUMN, "cut.*")
    return cleaned.withColumn("kept", F.coalesce("kept", text))


def between(spans: Iterable[tuple[int, int]], length: int) -> Spans:
    """Return the gaps in ``range(length)`` before, between and after the spans, even if empty."""
    bounds = [0, *chain.from_iterable(spans), length]
    return list(zip(bounds[::2], bounds[1::2]))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    is_first = np.append(True, has_gap)
    is_last = np.append(has_gap, True)
    return list(zip(starts[is_first].tolist(), max_ends[is_last].tolist()))


@stored
def _candidate_pieces(
    documents: DataFrame, unit: TextUnit, window: int, anchor_length: int
) -> DataFrame:
    """Return segments with a repeated anchor. Anchors are counted before any text is shuffled."""
    texts = documents.select(*document_key(), encode_utf8("text").alias("content"))
    metadata = store(
        map_to_columns(
            texts,
            partial(_generate_segment_metadata, unit, window, anchor_length),
            _SEGMENT_METADATA_SCHEMA,
        )
    )
    is_repeated = (F.count("*") > 1) | F.bool_or("periodic")
    anchors = (
        metadata.groupBy("anchor")
        .agg(is_repeated.alias("again"))
        .filter("again")
        .drop("again")
    )
    candidates = lookup(metadata, store(anchors), ["anchor"], "left_semi")

    fields = ("position", "length", "anchor")
    by_document = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct(*fields)).alias("marks")
    )
    by_document = store(
        by_document.select(*DOCUMENT_KEY, *(f"marks.{field}" for field in fields))
    )
    segments = map_rows(
        texts.join(by_document, DOCUMENT_KEY), partial(_slice, unit), _SEGMENT_SCHEMA
    )
    return _with_digest(segments)


def _with_digest(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("digest", F.xxhash64("content"))


def _deduplicate_segments(occurrences: DataFrame) -> DataFrame:
    return store(
        _with_digest(
            occurrences.groupBy("anchor", "content").agg(F.count("*").alias("copies"))
        )
    )


def _generate_segment_metadata(
    unit: TextUnit, window: int, anchor_length: int, texts: Iterator[tuple]
) -> Iterator[tuple]:
    for batch in batch_by_size(texts, lambda row: len(row[-1]), _TEXT_BYTES_PER_BATCH):
        *key, contents = zip(*batch)
        key = np.array(key, np.int64)
        for text_indices, *metadata in split_into_segments(
            unit.symbols(contents), window, anchor_length
        ):
            yield *key[:, text_indices], *metadata


def _slice(unit: TextUnit, texts: Iterator[tuple]) -> Iterator[tuple]:
    for id_hash, text_hash, content, *metadata in texts:
        units = unit.split(content)
        for start, length, anchor in sorted(zip(*metadata)):
            yield id_hash, text_hash, start, anchor, unit.join(
                units[start : start + length]
            )


def _resplit_segments(
    unit: TextUnit, window: int, anchor_length: int, pieces: Iterator[tuple]
) -> Iterator[tuple]:
    for batch in batch_by_size(pieces, lambda row: len(row[-1]), _TEXT_BYTES_PER_BATCH):
        contents = [content for *_, content in batch]
        units = [unit.split(content) for content in contents]
        for subsegments in split_into_segments(
            unit.symbols(contents), window, anchor_length
        ):
            for parent_index, start, length, anchor, _ in zip(
                *(column.tolist() for column in subsegments)
            ):
                *key, position, _ = batch[parent_index]
                content = unit.join(units[parent_index][start : start + length])
                yield *key, position + start, anchor, content
