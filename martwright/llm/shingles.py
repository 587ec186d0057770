"""Compute word shingles and their document frequencies across the corpus.

Most shingles occur in only one text and cannot contribute to an intersection, so each text is
reduced to its set size and its shared shingles. Shingles are 64-bit hashes and are shuffled in
packed blocks, since one row per shingle would take several times the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.kernels.arrays import (
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    run_offsets,
    word_hashes,
)
from martwright.llm.runtime import (
    batch_by_size,
    map_groups,
    map_to_columns,
    store,
    stored,
)

SHINGLE_TYPE = np.dtype("<u8")
FREQUENCY_TYPE = np.dtype("<u2")

# Each bucket receives the shingles of about this much text, regardless of corpus size.
_TEXT_BYTES_PER_BUCKET = 8 << 20
_TEXT_BYTES_PER_BATCH = 1 << 19
_SHINGLES_PER_FLUSH = 1 << 20

# Common shingles that would skew a bucket are found by sampling; their broadcast is at most 16 MB.
_SAMPLE_SHARE = 1 / 256
_MIN_SAMPLED_TEXTS = 4
_MAX_COMMON_SHINGLES = 1 << 20

# Fields packed for each block entry. A set's size is stored in one entry and is 0 in the rest.
_ENTRY_DTYPES = {"node": "<i8", "size": "<u4", "shingle": SHINGLE_TYPE}
_COUNTED_ENTRY_DTYPES = {**_ENTRY_DTYPES, "frequency": FREQUENCY_TYPE}


def shingle_sets(texts: Sequence[bytes], words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles after ASCII lowercasing.

    A text shorter than ``words`` words produces one shingle, or none if it has no words.
    """
    hashed_words = word_hashes([text.lower() for text in texts])
    ngrams = mix64(ngram_hashes(hashed_words.values, words))

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start < words:
            return mix64(
                ngram_hashes(hashed_words.values[start:end], max(1, end - start))
            )
        sorted_ngrams = np.sort(ngrams[start : end - words + 1])
        return sorted_ngrams[run_offsets(sorted_ngrams)[:-1]]

    return [
        get_shingles(start, end)
        for start, end in pairwise(hashed_words.offsets.tolist())
    ]


@stored
def shared_shingles(
    texts: DataFrame, words: int, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """Return the set ``size`` and the ``shared`` shingle count for each ``node`` that has words.

    ``texts`` must have ``node``, ``content`` and ``n_bytes`` columns. Where ``wanted(size, shared)``
    is true, the row also has the shared ``shingles`` and their ``frequencies`` as packed binary;
    otherwise both are empty.

    Whether a shingle is shared is determined over all texts. Its frequency is the same in every set
    and is only used to distinguish rare from common shingles; for the most common it is an estimate.
    """
    buckets = (
        texts.agg(F.sum("n_bytes")).first()[0] or 0
    ) // _TEXT_BYTES_PER_BUCKET + 1
    contents = texts.select("node", "content")
    common = _broadcast_common_shingles(contents, words)
    by_shingle = map_to_columns(
        contents,
        partial(_partition_shingles, words, buckets, common),
        _block_schema(_ENTRY_DTYPES),
    )
    count_bucket = partial(_count_bucket, buckets, common)
    by_node = store(
        map_groups(
            by_shingle, ["bucket"], count_bucket, _block_schema(_COUNTED_ENTRY_DTYPES)
        )
    )
    schema = "node long, size long, shared long, shingles binary, frequencies binary"
    return map_groups(by_node, ["bucket"], partial(_assemble_sets, wanted), schema)


def _broadcast_common_shingles(contents: DataFrame, words: int) -> Broadcast:
    """Broadcast the most common shingles, sorted by hash, with their estimated frequencies."""

    def explode_shingles(texts: Iterator[tuple]) -> Iterator[list]:
        for batch in batch_by_size(
            _iter_shingle_sets(words, texts),
            lambda row: len(row[1]),
            _SHINGLES_PER_FLUSH,
        ):
            yield [np.concatenate([shingles for _, shingles in batch]).view(np.int64)]

    sampled = map_to_columns(
        contents.sample(_SAMPLE_SHARE, seed=1), explode_shingles, "shingle long"
    )
    counts = (
        sampled.groupBy("shingle").count().filter(F.col("count") >= _MIN_SAMPLED_TEXTS)
    )
    most_common = counts.orderBy(F.desc("count")).limit(_MAX_COMMON_SHINGLES).toArrow()
    shingles = most_common["shingle"].to_numpy().view(SHINGLE_TYPE)
    order = np.argsort(shingles)
    estimates = (most_common["count"].to_numpy()[order] / _SAMPLE_SHARE).astype(
        np.int64
    )
    return contents.sparkSession.sparkContext.broadcast((shingles[order], estimates))


def _lookup_frequency_estimates(common: Broadcast, shingles: np.ndarray) -> np.ndarray:
    """Return the estimated frequency of each common shingle, and 0 for all others."""
    common_shingles, estimates = common.value
    if not len(common_shingles):
        return np.zeros(len(shingles), np.int64)
    indices = np.searchsorted(common_shingles[:-1], shingles)
    return np.where(common_shingles[indices] == shingles, estimates[indices], 0)


def _iter_shingle_sets(
    words: int, texts: Iterator[tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batch_by_size(texts, lambda row: len(row[1]), _TEXT_BYTES_PER_BATCH):
        nodes, contents = zip(*batch)
        yield from zip(nodes, shingle_sets(contents, words))


def _partition_shingles(
    words: int, buckets: int, common: Broadcast, texts: Iterator[tuple]
) -> Iterator[tuple]:
    """Pack shingles by bucket. Common ones, known to be shared, are keyed by node to avoid skew."""
    for batch in batch_by_size(
        _iter_shingle_sets(words, texts), lambda row: len(row[1]), _SHINGLES_PER_FLUSH
    ):
        nodes, sets = zip(*batch)
        lengths = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        nodes = np.repeat(nodes, lengths)
        sizes = np.zeros(len(shingles), _ENTRY_DTYPES["size"])
        sizes[lengths_to_offsets(lengths)[:-1][lengths > 0]] = lengths[lengths > 0]
        keys = np.where(
            _lookup_frequency_estimates(common, shingles) > 0,
            mix64(nodes.view(np.uint64)),
            shingles,
        )
        yield _to_blocks(keys, buckets, nodes, sizes, shingles)


def _count_bucket(buckets: int, common: Broadcast, blocks: pa.Table) -> tuple:
    """Count a bucket's shingles, then rebucket the shared shingles and set sizes by node."""
    nodes, sizes, shingles = _from_blocks(blocks, _ENTRY_DTYPES)
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    frequencies = _lookup_frequency_estimates(common, shingles)
    frequencies[order] += np.repeat(counts, counts) * (frequencies[order] == 0)
    frequencies = frequencies.clip(max=np.iinfo(FREQUENCY_TYPE).max).astype(
        FREQUENCY_TYPE
    )

    keep_indices = np.flatnonzero((frequencies > 1) | (sizes > 0))
    entries = (column[keep_indices] for column in (nodes, sizes, shingles, frequencies))
    return _to_blocks(mix64(nodes[keep_indices].view(np.uint64)), buckets, *entries)


def _assemble_sets(wanted: Callable, blocks: pa.Table) -> tuple:
    entries = _from_blocks(blocks, _COUNTED_ENTRY_DTYPES)
    order = np.argsort(entries[0])
    nodes, sizes, shingles, frequencies = (column[order] for column in entries)
    runs = run_offsets(nodes)
    is_shared = frequencies > 1
    sizes, shared_counts = (
        np.add.reduceat(x, runs[:-1], dtype=np.int64) for x in (sizes, is_shared)
    )
    node_mask = wanted(sizes, shared_counts)
    entry_mask = is_shared & np.repeat(node_mask, np.diff(runs))
    offsets = lengths_to_offsets(shared_counts * node_mask)
    return (
        nodes[runs[:-1]],
        sizes,
        shared_counts,
        *(_to_binary_array(x[entry_mask], offsets) for x in (shingles, frequencies)),
    )


def _block_schema(dtypes: dict) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in dtypes)])


def _to_blocks(keys: np.ndarray, buckets: int, *columns: np.ndarray) -> tuple:
    """Partition entries by key and pack them into one block per non-empty bucket."""
    bucket = (keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    runs = run_offsets(bucket[order])
    return bucket[order[runs[:-1]]], *(
        _to_binary_array(column[order], runs) for column in columns
    )


def _from_blocks(blocks: pa.Table, dtypes: dict) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    ]


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
