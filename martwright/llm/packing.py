"""Pack document chunks into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost. Following Panigrahy et
al., "Heuristics for vector bin packing" (2011), chunks are processed longest first, and each is
assigned to the best-fitting sequence with enough remaining capacity in every dimension.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.rows import unwrap_rows, wrap_rows
from martwright.llm.runtime import map_groups, store

# Balances packing efficiency against runtime: each shard wastes about half a sequence, but each
# chunk is compared with every sequence in its shard.
CHUNKS_PER_SHARD = 10_000


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the heuristic used to assign chunks to sequences.

    A chunk consumes its length in ``tokens``, 1 in ``documents``, and its squared length in
    ``attention``, which defaults to ``tokens**2``. Each resource is normalised by its limit and
    weighted by ``weights``. The ``residual_norm`` rule minimises the remaining capacity, while
    ``dot_product`` maximises the dot product of the remaining capacity and the chunk's demand.
    """

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-5, 1e-5)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if self.limits.min() < 1 or self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"Nothing can be packed with {self}")

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention limits."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(int(self.limits[2])))


def pack_chunks(
    chunks_df: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each row, a chunk of ``length`` tokens, to a sequence without splitting it.

    Only lengths are shuffled to the packing tasks, in random shards of about ``pieces_per_shard``
    chunks, which avoids skew by source or ID. Assignments depend on the input partitioning.

    Returns all input rows and columns, adding or overwriting the following columns:

    - ``sequence_id``: a unique but non-consecutive sequence identifier.
    - ``offset``: the chunk's token offset within its sequence. Chunks are packed contiguously.

    Duplicate rows are treated as separate chunks, and ties go to the earliest created sequence.
    Both columns are null if ``length`` is null, less than 1 or exceeds the capacity. Empty input
    returns an empty DataFrame.
    """
    row_id = F.monotonically_increasing_id().alias("number")
    indexed_df = store(
        wrap_rows(chunks_df, row_id, F.col("length").cast("long").alias("length"))
    )
    lengths_df = indexed_df.select("number", "length")
    lengths_df = lengths_df.filter(F.col("length").between(1, capacity.longest_piece))
    num_shards = max(1, math.ceil(lengths_df.count() / pieces_per_shard))
    sharded_df = lengths_df.withColumn(
        "shard", F.pmod(F.xxhash64("number"), F.lit(num_shards))
    )
    # Packing is CPU-heavy for its input size, so fix the partition count to prevent AQE coalescing.
    num_partitions = min(
        num_shards, int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = "number long, sequence_id long, offset long"
    pack_fn = partial(_pack_shard, capacity)
    assignments_df = store(
        map_groups(
            sharded_df.repartition(num_partitions, "shard"), ["shard"], pack_fn, schema
        )
    )
    packed_df = indexed_df.join(assignments_df, "number", "left")
    return unwrap_rows(
        packed_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with ``length``, ``token_ids`` and chunk metadata (``pieces``)."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    grouped = packed_df.filter(F.col("sequence_id").isNotNull()).groupBy("sequence_id")
    return grouped.agg(
        F.sum("length").alias("length"), sorted_chunks.alias("parts")
    ).select(
        "sequence_id",
        "length",
        F.aggregate(
            "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        F.transform("parts", lambda chunk: chunk.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks using best-fit decreasing and return each chunk's sequence ID and token offset.

    A sequence's ID is the input index of the first chunk assigned to it.
    """
    limits = capacity.limits.astype(float)
    scale = np.array(capacity.weights) / limits**2
    remaining = np.empty((3, len(lengths)))
    first_chunk = np.empty(len(lengths), np.int64)
    num_bins = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for chunk_idx in np.argsort(-lengths, kind="stable"):
        demand = np.array([lengths[chunk_idx], 1, lengths[chunk_idx] ** 2], float)
        candidates = np.flatnonzero(remaining[0, :num_bins] >= demand[0])
        candidates = candidates[
            (remaining[1:, candidates] >= demand[1:, None]).all(axis=0)
        ]
        if not len(candidates):
            bin_idx, num_bins = num_bins, num_bins + 1
            remaining[:, bin_idx], first_chunk[bin_idx] = limits, chunk_idx
        elif capacity.rule == "dot_product":
            bin_idx = candidates[((scale * demand) @ remaining[:, candidates]).argmax()]
        else:
            bin_idx = candidates[
                (scale @ (remaining[:, candidates] - demand[:, None]) ** 2).argmin()
            ]
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            first_chunk[bin_idx],
            limits[0] - remaining[0, bin_idx],
        )
        remaining[:, bin_idx] -= demand
    return sequence_ids, offsets


def _pack_shard(capacity: SequenceCapacity, shard: pa.Table) -> tuple[np.ndarray, ...]:
    shard = shard.sort_by("number")
    row_ids = shard["number"].to_numpy()
    first_chunk_indices, offsets = pack_best_fit(shard["length"].to_numpy(), capacity)
    return row_ids, row_ids[first_chunk_indices], offsets
