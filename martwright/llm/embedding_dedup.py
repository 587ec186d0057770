"""Exact near-duplicate detection for embeddings, using tiled matrix products of int8 codes.

Each unit vector is quantised as ``scale * codes + residual``. The cosine similarity of two vectors
differs from the dot product of their scaled codes by at most ``e + f + e * f``, where ``e`` and
``f`` are the residual norms. Only pairs this bound cannot prune are recomputed in double precision.

Each pair of blocks is compared in one tile, so compute is quadratic in the number of distinct
vectors. Per-task memory and output stay bounded: tasks return link counts and a union-find forest
rather than the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.logic import is_true
from martwright.llm.groups import (
    TILE_KEY,
    UnionFind,
    replicate_to_tiles,
    assign_component_ids,
    split_tile,
)
from martwright.llm.rows import ROW_COLUMN, unwrap_rows, wrap_rows
from martwright.llm.runtime import map_groups, store, stored
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup

BLOCK_ROWS = 8192

_BLOCK_COMPONENTS = 1 << 21
_COMPONENTS_PER_BATCH = 1 << 20
_STRIP_ROWS = 128
_MAX_CODE = 127
# Conservative margin for floating-point error in the scaled products and in the bound itself.
_ROUNDING_TOLERANCE = 1e-5


def link_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Returns every input row, with these columns added or overwritten:

    - ``n_links``: the number of other rows directly linked to this row.
    - ``component_id``: the minimum ``vec_id`` in the row's connected component.
    - ``kept``: whether the row's ``vec_id`` equals its ``component_id``.

    Null, empty and zero vectors are never linked, nor are vectors with null or non-finite elements
    or pairs with different dimensions. Identical vectors, including duplicate rows, are linked.
    ``component_id`` is null only if every ID in the component is null. Empty input produces an
    empty result.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: is_true(F.abs(x.cast("double")) < float("inf"))
    )
    is_valid = is_true(is_finite & F.exists(vector, lambda x: x != 0))
    rows = wrap_rows(embeddings, F.when(is_valid, vector).alias("vector"))
    rows = rows.withColumn(
        "digest", F.unhex(F.sha2(F.col("vector").cast("string"), 256))
    )

    linked = lookup(
        rows.drop("vector"), _link_distinct(rows, threshold, block_rows), ["digest"]
    )
    vec_id = F.col(ROW_COLUMN)["vec_id"]
    component_id = F.coalesce("component_id", vec_id)
    return unwrap_rows(
        linked,
        n_links=F.zeroifnull("n_links"),
        component_id=component_id,
        kept=vec_id.eqNullSafe(component_id),
    )


@stored
def _link_distinct(rows: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Return the link count and component ID of each distinct valid vector, keyed by digest."""
    distinct = (
        rows.filter(F.col("vector").isNotNull())
        .groupBy("digest", "vector")
        .agg(
            F.min(F.col(ROW_COLUMN)["vec_id"]).alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("vector")}
        )
    )
    nodes = store(distinct)

    block_size = F.least(F.lit(block_rows), F.ceil(_BLOCK_COMPONENTS / F.col("width")))
    block_counts = nodes.groupBy("width").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    vectors = lookup(nodes.drop("digest", "first_id"), block_counts, ["width"], "inner")
    tiles = replicate_to_tiles(
        vectors, F.pmod(F.xxhash64("node"), "blocks"), F.col("blocks")
    )
    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiles.repartition(n_partitions, "width", *TILE_KEY)
    compare = partial(_compare_tile, threshold)
    edges = store(
        map_groups(
            tiles, ["width", *TILE_KEY], compare, "node long, root long, links long"
        )
    )

    roots = connected_components(edges.select("node", "root"))
    labelled = assign_component_ids(nodes.drop("vector"), roots)
    joined = labelled.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    return joined.select("digest", n_links.alias("n_links"), "component_id")


class QuantizedBlock:
    """A block of vectors with int8 ``codes`` and per-vector quantisation ``scale`` and ``error``."""

    def __init__(self, vectors: np.ndarray) -> None:
        vectors = vectors.astype(np.float64)
        # Scaling by a power of two is exact and avoids overflow or underflow in the norm.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        unit_vectors = self.vectors / self.norms[:, None]
        self.scale = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
        self.codes = np.rint(unit_vectors / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(
            unit_vectors - self.codes * self.scale[:, None], axis=1
        )

    def possible_pairs(
        self, other: QuantizedBlock, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate row pairs whose cosine similarity may reach the threshold.

        When a block is compared with itself, each pair is yielded only once.
        """
        # Dot products of codes are integers, so choose a dtype that represents them exactly.
        dtype = (
            np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 1 << 24 else np.float64
        )
        right_codes = other.codes.T.astype(dtype)
        right_scale = other.scale.astype(dtype)
        cutoffs = (
            threshold - error_bound(self.error, other.error.max(initial=0))
        ) / self.scale
        for start in range(0, len(self.codes), _STRIP_ROWS):
            batch = slice(start, start + _STRIP_ROWS)
            col_offset = start if other is self else 0
            products = self.codes[batch].astype(dtype) @ right_codes[:, col_offset:]
            products *= right_scale[col_offset:]
            candidates = np.flatnonzero(products >= cutoffs[batch, None].astype(dtype))
            left, right = np.unravel_index(candidates, products.shape)
            left, right = left + start, right + col_offset
            estimates = products.ravel()[candidates] * self.scale[left]
            mask = (
                estimates + error_bound(self.error[left], other.error[right])
                >= threshold
            )
            if other is self:
                mask &= left < right
            yield left[mask], right[mask]

    def cosines(
        self, left: np.ndarray, other: QuantizedBlock, right: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of each row pair in double precision."""
        dots = np.empty(len(left))
        batch_size = max(1, _COMPONENTS_PER_BATCH // self.vectors.shape[1])
        for idx in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            dots[idx] = np.einsum(
                "ij,ij->i", self.vectors[left[idx]], other.vectors[right[idx]]
            )
        return dots / (self.norms[left] * other.norms[right])


def error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    """Return the Cauchy-Schwarz upper bound on the error of a cosine similarity estimate."""
    return left_error + right_error + left_error * right_error + _ROUNDING_TOLERANCE


def _compare_tile(threshold: float, tile: pa.Table) -> tuple[np.ndarray, ...]:
    """Return each linked node in the tile with its local root and its number of linked rows."""

    def quantize(side: pa.Table) -> QuantizedBlock:
        values = (
            side["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        return QuantizedBlock(values.reshape(-1, tile["width"][0].as_py()))

    low, high = split_tile(tile)
    sides = [low] if low is high else [low, high]
    blocks = [quantize(side) for side in sides]
    nodes, copies = (
        np.concatenate([side[c].to_numpy() for side in sides])
        for c in ("node", "copies")
    )
    union_find = UnionFind(nodes)
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in blocks[0].possible_pairs(blocks[-1], threshold):
        is_match = blocks[0].cosines(left, blocks[-1], right) >= threshold
        left = left[is_match]
        right = right[is_match] + len(nodes) - len(high)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    return tuple(
        column[link_counts > 0] for column in (nodes, union_find.roots(), link_counts)
    )
