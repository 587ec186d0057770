"""Helpers for blockwise pair comparison and for grouping duplicates into connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.runtime import store
from martwright.operators.joins import lookup

TILE_KEY = ["low_block", "high_block"]


def replicate_to_tiles(
    df: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each row to the tiles pairing its block with blocks ``0 .. partner_blocks - 1``."""
    partner = F.explode(F.sequence(F.lit(0), partner_blocks - 1))
    replicated = df.withColumn("block", block).withColumn("partner", partner)
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    return replicated.withColumns(dict(zip(TILE_KEY, block_pair))).drop("partner")


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its two blocks. For a diagonal tile, return the same object twice."""
    low, high = (tile[name][0] for name in TILE_KEY)
    if low == high:
        return tile, tile
    return tile.filter(pc.field("block") == low), tile.filter(pc.field("block") == high)


class UnionFind:
    """A disjoint-set forest over a task's nodes, using O(nodes) space for any number of edges."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._places = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the original ``nodes`` array."""
        left = self._roots[self._places[left]]
        right = self._roots[self._places[right]]
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def roots(self) -> np.ndarray:
        """Return the minimum node ID in each input node's component, in input order."""
        return self._nodes[self._roots[self._places]]


def assign_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the minimum ``first_id`` in its component."""
    members = lookup(nodes, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    members = store(members)
    ids = members.groupBy("root").agg(
        F.min("first_id").alias("name"), F.count("*").alias("nodes")
    )
    labelled = lookup(
        members, store(ids.filter(F.col("nodes") > 1).drop("nodes")), ["root"]
    )
    return labelled.select(
        *nodes.columns, "root", F.coalesce("name", "first_id").alias("component_id")
    )
