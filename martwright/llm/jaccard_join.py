"""Group near-duplicates with an exact Jaccard self-join on word shingles, using PartEnum.

Identical texts are deduplicated first. Sets that share a signature are candidates, but candidate
pairs are never materialised because a near-duplicate group can be very large. Instead, each set is
compared with a few pivots, the most representative sets it shares signatures with. This links
nearly all of such a group in linear time. Candidates still in different components are then
compared exhaustively, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.groups import (
    TILE_KEY,
    UnionFind,
    replicate_to_tiles,
    assign_component_ids,
    split_tile,
)
from martwright.llm.kernels.arrays import RaggedArray, lengths_to_offsets
from martwright.llm.kernels.partenum import PartEnum
from martwright.llm.rows import (
    DOCUMENT_KEY,
    ROW_COLUMN,
    document_key,
    unwrap_rows,
    encode_utf8,
    wrap_rows,
)
from martwright.llm.runtime import (
    batch_by_size,
    map_groups,
    map_rows,
    map_to_columns,
    store,
    stored,
)
from martwright.llm.shingles import FREQUENCY_TYPE, SHINGLE_TYPE, shared_shingles
from martwright.operators.components import connected_components
from martwright.operators.joins import Lookup, lookup, lookup_all

BLOCK_SETS = 512

_BLOCK_SHINGLES = 1 << 18
_MAX_INITIAL_PIVOTS = 3
_SIGNATURES_PER_BATCH = 1 << 17
_SHINGLES_PER_PRODUCT = 2048


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``text`` is split on ASCII whitespace, and A-Z is lower-cased. A text shorter than one shingle
    produces a single shingle. The only approximation is that shingles are compared by 64-bit hash.

    Returns every input row, with these columns added or overwritten:

    - ``n_shingles``: the size of the row's shingle set.
    - ``component_id``: the minimum ``doc_id`` in the row's connected component.

    Null texts and texts with no words are never linked. The threshold is inclusive, and duplicate
    rows are linked. ``component_id`` is null only if every ID in the component is null. Empty input
    produces an empty result.
    """
    groups = _group_texts(documents, PartEnum(threshold), shingle_words, block_sets)
    grouped = lookup(wrap_rows(documents, _digest()), groups, ["digest"])
    component_id = F.coalesce("component_id", F.col(ROW_COLUMN)["doc_id"])
    return unwrap_rows(
        grouped, n_shingles=F.zeroifnull("size"), component_id=component_id
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` from each :func:`group_near_duplicates` group.

    Texts with no words belong to no group and are retained, but duplicate rows are still removed.
    """
    groups = _group_texts(documents, PartEnum(threshold), shingle_words, BLOCK_SETS)
    keyed = lookup(
        store(documents.select("doc_id", *document_key(), _digest())),
        groups,
        ["digest"],
    )
    keys = [
        F.col("root"),
        *(F.when(F.col("root").isNull(), F.col(c)) for c in DOCUMENT_KEY),
    ]
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *DOCUMENT_KEY)).alias(
        "first"
    )
    retained = store(
        keyed.groupBy(*keys).agg(first).select(*(f"first.{c}" for c in DOCUMENT_KEY))
    )
    deduplicated = wrap_rows(documents, *document_key()).dropDuplicates(DOCUMENT_KEY)
    return unwrap_rows(deduplicated.join(retained, DOCUMENT_KEY))


def _digest() -> Column:
    return F.unhex(F.sha2(encode_utf8("text"), 256)).alias("digest")


@stored
def _group_texts(
    documents: DataFrame, scheme: PartEnum, words: int, block_sets: int
) -> DataFrame:
    """Return ``digest``, set ``size``, ``root`` and ``component_id`` for each distinct text.

    Texts with no words are omitted.
    """
    texts = store(
        documents.groupBy(_digest())
        .agg(
            F.min("doc_id").alias("first_id"),
            F.first(encode_utf8("text")).alias("content"),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "n_bytes": F.length("content")}
        )
    )
    # Prune sets that cannot reach the threshold even if all of their shared shingles match.
    shingled = shared_shingles(
        texts, words, lambda size, n: scheme.are_similar(n, size, n)
    )
    sets = store(shingled.filter(F.length("shingles") > 0))

    neighbours = _neighbourhoods(sets, scheme)
    roots = connected_components(_link_to_pivots(neighbours, sets, scheme))
    if not (unresolved := _unsettled(neighbours, roots)).isEmpty():
        roots = connected_components(
            roots.union(_link_rest(unresolved, sets, scheme, block_sets))
        )
    nodes = texts.select("node", "digest", "first_id").join(
        shingled.select("node", "size"), "node"
    )
    return assign_component_ids(nodes, roots).select(
        "digest", "size", "root", "component_id"
    )


@stored
def _neighbourhoods(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``pivot``, ``node`` and ``votes`` rows such that any two similar sets share a pivot.

    A signature's pivot is the set with the highest ``typicality`` among those that have it.
    ``votes`` counts the node's signatures that map to that pivot.
    """
    schema = (
        "signature long, node long, size long, largest_partner long, typicality double"
    )
    signatures = store(
        map_to_columns(
            sets.drop("shared"), partial(_generate_signatures, scheme), schema
        )
    )
    pivots = signatures.groupBy("signature").agg(
        F.count("*").alias("sets"),
        F.max_by("node", "typicality").alias("pivot"),
        F.min("size").alias("smallest"),
    )
    members = lookup(
        signatures, store(pivots.filter(F.col("sets") > 1)), ["signature"], "inner"
    )
    candidates = members.filter(F.col("largest_partner") >= F.col("smallest"))
    return candidates.groupBy("pivot", "node").agg(F.count("*").alias("votes"))


@stored
def _link_to_pivots(
    neighbours: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Compare each set with its top pivots by ``votes`` and return the matching pairs."""
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("votes"), "pivot")
    )
    ranked = neighbours.filter(F.col("node") != F.col("pivot")).withColumn(
        "place", rank
    )
    pairs = store(
        ranked.filter(F.col("place") <= _MAX_INITIAL_PIVOTS).select("node", "pivot")
    )
    left = sets.select("node", "size", "shingles")
    right = left.toDF("pivot", "pivot_size", "pivot_shingles")
    joined = lookup_all(
        pairs, [Lookup(left, ["node"], "inner"), Lookup(right, ["pivot"], "inner")]
    )

    def verify(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, size, shingles, pivot, pivot_size, pivot_shingles in rows:
            overlap = np.intersect1d(
                _unpack(shingles), _unpack(pivot_shingles), assume_unique=True
            )
            if scheme.are_similar(len(overlap), size, pivot_size):
                yield node, pivot

    return map_rows(
        joined.select(*left.columns, *right.columns), verify, "node long, pivot long"
    )


@stored
def _unsettled(neighbours: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``lead``, ``node`` and ``root`` for sets whose pivot is shared across components.

    ``lead`` is the most common root among the pivot's sets.
    """
    members = lookup(neighbours, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    members = store(members)
    dominant_roots = (
        members.groupBy("pivot", "root")
        .count()
        .groupBy("pivot")
        .agg(F.max_by("root", "count").alias("lead"), F.count("*").alias("roots"))
        .filter(F.col("roots") > 1)
    )
    unresolved = lookup(members, store(dominant_roots), ["pivot"], "inner")
    return unresolved.select("lead", "node", "root").distinct()


@stored
def _link_rest(
    unsettled: DataFrame, sets: DataFrame, scheme: PartEnum, block_sets: int
) -> DataFrame:
    """Find edges between component roots using tiled comparisons.

    Within each ``lead`` group, sets outside the lead component are compared with every set.
    """
    members = store(lookup(unsettled, sets.drop("frequencies"), ["node"], "inner"))
    in_lead = F.col("root") == F.col("lead")
    block_fraction = F.greatest(
        F.col("shared") / _BLOCK_SHINGLES, F.lit(1 / block_sets)
    )
    block_counts = members.groupBy("lead").agg(
        F.ceil(F.sum(F.when(~in_lead, block_fraction))).alias("outer"),
        F.ceil(F.sum(F.when(in_lead, block_fraction))).alias("inner"),
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    hashed = F.xxhash64("node")
    tiles = replicate_to_tiles(
        lookup(members, store(block_counts), ["lead"], "inner"),
        block=F.when(in_lead, n_outer + F.pmod(hashed, n_inner)).otherwise(
            F.pmod(hashed, n_outer)
        ),
        partner_blocks=F.when(in_lead, n_outer).otherwise(n_outer + n_inner),
    )
    return map_groups(
        tiles,
        ["lead", *TILE_KEY],
        partial(_compare_tile, scheme),
        "node long, root long",
    )


def _unpack(packed: bytes, dtype: np.dtype = SHINGLE_TYPE) -> np.ndarray:
    return np.frombuffer(packed, dtype)


def _generate_signatures(scheme: PartEnum, sets: Iterator[tuple]) -> Iterator[tuple]:
    def build_record(
        node: int, size: int, shingles: bytes, frequencies: bytes
    ) -> tuple:
        shared = _unpack(shingles)
        counts = _unpack(frequencies, FREQUENCY_TYPE)
        # Break ties by node ID so that sets with equal typicality select the same pivot.
        typicality = np.log(counts, dtype=float).sum() / size + node % 1_000_003 * 1e-12
        signatures = scheme.signatures(size, shared, counts).view(np.int64)
        return (
            signatures,
            node,
            size,
            scheme.largest_partner(size, len(shared)),
            typicality,
        )

    for batch in batch_by_size(
        (build_record(*row) for row in sets), lambda r: len(r[0]), _SIGNATURES_PER_BATCH
    ):
        signatures, *metadata = zip(*batch)
        counts = [len(set_signatures) for set_signatures in signatures]
        yield np.concatenate(signatures), *(
            np.repeat(column, counts) for column in metadata
        )


def _compare_tile(scheme: PartEnum, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    low, high = split_tile(tile)
    sizes = low["size"].to_numpy()[:, None], high["size"].to_numpy()
    left, right = np.nonzero(
        scheme.are_similar(
            _intersection_sizes(_to_ragged_array(low), _to_ragged_array(high)), *sizes
        )
    )
    nodes = np.concatenate([low["root"].to_numpy(), high["root"].to_numpy()])
    union_find = UnionFind(nodes)
    union_find.link(left, right + len(low))
    is_merged = union_find.roots() != nodes
    return nodes[is_merged], union_find.roots()[is_merged]


def _to_ragged_array(block: pa.Table) -> RaggedArray:
    packed = b"".join(block["shingles"].to_pylist())
    return RaggedArray(_unpack(packed), lengths_to_offsets(block["shared"].to_numpy()))


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the intersection size of each left/right pair by multiplying incidence matrices."""
    common = np.intersect1d(left.values, right.values)

    def iter_incidence_matrices(sets: RaggedArray) -> Iterator[np.ndarray]:
        is_common = np.isin(sets.values, common)
        rows = sets.owners[is_common]
        batch_ids, columns = np.divmod(
            np.searchsorted(common, sets.values[is_common]), _SHINGLES_PER_PRODUCT
        )
        for batch_id in range(-(-len(common) // _SHINGLES_PER_PRODUCT)):
            matrix = np.zeros((len(sets.lengths), _SHINGLES_PER_PRODUCT), np.float32)
            matrix[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
            yield matrix

    overlaps = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    for lhs, rhs in zip(iter_incidence_matrices(left), iter_incidence_matrices(right)):
        overlaps += (lhs @ rhs.T).astype(np.int64)
    return overlaps
