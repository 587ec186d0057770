"""Customer identity resolution. String comparisons are exact unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.logic import is_true
from martwright.functions.text import ascii_lower, normalize_spaces
from martwright.layout import UNKNOWN_NAME
from martwright.operators.checks import FunctionalDependency
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup
from martwright.operators.typos import find_one_edit_pairs
from martwright.storage.scratch import checkpoint

# Values that source systems use for a missing name.
PLACEHOLDER_NAMES = ("", UNKNOWN_NAME, "N/A")

# Shorter names produce too many false matches at edit distance 1.
MIN_FUZZY_MATCH_LENGTH = 5


def has_real_name() -> Column:
    """Return a predicate that is true if ``customer_name`` is neither null nor a placeholder."""
    return is_true(~F.col("customer_name").isin(*PLACEHOLDER_NAMES))


def find_id_conflicts(lines: DataFrame) -> DataFrame:
    """Return one row per name and id for names that map to multiple ids across the table.

    ``seen_within_file`` is false for conflicts that a per-file check would miss.
    """
    name_key = ["customer_name"]
    pairs_df = checkpoint(
        lines.dropna(subset=[*name_key, "customer_id"])
        .groupBy(*name_key, "customer_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )
    id_counts_df = pairs_df.groupBy(name_key).agg(F.count("*").alias("id_count"))
    file_conflicts_df = FunctionalDependency(
        (*name_key, "file_name"), "customer_id"
    ).conflicts(lines)
    file_conflicts_df = file_conflicts_df.groupBy(name_key).agg(
        F.lit(True).alias("seen_within_file")
    )
    conflicts_df = id_counts_df.filter(F.col("id_count") > 1).join(
        file_conflicts_df, name_key, "left"
    )
    return lookup(
        pairs_df,
        checkpoint(conflicts_df.fillna({"seen_within_file": False})),
        name_key,
        "inner",
    )


def build_identity_clusters(lines: DataFrame) -> DataFrame:
    """Cluster customer ids that are transitively connected by shared non-placeholder names.

    Linking each id to its name's lowest id gives the same connected components as linking all pairs.
    """
    name = F.when(has_real_name(), F.col("customer_name")).alias("name")
    pairs_df = checkpoint(
        lines.dropna(subset="customer_id").select("customer_id", name).distinct()
    )
    shared_names_df = (
        pairs_df.dropna()
        .groupBy("name")
        .agg(F.when(F.count("*") > 1, F.min("customer_id")).alias("lowest_id"))
        .dropna()
    )
    edges_df = lookup(pairs_df, checkpoint(shared_names_df), ["name"], "inner").select(
        "customer_id", "lowest_id"
    )
    components_df = connected_components(edges_df).toDF("customer_id", "cluster_id")
    cluster_sizes_df = components_df.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )

    ids_df = (
        pairs_df.select("customer_id")
        .distinct()
        .join(components_df, "customer_id", "left")
    )
    ids_df = ids_df.withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    return lookup(ids_df, cluster_sizes_df, ["cluster_id"]).fillna({"cluster_size": 1})


def find_similar_names(lines: DataFrame) -> DataFrame:
    """Find pairs of names at edit distance 1, ignoring ASCII case and extra spaces."""
    raw_counts_df = lines.groupBy("customer_name", "customer_id").count()
    name_ids_df = checkpoint(
        raw_counts_df.withColumn(
            "name", normalize_spaces(ascii_lower(F.col("customer_name")))
        )
        .groupBy("name", "customer_id")
        .agg(F.sum("count").alias("rows"))
    )
    name_ids_df = name_ids_df.filter(F.length("name") >= MIN_FUZZY_MATCH_LENGTH)
    names_df = name_ids_df.groupBy("name").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("ids")
    )

    pairs_df = find_one_edit_pairs(names_df, "name").toDF("name_a", "name_b")
    pairs_df = pairs_df.join(names_df.toDF("name_a", "rows_a", "ids_a"), "name_a")
    pairs_df = checkpoint(
        pairs_df.join(names_df.toDF("name_b", "rows_b", "ids_b"), "name_b")
    )
    shared_id_pairs_df = _pairs_sharing_an_id(
        pairs_df, name_ids_df.select("name", "customer_id")
    )
    return pairs_df.join(shared_id_pairs_df, ["name_a", "name_b"], "left").select(
        "name_a",
        "name_b",
        "rows_a",
        "rows_b",
        is_true(F.col("shared")).alias("share_an_id"),
    )


def _pairs_sharing_an_id(pairs_df: DataFrame, name_ids_df: DataFrame) -> DataFrame:
    """Find pairs that share an id, probing from the name with fewer ids to limit join fan-out."""
    a_has_fewer_ids = F.col("ids_a") <= F.col("ids_b")
    probes_df = pairs_df.select(
        "name_a",
        "name_b",
        F.when(a_has_fewer_ids, F.col("name_a"))
        .otherwise(F.col("name_b"))
        .alias("name"),
        F.when(a_has_fewer_ids, F.col("name_b"))
        .otherwise(F.col("name_a"))
        .alias("partner"),
    )
    candidates_df = lookup(name_ids_df, probes_df, ["name"], "inner")
    matched_df = candidates_df.join(
        name_ids_df.toDF("partner", "customer_id"),
        ["partner", "customer_id"],
        "left_semi",
    )
    return matched_df.groupBy("name_a", "name_b").agg(F.lit(True).alias("shared"))
