"""Deduplication of identical rows and superseded versions. All comparisons are null-safe.

Duplicates are merged by aggregation, which benefits from map-side partial aggregation. Even a row
with a billion duplicates shuffles at most one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import fingerprint
from martwright.operators.joins import Lookup, lookup, split_by_bloom_filter
from martwright.operators.ordering import KEY_HASH, group_by_hash
from martwright.storage.scratch import materialize


def deduplicate_with_counts(
    df: DataFrame, order_cols: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row of each duplicate group and record the group size in ``copies``.

    Rows are duplicates if they match on all columns except ``order_cols`` and ``carry``.
    """
    excluded_cols = [*order_cols, *carry]
    dedup_cols = [column for column in df.columns if column not in excluded_cols]
    return (
        group_by_hash(df, dedup_cols)
        .agg(
            F.min(F.struct(*excluded_cols)).alias("_first"),
            F.count("*").alias("copies"),
        )
        .select(
            *(f"_first.{c}" if c in excluded_cols else c for c in df.columns), "copies"
        )
    )


def drop_duplicate_rows(
    df: DataFrame, order_cols: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that :func:`deduplicate_with_counts` keeps, without the counts.

    Rows with a unique hash cannot be duplicates, so only their hash is shuffled. The remaining rows
    are compared by value. ``df`` is scanned three times and should be materialized.
    """
    dedup_cols = [
        column for column in df.columns if column not in (*order_cols, *carry)
    ]
    hashed_df = df.withColumn(KEY_HASH, F.xxhash64(*dedup_cols))
    duplicate_hashes_df = (
        hashed_df.groupBy(KEY_HASH).count().filter(F.col("count") > 1).select(KEY_HASH)
    )
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, Lookup(materialize(duplicate_hashes_df), [KEY_HASH])
    )
    deduped_df = deduplicate_with_counts(
        candidates_df.drop(KEY_HASH), order_cols, carry
    ).drop("copies")
    return deduped_df.unionByName(unique_df.drop(KEY_HASH))


def find_duplicate_rows(
    df: DataFrame, deduped_df: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that :func:`deduplicate_with_counts` drops.

    ``deduped_df`` is that function's materialized result, covering at least the duplicated rows.
    A duplicate differs from its original only in ``order_cols``, so each row is reduced to those
    columns and a content fingerprint, and its content is restored from the original. Content
    columns must be strings.
    """
    content_cols = [column for column in df.columns if column not in order_cols]
    digest = fingerprint(content_cols).alias("_content")
    duplicated_df = deduped_df.filter(F.col("copies") > 1)
    originals_df = duplicated_df.select(
        digest, F.struct(*order_cols).alias("_original"), *content_cols
    )
    matched_df = lookup(
        materialize(df.select(digest, *order_cols)), originals_df, ["_content"], "inner"
    )
    return matched_df.filter(F.col("_original") != F.struct(*order_cols)).select(
        *df.columns
    )


def get_latest_versions(
    df: DataFrame, key_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, with counts of ``deliveries`` and distinct ``versions``.

    Rows with a null key are returned individually. Content columns must be strings and are shuffled
    only once; versions are counted separately by fingerprint.
    """
    content_cols = [
        column for column in df.columns if column not in (key_col, *order_cols)
    ]
    keyed_df = df.filter(F.col(key_col).isNotNull())
    latest_df = group_by_hash(keyed_df, [key_col]).agg(
        F.max(F.struct(*order_cols, *content_cols)).alias("_row"),
        F.count("*").alias("deliveries"),
    )
    version_counts_df = group_by_hash(keyed_df, [key_col]).agg(
        F.count_distinct(fingerprint(content_cols)).alias("versions")
    )
    # Both sides are already partitioned by the join keys, so this join needs no shuffle.
    latest_df = latest_df.join(version_counts_df, [KEY_HASH, key_col]).select(
        key_col, "_row.*", "deliveries", "versions"
    )

    one = F.lit(1).cast("bigint")
    null_key_df = df.filter(F.col(key_col).isNull()).withColumns(
        {"deliveries": one, "versions": one}
    )
    return null_key_df.unionByName(latest_df)
