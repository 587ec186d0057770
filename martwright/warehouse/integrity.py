"""Audit and enforce primary key and foreign key constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.functions.logic import any_of, first_matching_label
from martwright.operators.joins import Lookup, lookup_all, union_all
from martwright.storage.scratch import materialize, checkpoint
from martwright.storage.store import TableStore
from martwright.warehouse.schema import SALES, TABLES, Table, Tables

ACCEPTED = "accepted"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
ORPHAN = "orphan"

QUARANTINE = "quarantine"


def primary_key_violations(tables: Tables) -> DataFrame:
    """Return each null or duplicate ``key_value`` with its total and distinct row counts."""

    def extract_keys(table: Table, df: DataFrame) -> DataFrame:
        row_counts_df = df.groupBy(*table.columns).count()
        key = F.col(table.primary_key).cast(_common_key_type(tables)).alias("key_value")
        return row_counts_df.select(F.lit(table.name).alias("table_name"), key, "count")

    keys_df = union_all(extract_keys(table, df) for table, df in tables.items())
    conditions = {
        NULL_KEY: F.col("key_value").isNull(),
        DUPLICATE_KEY: F.sum("count") > 1,
    }
    audit_df = keys_df.groupBy("table_name", "key_value").agg(
        first_matching_label(conditions).alias("problem"),
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
    )
    return audit_df.dropna(subset="problem")


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Return each non-null ``missing_key`` that has no parent row, with its ``orphan_rows`` count.

    Foreign and primary keys are counted in one aggregation, which scans each child table once and,
    unlike a join, pre-aggregates skewed keys before the shuffle.
    """

    def build_entry(child: Table, parent: Table, ref_count: int) -> Column:
        return F.struct(
            F.lit(child.name).alias("child_table"),
            F.lit(parent.primary_key).alias("column_name"),
            F.lit(parent.name).alias("parent_table"),
            F.col(parent.primary_key).cast(key_type).alias("missing_key"),
            F.lit(ref_count).alias("uses"),
        )

    def extract_keys(table: Table, df: DataFrame) -> DataFrame:
        fk_entries = [
            build_entry(table, parent, ref_count=1) for parent in table.parents
        ]
        pk_entries = [
            build_entry(child, table, ref_count=0)
            for child in tables
            if table in child.parents
        ]
        return df.select(F.inline(F.array(*fk_entries, *pk_entries)))

    key_type = _common_key_type(tables)
    keys_df = union_all(extract_keys(table, df) for table, df in tables.items())
    return (
        keys_df.dropna(subset="missing_key")
        .groupBy("child_table", "column_name", "parent_table", "missing_key")
        .agg(F.when(F.min("uses") > 0, F.sum("uses")).alias("orphan_rows"))
        .dropna(subset="orphan_rows")
    )


def deduplicate_by_primary_key(df: DataFrame, table: Table) -> DataFrame:
    """Keep the first row per non-null key, ordered by the non-key columns with nulls last."""
    non_key_cols = [column for column in df.columns if column != table.primary_key]
    sort_keys = (
        expr for c in non_key_cols for expr in (F.isnull(c).alias(f"_no_{c}"), F.col(c))
    )
    grouped = df.dropna(subset=table.primary_key).groupBy(table.primary_key)
    first_rows_df = grouped.agg(F.min(F.struct(*sort_keys)).alias("first"))
    return first_rows_df.select(
        table.primary_key, *(f"first.{column}" for column in non_key_cols)
    )


def enforce_keys(tables: Tables, store: TableStore) -> TableStore:
    """Publish rows that satisfy the key constraints and quarantine the rest, in one commit.

    Tables are validated in dependency order against accepted parent rows only, so rejections
    cascade to the sales. Sales may have duplicate keys, because an order has many lines.
    """
    classified: dict[Table, DataFrame] = {}
    while ready := [
        t for t in tables if t not in classified and set(t.parents) <= set(classified)
    ]:
        classified |= map_concurrently(
            store.spark,
            ready,
            lambda table: _classify_rows(tables[table], table, classified),
        )

    quarantine_df = union_all(
        df.filter(F.col("outcome") != ACCEPTED).select(
            F.lit(table.name).alias("table_name"),
            "outcome",
            F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias(
                "row"
            ),
        )
        for table, df in classified.items()
    )
    accepted_tables = {
        table.name: _filter_accepted(df) for table, df in classified.items()
    }
    return store.publish({**accepted_tables, QUARANTINE: quarantine_df})


def count_outcomes(store: TableStore) -> DataFrame:
    """Count rows by outcome for each table published by :func:`enforce_keys`."""
    accepted_counts = [
        store.read(table.name).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(ACCEPTED).alias("outcome"),
            F.count("*").alias("count"),
        )
        for table in TABLES
    ]
    counts_df = union_all(
        [
            *accepted_counts,
            store.read(QUARANTINE).groupBy("table_name", "outcome").count(),
        ]
    )
    totals = (
        F.sum(F.when(F.col("outcome") == outcome, F.col("count"))).alias(
            f"{outcome}_rows"
        )
        for outcome in (ACCEPTED, NULL_KEY, DUPLICATE_KEY, ORPHAN)
    )
    return counts_df.groupBy("table_name").agg(*totals).fillna(0)


def _classify_rows(df: DataFrame, table: Table, classified: Tables) -> DataFrame:
    """Label each row with its validation ``outcome`` and materialize the result."""
    if table == SALES:
        dedup_lookups = []
        df = df.withColumn("is_first", F.lit(True))
    else:
        # Add a row id to distinguish exact duplicates.
        df = checkpoint(df.withColumn("row_id", F.monotonically_increasing_id()))
        first_ids_df = deduplicate_by_primary_key(df, table).select(
            "row_id", F.lit(True).alias("is_first")
        )
        dedup_lookups = [Lookup(checkpoint(first_ids_df), ["row_id"])]

    parent_lookups, orphan_conditions = [], []
    for parent in table.parents:
        key = parent.primary_key
        match_col = f"in_{parent.name}"
        parent_keys_df = _filter_accepted(classified[parent]).select(
            key, F.lit(True).alias(match_col)
        )
        parent_lookups.append(Lookup(parent_keys_df, [key]))
        orphan_conditions.append(F.col(key).isNotNull() & F.col(match_col).isNull())
    df = lookup_all(df, dedup_lookups + parent_lookups)

    outcomes = {
        NULL_KEY: F.col(table.primary_key).isNull(),
        DUPLICATE_KEY: F.col("is_first").isNull(),
        ORPHAN: any_of(orphan_conditions),
        ACCEPTED: F.lit(True),
    }
    return materialize(
        df.select(*table.columns, first_matching_label(outcomes).alias("outcome"))
    )


def _filter_accepted(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(F.col("outcome") == ACCEPTED).drop("outcome")


def _common_key_type(tables: Tables) -> str:
    """Return the common type of all primary keys: string if any is a string, otherwise bigint."""
    key_types = {dict(df.dtypes)[table.primary_key] for table, df in tables.items()}
    return "string" if "string" in key_types else "bigint"
