"""Incrementally merge cleansed order lines into an existing warehouse.

Every merge is a single commit to a :class:`TableStore` and is idempotent. Existing surrogate keys
are never reassigned.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently, run_concurrently
from martwright.functions.logic import is_true
from martwright.layout import SOURCE_ORDER
from martwright.marts.model import DATE_KEY, GEOGRAPHY_KEY, REQUIRED_COLUMNS
from martwright.operators.joins import Lookup, join_on, lookup, lookup_all, union_all
from martwright.operators.keys import (
    MISSING_KEY,
    SurrogateKey,
    attach_keys,
    generate_surrogate_keys,
    extract_key_table,
)
from martwright.operators.ordering import first_rows, last_rows
from martwright.storage.scratch import materialize, checkpoint, scratch_scope
from martwright.storage.store import (
    Snapshot,
    TableStore,
    Transaction,
    hash_bucket_layout,
)
from martwright.warehouse import schema
from martwright.warehouse.conform import (
    cast_to_schema,
    fits,
    conform_rows,
    rejected_rows,
)
from martwright.warehouse.integrity import (
    foreign_key_violations,
    deduplicate_by_primary_key,
)
from martwright.warehouse.schema import (
    CATEGORIES,
    CUSTOMERS,
    DATES,
    GEOGRAPHIES,
    PRODUCTS,
    REGIONS,
    SALES,
    SEGMENTS,
    SUB_CATEGORIES,
    Table,
    Tables,
)

INSERTED = "inserted"
REPLACED = "replaced"
KEPT = "kept"

# Rows rejected by the latest full merge, and the foreign key violations before and after it.
TYPE_VIOLATIONS = "misfits"
QUARANTINED_SALES = "set_aside_sales"
AUDIT_BEFORE = "foreign_key_audit_before"
AUDIT_AFTER = "foreign_key_audit_after"

# Consecutive ids share a partition, because a load mostly contains recent orders.
_ID_BLOCK_SIZE = 4096
_NAME_COLUMNS = {
    name: f"{name}_name" for name in ("segment", "sub_category", "category", "region")
}
_SOURCE_TYPES = dict(zip(SOURCE_ORDER, ("string", "bigint")))
_IS_KNOWN_VALID = "is_sure"
_SALES_LINE_COLUMNS = (
    *SOURCE_ORDER,
    *(
        column
        for column in SALES.columns
        if column not in (DATE_KEY.name, GEOGRAPHY_KEY.name)
    ),
    *DATE_KEY.columns,
    *GEOGRAPHY_KEY.columns,
)


def initialize_warehouse(store: TableStore, tables: Tables) -> TableStore:
    """Load existing warehouse tables into a store, partitioning the growing ones for upserts."""
    layouts = {table.name: _partition_layout(store.spark, table) for table in tables}
    return store.publish({table.name: df for table, df in tables.items()}, layouts)


def read_stored_tables(store: Snapshot) -> Tables:
    """Read all nine warehouse tables from a store."""
    return {table: store.read(table.name) for table in schema.TABLES}


@scratch_scope()
def merge_warehouse(store: TableStore, clean: DataFrame) -> None:
    """Merge order lines into all nine tables without introducing foreign key violations.

    Customers, products and orders follow the same rules as the per-table merges. A new location
    takes the first non-null city and region from its lines. Type violations go to ``misfits``. A
    sale whose customer, product or location is still missing is quarantined in ``set_aside_sales``
    and replaces no existing rows.

    A fully valid line supplies its own parent rows, so only the remaining lines are checked for
    type violations and missing parents.
    """
    lines = clean.select(*SOURCE_ORDER, *REQUIRED_COLUMNS).withColumnsRenamed(
        _NAME_COLUMNS
    )
    lines = materialize(
        lines.withColumn(_IS_KNOWN_VALID, _is_known_valid(store, lines))
    )
    valid_df, suspect_df = lines.filter(_IS_KNOWN_VALID), materialize(
        lines.filter(~F.col(_IS_KNOWN_VALID))
    )
    valid_df = cast_to_schema(valid_df, _merge_source_table(lines, SALES))
    sources = [
        _customer_source(suspect_df),
        _product_source(suspect_df),
        _geography_source(suspect_df),
    ]
    customers_df = _customer_source(lines).fitting
    products_df = _product_source(lines).fitting
    audit_before_df = foreign_key_violations(read_stored_tables(store))
    with store.transaction() as txn:
        date_keys_df, geography_keys_df, *_ = run_concurrently(
            store.spark,
            lambda: _extend_dimension(txn, DATES, DATE_KEY, lines),
            lambda: _add_geographies(txn, lines),
            lambda: _upsert_by_key(
                txn, CUSTOMERS, _latest_customers(txn, customers_df)
            ),
            lambda: _upsert_by_key(txn, PRODUCTS, _latest_products(txn, products_df)),
            lambda: txn.replace(AUDIT_BEFORE, audit_before_df),
        )
        key_tables = {
            DATE_KEY: checkpoint(date_keys_df),
            GEOGRAPHY_KEY: checkpoint(geography_keys_df),
        }
        keyed_df = attach_keys(suspect_df, key_tables)
        sources.append(
            _MergeSource(
                materialize(keyed_df.select(*SOURCE_ORDER, *SALES.columns)), SALES
            )
        )
        sales_df = materialize(_with_missing_parents(txn, sources[-1].fitting))
        has_all_parents = F.size("absent_parents") == 0
        accepted_df = sales_df.filter(has_all_parents).select(*SALES.columns)
        incoming_df = (
            attach_keys(valid_df, key_tables)
            .select(*SALES.columns)
            .unionByName(accepted_df)
        )
        order_ids_df = union_all(
            df.select(SALES.primary_key) for df in (valid_df, accepted_df)
        )
        run_concurrently(
            store.spark,
            lambda: _upsert_by_key(txn, SALES, incoming_df, order_ids_df),
            lambda: txn.replace(QUARANTINED_SALES, sales_df.filter(~has_all_parents)),
            lambda: txn.replace(
                TYPE_VIOLATIONS, union_all(source.misfits for source in sources)
            ),
        )
        txn.replace(AUDIT_AFTER, foreign_key_violations(read_stored_tables(txn)))


def merge_customers(store: TableStore, clean: DataFrame) -> DataFrame:
    """Upsert each customer with the name and segment from its latest valid line.

    New segments get surrogate keys. Returns the merged customers with each row's ``action``.
    """
    with store.transaction() as txn:
        incoming_df = _latest_customers(
            txn, materialize(_customer_source(clean).fitting)
        )
        return _upsert_with_actions(txn, CUSTOMERS, incoming_df)


def merge_products(store: TableStore, clean: DataFrame) -> DataFrame:
    """Upsert each product with the name and sub-category from its latest valid line.

    New categories and sub-categories get surrogate keys, and a new sub-category takes the category
    from its first line. Returns the merged products with both names and each row's ``action``.
    """
    with store.transaction() as txn:
        incoming_df = _latest_products(txn, materialize(_product_source(clean).fitting))
        merged_df = _upsert_with_actions(txn, PRODUCTS, incoming_df)
    for table in (SUB_CATEGORIES, CATEGORIES):
        merged_df = lookup(
            merged_df,
            deduplicate_by_primary_key(store.read(table.name), table),
            [table.primary_key],
        )
    return merged_df.select(
        *PRODUCTS.columns, "sub_category_name", "category_name", "action"
    )


def merge_sales(store: TableStore, clean: DataFrame) -> DataFrame:
    """Upsert sales by order, replacing all stored lines of any order with a valid incoming line.

    New date pairs and locations get surrogate keys. Returns the merged sales with each row's
    ``action``.
    """
    lines = materialize(clean.select(*_SALES_LINE_COLUMNS))
    with store.transaction() as txn:
        date_keys_df, geography_keys_df = run_concurrently(
            store.spark,
            lambda: _extend_dimension(txn, DATES, DATE_KEY, lines),
            lambda: _extend_dimension(txn, GEOGRAPHIES, GEOGRAPHY_KEY, lines),
        )
        keyed_df = attach_keys(
            lines, {DATE_KEY: date_keys_df, GEOGRAPHY_KEY: geography_keys_df}
        )
        return _upsert_with_actions(
            txn, SALES, materialize(conform_rows(keyed_df, SALES))
        )


def merge_geographies(store: TableStore, clean: DataFrame) -> DataFrame:
    """Insert new locations and return each location's key, ``is_new`` and ``line_count``."""
    key_cols = GEOGRAPHY_KEY.columns
    locations_df = clean.groupBy(*key_cols).agg(
        F.min(F.struct(*SOURCE_ORDER)).alias("first"), F.count("*").alias("line_count")
    )
    locations_df = checkpoint(locations_df.select(*key_cols, "first.*", "line_count"))
    max_existing_id = store.read(GEOGRAPHIES.name).agg(F.max("geography_id")).scalar()
    with store.transaction() as txn:
        keys_df = _extend_dimension(txn, GEOGRAPHIES, GEOGRAPHY_KEY, locations_df)
    return join_on(keys_df, locations_df, key_cols, "left", null_safe=True).select(
        *key_cols,
        "geography_id",
        (~is_true(F.col("geography_id") <= max_existing_id)).alias("is_new"),
        F.zeroifnull("line_count").alias("line_count"),
    )


class _MergeSource:
    """Order lines projected to the columns of a table and its parents, plus file and position.

    ``fitting`` holds the fully valid rows, cast to the declared types; ``misfits`` holds the rest.
    """

    def __init__(self, lines: DataFrame, table: Table, *parents: Table) -> None:
        lines = lines.withColumnsRenamed(_NAME_COLUMNS)
        source_table = _merge_source_table(lines, table, *parents)
        self.fitting = conform_rows(lines, source_table)
        self.misfits = rejected_rows(lines, source_table)


def _merge_source_table(lines: DataFrame, table: Table, *parents: Table) -> Table:
    """Build a schema from the table and parent columns in ``lines``, plus file and position."""
    declared_types = {c: t for tbl in (table, *parents) for c, t in tbl.columns.items()}
    columns = {
        column: dtype
        for column, dtype in declared_types.items()
        if column in lines.columns
    }
    return replace(table, columns=columns | _SOURCE_TYPES)


def _is_known_valid(store: Snapshot, lines: DataFrame) -> Column:
    """Flag lines with no type violations whose parent rows are guaranteed to exist after the merge.

    Always false if any stored location has a null key, because the merge does not backfill it.
    """
    if (
        not store.read(GEOGRAPHIES.name)
        .filter(F.isnull(GEOGRAPHIES.primary_key))
        .isEmpty()
    ):
        return F.lit(False)
    has_ids = F.isnotnull(CUSTOMERS.primary_key) & F.isnotnull(PRODUCTS.primary_key)
    return has_ids & fits(lines, _merge_source_table(lines, *schema.TABLES))


def _customer_source(lines: DataFrame) -> _MergeSource:
    return _MergeSource(lines, CUSTOMERS, SEGMENTS)


def _product_source(lines: DataFrame) -> _MergeSource:
    return _MergeSource(lines, PRODUCTS, SUB_CATEGORIES, CATEGORIES)


def _geography_source(lines: DataFrame) -> _MergeSource:
    return _MergeSource(lines, GEOGRAPHIES, REGIONS)


def _latest_customers(txn: Transaction, lines: DataFrame) -> DataFrame:
    """Return the latest row per customer, inserting any new segments."""
    latest_df = last_rows(
        lines, ["customer_id"], SOURCE_ORDER, ["customer_name", "segment_name"]
    )
    _add_names(txn, SEGMENTS, lines)
    return _resolve_keys_by_name(txn, SEGMENTS, latest_df)


def _latest_products(txn: Transaction, lines: DataFrame) -> DataFrame:
    """Return the latest row per product, inserting any new sub-categories and categories."""
    hierarchy_df = checkpoint(
        first_rows(lines, ["sub_category_name", "category_name"], SOURCE_ORDER)
    )
    _add_names(txn, CATEGORIES, hierarchy_df)
    first_category_df = first_rows(
        hierarchy_df, ["sub_category_name"], SOURCE_ORDER, ["category_name"]
    )
    new_df = _generate_name_keys(txn, SUB_CATEGORIES, hierarchy_df).join(
        first_category_df, "sub_category_name"
    )
    _append(txn, SUB_CATEGORIES, _resolve_keys_by_name(txn, CATEGORIES, new_df))
    latest_df = last_rows(
        lines, ["product_id"], SOURCE_ORDER, ["product_name", "sub_category_name"]
    )
    return _resolve_keys_by_name(txn, SUB_CATEGORIES, latest_df)


def _add_geographies(txn: Transaction, lines: DataFrame) -> DataFrame:
    """Insert new locations with a valid line. Return keys for all locations, even rejected ones."""
    existing_df = txn.read(GEOGRAPHIES.name)
    key_cols = GEOGRAPHY_KEY.columns
    locations_df = checkpoint(
        first_rows(lines, [*key_cols, "city", "region_name"], SOURCE_ORDER)
    )
    new_keys_df = generate_surrogate_keys(
        locations_df, GEOGRAPHY_KEY, SOURCE_ORDER, existing_df
    )
    new_df = checkpoint(
        join_on(
            _geography_source(locations_df).fitting,
            new_keys_df,
            key_cols,
            "inner",
            null_safe=True,
        )
    )
    _add_names(txn, REGIONS, new_df)
    first_non_null_exprs = [
        F.min_by(
            column, F.when(F.col(column).isNotNull(), F.struct(*SOURCE_ORDER))
        ).alias(column)
        for column in ("city", "region_name")
    ]
    geographies_df = new_df.groupBy(*new_keys_df.columns).agg(*first_non_null_exprs)
    _append(txn, GEOGRAPHIES, _resolve_keys_by_name(txn, REGIONS, geographies_df))
    return new_keys_df.unionByName(extract_key_table(existing_df, GEOGRAPHY_KEY))


def _with_missing_parents(store: Snapshot, sales_df: DataFrame) -> DataFrame:
    """Add ``absent_parents``, the names of the parent tables with no matching row for the sale.

    The few missing keys are computed first, to avoid shuffling the sales for full-table joins.
    """
    parents = (CUSTOMERS, PRODUCTS, GEOGRAPHIES)

    def find_missing_keys(table: Table) -> Lookup:
        key = table.primary_key
        missing_df = (
            sales_df.select(key)
            .distinct()
            .join(store.read(table.name), key, "left_anti")
        )
        return Lookup(
            checkpoint(missing_df).withColumn(table.name, F.lit(True)),
            [key],
            sparse=True,
        )

    parent_names = (
        F.when(F.isnull(t.primary_key) | F.col(t.name), t.name) for t in parents
    )
    missing_parents = F.array_compact(F.array(*parent_names))
    return lookup_all(
        sales_df, map_concurrently(store.spark, parents, find_missing_keys).values()
    ).select(*sales_df.columns, missing_parents.alias("absent_parents"))


def _name_key(table: Table) -> SurrogateKey:
    return SurrogateKey(table.primary_key, (table.attributes[0],))


def _generate_name_keys(store: Snapshot, table: Table, lines: DataFrame) -> DataFrame:
    key = _name_key(table)
    return generate_surrogate_keys(
        lines.dropna(subset=key.columns), key, SOURCE_ORDER, store.read(table.name)
    )


def _add_names(txn: Transaction, table: Table, lines: DataFrame) -> None:
    _append(txn, table, _generate_name_keys(txn, table, lines))


def _resolve_keys_by_name(txn: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Look up surrogate keys by name. Null names map to key 0, whose row is inserted if needed."""
    key = _name_key(table)
    existing_df = txn.read(table.name)
    keyed_df = lookup(
        checkpoint(df), extract_key_table(existing_df, key), key.columns
    ).fillna({key.name: MISSING_KEY})
    is_missing = F.col(key.name) == MISSING_KEY
    if existing_df.filter(is_missing).isEmpty():
        _append(txn, table, keyed_df.filter(is_missing).select(key.name).limit(1))
    return keyed_df


def _extend_dimension(
    txn: Transaction, table: Table, key: SurrogateKey, lines: DataFrame
) -> DataFrame:
    """Insert a dimension row for each new natural key and return the full key mapping."""
    _append(
        txn,
        table,
        generate_surrogate_keys(lines, key, SOURCE_ORDER, txn.read(table.name)),
    )
    return extract_key_table(txn.read(table.name), key)


def _append(txn: Transaction, table: Table, df: DataFrame) -> None:
    """Append rows to a table, filling missing columns with null."""
    aligned_df = union_all([txn.read(table.name).limit(0), df])
    txn.append(table.name, aligned_df.select(*table.columns))


def _upsert_by_key(
    txn: Transaction,
    table: Table,
    incoming_df: DataFrame,
    keys_df: DataFrame | None = None,
) -> None:
    """Upsert ``incoming_df`` by key. ``keys_df`` is an optional cheaper source of the same keys."""
    keys_df = checkpoint(
        (incoming_df if keys_df is None else keys_df)
        .select(table.primary_key)
        .distinct()
    )
    txn.upsert(
        table.name,
        incoming_df.select(*table.columns),
        keys_df,
        _partition_layout(txn.spark, table),
    )


def _upsert_with_actions(
    txn: Transaction, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Upsert by key and return the full table with each row's ``action``."""
    key = table.primary_key
    keys_df = incoming_df.select(key).distinct()
    existing_df = txn.read(table.name, near=keys_df).select(
        key, F.lit(REPLACED).alias("action")
    )
    actions_df = checkpoint(
        keys_df.join(existing_df.distinct(), key, "left").fillna({"action": INSERTED})
    )
    _upsert_by_key(txn, table, incoming_df)
    return lookup(txn.read(table.name), actions_df, [key]).fillna({"action": KEPT})


def _partition_layout(spark: SparkSession, table: Table) -> str | None:
    if table.primary_key not in schema.NATURAL_IDS:
        return None
    return hash_bucket_layout(spark, f"{table.primary_key} div {_ID_BLOCK_SIZE}")
