"""Warehouse queries over a data directory. Queries that modify tables run on copies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martwright.cleansing.steps import clean_strict
from martwright.marts.queries import sales_fact_full_key, staged_marts
from martwright.operators.joins import union_all
from martwright.sources.tables import order_lines
from martwright.storage.datasets import write_dataset
from martwright.storage.scratch import new_output_path
from martwright.storage.store import TableStore
from martwright.warehouse import analysis, changes, conform, integrity, merge, schema
from martwright.warehouse.catalog import REJECTS, Warehouse
from martwright.warehouse.schema import Table, read_tables


def warehouse_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed warehouse, load the existing rows, and describe the stored tables."""
    return _create_warehouse(spark).load(read_tables(spark, data_dir)).describe()


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marts built from staged lines into an empty warehouse and return a load summary."""
    candidates = conform.build_candidate_tables(
        staged_marts(spark, data_dir, full_key=True)
    )
    return _create_warehouse(spark).load(candidates).load_summary()


def warehouse_text_id_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`warehouse_load`, but store ids as strings so alphanumeric ids are accepted."""
    candidates = conform.build_candidate_tables(
        staged_marts(spark, data_dir, full_key=True)
    )
    return _create_warehouse(spark, text_ids=True).load(candidates).load_summary()


def warehouse_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full-key fact into an empty sales table, rejecting invalid rows; return the table."""
    fact_df = sales_fact_full_key(spark, data_dir)
    return _create_warehouse(spark).load({schema.SALES: fact_df}).read(schema.SALES)


def warehouse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart rows that violate the declared types, and count them by key and column."""
    candidates = conform.build_candidate_tables(
        staged_marts(spark, data_dir, full_key=True)
    )
    rejected_df = union_all(
        conform.rejected_rows(df, table) for table, df in candidates.items()
    )
    return conform.count_type_violations(
        write_dataset(rejected_df, new_output_path(spark, "warehouse"), REJECTS)
    )


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in all nine tables."""
    return integrity.primary_key_violations(read_tables(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned values for all eight foreign keys."""
    return integrity.foreign_key_violations(read_tables(spark, data_dir))


def enforce_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse copy with key constraints enforced; count rows by table and outcome."""
    store = TableStore(spark, new_output_path(spark, "warehouse"))
    return integrity.count_outcomes(
        integrity.enforce_keys(read_tables(spark, data_dir), store)
    )


def warehouse_flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the snowflake schema into a wide table with one row per sale."""
    return analysis.denormalize_sales(read_tables(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, region and category, with all subtotals."""
    input_tables = set(schema.TABLES) - {schema.CUSTOMERS, schema.SEGMENTS}
    return analysis.sales_cube(read_tables(spark, data_dir, *input_tables))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable products per region and customer segment."""
    input_tables = (
        schema.SALES,
        schema.CUSTOMERS,
        schema.SEGMENTS,
        schema.GEOGRAPHIES,
        schema.REGIONS,
    )
    return analysis.top_products(read_tables(spark, data_dir, *input_tables))


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged names and segments, and return the merged customers."""
    store = _create_working_copy(spark, data_dir, schema.CUSTOMERS, schema.SEGMENTS)
    return merge.merge_customers(store, clean_strict(order_lines(spark, data_dir)))


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged products, adding any new sub-categories, and return the merged products."""
    store = _create_working_copy(
        spark, data_dir, schema.PRODUCTS, schema.SUB_CATEGORIES, schema.CATEGORIES
    )
    return merge.merge_products(store, clean_strict(order_lines(spark, data_dir)))


def geography_key_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged locations and return the surrogate key of every location."""
    store = _create_working_copy(spark, data_dir, schema.GEOGRAPHIES)
    return merge.merge_geographies(store, clean_strict(order_lines(spark, data_dir)))


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged orders, fully replacing provisional ones, and return the merged sales."""
    store = _create_working_copy(
        spark, data_dir, schema.SALES, schema.DATES, schema.GEOGRAPHIES
    )
    return merge.merge_sales(store, clean_strict(order_lines(spark, data_dir)))


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged lines into all nine tables and return the denormalized sales."""
    store = _create_working_copy(spark, data_dir)
    merge.merge_warehouse(
        store, clean_strict(order_lines(spark, data_dir), reread=True)
    )
    return analysis.denormalize_sales(merge.read_stored_tables(store))


def product_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products that loading the staged lines would add, rename or recategorize."""
    tables = read_tables(spark, data_dir, schema.PRODUCTS, schema.SUB_CATEGORIES)
    return changes.product_changes(tables, clean_strict(order_lines(spark, data_dir)))


def order_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored orders whose lines or amounts would change on loading the staged lines."""
    clean_df = clean_strict(order_lines(spark, data_dir))
    return changes.order_changes(schema.SALES.read(spark, data_dir), clean_df)


def generate_unique_prefix() -> str:
    """Generate a warehouse namespace prefix that is unique within the catalog."""
    return f"retail_{uuid.uuid4().hex[:12]}"


def _create_warehouse(spark: SparkSession, text_ids: bool = False) -> Warehouse:
    return Warehouse(
        spark, generate_unique_prefix(), new_output_path(spark, "warehouse"), text_ids
    ).create()


def _create_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table
) -> TableStore:
    store = TableStore(spark, new_output_path(spark, "warehouse"))
    return merge.initialize_warehouse(store, read_tables(spark, data_dir, *tables))
