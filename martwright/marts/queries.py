"""Data mart queries over the tables in a data directory.

Standalone dimensions only need row-level cleansing, since duplicates do not affect them. Only the
fact tables require the wide shuffle for deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.cleansing.steps import (
    clean_basic,
    clean_strict,
    apply_row_level_cleansing,
)
from martwright.layout import SOURCE_ORDER
from martwright.marts import build, derived, export, model
from martwright.operators.keys import SurrogateKey
from martwright.operators.star import Dimension, build_star_schema
from martwright.sources.tables import order_lines, read_table
from martwright.storage.datasets import write_dataset, write_datasets
from martwright.storage.scratch import new_output_path, materialize

_PRIORITY = ("o_orderpriority",)
_CUSTOMER_STATUS = ("o_custkey", "o_orderstatus")

# Star schema dimensions for the orders table, which is sorted by its key.
ORDER_DIMENSIONS = (
    Dimension("priority", _PRIORITY, (SurrogateKey("priority_id", _PRIORITY),)),
    Dimension(
        "customer_status",
        _CUSTOMER_STATUS,
        (SurrogateKey("customer_status_id", _CUSTOMER_STATUS),),
    ),
)


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customers, names and segments, with segment keys."""
    return _build_dimension(spark, data_dir, model.CUSTOMERS)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products, names and product groups, with sub-category keys."""
    return _build_dimension(spark, data_dir, model.PRODUCTS)


def geography_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct delivery locations, with location and region keys."""
    return _build_dimension(spark, data_dir, model.GEOGRAPHY)


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (order date, ship date) pairs with their keys."""
    return _build_dimension(spark, data_dir, model.TIME)


def segment_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market segments with their keys."""
    return _build_dimension(spark, data_dir, model.SEGMENTS)


def product_category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping of sub-category keys to categories."""
    return _build_dimension(spark, data_dir, model.CATEGORIES)


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions with their keys."""
    return _build_dimension(spark, data_dir, model.REGIONS)


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard fact table. Joining geography on postal code alone causes fan-out."""
    clean_df = _materialize_clean_lines(
        spark, data_dir, (model.SALES, *build.FACT_DIMENSIONS)
    )
    return build.build_postal_code_fact(
        clean_df, build.dimensions(clean_df, build.FACT_DIMENSIONS)
    )


def sales_fact_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table that is safe to aggregate, with exactly one row per cleansed line."""
    clean_df = _materialize_clean_lines(
        spark, data_dir, (model.SALES, *build.FACT_DIMENSIONS)
    )
    return build.build_standalone_fact(clean_df)


def staged_marts(
    spark: SparkSession, data_dir: str, full_key: bool = False
) -> build.Marts:
    """Cleanse the staged order lines once and build all eight marts from them."""
    return build.build_marts(
        _materialize_clean_lines(spark, data_dir, model.MARTS), full_key
    )


def mart_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and distinct primary key count of each mart."""
    return export.compute_statistics(clean_strict(order_lines(spark, data_dir)))


def mart_bundle_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all marts as a compressed bundle and read the product dimension back from it."""
    bundle = export.write_bundle(
        staged_marts(spark, data_dir), new_output_path(spark, "marts")
    )
    return model.PRODUCTS.export.read(spark, bundle)


def geography_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the postal codes that fan out fact rows and how much they inflate sales."""
    return derived.postal_code_fanout(clean_strict(order_lines(spark, data_dir)))


def order_level_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table at order grain, matching the warehouse's declared primary key."""
    return derived.orders(sales_fact_full_key(spark, data_dir))


def natural_id_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return integer surrogate keys for all order, customer and product IDs."""
    keys_df = derived.natural_id_map(
        apply_row_level_cleansing(order_lines(spark, data_dir))
    )
    return write_dataset(keys_df, new_output_path(spark, "marts"), "natural_id_keys")


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment history as effective-dated versions."""
    return derived.segment_history(clean_basic(order_lines(spark, data_dir)))


def custom_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a star schema for ``orders`` using the mart rules and return its fact table."""
    orders_df = read_table(spark, data_dir, "orders")
    star_tables = build_star_schema(
        orders_df, ORDER_DIMENSIONS, order=["o_orderkey"], measures=["o_totalprice"]
    )
    return write_datasets(star_tables, new_output_path(spark, "star"))["fact"]


def _build_dimension(spark: SparkSession, data_dir: str, mart: model.Mart) -> DataFrame:
    return build.dimensions(
        apply_row_level_cleansing(order_lines(spark, data_dir)), [mart]
    )[mart]


def _materialize_clean_lines(
    spark: SparkSession, data_dir: str, marts: Sequence[model.Mart]
) -> DataFrame:
    clean_df = clean_strict(order_lines(spark, data_dir))
    return materialize(
        clean_df.select(*SOURCE_ORDER, *model.required_line_columns(marts))
    )
