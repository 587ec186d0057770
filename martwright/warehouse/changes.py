"""Previews of how a load of cleansed order lines would change the warehouse, before merging."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.logic import any_of, first_matching_label
from martwright.functions.parsing import parse_integer_id
from martwright.layout import SOURCE_ORDER
from martwright.operators.joins import lookup
from martwright.operators.ordering import last_rows
from martwright.warehouse.conform import conform_rows
from martwright.warehouse.integrity import deduplicate_by_primary_key
from martwright.warehouse.schema import PRODUCTS, SALES, SUB_CATEGORIES, Tables


def product_changes(tables: Tables, clean_df: DataFrame) -> DataFrame:
    """Return the products that a load would add, rename or recategorize, and those it omits."""
    parsed_df = clean_df.withColumn("product_id", parse_integer_id("product_id"))
    lines = parsed_df.dropna(subset="product_id")
    incoming_df = last_rows(
        lines, ["product_id"], SOURCE_ORDER, ["product_name", "sub_category"]
    ).select(
        "product_id",
        F.col("product_name").alias("new_name"),
        F.col("sub_category").alias("new_sub_category"),
        F.lit(True).alias("staged"),
    )
    sub_categories = deduplicate_by_primary_key(tables[SUB_CATEGORIES], SUB_CATEGORIES)
    existing_df = lookup(
        deduplicate_by_primary_key(tables[PRODUCTS], PRODUCTS),
        sub_categories,
        ["sub_category_id"],
    ).select(
        "product_id",
        F.col("product_name").alias("old_name"),
        F.col("sub_category_name").alias("old_sub_category"),
        F.lit(True).alias("stored"),
    )
    name_changed = ~F.equal_null("old_name", "new_name")
    sub_category_changed = ~F.equal_null("old_sub_category", "new_sub_category")
    change_conditions = {
        "added": F.isnull("stored"),
        "not_seen": F.isnull("staged"),
        "renamed_and_moved": name_changed & sub_category_changed,
        "renamed": name_changed,
        "moved": sub_category_changed,
    }
    diff_df = existing_df.join(incoming_df, "product_id", "full").withColumn(
        "change", first_matching_label(change_conditions)
    )
    return diff_df.dropna(subset="change").select(
        "product_id",
        "change",
        "old_name",
        "new_name",
        "old_sub_category",
        "new_sub_category",
    )


def order_changes(sales_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return the existing orders whose totals a load would change, with old and new totals.

    As in a merge, only lines that conform to the sales schema are included, at two decimal places.
    """
    totals = {
        "lines": F.count("*"),
        **{measure: F.sum(measure) for measure in ("sales", "quantity", "profit")},
    }

    def sum_by_order(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("order_id").agg(
            *(t.alias(f"{prefix}_{n}") for n, t in totals.items())
        )

    shared_columns = {
        c: dtype for c, dtype in SALES.columns.items() if c in clean_df.columns
    }
    incoming_df = conform_rows(clean_df, replace(SALES, columns=shared_columns))
    joined_df = sum_by_order(sales_df, "old").join(
        sum_by_order(incoming_df, "new"), "order_id"
    )
    return joined_df.filter(
        any_of(~F.equal_null(f"old_{name}", f"new_{name}") for name in totals)
    )
