"""Drill-down analyses of quality findings that need manual review: dates, prices and losses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.logic import is_true
from martwright.functions.parsing import parse_date
from martwright.layout import SOURCE_ORDER
from martwright.operators.joins import lookup
from martwright.operators.ordering import lower_medians
from martwright.storage.scratch import materialize, checkpoint


def find_early_shipments(lines: DataFrame) -> DataFrame:
    """Return lines whose ship date precedes the order date, compared as strings or as dates."""
    days_to_ship = F.datediff(parse_date("ship_date"), parse_date("order_date"))
    flagged = lines.select(
        *SOURCE_ORDER,
        is_true(F.col("ship_date") < F.col("order_date")).alias("by_text"),
        is_true(days_to_ship < 0).alias("by_date"),
        days_to_ship.alias("days_to_ship"),
    )
    return flagged.filter(F.col("by_text") | F.col("by_date"))


def find_price_outliers(
    clean_df: DataFrame, factor: float = 10, min_lines: int = 5
) -> DataFrame:
    """Return lines with a unit price over ``factor`` times above or below the product median."""
    sales = clean_df.filter((F.col("sales") > 0) & (F.col("quantity") > 0))
    unit_price = (F.col("sales") / F.col("quantity")).alias("unit_price")
    prices = materialize(sales.select(*SOURCE_ORDER, "product_id", unit_price))
    medians = lower_medians(prices, ["product_id"], "unit_price", SOURCE_ORDER)
    medians = medians.filter(F.col("row_count") >= min_lines)
    medians = checkpoint(
        medians.select("product_id", F.col("median").alias("median_price"))
    )

    price = F.col("unit_price")
    median = F.col("median_price")
    joined = lookup(prices, medians, ["product_id"], "inner")
    return joined.filter((price > median * factor) | (price < median / factor))


def losses_by_group(clean_df: DataFrame) -> DataFrame:
    """Aggregate line counts, losses and net profit by category, sub-category and discount."""
    is_loss = F.col("profit") < 0
    groups = clean_df.dropna(subset="profit").groupBy(
        "category", "sub_category", "discount"
    )
    return groups.agg(
        F.count("*").alias("line_count"),
        F.count_if(is_loss).alias("loss_lines"),
        F.sum(F.least("profit", F.lit(0.0))).alias("loss_amount"),
        F.sum("profit").alias("net_profit"),
        (F.count_if(is_loss) / F.count("*")).alias("loss_share"),
    )
