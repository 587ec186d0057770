"""Derived tables that address or audit the limitations of the standard marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.layout import SOURCE_ORDER
from martwright.marts.model import GEOGRAPHY, GEOGRAPHY_KEY
from martwright.operators.joins import union_all
from martwright.operators.keys import SurrogateKey, generate_surrogate_keys
from martwright.operators.ordering import last_rows
from martwright.storage.scratch import materialize

ENTITIES = ("order", "customer", "product")


def postal_code_fanout(clean_lines: DataFrame) -> DataFrame:
    """Report the postal codes that cause join fan-out in the standard fact, and the excess sales.

    The fan-out is computed from aggregated counts, so the audit never builds the fact table.
    """
    locations = clean_lines.groupBy(*GEOGRAPHY.dimension.attributes).agg(
        F.count("*").alias("lines"), F.sum("sales").alias("sales")
    )
    fanout = F.count("*")
    postal_code_stats = locations.groupBy("postal_code").agg(
        fanout.alias("dimension_rows"),
        F.count_distinct(F.struct(*GEOGRAPHY_KEY.columns)).alias("geography_ids"),
        F.sum("lines").alias("clean_rows"),
        (F.sum("lines") * fanout).alias("fact_rows"),
        F.coalesce(F.sum("sales") * (fanout - 1), F.lit(0.0)).alias("excess_sales"),
    )
    return postal_code_stats.filter(F.col("dimension_rows") > 1)


def orders(fact: DataFrame) -> DataFrame:
    """Aggregate the full-key fact to one row per order, taking foreign keys from its first line."""
    keys = F.struct("customer_id", "date_id", "geography_id")
    totals = fact.groupBy("order_id").agg(
        F.min_by(keys, F.struct(*SOURCE_ORDER)).alias("keys"),
        (F.min(keys) == F.max(keys)).alias("is_consistent"),
        F.count("*").alias("line_count"),
        F.count_distinct("product_id").alias("product_count"),
        *(F.sum(measure).alias(measure) for measure in ("sales", "quantity", "profit")),
    )
    return totals.select(
        *("keys.*" if column == "keys" else column for column in totals.columns)
    )


def natural_id_map(clean_lines: DataFrame) -> DataFrame:
    """Map each natural id to a dense ``surrogate_key`` per ``entity``, by first appearance."""
    materialized = materialize(
        clean_lines.select(*SOURCE_ORDER, *(f"{entity}_id" for entity in ENTITIES))
    )

    def generate_entity_keys(entity: str) -> DataFrame:
        ids = materialized.withColumnRenamed(f"{entity}_id", "natural_id")
        keys = generate_surrogate_keys(
            ids, SurrogateKey("surrogate_key", ("natural_id",)), SOURCE_ORDER
        )
        return keys.select(F.lit(entity).alias("entity"), "*")

    return union_all(
        map_concurrently(
            clean_lines.sparkSession, ENTITIES, generate_entity_keys
        ).values()
    )


def segment_history(clean_lines: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's segment.

    ``valid_to`` is exclusive, and null for the current version. The last line of each day determines
    that day's segment. The windows run over these daily rows, so even a heavily skewed customer
    contributes at most one row per date.
    """
    valid_lines = clean_lines.dropna(subset=["order_date", "segment"])
    daily_segments = last_rows(
        valid_lines, ["customer_id", "order_date"], SOURCE_ORDER, carry=["segment"]
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    has_changed = ~F.col("segment").eqNullSafe(F.lag("segment").over(customer_window))
    changes = daily_segments.withColumn("changed", has_changed).filter("changed")
    return changes.select(
        "customer_id",
        F.row_number().over(customer_window).alias("version"),
        "segment",
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(customer_window).alias("valid_to"),
    )
