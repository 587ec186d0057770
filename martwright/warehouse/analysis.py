"""Snowflake schema queries that neither drop nor duplicate sales rows despite unenforced keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.operators.joins import Lookup, lookup_all, union_all
from martwright.operators.ordering import first_n_per_group
from martwright.storage.scratch import materialize, checkpoint
from martwright.warehouse.integrity import deduplicate_by_primary_key
from martwright.warehouse.schema import SALES, Table, Tables

FLAT_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "segment_name",
    "product_id",
    "product_name",
    "sub_category_name",
    "category_name",
    "country",
    "state",
    "city",
    "postal_code",
    "region_name",
    "order_date",
    "ship_date",
    "sales",
    "quantity",
    "discount",
    "profit",
)

# The bit that each cube dimension sets in total_level when it is rolled up, as in grouping_id().
CUBE_LEVELS = {"order_year": 4, "region_name": 2, "category_name": 1}

_TOTAL = "decimal(20,2)"


def denormalize_sales(
    tables: Tables, columns: Sequence[str] = FLAT_COLUMNS
) -> DataFrame:
    """Return one row per sale with ``columns`` from any table; orphaned foreign keys yield nulls.

    Only the tables on the join path to those columns are read. Each dimension hierarchy is
    flattened first, so the fact table goes through at most four joins.
    """
    return _join_ancestors(tables[SALES], SALES, tables, columns).select(*columns)


def sales_cube(tables: Tables) -> DataFrame:
    """Build a cube of line counts, exact distinct orders and sums by year, region and category.

    Spark's ``cube`` with a distinct count would buffer and shuffle each order eight times. Instead,
    each order is reduced to its set of cells, bounded by the cube's size, and counted once in each
    subtotal that those cells roll up to. Tasks keep aggregation state per subtotal, not per order.
    """
    measures = ("sales", "quantity", "profit")
    sales_df = denormalize_sales(
        tables, ["order_id", "order_date", "region_name", "category_name", *measures]
    )
    with_year_df = sales_df.withColumn("order_year", F.year("order_date"))
    lines = materialize(with_year_df.select("order_id", *CUBE_LEVELS, *measures))
    cell = F.struct(*CUBE_LEVELS)
    level = F.col("total_level")
    all_levels = F.explode(F.sequence(F.lit(0), F.lit(sum(CUBE_LEVELS.values()))))

    def roll_up(cell: Column) -> Column:
        dims = {
            c: F.when(level.bitwiseAND(bit) == 0, cell[c])
            for c, bit in CUBE_LEVELS.items()
        }
        return F.struct(*(value.alias(column) for column, value in dims.items()))

    sums = (
        lines.groupBy(*CUBE_LEVELS)
        .agg(F.count("*").alias("line_count"), *(F.sum(c).alias(c) for c in measures))
        .withColumn("total_level", all_levels)
        .select(level, F.inline(F.array(roll_up(cell))), "line_count", *measures)
    )
    orders = (
        lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.collect_set(cell).alias("cells"))
        .withColumn("total_level", all_levels)
        .select(
            level, F.inline(F.array_distinct(F.transform("cells", roll_up))), "order_id"
        )
    )
    subtotals = union_all([sums, orders]).groupBy("total_level", *CUBE_LEVELS)
    return subtotals.agg(
        F.sum("line_count").alias("line_count"),
        F.count("order_id").alias("order_count"),
        F.sum("sales").cast(_TOTAL).alias("sales"),
        F.sum("quantity").alias("quantity"),
        F.sum("profit").cast(_TOTAL).alias("profit"),
    )


def top_products(tables: Tables, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by profit per region and segment; ties go to the lower ID."""
    group_keys = ["region_name", "segment_name"]
    sales_df = denormalize_sales(tables, [*group_keys, "product_id", "profit"])
    totals = (
        sales_df.dropna(subset=["product_id", "profit"])
        .groupBy(*group_keys, "product_id")
        .agg(
            F.sum("profit").cast(_TOTAL).alias("profit"),
            F.count("*").alias("line_count"),
        )
    )
    ranked = first_n_per_group(totals, group_keys, [F.desc("profit"), "product_id"], n)
    return ranked.select(*group_keys, "place", "product_id", "profit", "line_count")


def _join_ancestors(
    df: DataFrame, table: Table, tables: Tables, columns: Sequence[str]
) -> DataFrame:
    """Join ``df`` to the ancestors of ``table`` to add the requested ``columns`` they provide."""

    def get_columns(parent: Table) -> list[str]:
        return [column for column in columns if column in _reachable_columns(parent)]

    def build_lookup(parent: Table) -> Lookup:
        key = parent.primary_key
        joined_df = _join_ancestors(
            deduplicate_by_primary_key(tables[parent], parent), parent, tables, columns
        )
        return Lookup(checkpoint(joined_df.select(key, *get_columns(parent))), [key])

    lookups = map_concurrently(
        df.sparkSession, filter(get_columns, table.parents), build_lookup
    )
    return lookup_all(df, lookups.values())


def _reachable_columns(table: Table) -> set[str]:
    return set(table.attributes).union(*map(_reachable_columns, table.parents))
