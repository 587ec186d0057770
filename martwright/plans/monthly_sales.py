"""Incrementally load cleansed sales into a plain Parquet dataset partitioned by order month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.cleansing.steps import FINGERPRINT_COLUMN, clean_increment
from martwright.functions.constants import string_array_lit
from martwright.functions.parsing import parse_month
from martwright.layout import TYPED_LINE_SCHEMA
from martwright.operators.joins import join_on
from martwright.storage.files import Folder

MONTH = "order_month"

_SCHEMA = f"{TYPED_LINE_SCHEMA}, {FINGERPRINT_COLUMN} binary, {MONTH} date"


def add_sales(lines: DataFrame, folder: str) -> None:
    """Cleanse ``lines`` and append those not already stored to their month partitions.

    Duplicates share an order date, so only the affected partitions are read, and only those with
    new rows are written to. The load is idempotent: a rerun appends nothing, and a retry after a
    failure appends only the missing rows.
    """
    spark = lines.sparkSession
    months = lines.select(parse_month("order_date").cast("string")).distinct().collect()
    affected_months = string_array_lit([month or "" for (month,) in months])
    partition_filter = F.array_contains(
        affected_months, F.coalesce(F.col(MONTH).cast("string"), F.lit(""))
    )
    stored_sales = read_sales(spark, folder).filter(partition_filter)

    new_sales = clean_increment(lines, stored_sales).withColumn(
        MONTH, F.trunc("order_date", "month")
    )
    # Rebalancing coalesces a small month into one file and splits a large one across several tasks.
    new_sales.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(
        folder
    )


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the currently stored sales. Rows without an order date are in the null partition."""
    return spark.read.schema(_SCHEMA).parquet(Folder(spark, folder).create().path)


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count (``rows``) and total ``sales`` for each stored month."""
    by_month = read_sales(spark, folder).groupBy(MONTH)
    return by_month.agg(F.count("*").alias("rows"), F.sum("sales").alias("sales"))


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly totals before and after a run, flagging months that grew as ``rewritten``."""
    before = before.select(MONTH, F.col("rows").alias("rows_before"))
    totals = join_on(after, before, [MONTH], "left", null_safe=True).fillna(
        {"rows_before": 0}
    )
    return totals.select(
        MONTH,
        "rows_before",
        F.col("rows").alias("rows_after"),
        F.col("sales").alias("sales_after"),
        (F.col("rows") > F.col("rows_before")).alias("rewritten"),
    )
