"""Approximate profiling with bounded-size sketches, which need minimal shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_date

COUNTED_IDS = {
    "order_count": "order_id",
    "customer_count": "customer_id",
    "product_count": "product_id",
}

# 2^14 registers: a standard error of 0.8 percent in at most 16 KB.
HLL_PRECISION = 14

# The maximum rank error of a percentile is the value count divided by this accuracy.
PERCENTILE_ACCURACY = 2000


def build_period_sketches(lines: DataFrame) -> DataFrame:
    """Compute ``row_count`` and HyperLogLog sketches of IDs per order month (or ``undated``)."""

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, HLL_PRECISION).alias(f"{column}_sketch")

    month = F.substring(parse_date("order_date").cast("string"), 1, len("yyyy-MM"))
    return lines.groupBy(F.coalesce(month, F.lit("undated")).alias("period")).agg(
        F.count("*").alias("row_count"), *map(build_sketch, COUNTED_IDS.values())
    )


def estimate_key_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IDs per period and overall (``all``), merging sketches across loads."""
    estimates = [F.zeroifnull(F.sum("row_count")).alias("row_count")]
    estimates += [
        F.hll_sketch_estimate(F.hll_union_agg(f"{column}_sketch", True)).alias(name)
        for name, column in COUNTED_IDS.items()
    ]
    overall = sketches.agg(F.lit("all").alias("period"), *estimates)
    return sketches.groupBy("period").agg(*estimates).union(overall)


def estimate_percentiles(
    df: DataFrame,
    by: str,
    measures: Sequence[str],
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles per group, ``measure`` and ``pct``. Each estimate is an input value."""
    fractions = [percent / 100 for percent in percents]
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, fractions, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure in measures
    ]
    estimates_by_percent = F.map_from_arrays(F.lit(list(percents)), "estimates")
    return (
        df.groupBy(by)
        .agg(F.array(*summaries).alias("summaries"))
        .select(by, F.inline("summaries"))
        .select("*", F.explode(estimates_by_percent).alias("pct", "estimate"))
        .select(by, "measure", "pct", "value_count", "estimate")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return non-null values of string columns that occur in at least ``support`` of all rows.

    The first pass finds candidates using ``2 / support`` counters per column, with no false
    negatives. The second pass computes exact counts for those candidates only.
    """
    frequent_items = df.freqItems(list(columns), support / 2).toDF(*columns)
    candidates = frequent_items.unpivot(
        [], list(columns), "column_name", "values"
    ).select("column_name", F.explode("values").alias("key_value"))
    return (
        df.unpivot([], list(columns), "column_name", "key_value")
        .join(F.broadcast(candidates), candidates.columns, "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.lit(df.count()).cast("bigint"))
        .filter(F.col("estimated_rows") / F.col("total_rows") >= support)
    )
