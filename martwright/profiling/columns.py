"""Exact profiling of string columns. Each profile scans its table once for all columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.constants import labels
from martwright.functions.logic import any_of, most_frequent
from martwright.functions.text import value_pattern
from martwright.operators.joins import union_all
from martwright.operators.ordering import group_by_hash

Parser = Callable[[str], Column]


def profile_columns(
    df: DataFrame, columns: Sequence[str], parsers: Mapping[str, Parser]
) -> DataFrame:
    """Compute null, empty and distinct counts, lengths, mode and parse failures per column.

    Rows are aggregated by value first, so each distinct value is measured and parsed only once.
    """
    name = F.col("column_name")
    value = F.col("value")
    count = F.col("count")
    value_counts = _unpivot_columns(df, columns).groupBy("column_name", "value").count()
    placeholders = labels(df.sparkSession, "column_name", columns).withColumn(
        "count", F.lit(0)
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    is_unparsable = any_of(
        (name == c) & parse("value").isNull() for c, parse in parsers.items()
    )
    parse_failures = F.when(
        name.isin(*parsers), count_where(value.isNotNull() & is_unparsable)
    )
    per_column = union_all([value_counts, placeholders]).groupBy("column_name")
    return per_column.agg(
        F.sum(count).alias("row_count"),
        count_where(value.isNull()).alias("null_count"),
        count_where(value == "").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent("value", "count").alias("top_value"),
        F.max(F.when(value.isNotNull(), count)).alias("top_count"),
        parse_failures.alias("unparsable_count"),
    )


def profile_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's value patterns with row count, file count and smallest example value."""
    values = _unpivot_columns(df, columns, "file_name").dropna(subset="value")
    patterns = values.withColumn("pattern", value_pattern(F.col("value")))
    per_file = group_by_hash(patterns, ["column_name", "pattern", "file_name"]).agg(
        F.count("*").alias("row_count"), F.min("value").alias("example")
    )
    return per_file.groupBy("column_name", "pattern").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.min("example").alias("example"),
    )


def find_dependency_violations(
    df: DataFrame, dependencies: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return keys that map to multiple values for each ``(key, value)`` functional dependency."""
    pairs = [
        F.struct(
            F.lit(key).alias("key_column"),
            F.lit(value).alias("value_column"),
            F.col(key).alias("key_value"),
            F.col(value).alias("value"),
        )
        for key, value in dependencies
    ]
    key_cols = ["key_column", "value_column", "key_value"]
    value_counts = (
        df.select(F.inline(F.array(*pairs)))
        .dropna()
        .groupBy(*key_cols, "value")
        .count()
    )
    key_stats = value_counts.groupBy(key_cols).agg(
        F.count("*").alias("value_count"),
        F.sum("count").alias("row_count"),
        most_frequent("value", "count").alias("main_value"),
        (F.sum("count") - F.max("count")).alias("other_rows"),
    )
    return key_stats.filter(F.col("value_count") > 1)


def _unpivot_columns(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    return df.unpivot(list(id_cols), list(columns), "column_name", "value")
