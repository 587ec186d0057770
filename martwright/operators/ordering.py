"""Order-dependent operators that avoid shuffling a whole table or group into one task.

An unpartitioned window runs in a single task, as does a skewed key that holds a third of the table.
These operators either pre-aggregate each group before the shuffle, or range-partition the data and
propagate one summary row per partition to the following partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from martwright.functions.constants import complex_lit
from martwright.storage.scratch import checkpoint

KEY_HASH = "_key_hash"

_PARTITION_ID = "_slice"


def group_by_hash(df: DataFrame, by: Sequence[str]) -> GroupedData:
    """Group by the ``by`` columns, prefixed with their hash, for string or struct aggregates.

    Spark uses sort-based aggregation for these types. A leading hash does not change the groups
    and resolves almost every sort comparison on the first column.
    """
    return df.groupBy(F.xxhash64(*by).alias(KEY_HASH), *by)


def first_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of each ``by`` group, with its ``order`` and ``carry`` columns."""
    first_row = F.min(F.struct(*order, *carry))
    return group_by_hash(df, by).agg(first_row.alias("_row")).select(*by, "_row.*")


def last_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the last row of each ``by`` group, with its ``order`` and ``carry`` columns."""
    last_row = F.max(F.struct(*order, *carry))
    return group_by_hash(df, by).agg(last_row.alias("_row")).select(*by, "_row.*")


def first_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def number_rows(
    df: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively from ``start``. ``order`` must not have ties.

    The sorted rows are checkpointed, so the row numbers are stable across actions.
    """
    sorted_df = df.orderBy(*order).withColumn(_PARTITION_ID, F.spark_partition_id())
    sorted_df = checkpoint(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partitions = sorted(
        sorted_df.groupBy(_PARTITION_ID).agg(F.min(name), F.count("*")).collect()
    )
    offsets = [0] * (partitions[-1][_PARTITION_ID] + 1 if partitions else 1)
    for partition_id, first_id, row_count in partitions:
        offsets[partition_id] = start - first_id
        start += row_count
    offset = F.get(complex_lit(offsets, "array<bigint>"), F.col(_PARTITION_ID))
    return sorted_df.withColumn(name, F.col(name) + offset).drop(_PARTITION_ID)


def forward_fill(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Fill each null in ``value_col`` with the last preceding non-null value in its group.

    Returns ``by``, ``order`` and ``value_col`` for the originally null rows only. Large groups span
    several range partitions, each seeded with the last non-null value from the preceding ones.
    """
    columns = [*by, *order, value_col]
    partitioned = df.select(*columns).repartitionByRange(*by, *order)
    partitioned = checkpoint(
        partitioned.withColumn(_PARTITION_ID, F.spark_partition_id())
    )

    last_non_null = F.max(F.when(F.col(value_col).isNotNull(), F.struct(*columns)))
    boundary_rows = partitioned.groupBy(_PARTITION_ID).agg(last_non_null.alias("_row"))
    seed_window = Window.orderBy(_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = boundary_rows.select(
        _PARTITION_ID, F.max("_row").over(seed_window).alias("_row")
    )
    seed_rows = seed_rows.filter(F.col("_row").isNotNull()).select(
        "_row.*", _PARTITION_ID
    )

    fill_window = Window.partitionBy(*by, _PARTITION_ID).orderBy(*order)
    fill_window = fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partitioned.unionByName(seed_rows)
        .withColumn("_carried", F.last(value_col, ignorenulls=True).over(fill_window))
        .filter(F.col(value_col).isNull())
        .select(*by, *order, F.col("_carried").alias(value_col))
    )


def lower_medians(
    df: DataFrame, by: Sequence[str], value_col: str, row_key: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` and exact ``median`` of a non-null column for each group.

    Even-sized groups use the lower middle value. Rows are numbered globally by group and value, so
    the median is at the midpoint of a group's row numbers. ``row_key`` breaks ties, which also lets
    the sort spread equal values across partitions.
    """
    order = [*by, value_col, *row_key]
    numbered = number_rows(df.select(*order), order, "_number")
    midpoint = F.shiftright(F.min("_number") + F.max("_number"), 1)
    midpoints = numbered.groupBy(*by).agg(
        midpoint.alias("_number"), F.count("*").alias("row_count")
    )
    values = numbered.select("_number", F.col(value_col).alias("median"))
    return values.join(midpoints.hint("shuffle_hash"), "_number").select(
        *by, "row_count", "median"
    )
