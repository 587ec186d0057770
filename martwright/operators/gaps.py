"""Gap detection for integer sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.ordering import number_rows

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT


def find_missing_ranges(df: DataFrame, value: Column) -> DataFrame:
    """Find the maximal ranges of missing integers between the min and max non-null ``value``.

    Returns ``first_missing``, ``last_missing`` and ``missing_count``. Sorted run boundaries
    alternate between the start of a run and the start of a gap, so each gap lies between an
    even-numbered boundary and the next. Only the boundaries are sorted, not the input values.
    """
    boundaries_df = number_rows(_find_run_boundaries(df, value), ["edge"], "edge_no")
    return (
        boundaries_df.groupBy(F.shiftright("edge_no", 1))
        .agg(F.min("edge").alias("first_missing"), F.max("edge").alias("next_present"))
        .filter(F.col("first_missing") < F.col("next_present"))
        .select(
            "first_missing",
            (F.col("next_present") - 1).alias("last_missing"),
            (F.col("next_present") - F.col("first_missing")).alias("missing_count"),
        )
    )


def _find_run_boundaries(df: DataFrame, value: Column) -> DataFrame:
    """Return each integer that is present while its predecessor is missing, or vice versa.

    Values are packed into 64-bit bitmap words for the shuffle. A run that continues into the next
    word produces an end and a start boundary at the same integer, and both are dropped.
    """
    values_df = df.select(value.cast("bigint").alias("number")).dropna()
    bit_position = F.pmod("number", F.lit(_WORD_BITS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    bitmap_df = values_df.groupBy(
        F.shiftright("number", _WORD_SHIFT).alias("word")
    ).agg(F.bit_or(bit_mask).alias("bits"))

    def get_bit(offset: Column) -> Column:
        return F.when(
            offset.between(0, _WORD_BITS - 1), F.getbit("bits", offset)
        ).otherwise(0)

    offset = F.col("offset")
    return (
        bitmap_df.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS)))
        )
        .filter(get_bit(offset) != get_bit(offset - 1))
        .groupBy((F.col("word") * _WORD_BITS + offset).alias("edge"))
        .count()
        .filter(F.col("count") == 1)
        .select("edge")
    )
