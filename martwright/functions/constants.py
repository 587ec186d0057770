"""Helpers for converting Python values to Spark literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def complex_lit(value: list | dict, data_type: str) -> Column:
    """Convert a list or dictionary to a literal column of the given type.

    The value is sent to the JVM as a single JSON string and constant-folded during query planning,
    whereas ``lit`` would need several Py4J calls per element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array_lit(values: Iterable[str | None]) -> Column:
    """Return a string array literal, which may be empty."""
    return complex_lit(list(values), "array<string>")


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def labels(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Return one row per label. Add these to an aggregation's input to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(string_array_lit(values)).alias(column)
    )
