"""Parsers for date and number strings. Invalid input returns null instead of raising an error.

Spark's casts are too lenient for data quality checks: they accept ``1d`` and ``NaN`` as numbers
and ``2022`` as a date. Each cast is therefore guarded by a regex that matches the whole string.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_FIRST = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FIRST = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_NUMBER = r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
_INTEGER_ID = r"\A[0-9]{1,18}\z"


def parse_date(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse a date in ``yyyy-MM-dd`` or ``M/d/yyyy`` format, for years 1 to 9999.

    ``formats`` overrides these defaults with other Spark date patterns, tried in order.
    """
    text = F.col(column)
    if formats:
        return F.coalesce(*(F.try_to_date(text, pattern) for pattern in formats))
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    reordered = F.concat_ws("-", F.substring_index(text, "/", -1), month_and_day)
    normalized = F.when(text.rlike(_YEAR_FIRST), text).when(
        text.rlike(_MONTH_FIRST), reordered
    )
    return normalized.try_cast("date")


def parse_month(column: str) -> Column:
    """Parse the date in ``column`` and truncate it to the first day of the month."""
    return F.trunc(parse_date(column), "month")


def parse_number(column: str) -> Column:
    """Parse a finite double in decimal or scientific notation, trimming spaces and tabs."""
    text = F.col(column)
    number = text.try_cast("double")
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < math.inf), number + 0.0)


def parse_integer_id(column: str) -> Column:
    """Parse an id of 1 to 18 ASCII digits as a bigint. Any other value becomes null."""
    text = F.col(column)
    return F.when(text.rlike(_INTEGER_ID), text.try_cast("bigint"))
