"""Predicates and aggregates with explicit null handling and deterministic tie-breaking."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it keeps the rows where it was null."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def most_frequent(value_column: str, count_column: str) -> Column:
    """Return the non-null mode of pre-counted values, breaking ties by lowest value."""
    sort_key = F.struct(
        (-F.col(count_column)).alias("rarity"), F.col(value_column).alias("value")
    )
    return F.min(F.when(F.col(value_column).isNotNull(), sort_key))["value"]
