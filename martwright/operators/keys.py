"""Dense surrogate keys, assigned in order of first appearance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import Lookup, lookup_all, anti_join
from martwright.operators.ordering import first_rows, number_rows

MISSING_KEY = 0


@dataclass(frozen=True)
class SurrogateKey:
    """A surrogate key column ``name`` for the natural key made up of ``columns``.

    A null single-column natural key maps to 0. In a composite natural key, null is treated as a
    regular value.
    """

    name: str
    columns: tuple[str, ...]


def generate_surrogate_keys(
    df: DataFrame,
    key: SurrogateKey,
    order: Sequence[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return a key table for the natural keys in ``df`` that are not yet in ``existing``.

    Surrogate keys start at 1, or at the maximum existing key plus 1, and are assigned by first
    appearance in ``order``. They do not depend on how ``df`` is partitioned.
    """
    natural_keys = first_rows(df, key.columns, order)
    max_key = 0
    if existing is not None:
        natural_keys = anti_join(
            natural_keys, existing.select(*key.columns).distinct(), key.columns
        )
        max_key = existing.agg(F.max(key.name)).collect()[0][0] or 0
    is_missing = (
        F.col(key.columns[0]).isNull() if len(key.columns) == 1 else F.lit(False)
    )
    # Sort the null natural key last so that mapping it to 0 leaves no gap in the sequence.
    natural_keys = natural_keys.withColumn("_missing", is_missing)
    numbered = number_rows(
        natural_keys, ["_missing", *order], key.name, start=max_key + 1
    )
    key_value = F.when(F.col("_missing"), MISSING_KEY).otherwise(F.col(key.name))
    return numbered.select(*key.columns, key_value.alias(key.name))


def extract_key_table(dimension_df: DataFrame, key: SurrogateKey) -> DataFrame:
    """Extract a key table from a dimension, keeping the lowest surrogate key per natural key."""
    return dimension_df.groupBy(*key.columns).agg(F.min(key.name).alias(key.name))


def build_key_lookup(key: SurrogateKey, key_table: DataFrame) -> Lookup:
    """Build a null-safe surrogate key lookup from a table with one row per natural key."""
    return Lookup(key_table.select(*key.columns, key.name), key.columns, null_safe=True)


def attach_keys(
    df: DataFrame, key_tables: Mapping[SurrogateKey, DataFrame]
) -> DataFrame:
    """Add each surrogate key to ``df`` by joining its key table."""
    return lookup_all(
        df, [build_key_lookup(key, table) for key, table in key_tables.items()]
    )
