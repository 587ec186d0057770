"""Build a star schema from any table, given its dimension definitions and row order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.concurrency import map_concurrently
from martwright.operators.keys import (
    SurrogateKey,
    attach_keys,
    generate_surrogate_keys,
    extract_key_table,
)
from martwright.operators.ordering import first_rows
from martwright.storage.scratch import checkpoint


@dataclass(frozen=True)
class Dimension:
    """The distinct combinations of ``attributes``, with surrogate keys on some or all of them."""

    name: str
    attributes: tuple[str, ...]
    keys: tuple[SurrogateKey, ...]

    def covers(self, columns: Sequence[str]) -> bool:
        """Return whether all ``columns`` are attributes of this dimension."""
        return set(columns) <= set(self.attributes)

    @property
    def is_key_table(self) -> bool:
        """Whether the dimension consists only of one surrogate key and its natural key."""
        return [key.columns for key in self.keys] == [self.attributes]


def build_dimensions(
    df: DataFrame,
    dimensions: Sequence[Dimension],
    order: Sequence[str],
    existing_keys: Mapping[SurrogateKey, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Build dimension tables, keyed by name, preserving the surrogate keys in ``existing_keys``.

    ``df`` is aggregated once for each dimension not covered by a wider one. Narrower dimensions
    and all keys are derived from those much smaller results, and shared keys are generated once.
    """
    spark, existing_keys = df.sparkSession, existing_keys or {}

    def find_widest_dimension(columns: Sequence[str]) -> Dimension:
        covering = (dimension for dimension in dimensions if dimension.covers(columns))
        return max(covering, key=lambda dimension: len(dimension.attributes))

    def deduplicate(dimension: Dimension) -> DataFrame:
        if dimension.is_key_table:
            return df
        return checkpoint(first_rows(df, dimension.attributes, order))

    sources = map_concurrently(
        spark, {find_widest_dimension(d.attributes) for d in dimensions}, deduplicate
    )

    def build_key_table(key: SurrogateKey) -> DataFrame:
        new_keys = generate_surrogate_keys(
            sources[find_widest_dimension(key.columns)],
            key,
            order,
            existing_keys.get(key),
        )
        return (
            new_keys.unionByName(existing_keys[key])
            if key in existing_keys
            else new_keys
        )

    key_tables = map_concurrently(
        spark, {key for d in dimensions for key in d.keys}, build_key_table
    )

    def build_dimension(dimension: Dimension) -> DataFrame:
        if dimension.is_key_table:
            return key_tables[dimension.keys[0]]
        source = find_widest_dimension(dimension.attributes)
        members = sources[source].select(*dimension.attributes)
        members = members if source == dimension else members.distinct()
        return attach_keys(members, {key: key_tables[key] for key in dimension.keys})

    return {
        d.name: table
        for d, table in map_concurrently(spark, dimensions, build_dimension).items()
    }


def build_star_schema(
    df: DataFrame,
    dimensions: Sequence[Dimension],
    order: Sequence[str],
    measures: Sequence[str],
    fact_name: str = "fact",
) -> dict[str, DataFrame]:
    """Build the dimension tables and the fact table, keyed by name.

    The fact table has one row per input row, with the ``order`` columns, the first surrogate key of
    each dimension and the ``measures``.
    """
    tables = build_dimensions(df, dimensions, order)
    key_tables = {}
    for dimension in dimensions:
        key = dimension.keys[0]
        table = tables[dimension.name]
        key_tables[key] = (
            table if dimension.is_key_table else extract_key_table(table, key)
        )
    fact = attach_keys(df, key_tables).select(
        *order, *(k.name for k in key_tables), *measures
    )
    return {**tables, fact_name: fact}
