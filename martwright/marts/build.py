"""Builders for the dimension and fact tables, based on cleansed order lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from martwright.concurrency import map_concurrently
from martwright.layout import SOURCE_ORDER
from martwright.marts.model import (
    DATE_KEY,
    DIMENSIONS,
    GEOGRAPHY,
    GEOGRAPHY_KEY,
    SALES,
    TIME,
    Mart,
)
from martwright.operators.joins import Lookup, lookup_all
from martwright.operators.keys import (
    SurrogateKey,
    attach_keys,
    generate_surrogate_keys,
    build_key_lookup,
    extract_key_table,
)
from martwright.operators.star import build_dimensions

Marts = Mapping[Mart, DataFrame]

FACT_DIMENSIONS = (TIME, GEOGRAPHY)


def build_marts(clean_lines: DataFrame, full_key: bool = False) -> Marts:
    """Build all eight marts. ``clean_lines`` is read five times, so it should be materialized."""
    return with_fact(dimensions(clean_lines), clean_lines, full_key)


def with_fact(marts: Marts, clean_lines: DataFrame, full_key: bool = False) -> Marts:
    """Return the dimensions in ``marts`` plus the full-key or standard sales fact table."""
    fact = (
        build_full_key_fact(clean_lines, marts)
        if full_key
        else build_postal_code_fact(clean_lines, marts)
    )
    return {**marts, SALES: fact.select(*SALES.columns)}


def dimensions(
    clean_lines: DataFrame,
    requested: Sequence[Mart] = DIMENSIONS,
    stored: Marts | None = None,
) -> Marts:
    """Build the ``requested`` dimensions, preserving the existing surrogate keys in ``stored``."""
    definitions = [mart.dimension for mart in requested]
    tables = build_dimensions(
        clean_lines, definitions, SOURCE_ORDER, _get_existing_keys(stored or {})
    )
    return {
        m: tables[m.name].select(*m.source_columns).toDF(*m.columns) for m in requested
    }


def build_postal_code_fact(clean_lines: DataFrame, marts: Marts) -> DataFrame:
    """Build the standard fact table, joining each line to every geography row with its postal code.

    The join can fan out: a postal code that spans two cities doubles its lines. Use
    :func:`build_full_key_fact` when summing measures.
    """
    geography_lookup = Lookup(
        marts[GEOGRAPHY].select("postal_code", GEOGRAPHY_KEY.name), ["postal_code"]
    )
    return lookup_all(
        clean_lines, [build_key_lookup(DATE_KEY, marts[TIME]), geography_lookup]
    ).select(*SALES.columns)


def build_full_key_fact(
    clean_lines: DataFrame, marts: Marts, carry: Sequence[str] = ()
) -> DataFrame:
    """Build a fact table with exactly one row per line, including its source file and position.

    Geography is joined on its full natural key: country, state and postal code.
    """
    key_tables = {
        DATE_KEY: marts[TIME],
        GEOGRAPHY_KEY: extract_key_table(marts[GEOGRAPHY], GEOGRAPHY_KEY),
    }
    return attach_keys(clean_lines, key_tables).select(
        *SOURCE_ORDER, *SALES.columns, *carry
    )


def build_standalone_fact(clean_lines: DataFrame) -> DataFrame:
    """Build the full-key fact table without dimensions, generating only its two surrogate keys."""
    key_tables = map_concurrently(
        clean_lines.sparkSession,
        (DATE_KEY, GEOGRAPHY_KEY),
        lambda key: generate_surrogate_keys(clean_lines, key, SOURCE_ORDER),
    )
    return attach_keys(clean_lines, key_tables).select(*SOURCE_ORDER, *SALES.columns)


def _get_existing_keys(stored: Marts) -> dict[SurrogateKey, DataFrame]:
    """Extract each key table from the narrowest stored dimension that contains its natural key."""
    key_tables = {}
    for mart in sorted(
        set(stored) & set(DIMENSIONS), key=lambda m: (len(m.columns), m.name)
    ):
        alias_by_source = dict(zip(mart.source_columns, mart.columns))
        table = stored[mart].select(*alias_by_source.values()).toDF(*alias_by_source)
        for key in mart.dimension.keys:
            if set(key.columns) <= set(alias_by_source):
                key_tables.setdefault(key, extract_key_table(table, key))
    return key_tables
