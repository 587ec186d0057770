"""Mart exports: summary statistics and the compressed CSV bundle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.marts.build import Marts
from martwright.marts.model import DIMENSIONS, GEOGRAPHY, MARTS, SALES, TIME, Mart
from martwright.storage.datasets import CsvExport

Columns = tuple[str, ...]

BUNDLE = "Data_Marts_Bundle"

_POSTAL_CODES = "postal codes"

# The export name and column headers that downstream consumers expect.
STATISTICS = CsvExport(
    "Data_Marts_Rows",
    types={
        "mart": "string",
        "row_count": "bigint",
        "distinct_keys": "bigint",
        "distinct_date_ids": "bigint",
    },
    headers={
        "mart": "Data Mart System Name",
        "row_count": "Count Rows",
        "distinct_keys": "Count Distinct Primary Key",
        "distinct_date_ids": "Count Distinct Row ID",
    },
)


def compute_statistics(clean_lines: DataFrame, full_key: bool = False) -> DataFrame:
    """Count rows and distinct keys for each mart, in order, plus distinct date ids for the fact.

    Uses a single pass over the lines, without generating surrogate keys or building any mart.
    Surrogate keys map one-to-one to natural keys, so natural keys are counted instead. The standard
    fact repeats each line for every geography row with its postal code, so its row count is the sum
    of lines times geography rows over all postal codes.
    """
    # Each spec holds the key columns and the columns that identify a distinct row.
    specs = {
        mart.name: (mart.key_values, mart.dimension.attributes) for mart in DIMENSIONS
    }
    specs[SALES.name] = (SALES.key_values, SALES.key_values)
    specs[_POSTAL_CODES] = (("postal_code",), GEOGRAPHY.dimension.attributes)
    totals = _count_keys_and_rows(clean_lines, specs)

    def get_total(name: str, column: str) -> Column:
        return F.zeroifnull(F.max(F.when(F.col("name") == name, F.col(column))))

    def build_mart_stats(mart: Mart) -> Column:
        row_count = get_total(mart.name, "rows")
        date_count = F.lit(None).cast("bigint")
        if mart == SALES:
            row_count = get_total(
                _POSTAL_CODES, "lines" if full_key else "lines_times_rows"
            )
            date_count = get_total(TIME.name, "keys")
        values = F.lit(mart.name), row_count, get_total(mart.name, "keys"), date_count
        return F.struct(
            *(value.alias(name) for name, value in zip(STATISTICS.types, values))
        )

    return totals.agg(F.array(*map(build_mart_stats, MARTS)).alias("marts")).select(
        F.inline("marts")
    )


def _count_keys_and_rows(
    lines: DataFrame, specs: Mapping[str, tuple[Columns, Columns]]
) -> DataFrame:
    """Count ``keys``, distinct ``rows`` and ``lines`` per spec, and sum lines * rows over its keys."""
    column_sets = [row_columns for _, row_columns in specs.values()]
    grouping_by_columns = {
        cols: max((other for other in column_sets if set(cols) <= set(other)), key=len)
        for cols in column_sets
    }
    groupings = sorted(set(grouping_by_columns.values()))
    columns = sorted({column for grouping in groupings for column in grouping})

    def build_entry(name: str, key_columns: Columns, row_columns: Columns) -> Column:
        grouping_bits = "".join(
            "0" if column in grouping_by_columns[row_columns] else "1"
            for column in columns
        )
        values = (
            F.lit(name),
            F.to_json(F.struct(*key_columns)),
            F.to_json(F.struct(*row_columns)),
        )
        fields = (
            value.alias(field) for value, field in zip(values, ("name", "key", "row"))
        )
        return F.when(F.col("grouping") == int(grouping_bits, 2), F.struct(*fields))

    return (
        lines.groupingSets(groupings, *columns)
        .agg(F.grouping_id().alias("grouping"), F.count("*").alias("lines"))
        .select(
            "lines",
            F.inline(
                F.array_compact(
                    F.array(*(build_entry(name, *spec) for name, spec in specs.items()))
                )
            ),
        )
        .groupBy("name", "key")
        .agg(F.count_distinct("row").alias("rows"), F.sum("lines").alias("lines"))
        .groupBy("name")
        .agg(
            F.count("*").alias("keys"),
            F.sum("rows").alias("rows"),
            F.sum("lines").alias("lines"),
            F.sum(F.col("lines") * F.col("rows")).alias("lines_times_rows"),
        )
    )


def write_bundle(marts: Marts, folder: str) -> str:
    """Write the marts as gzipped CSV to a subfolder, overwriting prior exports; return its path."""
    bundle_path = f"{folder}/{BUNDLE}"
    spark = next(iter(marts.values())).sparkSession
    map_concurrently(
        spark, marts, lambda mart: mart.export.write(marts[mart], bundle_path, "gzip")
    )
    return bundle_path
