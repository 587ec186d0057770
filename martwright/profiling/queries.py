"""Profiling queries on the staged order lines in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.cleansing.steps import clean_basic, parse_measures
from martwright.functions.parsing import parse_date, parse_integer_id, parse_number
from martwright.layout import DATA_COLUMNS, DATE_COLUMNS, MEASURE_COLUMNS
from martwright.operators.gaps import find_missing_ranges
from martwright.profiling import columns, investigations, sketches
from martwright.sources.tables import order_lines
from martwright.storage.datasets import write_dataset
from martwright.storage.scratch import new_output_path

CODE_COLUMNS = ("order_id", "customer_id", "product_id", "postal_code")

# Functional dependencies that the dimension tables assume, as (key, attribute) pairs.
DEPENDENCIES = (
    ("customer_id", "customer_name"),
    ("customer_id", "segment"),
    ("product_id", "product_name"),
    ("product_id", "sub_category"),
    ("sub_category", "category"),
    ("postal_code", "city"),
    ("postal_code", "state"),
    ("state", "region"),
    ("order_id", "customer_id"),
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality, lengths, mode and parse failures per staged column."""
    parsers = dict.fromkeys(DATE_COLUMNS, parse_date) | dict.fromkeys(
        MEASURE_COLUMNS, parse_number
    )
    return columns.profile_columns(order_lines(spark, data_dir), DATA_COLUMNS, parsers)


def value_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed formats of IDs, postal codes, dates and measures."""
    pattern_cols = (*CODE_COLUMNS, *DATE_COLUMNS, *MEASURE_COLUMNS)
    return columns.profile_patterns(order_lines(spark, data_dir), pattern_cols)


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys with conflicting attribute values, which cause duplicate dimension keys."""
    return columns.find_dependency_violations(
        order_lines(spark, data_dir), DEPENDENCIES
    )


def row_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing row IDs."""
    return find_missing_ranges(order_lines(spark, data_dir), parse_integer_id("row_id"))


def ship_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines shipped before ordering, by parsed date and by the reports' string comparison."""
    return investigations.find_early_shipments(order_lines(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit price outliers, such as those caused by a misplaced decimal point."""
    return investigations.find_price_outliers(clean_basic(order_lines(spark, data_dir)))


def loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize losses by product group and discount."""
    return investigations.losses_by_group(clean_basic(order_lines(spark, data_dir)))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct orders, customers and products."""
    monthly_sketches = sketches.build_period_sketches(order_lines(spark, data_dir))
    stored = write_dataset(
        monthly_sketches, new_output_path(spark, "profiling"), "key_sketches"
    )
    return sketches.estimate_key_counts(stored)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quantiles per category, to help set thresholds for range rules."""
    parsed = parse_measures(order_lines(spark, data_dir))
    return sketches.estimate_percentiles(parsed, "category", MEASURE_COLUMNS)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as catch-all accounts, that appear in at least 1% of all lines."""
    return sketches.find_heavy_hitters(
        order_lines(spark, data_dir), (*CODE_COLUMNS, "customer_name")
    )
