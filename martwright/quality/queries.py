"""Data quality queries on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.cleansing.repairs import repair_lines
from martwright.customers.corrections import with_canonical_ids
from martwright.layout import SOURCE_ORDER
from martwright.operators.checks import checks_from_config, count_failures
from martwright.operators.joins import Lookup
from martwright.quality import headers, monitoring
from martwright.quality.inspection import Inspection
from martwright.quality.rules import RETAIL_RULES, RuleBook, retail_rules
from martwright.sources.tables import order_lines, read_table, staged_files
from martwright.storage.datasets import write_dataset
from martwright.storage.scratch import new_output_path, checkpoint

# The check types used for order lines, configured for line items joined to their orders.
LINE_ITEM_RULES = {
    "zero_amounts": {
        "kind": "not_all_zero",
        "columns": ["l_extendedprice", "l_quantity"],
    },
    "negative_amount": {"kind": "in_range", "column": "l_extendedprice", "low": 0},
    "discount_range": {
        "kind": "in_range",
        "column": "l_discount",
        "low": 0,
        "high": 0.08,
    },
    "allowed_values": {
        "kind": "one_of",
        "column": "l_returnflag",
        "values": ["A", "N"],
    },
    "ship_before_order": {
        "kind": "not_before",
        "column": "l_shipdate",
        "other": "o_orderdate",
    },
    "conflicting_ids": {
        "kind": "single_valued",
        "keys": ["l_orderkey", "l_linenumber"],
        "column": "l_partkey",
    },
}


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged files that are missing required columns."""
    return headers.find_incomplete_files(
        order_lines(spark, data_dir), staged_files(spark, data_dir)
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged files whose columns differ from the expected schema, with the differences."""
    return headers.detect_header_drift(
        order_lines(spark, data_dir), staged_files(spark, data_dir)
    )


def invalid_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a missing or unparsable order date. Reports list these only by file."""
    lines = order_lines(spark, data_dir)
    register = staged_files(spark, data_dir)
    failing = monitoring.find_failing_lines(
        lines, register, "bad_order_date", "order_date"
    )
    return failing.withColumnRenamed("in_file", "invalid_in_file")


def row_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged line and failed row-level rule."""
    return _inspect(spark, data_dir).findings()


def exact_row_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings using parsed dates, cross-file ID conflicts and row-level invalid dates."""
    rule_set = retail_rules(
        compare_parsed_dates=True, conflicts_across_files=True, list_invalid_dates=True
    )
    return _inspect(spark, data_dir, rule_set).findings()


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lines into valid and quarantine tables, and return the quarantined lines."""
    _, quarantine = _inspect(spark, data_dir).split(
        new_output_path(spark, "validation")
    )
    return quarantine.select(
        *SOURCE_ORDER, "row_id", "order_id", "rules", "needs_review"
    )


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's finding count per rule and its pass rate."""
    return monitoring.build_scorecard(_inspect(spark, data_dir))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's failure rate per order month with the previous three months."""
    return monitoring.monthly_trend(_inspect(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of up to 100 findings per rule."""
    return monitoring.sample_findings(_inspect(spark, data_dir))


def custom_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``lineitem`` rows that fail each of the ``LINE_ITEM_RULES``."""
    orders = read_table(spark, data_dir, "orders")
    order_dates = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate")
    items = read_table(spark, data_dir, "lineitem")
    checks = checks_from_config(LINE_ITEM_RULES)
    return count_failures(items, checks, [Lookup(order_dates, ["l_orderkey"])])


def _inspect(
    spark: SparkSession, data_dir: str, rule_set: RuleBook = RETAIL_RULES
) -> Inspection:
    return Inspection(
        order_lines(spark, data_dir), staged_files(spark, data_dir), rule_set
    )
