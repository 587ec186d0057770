"""Cleansing queries on the staged order lines in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.cleansing import accounting, repairs, steps
from martwright.concurrency import map_concurrently
from martwright.layout import DATE_COLUMNS, MEASURE_COLUMNS, SOURCE_ORDER
from martwright.operators.duplicates import deduplicate_with_counts, get_latest_versions
from martwright.sources.tables import order_lines
from martwright.storage.datasets import write_dataset, write_datasets
from martwright.storage.scratch import new_output_path


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed dates and measures of each line. Unparseable values become null."""
    typed_df = steps.cast_columns(order_lines(spark, data_dir))
    return typed_df.select(*SOURCE_ORDER, *DATE_COLUMNS, *MEASURE_COLUMNS)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across all files, returning each first occurrence and its group size."""
    return deduplicate_with_counts(order_lines(spark, data_dir), SOURCE_ORDER)


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed lines with duplicate and incomplete ones dropped. No quality rules apply."""
    return steps.clean_basic(order_lines(spark, data_dir))


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse for the marts: also drop empty sales, early shipments, losses and bad ZIP codes."""
    return steps.clean_strict(order_lines(spark, data_dir))


def cleansing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full lines rejected by strict cleansing and return their rejection reasons."""
    rejected_df = accounting.rejected_lines(order_lines(spark, data_dir))
    written_df = write_dataset(
        rejected_df, new_output_path(spark, "cleansing"), "rejected_lines"
    )
    return written_df.select(*SOURCE_ORDER, "row_id", "order_id", "reason")


def cleansing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, sales and profit by order month and cleansing outcome."""
    return accounting.reconcile(order_lines(spark, data_dir))


def duplicate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace duplicate lines to their original files to detect files that were sent twice."""
    return accounting.summarize_duplicate_files(order_lines(spark, data_dir))


def repair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired lines and the log of changed values, and return the log."""
    lines = order_lines(spark, data_dir)
    outputs = {
        "repaired_lines": repairs.repair_lines(lines),
        "log": repairs.repair_log(lines),
    }
    return write_datasets(outputs, new_output_path(spark, "repairs"))["log"]


def latest_row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each row id, so corrections supersede earlier versions."""
    return get_latest_versions(order_lines(spark, data_dir), "row_id", SOURCE_ORDER)
