"""Audit of the lines dropped by strict cleansing, used to reconcile the input with the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.cleansing.steps import (
    PARSED_PREFIX,
    add_parsed_columns,
    is_incomplete,
    apply_row_level_cleansing,
    rejection_conditions,
)
from martwright.functions.logic import any_of, first_matching_label
from martwright.functions.text import fingerprint
from martwright.layout import DATA_COLUMNS, SOURCE_ORDER
from martwright.operators.duplicates import deduplicate_with_counts, find_duplicate_rows
from martwright.operators.joins import lookup
from martwright.sources.folder import Delivery
from martwright.storage.scratch import materialize, checkpoint

KEPT = "kept"
DUPLICATE = "duplicate"


def rejected_lines(lines: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return the rejected lines unchanged, with the first step that drops each as ``reason``."""
    deduped_df = _with_outcome(
        deduplicate_with_counts(lines, SOURCE_ORDER), date_formats
    )
    is_invalid = F.col("outcome") != KEPT
    flagged_df = deduped_df.filter((F.col("copies") > 1) | is_invalid)
    flagged_df = materialize(flagged_df.select(*lines.columns, "outcome", "copies"))
    invalid_df = flagged_df.filter(is_invalid).select(
        *lines.columns, F.col("outcome").alias("reason")
    )
    duplicates_df = find_duplicate_rows(lines, flagged_df, SOURCE_ORDER).withColumn(
        "reason", F.lit(DUPLICATE)
    )
    return invalid_df.unionByName(duplicates_df)


def reconcile(lines: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Aggregate rows, sales, profit and monthly row share by ``order_month`` and ``outcome``.

    Each duplicate group produces two weighted entries: one for its first line, under that line's
    outcome, and one for all remaining lines, under ``duplicate``.
    """
    deduped_df = _with_outcome(
        deduplicate_with_counts(lines, SOURCE_ORDER), date_formats
    )
    weighted_outcomes = F.array(
        F.struct(F.col("outcome"), F.lit(1).alias("weight")),
        F.struct(
            F.lit(DUPLICATE).alias("outcome"), (F.col("copies") - 1).alias("weight")
        ),
    )
    month = F.trunc("parsed_order_date", "month").alias("order_month")
    totals_df = (
        deduped_df.select(
            month, "parsed_sales", "parsed_profit", F.inline(weighted_outcomes)
        )
        .filter(F.col("weight") > 0)
        .groupBy("order_month", "outcome")
        .agg(
            F.sum("weight").alias("row_count"),
            F.sum(F.col("parsed_sales") * F.col("weight")).alias("sales"),
            F.sum(F.col("parsed_profit") * F.col("weight")).alias("profit"),
        )
    )
    monthly_row_count = F.sum("row_count").over(Window.partitionBy("order_month"))
    return totals_df.withColumn("row_share", F.col("row_count") / monthly_row_count)


def summarize_duplicate_files(lines: DataFrame) -> DataFrame:
    """Count each file's duplicate lines per ``original_file`` and flag fully duplicated files."""
    content_hash = fingerprint(DATA_COLUMNS).alias("content")
    hash_counts_df = materialize(lines.groupBy(content_hash, "file_name").count())
    original_file = F.when(F.sum("count") > 1, F.min("file_name")).alias(
        "original_file"
    )
    duplicate_hashes_df = checkpoint(
        hash_counts_df.groupBy("content").agg(original_file).dropna()
    )

    is_original_file = (F.col("file_name") == F.col("original_file")).cast("int")
    file_pairs_df = checkpoint(
        lookup(hash_counts_df, duplicate_hashes_df, ["content"], "inner")
        .groupBy("file_name", "original_file")
        .agg(F.sum(F.col("count") - is_original_file).alias("duplicate_rows"))
        .filter(F.col("duplicate_rows") > 0)
    )
    row_counts_df = hash_counts_df.groupBy("file_name").agg(
        F.sum("count").alias("file_rows")
    )
    duplicate_counts_df = file_pairs_df.groupBy("file_name").agg(
        F.sum("duplicate_rows").alias("dropped")
    )
    is_full_resend = (F.col("dropped") == F.col("file_rows")).alias("is_full_resend")
    file_stats_df = checkpoint(
        row_counts_df.join(duplicate_counts_df, "file_name").select(
            "file_name", "file_rows", is_full_resend
        )
    )
    return lookup(file_pairs_df, file_stats_df, ["file_name"])


def compare_csv_readers(quoted: Delivery, raw: Delivery) -> DataFrame:
    """Return the files whose status, row count or valid row count differs between CSV readers.

    The reports use the quoted reader and the marts use the raw reader, so for these files the
    reports don't describe the data the marts were built from.
    """

    def summarize_files(delivery: Delivery, reader: str) -> DataFrame:
        valid_counts_df = (
            apply_row_level_cleansing(delivery.lines).groupBy("file_name").count()
        )
        return delivery.manifest.join(valid_counts_df, "file_name", "left").select(
            "file_name",
            F.col("status").alias(f"{reader}_status"),
            F.zeroifnull("row_count").alias(f"{reader}_rows"),
            F.zeroifnull("count").alias(f"{reader}_fit_rows"),
        )

    joined_df = summarize_files(quoted, "quoted").join(
        summarize_files(raw, "raw"), "file_name"
    )
    compared_fields = ("status", "rows", "fit_rows")
    return joined_df.filter(
        any_of(F.col(f"quoted_{c}") != F.col(f"raw_{c}") for c in compared_fields)
    )


def _with_outcome(lines: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Add the parsed columns and each line's cleansing ``outcome``, ignoring deduplication."""
    conditions = {
        "incomplete": is_incomplete(),
        **rejection_conditions(PARSED_PREFIX),
        KEPT: F.lit(True),
    }
    return add_parsed_columns(lines, date_formats).withColumn(
        "outcome", first_matching_label(conditions)
    )
