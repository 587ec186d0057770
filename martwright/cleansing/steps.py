"""Basic and strict cleansing of order lines, and the underlying transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.errors import InputError
from martwright.functions.logic import any_of, is_true
from martwright.functions.parsing import parse_date, parse_number
from martwright.functions.text import fingerprint
from martwright.layout import (
    DATA_COLUMNS,
    DATE_COLUMNS,
    LINE_COLUMNS,
    MEASURE_COLUMNS,
    POSTAL_CODE_PATTERN,
    SOURCE_ORDER,
    UNKNOWN_NAME,
)
from martwright.operators.checks import MatchesRegex, NotAllZero, NotBefore
from martwright.operators.duplicates import drop_duplicate_rows, deduplicate_with_counts

FINGERPRINT_COLUMN = "fingerprint"
PARSED_PREFIX = "parsed_"

# A line with a null in any of these columns is dropped as incomplete.
REQUIRED_COLUMNS = ("order_id", "product_id", "customer_id", "order_date", "sales")


def clean_basic(lines: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate and incomplete lines, fill missing names and cast columns.

    Measures are compared numerically, so ``1.0`` is a duplicate of ``1.00``. Missing and unparseable
    amounts both become null, so completeness is checked on the first occurrence's raw strings.
    """
    require_columns(lines, LINE_COLUMNS)
    parsed_df = parse_measures(lines.withColumn("_incomplete", is_incomplete()))
    deduped_df = deduplicate_with_counts(parsed_df, SOURCE_ORDER, carry=["_incomplete"])
    complete_df = deduped_df.filter(~F.col("_incomplete")).select(*lines.columns)
    return parse_dates(fill_missing_names(complete_df), date_formats)


def clean_strict(
    lines: DataFrame,
    date_formats: Sequence[str] = (),
    carry: Sequence[str] = (),
    reread: bool = False,
) -> DataFrame:
    """Deduplicate and validate lines for the marts, keeping the first occurrence of each.

    Duplicates are compared as raw strings on all columns except file name, position and ``carry``.
    With ``reread``, the input is scanned three times and only candidate duplicates are shuffled.
    """
    require_columns(lines, LINE_COLUMNS)
    if reread:
        return apply_row_level_cleansing(
            drop_duplicate_rows(lines, SOURCE_ORDER, carry), date_formats
        )
    return apply_row_level_cleansing(
        deduplicate_with_counts(lines, SOURCE_ORDER, carry).drop("copies"), date_formats
    )


def clean_increment(
    lines: DataFrame, existing_df: DataFrame | None, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Apply strict cleansing and deduplicate against the lines loaded by earlier runs.

    Each output row has a ``fingerprint`` of its raw values; ``existing_df`` must have that column
    too. A single shuffle on the fingerprint finds both in-batch and previously loaded duplicates.
    """
    hashed_df = lines.select(
        *LINE_COLUMNS, fingerprint(DATA_COLUMNS).alias(FINGERPRINT_COLUMN)
    )
    first_row = F.min(F.struct(*LINE_COLUMNS)).alias("first")
    deduped_df = (
        apply_row_level_cleansing(hashed_df, date_formats)
        .groupBy(FINGERPRINT_COLUMN)
        .agg(first_row)
    )
    if existing_df is not None:
        deduped_df = deduped_df.join(
            existing_df.select(FINGERPRINT_COLUMN), FINGERPRINT_COLUMN, "left_anti"
        )
    return deduped_df.select("first.*", FINGERPRINT_COLUMN)


def apply_row_level_cleansing(
    lines: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Apply the row-level steps of strict cleansing, which require no shuffle.

    Duplicates pass or fail together, so outputs that depend only on distinct values and their first
    occurrence, such as dimensions and keys, can be built from this result without deduplicating.
    """
    typed_df = cast_columns(fill_missing_names(drop_incomplete(lines)), date_formats)
    # One comparison covers negative and null profit, so the filter parses the column only once.
    non_negative_profit_df = typed_df.filter(F.col("profit") >= 0)
    return drop_invalid(
        non_negative_profit_df,
        ["zero_sales_quantity", "early_shipment", "invalid_postal_code"],
    )


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise an ``InputError`` listing any required columns that are missing from ``df``."""
    if missing := [column for column in columns if column not in df.columns]:
        raise InputError(f"The rows lack the columns {', '.join(missing)}")


def fill_missing_names(lines: DataFrame) -> DataFrame:
    """Replace null customer names with ``Unknown``. Empty strings are left unchanged."""
    return lines.fillna({"customer_name": UNKNOWN_NAME})


def is_incomplete() -> Column:
    """Return a predicate matching unparsed lines with a null in any required column."""
    return any_of(F.col(column).isNull() for column in REQUIRED_COLUMNS)


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Drop lines with a null in any required column. Unparseable values don't count as missing."""
    return lines.filter(~is_incomplete())


def parse_dates(lines: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse both date columns from strings to dates."""
    return lines.withColumns(
        {column: parse_date(column, date_formats) for column in DATE_COLUMNS}
    )


def parse_measures(lines: DataFrame) -> DataFrame:
    """Parse the four measure columns from strings to doubles."""
    return lines.withColumns(
        {column: parse_number(column) for column in MEASURE_COLUMNS}
    )


def cast_columns(lines: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse dates and measures. Unparseable values become null."""
    return parse_measures(parse_dates(lines, date_formats))


def add_parsed_columns(lines: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Add a typed ``parsed_<column>`` for each date and measure, keeping the raw columns."""
    parsed_dates = {
        PARSED_PREFIX + column: parse_date(column, date_formats)
        for column in DATE_COLUMNS
    }
    return lines.withColumns(
        parsed_dates | {PARSED_PREFIX + c: parse_number(c) for c in MEASURE_COLUMNS}
    )


def rejection_conditions(prefix: str = "") -> dict[str, Column]:
    """Map each reason for excluding a line from the marts to its predicate, in evaluation order.

    The typed dates and measures are read from columns whose names start with ``prefix``.
    """
    profit = F.col(f"{prefix}profit")
    return {
        "zero_sales_quantity": NotAllZero(
            (f"{prefix}sales", f"{prefix}quantity")
        ).fails(),
        "early_shipment": NotBefore(
            f"{prefix}ship_date", f"{prefix}order_date"
        ).fails(),
        "negative_profit": profit < 0,
        "missing_profit": profit.isNull(),
        "invalid_postal_code": MatchesRegex("postal_code", POSTAL_CODE_PATTERN).fails(),
    }


def drop_invalid(typed_df: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Drop typed lines that match any of the :func:`rejection_conditions` named in ``reasons``."""
    conditions = rejection_conditions()
    return typed_df.filter(~is_true(any_of(conditions[reason] for reason in reasons)))
