"""Header validation for the file register. Column names must match exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.constants import string_array_lit
from martwright.functions.logic import is_true
from martwright.layout import HEADERS
from martwright.quality.rules import REQUIRED_HEADERS


def missing_headers(names: Sequence[str]) -> Column:
    """Return the ``names`` missing from ``header``, preserving their order."""
    return F.array_except(string_array_lit(names), "header")


def has_missing_headers(names: Sequence[str]) -> Column:
    """Check whether any of ``names`` is missing from ``header``. False if the header is null."""
    return is_true(F.size(missing_headers(names)) > 0)


def missing_names(required: Sequence[str]) -> Column:
    """Return the missing ``required`` headers as a comma-separated string, or null if none."""
    return F.when(
        has_missing_headers(required), F.array_join(missing_headers(required), ", ")
    )


def find_incomplete_files(
    lines: DataFrame, register: DataFrame, required: Sequence[str] = REQUIRED_HEADERS
) -> DataFrame:
    """Return files missing required columns, with their ``missing_names`` and ``row_count``."""
    files = register.select("file_name", missing_names(required).alias("missing_names"))
    return _with_row_count(files.dropna(), lines)


def detect_header_drift(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Return files with a non-standard header, reporting missing, extra or reordered columns."""
    expected = string_array_lit(HEADERS)
    actual = F.array_compact("header")
    files = register.filter(F.array_distinct(actual) != expected).select(
        "file_name",
        missing_headers(HEADERS).alias("missing_names"),
        F.array_except(actual, expected).alias("extra_names"),
        (
            F.array_intersect(actual, expected) != F.array_intersect(expected, actual)
        ).alias("reordered"),
    )
    return _with_row_count(files, lines)


def _with_row_count(files: DataFrame, lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("file_name").agg(F.count("*").alias("row_count"))
    return files.join(counts, "file_name", "left").fillna({"row_count": 0})
