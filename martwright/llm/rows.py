"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMN = "row"
# Identifies a document even when ids are null or not unique. Only duplicate rows share a key.
DOCUMENT_KEY = ["id_hash", "text_hash"]


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, computed by hashing ``doc_id`` and ``text``."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def wrap_rows(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest each row in a struct so its column names cannot collide with ``extra_columns``."""
    return df.select(F.struct("*").alias(ROW_COLUMN), *extra_columns)


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Restore the wrapped columns and add ``results``, replacing columns with the same name."""
    columns = {
        name.lower(): F.col(ROW_COLUMN)[name].alias(name)
        for name in wrapped.schema[ROW_COLUMN].dataType.names
    }
    columns.update({name: result.alias(name) for name, result in results.items()})
    return wrapped.select(*columns.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
