"""Detection of malformed lines that cause the raw reader to skip a file."""

from __future__ import annotations

import codecs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.logic import first_matching_label
from martwright.sources.dialects import LATIN_1, RAW, RawDialect
from martwright.sources.records import list_files, read_records


def find_malformed_lines(
    spark: SparkSession, folder: str, dialect: RawDialect = RAW
) -> DataFrame:
    """Return the ``undecodable`` or ``too_wide`` lines so that the sender can fix them.

    Columns are ``file_name``, ``line_no`` (1-based), ``reason``, ``field_count``,
    ``header_fields`` and ``line`` (the original bytes).
    """
    # Latin-1 maps bytes to characters one to one, so even undecodable lines can be split.
    latin1_dialect = RawDialect(dialect.separator, LATIN_1)
    bom = F.when(
        F.col("has_mark") & (F.col("record_no") == 0), codecs.BOM_UTF8
    ).otherwise(b"")
    lines = read_records(folder, list_files(spark, folder), latin1_dialect).select(
        "file_name",
        (F.col("record_no") + 1).cast("bigint").alias("line_no"),
        F.size(latin1_dialect.fields(F.col("record"))).alias("field_count"),
        F.size("header").alias("header_fields"),
        F.concat(bom, F.encode("record", LATIN_1)).alias("line"),
    )
    reason = first_matching_label(
        {
            "undecodable": ~dialect.is_decodable(F.col("line")),
            "too_wide": F.col("field_count") > F.col("header_fields"),
        }
    )
    return lines.select(
        "file_name",
        "line_no",
        reason.alias("reason"),
        "field_count",
        "header_fields",
        "line",
    ).filter(F.col("reason").isNotNull())
