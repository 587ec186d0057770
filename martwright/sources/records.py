"""Read a directory of input files into numbered records, each tagged with its file's status.

A small file is parsed within a single row, so reading its header and validating it need no
shuffle. Files larger than ``WHOLE_FILE_BYTES`` are split across tasks, with the same result.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.errors import InputError
from martwright.functions.logic import first_matching_label
from martwright.operators.joins import lookup, union_all
from martwright.sources import large_files
from martwright.sources.dialects import Dialect, QuotedDialect
from martwright.sources.file_scans import FileScans
from martwright.storage.files import Folder

SUFFIX = ".csv"
WHOLE_FILE_BYTES = 16 * 1024 * 1024
WHOLE_FILE_SETTING = "spark.martwright.wholeFileBytes"

LOADED = "loaded"
IGNORED = "ignored"
UNDECODABLE = "undecodable"
EMPTY = "empty"
MALFORMED = "malformed"
# The file was non-empty when listed but empty when read. Later runs retry it.
UNREAD = "unread"

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("ms", "UTC"),
    }
)


def list_files(
    spark: SparkSession,
    folder: str,
    include: Callable[[str, int], bool] = lambda name, size: True,
) -> DataFrame:
    """List ``file_name``, ``size`` and ``modified_at`` under a folder, including hidden files."""
    root = Folder(spark, folder)
    if not root.exists():
        raise InputError(f"The input folder {folder} does not exist")
    entries = [
        dict(zip(_LISTING_SCHEMA.names, file))
        for file in root.walk()
        if include(*file[:2])
    ]
    return spark.createDataFrame(pa.Table.from_pylist(entries, _LISTING_SCHEMA))


def is_order_file() -> Column:
    """Check whether ``file_name`` is a top-level ``.csv`` file, and so should be ingested."""
    return F.col("file_name").endswith(SUFFIX) & ~F.col("file_name").contains("/")


def read_records(
    folder: str,
    listing: DataFrame,
    dialect: Dialect,
    file_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read records from the listed order files, choosing the read strategy by listed size only.

    Rows have ``file_name``, ``record_no`` and ``record``, plus their file's ``status``, ``header``,
    ``record_count`` and ``has_mark`` (BOM flag). Record 0 is the header and is present for every
    file of non-zero size. ``file_transform`` can add columns computed per file, not per record.
    """
    spark = listing.sparkSession
    order_files = listing.filter(is_order_file() & (F.col("size") > 0))
    sizes = dict(order_files.select("file_name", "size").collect())
    # A file containing only a BOM has no lines, so it is always read whole.
    threshold = max(
        int(spark.conf.get(WHOLE_FILE_SETTING, str(WHOLE_FILE_BYTES))), len(BOM_UTF8)
    )
    scans = FileScans(spark, folder, sizes)

    small_df = scans.whole([name for name, size in sizes.items() if size <= threshold])
    small_df = file_transform(_with_status(_summarize_whole_files(small_df, dialect)))
    records = small_df.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    )
    records = records.drop("records").fillna({"record_no": 0})
    if not (large_names := [name for name, size in sizes.items() if size > threshold]):
        return records

    # Line endings inside quoted fields are part of the value.
    lines = scans.in_blocks(
        large_names, keep_line_ends=isinstance(dialect, QuotedDialect)
    )
    large_records, large_df = large_files.number_records(lines, dialect)
    large_df = file_transform(_with_status(large_df))
    headerless = large_df.filter(F.col("header").isNull()).withColumn(
        "record_no", F.lit(0)
    )
    return union_all(
        [records, lookup(large_records, large_df, ["file_name"], "inner"), headerless]
    )


def _summarize_whole_files(files: DataFrame, dialect: Dialect) -> DataFrame:
    files = files.select(
        "file_name",
        "has_mark",
        dialect.is_decodable(F.col("content")).alias("decodable"),
        dialect.records(dialect.decode(F.col("content"))).alias("records"),
    )
    field_counts = F.transform("records", dialect.width)
    return files.withColumns(
        {
            "unclosed": dialect.ends_inside_quotes(
                F.try_element_at("records", F.lit(-1))
            ),
            "record_count": F.size("records").cast("bigint"),
            "widest": F.array_max(field_counts),
            "header": dialect.fields(F.get("records", 0)),
        }
    )


def _with_status(files: DataFrame) -> DataFrame:
    status = first_matching_label(
        {
            UNDECODABLE: ~F.col("decodable"),
            EMPTY: F.col("record_count") == 0,
            MALFORMED: F.col("unclosed") | (F.col("widest") > F.size("header")),
            LOADED: F.lit(True),
        }
    )
    return files.withColumn("status", status).drop("decodable", "unclosed", "widest")
