"""Table readers. Each table is a ``NAME.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.layout import LINE_SCHEMA

LINES = "order_lines"
REGISTER = "staged_files"
ARCHIVE = "inbox_files"

REGISTER_SCHEMA = "file_name string, arrived_at timestamp, header array<string>"
ARCHIVE_SCHEMA = "file_name string, modified_at timestamp, content binary"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged order lines as raw strings, with their source file and position."""
    return read_table(spark, data_dir, LINES, LINE_SCHEMA)


def staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file register: each staged file's arrival time and header column names."""
    return read_table(spark, data_dir, REGISTER, REGISTER_SCHEMA)


def inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived input files, one row per file."""
    return read_table(spark, data_dir, ARCHIVE, ARCHIVE_SCHEMA)
