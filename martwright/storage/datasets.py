"""Named datasets in an output folder: Parquet for downstream jobs, CSV for business users.

Writing a dataset overwrites any dataset of the same name without affecting the rest of the folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently
from martwright.storage.files import Folder, escape_glob_path

# RFC 4180, preserving whitespace. By default, Spark trims values and escapes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_dataset(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` to the Parquet dataset ``name`` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(_dataset_path(folder, name))
    return rows.sparkSession.read.schema(rows.schema).parquet(
        _escaped_dataset_path(folder, name)
    )


def write_datasets(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write several Parquet datasets concurrently and return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, tables, lambda name: write_dataset(tables[name], folder, name)
    )


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet dataset written by an earlier step."""
    return spark.read.parquet(_escaped_dataset_path(folder, name))


@dataclass(frozen=True, eq=False)
class CsvExport:
    """A CSV export, written as a folder of UTF-8 part files that each have a header row.

    ``types`` maps the exported columns, in order, to their data types, and ``headers`` maps them to
    their business names. Nulls and empty strings are both written as empty fields; all other values
    round-trip unchanged. ``counts`` lists double columns whose integer values omit the ``.0``.
    """

    name: str
    types: Mapping[str, str]
    headers: Mapping[str, str]
    counts: tuple[str, ...] = ()

    def write(self, rows: DataFrame, folder: str, compression: str = "none") -> None:
        """Write the export to ``folder``, preserving the order of ``rows``."""
        for column in set(self.counts) & set(self.types):
            text = F.col(column).cast("string")
            integer_text = F.when(text.endswith(".0"), F.substring_index(text, ".", 1))
            rows = rows.withColumn(column, integer_text.otherwise(text))
        export_df = rows.select(*self.types).toDF(
            *(self.headers[column] for column in self.types)
        )
        writer = export_df.write.options(
            **_CSV_OPTIONS, emptyValue="", compression=compression
        )
        writer.mode("overwrite").csv(_dataset_path(folder, self.name))

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the export back with its original column names and types."""
        schema = ", ".join(
            f"`{self.headers[c]}` {dtype}" for c, dtype in self.types.items()
        )
        reader = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True)
        # With the default charToEscapeQuoteEscaping, the reader drops a NUL that precedes a quote.
        df = reader.csv(
            _escaped_dataset_path(folder, self.name), charToEscapeQuoteEscaping='"'
        )
        return df.toDF(*self.types)


def mark_superseded(spark: SparkSession, folder: str, name: str) -> None:
    """Rename ``_SUCCESS`` so a dataset awaiting overwrite no longer looks complete and current."""
    dataset = Folder(spark, _dataset_path(folder, name))
    if dataset.exists("_SUCCESS"):
        dataset.move("_SUCCESS", dataset.path_of("_SUPERSEDED"))


def _escaped_dataset_path(folder: str, name: str) -> str:
    return escape_glob_path(_dataset_path(folder, name))


def _dataset_path(folder: str, name: str) -> str:
    """Return a dataset's path. The name must be an identifier, which prevents path traversal."""
    if not name.isidentifier():
        raise ValueError(
            f"A data set's name may hold only letters, digits and '_', not {name!r}"
        )
    return f"{folder}/{name}"
