"""The warehouse as typed tables in Spark's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.concurrency import map_concurrently, run_concurrently
from martwright.errors import InputError
from martwright.functions.constants import quote_sql_string
from martwright.operators.joins import union_all
from martwright.storage.datasets import read_dataset, write_dataset
from martwright.storage.files import Folder
from martwright.warehouse.conform import conform_rows, rejected_rows
from martwright.warehouse.schema import NAMESPACES, TABLES, Table, Tables, with_text_ids

REJECTS = "rejected_rows"

_PRIMARY_KEY = "primary_key"
_FOREIGN_KEY = "foreign_key."


class Warehouse:
    """Three catalog namespaces (``<prefix>_master`` etc.) with tables stored under ``location``.

    The catalog cannot enforce key constraints, so they are recorded as table properties and checked
    by the audits. With ``text_ids``, order, customer and product IDs are declared as strings.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, location: str, text_ids: bool = False
    ) -> None:
        if not (prefix.isascii() and prefix.isidentifier()):
            raise InputError(
                f"A prefix may hold only letters, digits and '_', not {prefix!r}"
            )
        self.spark = spark
        self.prefix = prefix
        self.location = Folder(spark, location).path
        self._declared = {t: with_text_ids(t) if text_ids else t for t in TABLES}

    def name_of(self, table: Table) -> str:
        """Return the table's qualified name for use in SQL."""
        return f"{self.prefix}_{table.namespace}.{table.name}"

    def create(self) -> Warehouse:
        """Create any missing namespaces and tables, preserving existing data at the location."""
        for namespace in NAMESPACES:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}_{namespace} "
                f"LOCATION {quote_sql_string(f'{self.location}/{namespace}')}"
            )
        for table in self._declared.values():
            keys = {
                _FOREIGN_KEY + parent.primary_key: parent.name
                for parent in table.parents
            }
            keys[_PRIMARY_KEY] = table.primary_key
            properties = ", ".join(
                f"{quote_sql_string(k)} = {quote_sql_string(v)}"
                for k, v in keys.items()
            )
            folder = Folder(
                self.spark, f"{self.location}/{table.namespace}/{table.name}"
            ).create()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({table.declaration}) "
                f"USING parquet LOCATION {quote_sql_string(folder.path)} TBLPROPERTIES ({properties})"
            )
        return self

    def load(self, sources: Tables) -> Warehouse:
        """Overwrite the given tables with rows that conform to the schema; quarantine the rest."""

        def load_table(table: Table) -> None:
            valid_df = conform_rows(sources[table], self._declared[table])
            valid_df.write.insertInto(self.name_of(table), overwrite=True)

        rejected_df = union_all(
            rejected_rows(df, self._declared[t]) for t, df in sources.items()
        )
        run_concurrently(
            self.spark,
            lambda: map_concurrently(self.spark, sources, load_table),
            lambda: write_dataset(rejected_df, self.location, REJECTS),
        )
        return self

    def read(self, table: Table) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self.name_of(table))

    def tables(self) -> Tables:
        """Return a DataFrame for each of the nine tables."""
        return {table: self.read(table) for table in TABLES}

    def rejects(self) -> DataFrame:
        """Return the rows rejected by the last load."""
        return read_dataset(self.spark, self.location, REJECTS)

    def load_summary(self) -> DataFrame:
        """Return ``loaded_rows``, ``rejected_rows`` and loaded ``distinct_keys`` for each table."""
        loaded = union_all(
            df.agg(
                F.lit(table.name).alias("table_name"),
                F.count("*").alias("loaded_rows"),
                F.count_distinct(table.primary_key).alias("distinct_keys"),
            )
            for table, df in self.tables().items()
        )
        rejected = (
            self.rejects()
            .groupBy("table_name")
            .agg(F.count("*").alias("rejected_rows"))
        )
        count_columns = ("loaded_rows", "rejected_rows", "distinct_keys")
        counts_df = union_all([loaded, rejected]).fillna(0)
        return counts_df.groupBy("table_name").agg(
            *(F.sum(c).alias(c) for c in count_columns)
        )

    def describe(self) -> DataFrame:
        """Return one row per catalog column with its data type, key metadata and non-null count."""
        return union_all(map_concurrently(self.spark, TABLES, self._describe).values())

    def _describe(self, table: Table) -> DataFrame:
        name = self.name_of(table)
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        schema_rows = self.spark.sql(f"DESCRIBE TABLE {name}").collect()
        columns = [
            F.struct(
                F.lit(table.namespace).alias("namespace"),
                F.lit(table.name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(data_type).alias("data_type"),
                F.lit(properties[_PRIMARY_KEY] == column).alias("is_primary_key"),
                F.lit(properties.get(_FOREIGN_KEY + column))
                .cast("string")
                .alias("parent_table"),
                F.count(column).alias("filled_rows"),
            )
            for ordinal, (column, data_type, _) in enumerate(schema_rows, start=1)
        ]
        return (
            self.read(table)
            .agg(F.array(*columns).alias("columns"))
            .select(F.inline("columns"))
        )
