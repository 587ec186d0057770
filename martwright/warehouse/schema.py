"""The warehouse's snowflake schema: a sales fact table and eight dimension tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.tables import read_table

NAMESPACES = ("master", "transaction", "staging")

# Natural keys from the source systems; all other keys are warehouse-generated surrogate keys.
NATURAL_IDS = ("order_id", "customer_id", "product_id")


@dataclass(frozen=True)
class Table:
    """A table definition, with the primary key as its first column and a foreign key per parent."""

    name: str
    columns: Mapping[str, str] = field(compare=False)
    parents: tuple[Table, ...] = field(default=(), compare=False)
    namespace: str = "master"

    @property
    def primary_key(self) -> str:
        """The primary key column name, which is also the foreign key name in child tables."""
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        """All columns except the primary key."""
        return list(self.columns)[1:]

    @property
    def declaration(self) -> str:
        """The column definitions as a DDL string, as in ``CREATE TABLE``."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory without enforcing key or length constraints."""
        schema = re.sub(r"varchar\(\d+\)", "string", self.declaration)
        return read_table(spark, data_dir, self.name, schema)


SEGMENTS = Table("dw_segments", {"segment_id": "bigint", "segment_name": "varchar(50)"})
REGIONS = Table("dw_regions", {"region_id": "bigint", "region_name": "varchar(50)"})
CATEGORIES = Table(
    "dw_categories", {"category_id": "bigint", "category_name": "varchar(50)"}
)
DATES = Table(
    "dw_dates", {"date_id": "bigint", "order_date": "date", "ship_date": "date"}
)
CUSTOMERS = Table(
    "dw_customers",
    {"customer_id": "bigint", "customer_name": "varchar(100)", "segment_id": "bigint"},
    parents=(SEGMENTS,),
)
SUB_CATEGORIES = Table(
    "dw_sub_categories",
    {
        "sub_category_id": "bigint",
        "sub_category_name": "varchar(50)",
        "category_id": "bigint",
    },
    parents=(CATEGORIES,),
)
GEOGRAPHIES = Table(
    "dw_geographies",
    {
        "geography_id": "bigint",
        "country": "varchar(50)",
        "state": "varchar(50)",
        "city": "varchar(50)",
        "postal_code": "varchar(20)",
        "region_id": "bigint",
    },
    parents=(REGIONS,),
)
PRODUCTS = Table(
    "dw_products",
    {
        "product_id": "bigint",
        "product_name": "varchar(100)",
        "sub_category_id": "bigint",
    },
    parents=(SUB_CATEGORIES,),
)
SALES = Table(
    "dw_sales",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "date_id": "bigint",
        "geography_id": "bigint",
        "sales": "decimal(10,2)",
        "quantity": "int",
        "discount": "decimal(5,2)",
        "profit": "decimal(10,2)",
    },
    parents=(PRODUCTS, CUSTOMERS, DATES, GEOGRAPHIES),
    namespace="transaction",
)

# In dependency order: parents before children.
TABLES = (
    SEGMENTS,
    REGIONS,
    CATEGORIES,
    DATES,
    CUSTOMERS,
    SUB_CATEGORIES,
    GEOGRAPHIES,
    PRODUCTS,
    SALES,
)

Tables = Mapping[Table, DataFrame]


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> Tables:
    """Read the given warehouse tables from a data directory, defaulting to all nine."""
    return {table: table.read(spark, data_dir) for table in tables or TABLES}


def with_text_ids(table: Table) -> Table:
    """Return the table with varchar natural keys, for sources that use alphanumeric ids."""
    columns = {
        c: "varchar(50)" if c in NATURAL_IDS else t for c, t in table.columns.items()
    }
    return replace(table, columns=columns)
