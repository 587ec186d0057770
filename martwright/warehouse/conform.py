"""Cast rows to the declared column types, rejecting invalid values instead of failing or nulling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martwright.functions.logic import any_of
from martwright.functions.parsing import parse_integer_id
from martwright.marts import model
from martwright.marts.build import Marts
from martwright.operators.joins import lookup
from martwright.warehouse import schema
from martwright.warehouse.schema import Table, Tables

_TYPE_VIOLATIONS_SCHEMA = "array<struct<column_name:string,reason:string>>"
_TYPE_VIOLATION_REASONS = {
    "bigint": "not_integer",
    "int": "not_integer",
    "varchar": "too_long",
    "decimal": "overflow",
    "date": "not_date",
}


def build_candidate_tables(marts: Marts) -> Tables:
    """Select the candidate rows for each warehouse table from the marts, without casting."""
    name_col = F.col("sub_category").alias("sub_category_name")
    names_df = marts[model.PRODUCTS].select("sub_category_id", name_col).distinct()
    dimensions = {
        schema.SEGMENTS: marts[model.SEGMENTS],
        schema.REGIONS: marts[model.REGIONS],
        schema.CATEGORIES: marts[model.CATEGORIES],
        schema.DATES: marts[model.TIME],
        schema.CUSTOMERS: marts[model.CUSTOMERS],
        schema.SUB_CATEGORIES: lookup(
            marts[model.CATEGORIES], names_df, ["sub_category_id"]
        ),
        schema.GEOGRAPHIES: marts[model.GEOGRAPHY],
        schema.PRODUCTS: marts[model.PRODUCTS],
    }
    deduplicated = {
        table: df.select(*table.columns).distinct() for table, df in dimensions.items()
    }
    return {
        **deduplicated,
        schema.SALES: marts[model.SALES].select(*schema.SALES.columns),
    }


def fits(df: DataFrame, table: Table) -> Column:
    """Return a predicate that is true for rows with no type violations."""
    return ~any_of(_type_violation_flags(df, table).values())


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's columns to their declared types. The rows must already be validated."""
    return df.withColumns(_cast_expressions(df, table))


def conform_rows(df: DataFrame, table: Table) -> DataFrame:
    """Filter to valid rows and cast them. Amounts round to two decimals, half away from zero."""
    valid_df = df.filter(~any_of(_type_violation_flags(df, table).values()))
    return valid_df.withColumns(_cast_expressions(df, table)).select(*table.columns)


def rejected_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return invalid rows as ``table_name``, ``key_text``, the JSON ``row`` and ``misfits``."""
    flags = _type_violation_flags(df, table)

    def build_violation(column: str) -> Column:
        reason = _TYPE_VIOLATION_REASONS[table.columns[column].partition("(")[0]]
        return F.struct(
            F.lit(column).alias("column_name"), F.lit(reason).alias("reason")
        )

    reasons = F.array(
        *(F.when(flag, build_violation(column)) for column, flag in flags.items())
    )
    return df.filter(any_of(flags.values())).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.primary_key).cast("string").alias("key_text"),
        F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias("row"),
        F.array_compact(reasons.cast(_TYPE_VIOLATIONS_SCHEMA)).alias("misfits"),
    )


def count_type_violations(rejected_df: DataFrame) -> DataFrame:
    """Count rejected rows by table, key and invalid column."""
    violations_df = rejected_df.select("table_name", "key_text", F.inline("misfits"))
    return violations_df.groupBy(*violations_df.columns).agg(
        F.count("*").alias("row_count")
    )


def length_limit(table: Table, column: str) -> int:
    """Return the maximum length of a varchar column, in code points."""
    return int(table.columns[column].removeprefix("varchar(").removesuffix(")"))


def _type_violation_flags(df: DataFrame, table: Table) -> dict[str, Column]:
    return {
        c: F.col(c).isNotNull() & expr.isNull()
        for c, expr in _cast_expressions(df, table).items()
    }


def _cast_expressions(df: DataFrame, table: Table) -> dict[str, Column]:
    """Return a cast expression for each column whose type differs from its declared type."""
    dtypes = dict(df.dtypes)
    return {
        c: _try_cast_column(df, table, c)
        for c in table.columns
        if dtypes[c] != table.columns[c]
    }


def _try_cast_column(df: DataFrame, table: Table, column: str) -> Column:
    """Cast a column to its declared type, returning null for invalid values."""
    value = F.col(column)
    target_type = table.columns[column]
    if target_type.startswith("varchar"):
        return F.when(
            F.length(value) <= length_limit(table, column), value.cast("string")
        )
    if isinstance(df.schema[column].dataType, StringType) and target_type == "bigint":
        return parse_integer_id(column)
    converted = value.try_cast(target_type)
    return (
        F.when(converted == value, converted)
        if target_type in ("int", "bigint")
        else converted
    )
