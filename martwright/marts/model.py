"""Schemas of the eight marts. Keys are not always unique: a customer with two names has two rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from martwright.layout import (
    DATE_COLUMNS,
    COLUMN_TO_HEADER,
    MEASURE_COLUMNS,
    PARSED_TYPES,
    SOURCE_ORDER,
)
from martwright.operators.keys import SurrogateKey
from martwright.operators.star import Dimension
from martwright.storage.datasets import CsvExport

SEGMENT_KEY = SurrogateKey("segment_id", ("segment",))
SUB_CATEGORY_KEY = SurrogateKey("sub_category_id", ("sub_category",))
CATEGORY_KEY = SurrogateKey("category_id", ("category",))
REGION_KEY = SurrogateKey("region_id", ("region",))
GEOGRAPHY_KEY = SurrogateKey("geography_id", ("country", "state", "postal_code"))
DATE_KEY = SurrogateKey("date_id", ("order_date", "ship_date"))

KEYS = {
    key.name: key
    for key in (
        SEGMENT_KEY,
        SUB_CATEGORY_KEY,
        CATEGORY_KEY,
        REGION_KEY,
        GEOGRAPHY_KEY,
        DATE_KEY,
    )
}

# Mart columns that are aliases of order-line columns.
_SOURCE_COLUMN_BY_ALIAS = {
    "segment_name": "segment",
    "category_name": "category",
    "region_name": "region",
}

WAS_REPAIRED = "was_repaired"

_TYPES = (
    PARSED_TYPES
    | dict.fromkeys([*KEYS, "row_pos"], "bigint")
    | {WAS_REPAIRED: "boolean"}
)
_HEADERS = {
    **COLUMN_TO_HEADER,
    "file_name": "File Name",
    "row_pos": "Row Position",
    WAS_REPAIRED: "Was Repaired",
    **{
        name: name.removesuffix("_id").replace("_", "-").title() + " ID"
        for name in KEYS
    },
    **{
        name: f"{COLUMN_TO_HEADER[source]} Name"
        for name, source in _SOURCE_COLUMN_BY_ALIAS.items()
    },
}


@dataclass(frozen=True)
class Mart:
    """An output table definition: its ordered columns and the primary key used for statistics."""

    name: str
    primary_key: str
    columns: tuple[str, ...]

    @property
    def source_columns(self) -> tuple[str, ...]:
        """The source order-line column or surrogate key for each column."""
        return tuple(
            _SOURCE_COLUMN_BY_ALIAS.get(column, column) for column in self.columns
        )

    @property
    def key_values(self) -> tuple[str, ...]:
        """The order-line columns that form the natural key for ``primary_key``."""
        return (
            KEYS[self.primary_key].columns
            if self.primary_key in KEYS
            else (self.primary_key,)
        )

    @property
    def dimension(self) -> Dimension:
        """The dimension definition used to build this mart from the order lines."""
        keys = tuple(KEYS[column] for column in self.columns if column in KEYS)
        attributes = [column for column in self.source_columns if column not in KEYS]
        natural_key_columns = [column for key in keys for column in key.columns]
        return Dimension(
            self.name, tuple(dict.fromkeys(attributes + natural_key_columns)), keys
        )

    @property
    def export(self) -> CsvExport:
        """The CSV export definition for this mart, with business names as headers."""
        types = {column: _TYPES.get(column, "string") for column in self.columns}
        return CsvExport(self.name, types, _HEADERS, counts=("quantity",))


CUSTOMERS = Mart(
    "Customer_Dimension",
    "customer_id",
    ("customer_id", "customer_name", "segment", "segment_id"),
)
PRODUCTS = Mart(
    "Product_Dimension",
    "product_id",
    ("product_id", "product_name", "sub_category", "category", "sub_category_id"),
)
GEOGRAPHY = Mart(
    "Geography_Dimension",
    "geography_id",
    ("country", "state", "city", "postal_code", "region", "geography_id", "region_id"),
)
TIME = Mart("Time_Dimension", "date_id", ("order_date", "ship_date", "date_id"))
SEGMENTS = Mart("Segment_Dimension", "segment_id", ("segment_id", "segment_name"))
CATEGORIES = Mart(
    "Product_Category_Dimension",
    "category_id",
    ("sub_category_id", "category", "category_id", "category_name"),
)
REGIONS = Mart("Region_Dimension", "region_id", ("region_name", "region_id"))
SALES = Mart(
    "Sales_Fact",
    "order_id",
    (
        "order_id",
        "product_id",
        "customer_id",
        *DATE_COLUMNS,
        *MEASURE_COLUMNS,
        "postal_code",
        "date_id",
        "geography_id",
    ),
)
# The repaired fact includes each line's source file and position, so its repairs can be looked up.
REPAIRED_SALES = Mart(
    SALES.name, SALES.primary_key, (*SOURCE_ORDER, *SALES.columns, WAS_REPAIRED)
)

DIMENSIONS = (CUSTOMERS, PRODUCTS, GEOGRAPHY, TIME, SEGMENTS, CATEGORIES, REGIONS)
MARTS = (*DIMENSIONS, SALES)


def required_line_columns(marts: Sequence[Mart]) -> tuple[str, ...]:
    """Return the order-line columns that appear in any of the given marts."""
    return tuple(
        c for c in COLUMN_TO_HEADER if any(c in mart.source_columns for mart in marts)
    )


REQUIRED_COLUMNS = required_line_columns(MARTS)
