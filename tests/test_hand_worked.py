"""Tests for query schemas and values against hand-computed results on a small synthetic dataset."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from martwright.layout import HEADERS
from martwright.registry import all_queries
from tests.helpers import (
    ORDER_LINE_SCHEMA,
    FILE_REGISTRY_SCHEMA,
    assert_same_rows,
    make_order_line_rows,
)

MARCH, APRIL, MAY = (date(2022, month, 1) for month in (3, 4, 5))
APRIL_DATES = {"order_date": "4/1/2022", "ship_date": "4/2/2022"}
MAY_DATES = {"order_date": "5/1/2022", "ship_date": "5/2/2022"}

ORDER_LINES = make_order_line_rows(
    {},
    {"product_id": "31", "product_name": "Ink", "sales": "50", "postal_code": "22222"},
    {**APRIL_DATES, "order_id": "11", "segment": "Business", "profit": "-5"},
    {**MAY_DATES, "order_id": "12", "quantity": "two"},
    {"file_name": "b.csv", "row_id": "1"},
    {
        "file_name": "c.csv",
        "row_id": "4",
        **MAY_DATES,
        "order_id": "12",
        "product_name": "Quill",
    },
    {"file_name": "c.csv", "row_id": None, "order_id": None, "order_date": None},
)
HEADERS_BY_FILE = {"a.csv": HEADERS, "b.csv": HEADERS, "d.csv": HEADERS[:-1]}
WAREHOUSE = {
    "dw_segments": [(1, "Household")],
    "dw_regions": [(1, "North")],
    "dw_categories": [(1, "Stationery")],
    "dw_sub_categories": [(1, "Writing", 1), (2, "Paper", 9)],
    "dw_customers": [(20, "Bo", 1), (20, "Ann", 1), (None, "Nobody", 1)],
    "dw_products": [(30, "Pen", 1), (31, "Ink", 2), (32, "Pad", 1)],
    "dw_geographies": [(1, "United States", "Astate", "Aville", "01234", 1)],
    "dw_dates": [(1, MARCH, APRIL)],
    "dw_sales": [
        *[(10, 30, 20, 1, 1, Decimal(5), 1, Decimal(0), Decimal(2))] * 2,
        (9, 31, 20, 1, 1, Decimal(7), 3, Decimal(0), Decimal(4)),
        (None, 32, None, 1, 1, None, None, None, Decimal(1)),
    ],
}
ANN = (20, "Ann", "Household")
PLACE = ("United States", "Astate", "Aville", "01234", "North")
PEN = (30, "Pen", "Writing", "Stationery")
PAD = (32, "Pad", "Writing", "Stationery")

# Query name -> (schema DDL, expected rows). Decimal values are written as integers.
EXPECTED_RESULTS = {
    "warehouse_flat_sales": (
        """order_id bigint, customer_id bigint, customer_name string, segment_name string,
        product_id bigint, product_name string, sub_category_name string, category_name string,
        country string, state string, city string, postal_code string, region_name string,
        order_date date, ship_date date, sales decimal(10,2), quantity int, discount decimal(5,2),
        profit decimal(10,2)""",
        [
            *[(10, *ANN, *PEN, *PLACE, MARCH, APRIL, 5, 1, 0, 2)] * 2,
            (9, *ANN, 31, "Ink", "Paper", None, *PLACE, MARCH, APRIL, 7, 3, 0, 4),
            (None, None, None, None, *PAD, *PLACE, MARCH, APRIL, None, None, None, 1),
        ],
    ),
    "sales_cube": (
        """total_level int, order_year int, region_name string, category_name string,
        line_count bigint, order_count bigint, sales decimal(20,2), quantity bigint,
        profit decimal(20,2)""",
        [
            (level + category_bit, year, region, *totals)
            for level, year, region in [
                (0, 2022, "North"),
                (2, 2022, None),
                (4, None, "North"),
                (6, None, None),
            ]
            for category_bit, *totals in [
                (0, "Stationery", 3, 1, 10, 2, 5),
                (0, None, 1, 1, 7, 3, 4),
                (1, None, 4, 2, 17, 5, 9),
            ]
        ],
    ),
    "top_products_by_region": (
        """region_name string, segment_name string, place int, product_id bigint,
        profit decimal(20,2), line_count bigint""",
        [
            ("North", "Household", 1, 30, 4, 2),
            ("North", "Household", 2, 31, 4, 1),
            ("North", None, 1, 32, 1, 1),
        ],
    ),
    "product_change_report": (
        """product_id bigint, change string, old_name string, new_name string,
        old_sub_category string, new_sub_category string""",
        [
            (30, "renamed", "Pen", "Quill", "Writing", "Writing"),
            (31, "moved", "Ink", "Ink", "Paper", "Writing"),
            (32, "not_seen", "Pad", None, "Writing", None),
        ],
    ),
    "order_change_report": (
        """order_id bigint, old_lines bigint, old_sales decimal(20,2), old_quantity bigint,
        old_profit decimal(20,2), new_lines bigint, new_sales decimal(20,2), new_quantity bigint,
        new_profit decimal(20,2)""",
        [(10, 2, 10, 2, 4, 2, 150, 4, 40)],
    ),
    "order_level_fact": (
        """order_id string, customer_id string, date_id bigint, geography_id bigint,
        is_consistent boolean, line_count bigint, product_count bigint, sales double,
        quantity double, profit double""",
        [
            ("10", "20", 1, 1, False, 2, 2, 150.0, 4.0, 40.0),
            ("12", "20", 2, 1, True, 2, 1, 200.0, 2.0, 40.0),
        ],
    ),
    "customer_segment_history": (
        "customer_id string, version int, segment string, valid_from date, valid_to date",
        [
            ("20", 1, "Household", date(2022, 3, 7), APRIL),
            ("20", 2, "Business", APRIL, MAY),
            ("20", 3, "Household", MAY, None),
        ],
    ),
    "cleansing_reconciliation": (
        """order_month date, outcome string, row_count bigint, sales double, profit double,
        row_share double""",
        [
            (MARCH, "kept", 2, 150.0, 40.0, 2 / 3),
            (MARCH, "duplicate", 1, 100.0, 20.0, 1 / 3),
            (APRIL, "negative_profit", 1, 100.0, -5.0, 1.0),
            (MAY, "kept", 2, 200.0, 40.0, 1.0),
            (None, "incomplete", 1, 100.0, 20.0, 1.0),
        ],
    ),
    "duplicate_sources": (
        """file_name string, original_file string, duplicate_rows bigint, file_rows bigint,
        is_full_resend boolean""",
        [("b.csv", "a.csv", 1, 1, True)],
    ),
    "file_quality_scorecard": (
        """file_name string, row_count bigint, flagged_rows bigint, zero_sales bigint,
        negative_sales bigint, bad_discount bigint, bad_postal_code bigint, bad_country bigint,
        early_shipment bigint, id_conflict bigint, negative_profit bigint, pass_share double""",
        [
            ("a.csv", 4, 1, *[0] * 7, 1, 0.75),
            ("b.csv", 1, 0, *[0] * 8, 1.0),
            ("c.csv", 2, 0, *[0] * 8, 1.0),
            ("d.csv", 0, 0, *[0] * 7, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def query(spark, empty_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    registry = [
        {"file_name": name, "header": list(h)} for name, h in HEADERS_BY_FILE.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(ORDER_LINES, ORDER_LINE_SCHEMA),
        data_dir / "order_lines.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(registry, FILE_REGISTRY_SCHEMA),
        data_dir / "staged_files.parquet",
    )
    for name, rows in WAREHOUSE.items():
        schema = pq.read_schema(f"{empty_data}/{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return lambda name: all_queries()[name](spark, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_schema_and_rows(query, name):
    result_df, (expected_ddl, expected_rows) = query(name), EXPECTED_RESULTS[name]
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_ddl).simpleString()
    )

    def normalize_decimal(value):
        return int(value) if isinstance(value, Decimal) and value % 1 == 0 else value

    assert_same_rows(
        (map(normalize_decimal, row) for row in result_df.collect()), expected_rows
    )


def test_quality_trend(query):
    rows = query("quality_trend").collect()
    assert len(rows) == 3 * 8 and sum(row.finding_count for row in rows) == 1
    assert_same_rows(
        (
            (row.order_month, *row[2:])
            for row in rows
            if row.rule == "Negative Profit Values"
        ),
        [(MARCH, 3, 0, 0.0, None), (APRIL, 1, 1, 1.0, 0.0), (MAY, 2, 0, 0.0, 0.25)],
    )


def test_latest_row_versions(query):
    assert_same_rows(
        query("latest_row_versions").select(
            "row_id", "row_pos", "deliveries", "versions"
        ),
        [
            ("1", 4, 2, 1),
            ("2", 1, 1, 1),
            ("3", 2, 1, 1),
            ("4", 5, 2, 2),
            (None, 6, 1, 1),
        ],
    )


def test_column_profile(query):
    profile = {row.column_name: row[1:] for row in query("column_profile").collect()}
    assert len(profile) == 21
    assert profile["row_id"] == (7, 1, 0, 4, 1, 1, "1", 2, None)
    assert profile["quantity"] == (7, 0, 0, 2, 1, 3, "2", 6, 1)
    assert profile["order_date"] == (7, 1, 0, 3, 8, 10, "2022-03-07", 3, 0)
