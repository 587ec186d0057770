"""Helpers for building test data and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from martwright.layout import DATA_COLUMNS, COLUMN_TO_HEADER, HEADERS
from martwright.sql_statements import build_statement

ORDER_LINE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "row_pos": pa.int64(),
        **dict.fromkeys(DATA_COLUMNS, pa.string()),
    }
)
FILE_REGISTRY_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "arrived_at": pa.timestamp("us", "UTC"),
        "header": pa.list_(pa.string()),
    }
)

# A synthetic order line that passes all validation rules.
VALID_ORDER_LINE = {
    "row_id": "1",
    "order_id": "10",
    "order_date": "2022-03-07",
    "ship_date": "2022-03-09",
    "ship_mode": "Ground",
    "customer_id": "20",
    "customer_name": "Ann Example",
    "segment": "Household",
    "country": "United States",
    "city": "Aville",
    "state": "Astate",
    "postal_code": "01234",
    "region": "North",
    "product_id": "30",
    "category": "Stationery",
    "sub_category": "Writing",
    "product_name": "Pen",
    "sales": "100",
    "quantity": "2",
    "discount": "0",
    "profit": "20",
}

# Force Spark to join and sort small test tables the same way as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_order_line_rows(*row_overrides):
    """Build one order line per override dict, using valid defaults and sequential positions and IDs."""
    return [
        {
            "file_name": "a.csv",
            "row_pos": n,
            **VALID_ORDER_LINE,
            "row_id": str(n + 1),
            **overrides,
        }
        for n, overrides in enumerate(row_overrides)
    ]


def create_order_lines_df(spark, *row_overrides):
    return spark.createDataFrame(
        pa.Table.from_pylist(make_order_line_rows(*row_overrides), ORDER_LINE_SCHEMA)
    )


def create_file_registry_df(spark, headers_by_file):
    rows = [
        {"file_name": name, "header": list(h)} for name, h in headers_by_file.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, FILE_REGISTRY_SCHEMA))


def make_order_file(*row_overrides, headers=HEADERS):
    """Return a pipe-delimited order file as bytes, applying each override dict to a valid line."""
    rows = [
        {COLUMN_TO_HEADER.get(c, c): v for c, v in row.items()}
        for row in make_order_line_rows(*row_overrides)
    ]
    records = [headers, *([row[header] for header in headers] for row in rows)]
    return "".join("|".join(record) + "\n" for record in records).encode()


def write_files(folder, contents_by_name):
    """Write a mapping of file names to bytes under ``folder`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def get_file_mtimes(folder):
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def connect_duckdb(data_dir=None, **tables):
    """Open DuckDB with a view per Parquet table in ``data_dir``; Arrow ``tables`` take precedence."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet") if data_dir else ():
        if path.stem not in tables:
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    for name, table in tables.items():
        connection.register(name, table)
    return connection


def run_reference_sql(connection, name):
    return connection.sql(build_statement(name)).fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and allowing floating-point error."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(rows):
    def sort_key(row):
        non_float_key = [
            "" if v is None or isinstance(v, float) else repr(v) for v in row
        ]
        return non_float_key, [
            value if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=sort_key
    )


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b
