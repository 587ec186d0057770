"""Generate a small edge-case dataset with malformed values, nulls, duplicates and a skewed key.

All data is synthetic.
"""

import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.layout import HEADERS
from martwright.warehouse.schema import TABLES
from tests.helpers import (
    VALID_ORDER_LINE,
    ORDER_LINE_SCHEMA,
    FILE_REGISTRY_SCHEMA,
    make_order_file,
)

IDS = [
    None,
    "",
    "7",
    "007",
    "8",
    "9",
    "A-1",
    "7 ",
    "７",
    "9" * 18,
    "9" * 19,
    "-3",
    "21",
    "22",
]
DATE_STRINGS = [
    *(
        None,
        "",
        "2022-02-30",
        "2022-3-7",
        "3/7/2022",
        "03/07/2022",
        "9/30/2022",
        "10/2/2022",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "2022-03-07\n",
        " 2022-03-07",
    ),
    *("12/30/2011", "2021-12-31", "2022-01-15", "2/29/2024", "2/29/2023", "2023-07-01"),
]
NUMERIC_STRINGS = [
    *(
        None,
        "",
        "0",
        "-0.0",
        "1.0",
        "1.00",
        "5.",
        ".5",
        "+2",
        " 3\t",
        "1e3",
        "-4",
        "1.005",
        "2.5",
    ),
    *("NaN", "inf", "1d", "$5", "1,5", "1e999", "0x1p3", "5\n", "1_0", ".", "0.3"),
    *("99999999.995", "99999999.994", "999.995", "2147483648"),
]
LABELS = [
    None,
    "",
    "N/A",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "x" * 50,
    "x" * 50 + " ",
    "～",
    "😀",
]
NAMES = [
    *(None, None, "", "Unknown", "N/A", "ann  example ", "Ann Exampl", "Ann Exbmple"),
    *("Änn Example", "Ann Example😀", 'Bo "B", Jr.\\', " two\nlines "),
    *("n" * 100, "n" * 101, "Anna", "Anne"),
]
POSTAL_CODES = [
    *(
        None,
        "",
        "1234",
        "1234.0",
        " 01234 ",
        "123456789",
        "12345-6789",
        "１２３４５",
        "01234\n",
    ),
    *("99999", "A1B 2C3", "12345.0.0"),
]
EDGE_CASE_VALUES = {
    **dict.fromkeys(("row_id", "order_id", "customer_id", "product_id"), IDS),
    **dict.fromkeys(("order_date", "ship_date"), DATE_STRINGS),
    **dict.fromkeys(("sales", "quantity", "discount", "profit"), NUMERIC_STRINGS),
    **dict.fromkeys(("customer_name", "product_name"), NAMES),
    **dict.fromkeys(("ship_mode", "segment", "city", "state", "region"), LABELS),
    **dict.fromkeys(("category", "sub_category"), LABELS),
    "country": [None, "", "U.S.A.", "us", "United States ", "Untied States", "ÜSA"],
    "postal_code": POSTAL_CODES,
}

# The fullwidth tilde sorts before the emoji by code point, but after it in UTF-16.
HEADERS_BY_FILE = {
    "a.csv": HEADERS,
    "B.csv": [h for h in HEADERS if h not in ("Quantity", "Country")],
    "～.csv": [*reversed(HEADERS), None, "Sales", "Note"],
    "😀.csv": [h.lower() if h in ("Order Date", "Customer ID") else h for h in HEADERS],
    "no rows.csv": [],
}
ARRIVAL_TIMES = [
    datetime(2023, 1, 1, tzinfo=timezone.utc),
    datetime(2022, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
    datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=timezone.utc),
]

WAREHOUSE_VALUES = {
    "bigint": (pa.int64(), [None, 0, 1, 2, 3, 7, 8, 10, 20, 20, 20, 30, -5]),
    "int": (pa.int32(), [None, 1, 2**31 - 1]),
    "date": (pa.date32(), [None, date(2022, 3, 7), date(2022, 3, 9), date(2020, 1, 1)]),
    "decimal(10,2)": (
        pa.decimal128(10, 2),
        [None, Decimal("99999999.99"), Decimal("-1.50")],
    ),
    "decimal(5,2)": (pa.decimal128(5, 2), [None, Decimal("0.20")]),
}


def write(folder, empty=False, seed=7):
    """Write all tables to ``folder`` and return its path. If ``empty``, write schemas only."""
    rng = random.Random(seed)
    tables = {
        "order_lines": _generate_order_lines(rng),
        "staged_files": _build_staged_files(),
        **{table.name: _generate_warehouse_table(table, rng) for table in TABLES},
        **_generate_tpch_tables(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    files = (
        {"only a header.csv": make_order_file()} if empty else build_edge_case_files()
    )
    archive = {"file_name": list(files), "modified_at": [ARRIVAL_TIMES[0]] * len(files)}
    archive["content"] = list(files.values())
    pq.write_table(pa.table(archive), folder / "inbox_files.parquet")
    return str(folder)


def build_edge_case_files():
    """Build input files with edge-case names, layouts and encodings."""
    headers_with_note = (*HEADERS, "Note")
    return {
        "a.csv": make_order_file(
            {}, {"row_id": "1"}, {"customer_name": "NA"}, {"customer_id": "21"}
        ),
        "B.csv": make_order_file(),
        "_hidden.csv": make_order_file(
            {"order_id": "11", "profit": "-1"}, {"city": "Bville"}
        ),
        ".dotted.csv": make_order_file({"order_id": "", "product_name": 'a, "b"\\ '}),
        "a b+%20[1]{é}.csv": make_order_file(
            {"order_date": "soon"}, headers=HEADERS[::-1]
        ),
        "sent 10:30+01%3A.csv": make_order_file({"order_id": "12"}),
        "noted.csv": make_order_file(
            {"Note": "x"}, {"Note": "y", "row_id": "1"}, headers=headers_with_note
        ),
        "narrow.csv": make_order_file(
            {"sales": "-1"}, headers=[h for h in HEADERS if h != "Country"]
        ),
        "quoted.csv": make_order_file({"product_name": '"a|b\r\nc ""d"""'}),
        "marked.csv": b"\xef\xbb\xbf"
        + make_order_file({"sales": "7"}).replace(b"\n", b"\r\n\r\n"),
        "open quote.csv": make_order_file({"profit": '"1'}),
        "latin.csv": make_order_file({"city": "Bogotá"}).decode().encode("latin-1"),
        "empty.csv": b"",
        "upper.CSV": make_order_file({}),
        "packed.csv.gz": b"not gzip at all",
        "day=1/nested.csv": make_order_file({}),
    }


def _generate_order_lines(rng):
    rows = []
    for position in range(900):
        if rows and rng.random() < 0.15:
            line = dict(rng.choice(rows))
        else:
            line = {**VALID_ORDER_LINE, "row_id": str(rng.randrange(700))}
            for column in rng.sample(sorted(EDGE_CASE_VALUES), rng.randrange(9)):
                line[column] = rng.choice(EDGE_CASE_VALUES[column])
        file_name = rng.choice(["a.csv", "unlisted.csv", *list(HEADERS_BY_FILE)[:-1]])
        rows.append({**line, "file_name": file_name, "row_pos": position * 3 + 5})
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, ORDER_LINE_SCHEMA)


def _build_staged_files():
    rows = [
        {
            "file_name": name,
            "arrived_at": ARRIVAL_TIMES[i % len(ARRIVAL_TIMES)],
            "header": list(header),
        }
        for i, (name, header) in enumerate(HEADERS_BY_FILE.items())
    ]
    return pa.Table.from_pylist(rows, FILE_REGISTRY_SCHEMA)


def _generate_warehouse_table(table, rng):
    num_rows = {"dw_sales": 400}.get(table.name, 30 if table.parents else 9)
    columns = {}
    for column, declared_type in table.columns.items():
        staged_values = [
            VALID_ORDER_LINE.get(column)
            or VALID_ORDER_LINE.get(column.removesuffix("_name"))
        ] * 6
        arrow_type, values = WAREHOUSE_VALUES.get(
            declared_type, (pa.string(), LABELS + staged_values)
        )
        if column == table.primary_key and column not in (
            "order_id",
            "customer_id",
            "product_id",
        ):
            values = sorted(set(values) - {None})
        is_unique = column == table.primary_key and not table.parents
        sampled = (
            rng.sample(values, num_rows)
            if is_unique
            else rng.choices(values, k=num_rows)
        )
        columns[column] = pa.array(sampled, arrow_type)
    rows = pa.table(columns)
    return pa.concat_tables([rows, rows.slice(0, 8)]) if table.parents else rows


def _generate_tpch_tables(rng):
    def sample_with_nulls(*values, count=200):
        return rng.choices([None, *values], k=count)

    dates = (datetime(1995, 1, 1), datetime(1995, 1, 2))
    orders = {
        "o_orderkey": rng.sample(range(-20, 40), 50),
        "o_custkey": sample_with_nulls(1, 2, 3, count=50),
        "o_orderstatus": sample_with_nulls("O", "F", count=50),
        "o_totalprice": sample_with_nulls(1.5, float("nan"), count=50),
        "o_orderdate": sample_with_nulls(*dates, count=50),
        "o_orderpriority": sample_with_nulls("high", "High", "", count=50),
    }
    line_items = {
        "l_orderkey": rng.choices(range(30), k=200),
        "l_partkey": sample_with_nulls(1, 2),
        "l_linenumber": sample_with_nulls(1, 2),
        "l_quantity": sample_with_nulls(0.0, 3.0),
        "l_extendedprice": sample_with_nulls(-0.0, -1.0, 9.0, float("nan")),
        "l_discount": sample_with_nulls(-0.01, 0.08, 0.09, float("nan")),
        "l_returnflag": sample_with_nulls("A", "N", "a"),
        "l_shipdate": sample_with_nulls(*dates),
    }
    return {"orders": pa.table(orders), "lineitem": pa.table(line_items)}
