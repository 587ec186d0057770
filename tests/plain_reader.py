"""Both readers once more, one file at a time with Python's own tools, to check ours against."""

import csv
import io
import json

import pyarrow as pa
import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from martwright.layout import COLUMN_TO_HEADER, HEADERS
from tests.helpers import ORDER_LINE_SCHEMA, FILE_REGISTRY_SCHEMA


def load_archived_files(data_dir):
    rows = pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist()
    return {row["file_name"]: row["content"] for row in rows}


def read_file(name, content, quoted):
    """The file's status, and its records if it loads."""
    if "/" in name or not name.endswith(".csv"):
        return "ignored", []
    try:
        lines = io.StringIO(content.decode("utf-8-sig"), newline="").readlines()
    except UnicodeDecodeError:
        return "undecodable", []
    records = (
        _parse_quoted_records(lines)
        if quoted
        else [line.strip().split("|") for line in lines]
    )
    if records == []:
        return "empty", []
    if records is None or max(map(len, records)) > len(records[0]):
        return "malformed", []
    return "loaded", records


def read_files(files, quoted):
    """The manifest, the register and the rows of a folder."""
    manifest, register, rows = [], [], []
    for name, content in files.items():
        status, records = read_file(name, content, quoted)
        if not records:
            manifest.append((name, status, None, None))
            continue
        header, *data = records
        manifest.append((name, status, len(data), len(header)))
        register.append({"file_name": name, "header": header})
        rows += [
            _row(name, pos, header, fields, quoted) for pos, fields in enumerate(data)
        ]
    return manifest, register, rows


def build_staging_tables(files, quoted):
    """What a reader yields, as the two staging tables that the SQL statements read."""
    _, register, rows = read_files(files, quoted)
    return {
        "order_lines": pa.Table.from_pylist(rows, ORDER_LINE_SCHEMA),
        "staged_files": pa.Table.from_pylist(register, FILE_REGISTRY_SCHEMA),
    }


def _parse_quoted_records(lines):
    """The records, or None if an open quote swallows the extra line that is put after them."""
    reader = csv.reader([*lines, "extra"], delimiter="|")
    records = []
    start = 0
    for record in reader:
        if start == len(lines):
            return records
        if "".join(lines[start : reader.line_num]).strip(" \t\r\n"):
            records.append(record)
        start = reader.line_num
    return None


def _row(name, position, header, fields, quoted):
    values = {}
    for column, field in zip(header, fields):
        values.setdefault(column, None if quoted and field in STR_NA_VALUES else field)
    extras = {c: v for c, v in values.items() if c not in HEADERS and v is not None}
    return {
        "file_name": name,
        "row_pos": position,
        **{column: values.get(header) for column, header in COLUMN_TO_HEADER.items()},
        "extra_values": json.dumps(extras, sort_keys=True) if extras else None,
    }
