"""Tests for batch job output, failure recovery and idempotency.

All order files, including the malformed ones, are synthetic.
"""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from martwright.errors import InputError
from martwright.layout import HEADERS
from martwright.marts import model
from martwright.marts.export import BUNDLE, STATISTICS
from martwright.marts.queries import mart_bundle_export
from martwright.plans import monthly_sales, queries
from martwright.plans.mart_job import run_mart_job
from martwright.plans.mart_refresh import follow_staging, refresh_marts
from martwright.plans.staging_job import merge_into_staging
from martwright.plans.warehouse_job import WarehouseJob
from martwright.sources.tables import LINES, REGISTER, order_lines
from martwright.storage.datasets import CsvExport, read_dataset
from martwright.storage.store import TableStore, Transaction
from tests import plain_reader
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    get_file_mtimes,
    create_order_lines_df,
    make_order_file,
    run_reference_sql,
    write_files,
)


def delivered(data_dir, quoted):
    """Return a DuckDB connection with staging tables built from the archived files."""
    return connect_duckdb(
        **plain_reader.build_staging_tables(
            plain_reader.load_archived_files(data_dir), quoted
        )
    )


def build_merged_database(data_dir):
    """Return a DuckDB connection with the archived files merged into the staging tables."""
    new_tables = plain_reader.build_staging_tables(
        plain_reader.load_archived_files(data_dir), quoted=True
    )
    connection = connect_duckdb(
        **{f"new_{name}": table for name, table in new_tables.items()}
    )
    for name in new_tables:
        connection.execute(
            f"CREATE VIEW {name} AS FROM new_{name} UNION ALL "
            f"FROM '{data_dir}/{name}.parquet' ANTI JOIN new_staged_files USING (file_name)"
        )
    return connection


def empty_strings_to_null(rows):
    return [[None if value == "" else value for value in row] for row in rows]


def test_mart_job_fails_on_missing_required_column(spark, tmp_path):
    headers = [header for header in HEADERS if header not in ("Region", "Ship Mode")]
    inbox = write_files(
        tmp_path / "in", {"a.csv": make_order_file({}, headers=headers)}
    )
    with pytest.raises(InputError, match="has Region$"):
        run_mart_job(spark, inbox, str(tmp_path))


def test_mart_job_recovers_from_partial_fact_write(spark, tmp_path, monkeypatch):
    notes = [{"Note": note, "row_id": "1"} for note in ("x", "y", "y")]
    inbox = write_files(
        tmp_path / "in", {"a.csv": make_order_file(*notes, headers=(*HEADERS, "Note"))}
    )
    output = tmp_path / "out"
    original_write = CsvExport.write

    def fail_during_fact_write(export, df, *args):
        if export.name == model.SALES.name:
            original_write(export, df.limit(1), *args)
            raise OSError("disk full")
        original_write(export, df, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(CsvExport, "write", fail_during_fact_write)
        run_mart_job(spark, inbox, str(output))
    dimension_mtimes = [
        get_file_mtimes(output / mart.name) for mart in model.DIMENSIONS
    ]

    write_files(
        tmp_path / "in",
        {"0 arrived meanwhile.csv": make_order_file({"postal_code": "99999"})},
    )
    run_mart_job(spark, inbox, str(output))
    assert all(dimension_mtimes)
    assert [
        get_file_mtimes(output / mart.name) for mart in model.DIMENSIONS
    ] == dimension_mtimes
    for folder in (output, output / BUNDLE):
        fact_df = model.SALES.export.read(spark, str(folder))
        assert_same_rows(
            fact_df.select("postal_code", "geography_id"), [("01234", 1)] * 2
        )

    run_mart_job(spark, inbox, str(output))
    counts = dict(
        STATISTICS.read(spark, str(output)).select("mart", "row_count").collect()
    )
    assert counts[model.SALES.name] == 3
    assert list(counts) == [mart.name for mart in model.MARTS]
    assert counts == {
        m.name: m.export.read(spark, str(output)).count() for m in model.MARTS
    }
    part_file = next((output / BUNDLE / model.PRODUCTS.name).glob("part-*"))
    header = gzip.decompress(part_file.read_bytes()).splitlines()[0]
    assert header == b"Product ID,Product Name,Sub-Category,Category,Sub-Category ID"


def test_partial_rerun_clears_stale_success_markers(spark, tmp_path):
    def get_completed_exports():
        markers = [
            *output.glob("[A-Z]*/_SUCCESS"),
            *output.glob(f"{BUNDLE}/*/_SUCCESS"),
        ]
        return {str(marker.parent.relative_to(output)) for marker in markers}

    inbox = write_files(tmp_path / "in", {"b.csv": make_order_file({})})
    output = tmp_path / "out"
    run_mart_job(spark, inbox, str(output))
    all_exports = get_completed_exports()
    write_files(tmp_path / "in", {"a.csv": make_order_file({"postal_code": "99999"})})
    run_mart_job(spark, inbox, str(output), dimensions_only=True)
    assert get_completed_exports() == {mart.name for mart in model.DIMENSIONS}
    run_mart_job(spark, inbox, str(output))
    assert get_completed_exports() == all_exports and len(all_exports) == 17


def test_bundle_preserves_edge_case_names(spark, awkward_data):
    expected = run_reference_sql(connect_duckdb(awkward_data), "product_dimension")
    assert_same_rows(
        mart_bundle_export(spark, awkward_data), empty_strings_to_null(expected)
    )


def test_warehouse_job_skips_completed_steps_on_resume(spark, tmp_path):
    invalid_line = {"order_id": "O-1", "product_name": "n" * 101, "product_id": "P"}
    content = make_order_file({"order_id": "O-1"}, invalid_line)
    inbox = write_files(tmp_path / "in", {"a.csv": content})
    output = str(tmp_path / "out")
    job = WarehouseJob(spark, inbox, output, prefix="resumed", text_ids=True)
    job.run(until="mart")
    mtimes_before = get_file_mtimes(output)
    job.run()
    assert mtimes_before.items() <= get_file_mtimes(output).items()
    assert_same_rows(
        read_dataset(spark, output, "primary_key_audit"),
        [("dw_sales", "O-1", "duplicate_key", 2, 2)],
    )
    assert_same_rows(
        read_dataset(spark, output, "foreign_key_audit"),
        [("dw_sales", "product_id", "dw_products", "P", 1)],
    )


def test_staging_merge_is_atomic_and_skips_merged_files(spark, tmp_path, monkeypatch):
    inbox = write_files(
        tmp_path / "in",
        {"a.csv": make_order_file({}, {}), "b.csv": make_order_file({})},
    )

    def merge():
        return merge_into_staging(TableStore(spark, str(tmp_path / "store")), inbox)

    assert_same_rows(
        merge(), [("a.csv", "added", 0, 2, 1), ("b.csv", "added", 0, 1, 1)]
    )
    write_files(
        tmp_path / "in",
        {"a.csv": make_order_file({"order_id": ""}), "bad.csv": b"\xff"},
    )
    os.utime(tmp_path / "in" / "a.csv", (1_000_000, 1_000_000))
    original_upsert = Transaction.upsert

    def fail_on_registry_upsert(txn, name, *args):
        if name == REGISTER:
            raise OSError("disk full")
        original_upsert(txn, name, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Transaction, "upsert", fail_on_registry_upsert)
        merge()
    assert TableStore(spark, str(tmp_path / "store")).read(LINES).count() == 3

    assert_same_rows(
        merge(), [("a.csv", "replaced", 2, 1, 0), ("b.csv", "kept", 1, 1, 1)]
    )
    mtimes_before = get_file_mtimes(tmp_path / "store")
    assert_same_rows(merge(), [("a.csv", "kept", 1, 1, 0), ("b.csv", "kept", 1, 1, 1)])
    assert get_file_mtimes(tmp_path / "store") == mtimes_before


def test_incremental_refresh_in_file_order_matches_full_build(
    spark, awkward_data, tmp_path
):
    lines_df = order_lines(spark, awkward_data)
    store = TableStore(spark, str(tmp_path))
    refresh_marts(store, lines_df.filter(F.col("file_name") < "a"))
    first_run_mtimes = get_file_mtimes(tmp_path)
    refresh_marts(store, lines_df)
    assert first_run_mtimes.items() <= get_file_mtimes(tmp_path).items()

    connection = connect_duckdb(awkward_data)
    for mart in model.DIMENSIONS:
        assert_same_rows(
            store.read(mart.name), run_reference_sql(connection, mart.name.lower())
        )
    fact_df = store.read(model.SALES.name).drop("load_run")
    assert_same_rows(fact_df, run_reference_sql(connection, "sales_fact_full_key"))

    second_run_mtimes = get_file_mtimes(tmp_path)
    refresh_marts(store, lines_df)
    assert get_file_mtimes(tmp_path) == second_run_mtimes


def test_deduplication_is_reapplied_when_files_are_added_or_replaced(spark, tmp_path):
    staging, marts = (
        TableStore(spark, str(tmp_path / name)) for name in ("staging", "marts")
    )

    def ingest(files):
        merge_into_staging(staging, write_files(tmp_path / "in", files))
        follow_staging(marts, staging)
        return marts.read(model.SALES.name).select(
            "file_name", "postal_code", "geography_id"
        )

    march = make_order_file({})
    january = make_order_file({"order_date": "1/5/2022", "postal_code": "22222"})
    fact_df = ingest({"b.csv": march, "c.csv": march, "j.csv": january})
    january_files = [file for file in fact_df.inputFiles() if "=202201/" in file]
    assert_same_rows(fact_df, [("b.csv", "01234", 1), ("j.csv", "22222", 2)])
    fact_df = ingest({"b.csv": make_order_file({"postal_code": "33333-3333"})})
    assert_same_rows(
        fact_df,
        [("c.csv", "01234", 1), ("j.csv", "22222", 2), ("b.csv", "33333-3333", 3)],
    )
    fact_df = ingest(
        {"a.csv": march, "b.csv": make_order_file({"postal_code": "44444"})}
    )
    assert_same_rows(
        fact_df, [("a.csv", "01234", 1), ("j.csv", "22222", 2), ("b.csv", "44444", 4)]
    )
    assert january_files and set(january_files) <= set(fact_df.inputFiles())

    mtimes_before = get_file_mtimes(tmp_path / "marts")
    ingest({})
    assert get_file_mtimes(tmp_path / "marts") == mtimes_before


def test_monthly_sales_writes_only_changed_partitions(spark, tmp_path):
    march = {}
    january = {"order_date": "1/5/2022"}
    undated = {"order_date": "soon"}
    monthly_sales.add_sales(
        create_order_lines_df(spark, march, january, undated), str(tmp_path)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    for _ in range(2):
        monthly_sales.add_sales(
            create_order_lines_df(spark, march, january, undated, january),
            str(tmp_path),
        )

    mtimes = {
        p: mtime
        for p, mtime in get_file_mtimes(tmp_path).items()
        if p.suffix == ".parquet"
    }
    changed = [
        path.parent.name
        for path, mtime in mtimes.items()
        if mtimes_before.get(path) != mtime
    ]
    assert changed == ["order_month=2022-01-01"]
    assert monthly_sales.read_sales(spark, str(tmp_path)).count() == 4
