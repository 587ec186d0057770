"""Tests for CSV exports, the table store, job progress and the shared scratch directory."""

import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from martwright.concurrency import map_concurrently
from martwright.errors import InputError
from martwright.storage.datasets import CsvExport, write_dataset
from martwright.storage.progress import JobProgress
from martwright.storage.scratch import materialize, scratch_scope, shared_folder
from martwright.storage.store import TableStore, hash_bucket_layout
from tests.helpers import assert_same_rows, get_file_mtimes

EXPORT_SCHEMA = "text string, day date, amount double"
EXPORT = CsvExport(
    "Things",
    types={"text": "string", "day": "date", "amount": "double"},
    headers={"text": "Some Text", "day": "Day", "amount": "Net-Amount"},
)


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int").coalesce(1)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_export_round_trip(spark, tmp_path, compression):
    texts = [" a ", " ", "\t", "a,b", '"', '""', '"a"', 'a"', "\\", '\\"', "a\\", "#a"]
    texts += ["null", "NA", 'a\0"b', '\0\0"', '"\0']
    texts += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        "é😀",
        "﻿a",
        "a\0b",
        "x" * 9000,
        "Some Text",
    ]
    dates = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31), None]
    rows = [(text, dates[i % 4], 1.1 * 10.0 ** (i - 9)) for i, text in enumerate(texts)]
    source_df = spark.createDataFrame([*rows, ("", None, 1.0)], EXPORT_SCHEMA)
    EXPORT.write(source_df, str(tmp_path), compression)
    assert_same_rows(EXPORT.read(spark, str(tmp_path)), [*rows, (None, None, 1.0)])


def test_csv_export_uses_rfc_4180_quoting(spark, tmp_path):
    df = spark.createDataFrame([('a "b", c\\', None, 2.5)], EXPORT_SCHEMA)
    EXPORT.write(df.coalesce(1), str(tmp_path), "gzip")
    (part_file,) = (tmp_path / "Things").glob("part-*")
    assert (
        gzip.decompress(part_file.read_bytes())
        == b'Some Text,Day,Net-Amount\n"a ""b"", c\\",,2.5\n'
    )


def test_csv_export_writes_integer_counts_without_decimal_point(spark, tmp_path):
    export = CsvExport("Units", {"n": "double"}, {"n": "N"}, counts=("n",))
    rows = [(30.0,), (2.05,), (-1.0,), (1e20,)]
    export.write(spark.createDataFrame(rows, "n double").coalesce(1), str(tmp_path))
    (part_file,) = (tmp_path / "Units").glob("part-*")
    assert part_file.read_text().split() == ["N", "30", "2.05", "-1", "1.0E20"]
    assert_same_rows(export.read(spark, str(tmp_path)), rows)


def test_write_dataset_overwrites_only_target_dataset(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    write_dataset(spark.range(5), str(tmp_path), "numbers")
    assert write_dataset(spark.range(2), str(tmp_path), "numbers").count() == 2
    for invalid_name in ("", "..", "a/b"):
        with pytest.raises(ValueError):
            write_dataset(spark.range(1), str(tmp_path), invalid_name)
    assert (tmp_path / "mine.txt").read_text() == "keep"


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path)).publish({"t": pairs(spark, ("a", 1))})
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.replace("t", pairs(spark, ("b", 2)))
        txn.append("other", pairs(spark, ("c", 3)))
        assert_same_rows(txn.read("t"), [("b", 2)])
        raise KeyboardInterrupt
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert_same_rows(reader.read("t"), [("a", 1)])
        with pytest.raises(InputError, match="no table other"):
            reader.read("other")


def test_upsert_replaces_matching_rows_without_modifying_existing_files(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "store [1]"))
    with store.transaction() as txn:
        txn.append(
            "t", pairs(spark, ("a", 1), ("a", 2), ("b", 3)), "if(key < 'c', 0, 1)"
        )
        txn.append("t", pairs(spark, ("c", 4), (None, 5)))
    snapshot_df = store.read("t")
    mtimes_before = get_file_mtimes(tmp_path)

    with store.transaction() as txn:
        txn.upsert(
            "t", pairs(spark, ("a", 9)), pairs(spark, ("a", 0), (None, 0)).select("key")
        )

    assert_same_rows(store.read("t"), [("a", 9), ("b", 3), ("c", 4), (None, 5)])
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert snapshot_df.count() == 5


def test_single_key_upsert_reads_and_rewrites_one_partition(spark, tmp_path):
    rows = [(str(i), i) for i in range(100)]
    store = TableStore(spark, str(tmp_path))
    store.publish({"t": pairs(spark, *rows)}, {"t": hash_bucket_layout(spark, "key")})
    update_df = pairs(spark, ("7", -1))
    files_before = set(store.read("t").inputFiles())
    (affected_file,) = store.read("t", near=update_df).inputFiles()
    unaffected_paths = {
        Path(urlparse(uri).path) for uri in files_before - {affected_file}
    }

    # Temporarily corrupt the other partitions so the upsert fails if it reads any of them.
    original_contents = {path: path.read_bytes() for path in unaffected_paths}
    for path in unaffected_paths:
        path.write_bytes(b"not Parquet")
    with store.transaction() as txn:
        txn.upsert("t", update_df, update_df.select("key"))
    for path, content in original_contents.items():
        path.write_bytes(content)

    files_after = set(store.read("t").inputFiles())
    assert (
        len(unaffected_paths) == 3
        and files_before - files_after == {affected_file}
        and len(files_after - files_before) == 1
    )
    assert_same_rows(store.read("t"), (dict(rows) | {"7": -1}).items())


def test_write_conflict_rejects_second_writer(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.publish({"t": pairs(spark, ("a", 1))})
    with pytest.raises(FileExistsError):
        second_writer.publish({"t": pairs(spark, ("b", 2))})
    assert_same_rows(TableStore(spark, str(tmp_path)).read("t"), [("a", 1)])


def test_job_resumes_only_incomplete_run_with_same_settings(spark, tmp_path):
    executed_settings = []

    def start_job(settings):
        progress = JobProgress(spark, str(tmp_path), "job", settings)
        progress.step("one", lambda: executed_settings.append(settings))
        return progress

    start_job("a")
    start_job("a")
    start_job("b").complete()
    start_job("b")
    assert executed_settings == ["a", "b", "b"]


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def materialize_range(row_count):
        return Path(urlparse(materialize(spark.range(row_count)).inputFiles()[0]).path)

    unscoped_path = materialize_range(1)
    with scratch_scope():
        scoped_paths = map_concurrently(spark, [1, 2], materialize_range).values()
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and materialize_range(1).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
