"""Tests for streaming jobs across micro-batches and failures. Malformed files are synthetic."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from martwright.marts.model import SALES
from martwright.sources.tables import LINES
from martwright.storage.files import Folder
from martwright.storage.store import TableStore
from martwright.streaming import queries
from martwright.streaming.ingest import start_ingest
from tests.helpers import make_order_file, write_files


@pytest.mark.parametrize("earlier_runs", [0, 1])
def test_ingest_recovers_from_failed_batch(spark, tmp_path, monkeypatch, earlier_runs):
    inbox = write_files(tmp_path / "in", {})
    store_dir = str(tmp_path / "store")
    for _ in range(earlier_runs):
        start_ingest(spark, inbox, store_dir).awaitTermination()
    write_files(
        tmp_path / "in", {"a.csv": make_order_file({}), "_b.csv": make_order_file({})}
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", None)
        start_ingest(spark, inbox, store_dir).awaitTermination()
    write_files(tmp_path / "in", {"c.csv": make_order_file({})})
    start_ingest(spark, inbox, store_dir).awaitTermination()
    assert TableStore(spark, store_dir).read(LINES).count() == 3
