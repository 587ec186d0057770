"""Storing the steps of a corpus operator, and running Python inside its tasks."""

from __future__ import annotations

import io
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps
from itertools import islice
from pathlib import Path
from threading import Lock
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import martwright
from martwright.storage.files import TemporaryFolder, escape_glob_path
from martwright.storage.scratch import scratch_scope, shared_folder, temporary_folder

Item = TypeVar("Item")

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A batch of texts is held outside the heap several times over, by the JVM and by Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_ROWS_PER_BATCH = 512

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_running_steps: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}
_lock = Lock()


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Compute ``rows`` once, as Parquet in the shared folder, and free the step's shuffle files.

    A lost executor then costs at most the step under way, and the disk holds one step's shuffle.
    """
    spark = rows.sparkSession
    path = path or temporary_folder(spark, "intermediate").path
    with _step_settings(spark):
        rows.write.mode("append").parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


def stored(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorator: store a function's result, then remove whatever it stored on the way."""

    @wraps(compute)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        result = temporary_folder(rows.sparkSession, compute.__name__.strip("_"))
        with scratch_scope():
            return store(compute(rows, *args, **options), result.path)

    return run


def distribute_package(spark: SparkSession) -> None:
    """Let the executors import this package, whether or not it is installed there."""
    with _lock:
        if spark.sparkContext in _contexts_with_package:
            return
        root = Path(martwright.__file__).parent
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(root.parent)), module.read_bytes()
                )
        folder = TemporaryFolder(spark, shared_folder(spark), "code")
        folder.create_file("martwright-modules.zip", content.getvalue())
        spark.sparkContext.addPyFile(folder.path_of("martwright-modules.zip"))
        _contexts_with_package.add(spark.sparkContext)


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema given as DDL."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through a generator of rows, in Arrow batches."""

    def in_columns(partition: Iterator[tuple]) -> Iterator[Iterable]:
        results = iter(transform(partition))
        while some := list(islice(results, _ROWS_PER_BATCH)):
            yield zip(*some)

    return map_to_columns(rows, in_columns, schema)


def map_to_columns(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through a generator of batches, each a sequence of columns."""
    distribute_package(rows.sparkSession)
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(_iter_rows(batches)):
            yield _to_record_batch(columns, target)

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    transform: Callable[[pa.Table], Iterable],
    schema: str,
) -> DataFrame:
    """Turn each group, whose size the caller has bounded, into a sequence of columns."""
    distribute_package(rows.sparkSession)
    target = arrow_schema(schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(transform(group), target)])

    return rows.groupBy(*keys).applyInArrow(run, schema)


def batch_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Consecutive lists of items; each ends with the item that brings it to ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item) + 1
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``_STEP_SETTINGS`` for as long as any thread is within a step of this session."""
    with _lock:
        if not _running_steps[spark]:
            _original_settings[spark] = {
                key: spark.conf.get(key) for key in _STEP_SETTINGS
            }
            _apply_settings(spark, _STEP_SETTINGS)
        _running_steps[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _running_steps[spark] -= 1
            if not _running_steps[spark]:
                del _running_steps[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from zip(
                *(c.to_pylist() for c in batch.slice(start, _ROWS_PER_BATCH).columns)
            )


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, kind)
        for column, kind in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
