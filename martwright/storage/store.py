"""Incrementally updated Parquet tables with atomic multi-table commits.

Every write goes to new folders. A numbered JSON file in ``commits/``, written last, lists the
folders of each table's partitions, so readers never see the changes of an interrupted run.
Files are never modified or deleted. A store supports only one writer at a time.

A table's *layout* is a SQL expression that computes each row's integer partition value. It is
fixed by the first write that specifies one; without one, the table has a single partition.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.concurrency import map_concurrently
from martwright.errors import InputError
from martwright.operators.joins import (
    Lookup,
    fits_broadcast,
    lookup,
    split_by_bloom_filter,
)
from martwright.storage.files import Folder, escape_glob_path
from martwright.storage.scratch import COMPRESSION

BUCKETS_SETTING = "spark.martwright.storeBuckets"
# Maximum number of partitions that a task writes concurrently.
OPEN_FILES = 32

_PARTITION = "partition"
_WHOLE_TABLE = "all"
# Files averaging fewer rows than this are compacted when their partitions are rewritten.
_SMALL_FILE_ROWS = 5000
_ROWS_PER_BUCKET = 4_000_000
_MIN_BUCKETS = 16

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Limit the dictionary size, since every open file keeps one dictionary per column on the heap.
_OPEN_FILE_OPTIONS = {"parquet.dictionary.page.size": 128 * 1024}
_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = threading.Lock()


def bucket_count(spark: SparkSession, row_count: int | None = None) -> int:
    """Return ``BUCKETS_SETTING``, or the shuffle partition count scaled down to ``row_count``."""
    if configured_buckets := spark.conf.get(BUCKETS_SETTING, None):
        return int(configured_buckets)
    max_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if row_count is None:
        return max_buckets
    return min(max_buckets, max(_MIN_BUCKETS, row_count // _ROWS_PER_BUCKET))


def hash_bucket_layout(
    spark: SparkSession, key: str, num_buckets: int | None = None
) -> str:
    """Return a layout that hashes ``key`` into ``num_buckets`` (default: :func:`bucket_count`)."""
    return f"pmod(xxhash64({key}), {num_buckets or bucket_count(spark)})"


def monthly_layout(date_column: str) -> str:
    """Return a layout that partitions by month (e.g. 202403), with null dates in partition 0."""
    return f"coalesce(year({date_column}) * 100 + month({date_column}), 0)"


class Snapshot:
    """A point-in-time view of a store's tables."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: dict[str, dict]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions that the rows of ``near`` belong to.

        Later changes to the store don't affect the returned DataFrame.
        """
        if name not in self:
            raise InputError(f"There is no table {name} in {self.folder}")
        return self._read_partitions(name, self._partitions_of(name, near))

    def get(self, name: str, near: DataFrame | None = None) -> DataFrame | None:
        """Like :meth:`read`, but return None if the table does not exist."""
        return self.read(name, near) if name in self else None

    def _partitions_of(self, name: str, df: DataFrame | None) -> list[str]:
        table = self._tables[name]
        if df is None or table["layout"] is None:
            return list(table["partitions"])
        partition_values = df.select(F.expr(table["layout"])).distinct().collect()
        return [
            str(value)
            for (value,) in partition_values
            if str(value) in table["partitions"]
        ]

    def _read_partitions(self, name: str, partitions: Iterable[str]) -> DataFrame:
        table = self._tables[name]
        folders = [
            folder
            for partition in partitions
            for folder in table["partitions"][partition]
        ]
        return self._read_folders(StructType.fromJson(table["schema"]), folders)

    def _read_folders(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = (escape_glob_path(f"{self.folder}/{folder}") for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """A set of uncommitted changes. Reads within a transaction see its own writes."""

    def append(
        self,
        name: str,
        df: DataFrame,
        layout: str | None = None,
        laid_out: bool = False,
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as stored.

        Set ``laid_out`` to skip the shuffle when each task writes to few partitions: either ``df``
        was read from files with this layout, or the layout has at most ``OPEN_FILES`` partitions.
        """
        metadata = {"schema": df.schema.toNullable().jsonValue(), "layout": layout}
        table = self._tables.setdefault(name, {**metadata, "partitions": {}})
        schema = StructType.fromJson(table["schema"])
        data_dir = f"{name}/{uuid.uuid4().hex}"
        df = df.to(schema)
        path = f"{self.folder}/{data_dir}"
        if table["layout"] is None:
            df.write.parquet(path, compression=COMPRESSION)
            new_folders = {_WHOLE_TABLE: data_dir}
        else:
            _write_partitions(
                df.withColumn(_PARTITION, F.expr(table["layout"])), path, laid_out
            )
            folders = Folder(self.spark, path).names(f"{_PARTITION}=*")
            new_folders = {
                folder.partition("=")[2]: f"{data_dir}/{folder}" for folder in folders
            }
        for partition, folder in new_folders.items():
            table["partitions"].setdefault(partition, []).append(folder)
        return self._read_folders(schema, new_folders.values())

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: str | None = None,
        laid_out: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows as stored."""
        return self.append(
            name, df, self._tables.pop(name, {}).get("layout") or layout, laid_out
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: DataFrame,
        layout: str | None = None,
        null_safe: bool = False,
    ) -> None:
        """Delete the table's rows that match ``keys``, then append ``df``.

        Only the partitions that the keys belong to are read and rewritten, so ``keys`` must include
        the layout's columns. It is evaluated several times. If ``null_safe``, null keys match.
        Retained rows are copied without a shuffle, unless their files are small enough to need
        compaction. This takes a single pass over them if ``keys`` can be broadcast.
        """

        def drop_matches(target_df: DataFrame) -> DataFrame:
            return lookup(target_df, keys, keys.columns, "left_anti", null_safe)

        if name in self:
            table = self._tables[name]
            affected_partitions = self._partitions_of(name, keys)
            if affected_partitions:
                existing_df = self._read_partitions(name, affected_partitions)
                for partition in affected_partitions:
                    del table["partitions"][partition]
                if not table["layout"] or existing_df.count() < _SMALL_FILE_ROWS * len(
                    existing_df.inputFiles()
                ):
                    df = df.unionByName(drop_matches(existing_df))
                elif fits_broadcast(keys):
                    self.append(name, drop_matches(existing_df), laid_out=True)
                else:
                    candidates_df, unmatched_df = split_by_bloom_filter(
                        existing_df, Lookup(keys, keys.columns)
                    )
                    self.append(name, unmatched_df, laid_out=True)
                    df = df.unionByName(drop_matches(candidates_df))
            table["layout"] = table["layout"] or layout
        self.append(name, df, layout)


class TableStore(Snapshot):
    """The committed tables in a folder.

    ``version`` counts the commits. ``batch_id`` is the last micro-batch that a stream committed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._commits = Folder(spark, f"{folder}/commits")
        commit_files = self._commits.names("*.json")
        last_commit = (
            json.loads(self._commits.read_text(commit_files[-1]))
            if commit_files
            else {}
        )
        super().__init__(spark, folder, last_commit.get("tables", {}))
        self.version: int = last_commit.get("version", 0)
        self.batch_id: int = last_commit.get("batch_id", -1)

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[Transaction]:
        """Open a transaction and atomically commit any changes if the block exits without error."""
        tables = copy.deepcopy(self._tables)
        yield Transaction(self.spark, self.folder, tables)
        if tables == self._tables:
            return
        version = self.version + 1
        batch_id = self.batch_id if batch_id is None else batch_id
        commit = {"version": version, "batch_id": batch_id, "tables": tables}
        self._commits.create_text(f"{version:010d}.json", json.dumps(commit))
        self.version, self.batch_id, self._tables = version, batch_id, tables

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, str | None] | None = None,
    ) -> TableStore:
        """Overwrite the given tables in a single commit."""
        get_layout = (layouts or {}).get
        with self.transaction() as txn:
            map_concurrently(
                self.spark, tables, lambda n: txn.replace(n, tables[n], get_layout(n))
            )
        return self


def _write_partitions(df: DataFrame, path: str, laid_out: bool) -> None:
    if laid_out:
        with _concurrent_output_writers(df.sparkSession):
            writer = df.write.options(**_OPEN_FILE_OPTIONS)
            writer.parquet(path, partitionBy=_PARTITION, compression=COMPRESSION)
    else:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = df.hint("rebalance", _PARTITION)
        rebalanced_df.write.parquet(
            path, partitionBy=_PARTITION, compression=COMPRESSION
        )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers, so tasks keep one file open per partition instead of sorting.

    A value already set on the session is preserved. Otherwise the last write to finish unsets it.
    """
    with _unsorted_writes_lock:
        owns_conf = (
            spark in _unsorted_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_conf:
            spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _unsorted_writes_lock:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)
