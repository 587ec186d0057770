"""Streaming ingestion of order files from an inbox folder into a staging table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.concurrency import run_concurrently
from martwright.errors import InputError
from martwright.operators.joins import union_all, anti_join
from martwright.sources.dialects import QUOTED, Dialect
from martwright.sources.folder import MANIFEST, read_folder, settled
from martwright.sources.records import list_files
from martwright.sources.tables import LINES, REGISTER
from martwright.storage.files import Folder
from martwright.storage.scratch import materialize, checkpoint
from martwright.storage.store import Transaction, hash_bucket_layout
from martwright.streaming.runner import start_stream, watch_folder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# File names that Spark's file source skips as marker files or incomplete copies.
_SKIPPED_FILE_PATTERN = r"(?:\A|/)[._]|\._COPYING_$"


def start_ingest(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    dialect: Dialect = QUOTED,
    files_per_batch: int = 10_000,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage each file once in the store at ``folder``, and record every file in its manifest.

    Files must arrive atomically. The stream carries only file metadata, so each micro-batch uses
    the batch folder reader, which splits large files across tasks. Spark's file source skips empty
    and hidden files, so every batch lists those separately, and a rate source triggers a batch even
    when no other files arrive.
    """

    def stage_batch(batch_df: DataFrame, txn: Transaction) -> None:
        new_files = materialize(batch_df.dropna(subset="file_name"), spark)
        skipped_files = list_files(spark, input_dir, _is_skipped_file)
        seen_files = settled(txn.read(MANIFEST)) if MANIFEST in txn else None
        listing = checkpoint(
            new_files.union(anti_join(skipped_files, seen_files, ["file_name"]))
        )
        if seen_files is not None and listing.isEmpty():
            return
        ingested = read_folder(spark, input_dir, dialect, only=listing)
        layout = hash_bucket_layout(spark, "file_name")
        run_concurrently(
            spark,
            lambda: txn.append(LINES, ingested.lines, layout),
            lambda: txn.append(REGISTER, ingested.register, layout),
            lambda: txn.append(MANIFEST, ingested.manifest),
        )

    inbox = Folder(spark, input_dir)
    if not inbox.exists():
        raise InputError(f"The input folder {input_dir} does not exist")
    files = watch_folder(
        spark, input_dir, "binaryFile", _BINARY_FILE_SCHEMA, files_per_batch
    )
    file_metadata = files.select(
        F.substr("path", F.lit(len(inbox.path_of("")) + 1)).alias("file_name"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
    ).filter(~F.col("file_name").rlike(_SKIPPED_FILE_PATTERN) & (F.col("size") > 0))
    heartbeats = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    stream = union_all([file_metadata, heartbeats.select(F.col("value").alias("size"))])
    return start_stream(stream, folder, stage_batch, interval=interval)


def _is_skipped_file(name: str, size: int) -> bool:
    return size == 0 or re.search(_SKIPPED_FILE_PATTERN, name) is not None
