"""Intermediate results, persisted to the cluster's shared storage to survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martwright.storage.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.martwright.outputDir"

# Parquet compression codec for table stores and intermediate results.
COMPRESSION = "zstd"

log = logging.getLogger(__name__)

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="martwright-"))
    return configured_dir or sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique query output path under ``OUTPUT_SETTING``, or the shared folder if unset."""
    parent = spark.conf.get(OUTPUT_SETTING, None) or shared_folder(spark)
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    log.info("Writing to %s", path)
    return path


def temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder in shared storage, deleted on :func:`scratch_scope` or application exit."""
    folder = TemporaryFolder(spark, shared_folder(spark), label)
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the temporary folders created in a block or decorated function when it exits.

    Without this, a long-running stream would accumulate the intermediate results of every batch.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once as a reliable checkpoint. Best for results that are read in full."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet. Best for wide results that benefit from column pruning.

    The result is bound to ``spark`` if given, otherwise to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = temporary_folder(spark, "intermediate").path
    df.write.mode("append").parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
