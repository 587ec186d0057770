"""Upsert a folder of new and re-exported files into the staging table, keyed by file name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_concurrently
from martwright.functions.logic import first_matching_label
from martwright.operators.joins import union_all
from martwright.sources.dialects import QUOTED, Dialect
from martwright.sources.folder import MANIFEST, read_new_files
from martwright.sources.tables import LINES, REGISTER
from martwright.storage.scratch import scratch_scope
from martwright.storage.store import (
    OPEN_FILES,
    TableStore,
    bucket_count,
    hash_bucket_layout,
)


def initialize_staging(
    store: TableStore, lines: DataFrame, register: DataFrame
) -> TableStore:
    """Initialize a store from externally staged lines, bucketed by file name for later merges.

    The lines are not shuffled if there are few enough buckets for a task to write them all at once.
    """
    num_buckets = bucket_count(store.spark, lines.count())
    layout = hash_bucket_layout(store.spark, "file_name", num_buckets)
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            lambda: txn.replace(
                LINES, lines, layout, laid_out=num_buckets <= OPEN_FILES
            ),
            lambda: txn.replace(REGISTER, register, layout),
        )
    return store


@scratch_scope()
def merge_into_staging(
    store: TableStore, input_dir: str, dialect: Dialect = QUOTED
) -> DataFrame:
    """Upsert each readable file into the store, replacing any existing file with the same name.

    Lines, register and manifest are committed atomically, so no file is ever partially replaced.
    Previously merged or skipped files are not reread until their size or modification time changes.
    Only the partitions that the incoming file names belong to are rewritten.

    Returns one row per file with its ``action``, row counts before and after, and distinct order
    count. This summary requires a full table scan but is evaluated lazily.
    """
    lines_before = store.get(LINES)
    register_before = store.get(REGISTER)
    delivery = read_new_files(store.spark, input_dir, store.get(MANIFEST), dialect)
    loaded_files = None if delivery is None else delivery.register.select("file_name")
    if delivery is not None:
        layout = hash_bucket_layout(store.spark, "file_name")
        with store.transaction() as txn:
            run_concurrently(
                store.spark,
                lambda: txn.upsert(LINES, delivery.lines, loaded_files, layout),
                lambda: txn.upsert(REGISTER, delivery.register, loaded_files, layout),
                lambda: txn.append(MANIFEST, delivery.manifest),
            )
    return _summarize_merge(
        store.read(LINES),
        before=lines_before,
        registered=register_before,
        loaded=loaded_files,
    )


def _summarize_merge(lines: DataFrame, **sources: DataFrame | None) -> DataFrame:
    """Compare merged lines per file with the ``before``, ``registered`` and ``loaded`` counts."""
    counts_after = lines.groupBy("file_name").agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("order_id").alias("order_count"),
    )
    source_counts = [
        (lines.limit(0) if df is None else df)
        .groupBy("file_name")
        .agg(F.count("*").alias(name))
        for name, df in sources.items()
    ]
    action_conditions = {
        "kept": F.sum("loaded") == 0,
        "replaced": F.sum("before") + F.sum("registered") > 0,
        "added": F.lit(True),
    }
    by_file = union_all([counts_after, *source_counts]).fillna(0).groupBy("file_name")
    return by_file.agg(
        first_matching_label(action_conditions).alias("action"),
        F.sum("before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
        F.sum("order_count").alias("order_count"),
    )
