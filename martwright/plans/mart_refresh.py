"""Incrementally refresh stored marts from staged files, keeping surrogate keys stable.

Duplicates share an order date, so the fact table and its source lines are partitioned by order
month. A run reads only the partitions its files affect, and rewrites only those with deleted rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.cleansing.steps import FINGERPRINT_COLUMN, apply_row_level_cleansing
from martwright.concurrency import map_concurrently, run_concurrently
from martwright.functions.text import fingerprint
from martwright.layout import DATA_COLUMNS, LINE_COLUMNS, SOURCE_ORDER
from martwright.marts.build import FACT_DIMENSIONS, dimensions, build_full_key_fact
from martwright.marts.model import DIMENSIONS, MARTS, SALES, required_line_columns
from martwright.operators.joins import (
    Lookup,
    lookup,
    lookup_all,
    split_by_bloom_filter,
    union_all,
    anti_join,
)
from martwright.operators.ordering import first_rows
from martwright.sources.folder import MANIFEST
from martwright.sources.records import LOADED
from martwright.sources.tables import LINES, REGISTER
from martwright.storage.scratch import materialize, checkpoint, scratch_scope
from martwright.storage.store import Snapshot, TableStore, Transaction, monthly_layout

# One row per file: its loaded version (``delivery``), ``load_run`` and order dates (``days``).
PROCESSED_FILES = "processed_files"
# All valid lines, including duplicates, since a duplicate may later replace a deleted fact row.
LOADED_LINES = "loaded_lines"
LAST_RUN = "last_run"

_BY_MONTH = monthly_layout("order_date")
_LINE_KEY = ("order_date", *SOURCE_ORDER, "load_run")
_FACT_COLUMNS = (*SOURCE_ORDER, "load_run", *SALES.columns)
_SHORT_FINGERPRINT = "_short_print"


@scratch_scope()
def refresh_marts(
    store: TableStore, lines: DataFrame, date_formats: Sequence[str] = ()
) -> None:
    """Load the lines from files that have not been processed yet.

    The load is append-only: it adds new dimension rows and a full-key fact row for each line that
    does not duplicate a loaded one. Fact rows and files are tagged with their ``load_run`` number.
    """
    file_names = checkpoint(lines.select("file_name").distinct())
    files = anti_join(file_names, store.get(PROCESSED_FILES), ["file_name"])
    files = checkpoint(files.withColumn("delivery", F.lit(0).cast("bigint")))
    if LAST_RUN not in store or not files.isEmpty():
        lines = _filter_lines_by_files(files, lines, file_names)
        _load_marts(store, lines, files, ("load_run", *SOURCE_ORDER), date_formats)


@scratch_scope()
def follow_staging(
    store: TableStore, staging: Snapshot, date_formats: Sequence[str] = ()
) -> None:
    """Load new files from staging and replace the fact rows of re-exported files.

    The resulting fact table matches a full rebuild except for its two surrogate keys. A duplicate
    is restored when its first occurrence is deleted, and a stored line is replaced by a new
    duplicate that comes earlier in source order. Dimensions retain unreferenced rows, so surrogate
    keys are never reused.
    """
    is_first_run = LAST_RUN not in store
    load_counts = _get_file_load_counts(staging, with_unregistered=is_first_run)
    files = checkpoint(
        anti_join(load_counts, store.get(PROCESSED_FILES), load_counts.columns)
    )
    if is_first_run or not files.isEmpty():
        lines = _read_staged_lines(staging, files, are_all=is_first_run)
        _load_marts(store, lines, files, SOURCE_ORDER, date_formats)


def _get_file_load_counts(staging: Snapshot, with_unregistered: bool) -> DataFrame:
    """Return the number of times each staged file has been loaded from a folder."""
    tables = [REGISTER, LINES] if with_unregistered else [REGISTER]
    load_dfs = [
        staging.read(name).select("file_name", F.lit(0).alias("loads"))
        for name in tables
    ]
    if MANIFEST in staging:
        loaded = staging.read(MANIFEST).filter(F.col("status") == LOADED)
        load_dfs.append(loaded.select("file_name", F.lit(1).alias("loads")))
    return (
        union_all(load_dfs).groupBy("file_name").agg(F.sum("loads").alias("delivery"))
    )


def _read_staged_lines(staging: Snapshot, files: DataFrame, are_all: bool) -> DataFrame:
    """Read the staged lines that belong to ``files``.

    Listing the files to exclude is only worthwhile when they are the minority.
    """
    if are_all:
        return staging.read(LINES).dropna(subset="file_name")
    lines = staging.read(LINES, near=files)
    is_majority = 2 * files.count() > staging.read(REGISTER).count()
    return _filter_lines_by_files(
        files, lines, lines.select("file_name").distinct() if is_majority else None
    )


def _load_marts(
    store: TableStore,
    lines: DataFrame,
    files: DataFrame,
    dedup_order: Sequence[str],
    date_formats: Sequence[str],
) -> None:
    """Load the ``lines`` of ``files`` into the marts in a single transaction.

    The lines are read once for both the dimensions and the fact table. Deduplication keeps the
    first row by ``dedup_order``.
    """
    load_run = F.lit(
        store.read(LAST_RUN).first().load_run + 1 if LAST_RUN in store else 1
    )
    fingerprinted = lines.select(
        *LINE_COLUMNS, fingerprint(DATA_COLUMNS).alias(FINGERPRINT_COLUMN)
    )
    cleansed = apply_row_level_cleansing(fingerprinted, date_formats)
    valid_lines = materialize(
        cleansed.select(
            *SOURCE_ORDER, *required_line_columns(MARTS), FINGERPRINT_COLUMN
        )
    )
    stored_dims = {
        mart: store.read(mart.name) for mart in DIMENSIONS if mart.name in store
    }
    built_dims = dimensions(valid_lines, stored=stored_dims)
    dim_tables = {
        **built_dims,
        **map_concurrently(
            store.spark, FACT_DIMENSIONS, lambda mart: checkpoint(built_dims[mart])
        ),
    }
    keyed_lines = build_full_key_fact(
        valid_lines, dim_tables, carry=[FINGERPRINT_COLUMN]
    ).withColumn("load_run", load_run)

    file_dates = valid_lines.groupBy("file_name").agg(
        F.collect_set(F.struct("order_date")).alias("days")
    )
    processed_files = files.join(file_dates, "file_name", "left").withColumn(
        "load_run", load_run
    )
    previous_files = (
        store.read(PROCESSED_FILES)
        if PROCESSED_FILES in store
        else processed_files.limit(0)
    )
    delete_keys = previous_files.join(files, "file_name", "left_semi").select(
        "file_name", F.inline("days")
    )
    processed_files = processed_files.unionByName(
        anti_join(previous_files, files, ["file_name"])
    )

    def update_files_and_fact(txn: Transaction) -> None:
        stored_files = txn.replace(PROCESSED_FILES, processed_files)
        new_dates = stored_files.filter(F.col("load_run") == load_run).select(
            F.inline("days")
        )
        _update_fact(
            store, txn, keyed_lines, new_dates, checkpoint(delete_keys), dedup_order
        )

    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            lambda: update_files_and_fact(txn),
            lambda: txn.replace(
                LAST_RUN, store.spark.range(1).select(load_run.alias("load_run"))
            ),
            *(
                partial(
                    txn.append,
                    mart.name,
                    anti_join(df, stored_dims.get(mart), mart.columns),
                )
                for mart, df in dim_tables.items()
            ),
        )


def _filter_lines_by_files(
    files: DataFrame, lines: DataFrame, all_file_names: DataFrame | None
) -> DataFrame:
    """Filter ``lines`` with a semi join on ``files``, or an anti join if fewer files are excluded.

    This avoids shuffling the lines when all files are new, regardless of the file count.
    The anti join requires ``all_file_names`` to list every file that appears in ``lines``.
    """
    join_keys = ["file_name"]
    file_names = files
    how = "left_semi"
    if all_file_names is not None:
        excluded_files = checkpoint(anti_join(all_file_names, files, join_keys))
        if excluded_files.count() < files.count():
            file_names, how = excluded_files, "left_anti"
    file_filter = Lookup(file_names.select(join_keys), join_keys, how, sparse=True)
    return lookup_all(lines.dropna(subset=join_keys), [file_filter])


def _update_fact(
    snapshot: Snapshot,
    txn: Transaction,
    new_lines: DataFrame,
    new_dates: DataFrame,
    delete_keys: DataFrame,
    dedup_order: Sequence[str],
) -> None:
    """Replace the lines matching ``delete_keys`` (file and order date) with ``new_lines``.

    ``new_dates`` lists the order dates of the new lines. Those lines are shuffled once, into their
    month partitions, and the unique ones are appended directly to the fact table. Each duplicate
    group that gains or loses a line is deduplicated again, and the fact table is updated only where
    the surviving row changes.
    """
    has_deletes = not delete_keys.isEmpty()
    if has_deletes:
        txn.upsert(LOADED_LINES, new_lines.limit(0), delete_keys, null_safe=True)
    new_lines = txn.append(LOADED_LINES, new_lines, _BY_MONTH)
    affected_dates = union_all(
        df.select("order_date") for df in (new_dates, delete_keys)
    )
    stored_lines = (
        snapshot.read(LOADED_LINES, affected_dates)
        if LOADED_LINES in snapshot
        else new_lines.limit(0)
    )
    new_lines, stored_lines = (
        df.withColumn(_SHORT_FINGERPRINT, F.xxhash64(FINGERPRINT_COLUMN))
        for df in (new_lines, stored_lines)
    )

    replaced_files = delete_keys.select("file_name").distinct()
    deleted_lines = candidates_before = stored_lines.limit(0)
    if has_deletes:
        deleted_lines = lookup(stored_lines, replaced_files, ["file_name"], "left_semi")
        deleted_lines = materialize(
            deleted_lines.select(*_LINE_KEY, _SHORT_FINGERPRINT)
        )
    collisions = _find_colliding_fingerprints(stored_lines, deleted_lines, new_lines)
    new_candidates, new_unique = split_by_bloom_filter(
        new_lines, Lookup(collisions, [_SHORT_FINGERPRINT])
    )
    if LOADED_LINES in snapshot:
        stored_candidates, _ = split_by_bloom_filter(
            stored_lines, Lookup(collisions, [_SHORT_FINGERPRINT])
        )
        candidates_before = materialize(
            lookup(stored_candidates, collisions, [_SHORT_FINGERPRINT], "left_semi")
        )
    retained_candidates, deleted_unique = candidates_before, deleted_lines
    if has_deletes:
        retained_candidates = lookup(
            candidates_before, replaced_files, ["file_name"], "left_anti"
        )
        deleted_unique = lookup(
            deleted_lines, collisions, [_SHORT_FINGERPRINT], "left_anti"
        )
    candidates_after = retained_candidates.unionByName(new_candidates)

    carry_cols = [column for column in _FACT_COLUMNS if column not in dedup_order]
    old_facts, new_facts = (
        materialize(
            first_rows(df, [FINGERPRINT_COLUMN], dedup_order, carry_cols).select(
                *_FACT_COLUMNS
            )
        )
        for df in (candidates_before, candidates_after)
    )
    superseded_facts = anti_join(old_facts, new_facts, _LINE_KEY)
    fact_deletes = materialize(
        union_all(df.select(*_LINE_KEY) for df in (superseded_facts, deleted_unique))
    )
    fact_inserts = anti_join(new_facts, old_facts, _LINE_KEY)
    txn.upsert(SALES.name, fact_inserts, fact_deletes, _BY_MONTH, null_safe=True)
    txn.append(SALES.name, new_unique.select(*_FACT_COLUMNS), laid_out=True)


def _find_colliding_fingerprints(
    stored_lines: DataFrame, deleted_lines: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Return short fingerprints shared by multiple lines, at least one of which is new or deleted.

    Accidental hash collisions are harmless because deduplication compares full fingerprints.
    """
    occurrences = union_all(
        df.select(
            _SHORT_FINGERPRINT,
            F.lit(line_count).alias("lines"),
            F.lit(is_changed).alias("moves"),
        )
        for df, line_count, is_changed in (
            (stored_lines, 1, False),
            (deleted_lines, 0, True),
            (new_lines, 1, True),
        )
    )
    needs_dedup = (F.sum("lines") > 1) & F.bool_or("moves")
    flagged = occurrences.groupBy(_SHORT_FINGERPRINT).agg(
        needs_dedup.alias("is_contested")
    )
    return materialize(flagged.filter("is_contested").select(_SHORT_FINGERPRINT))
