"""Tests for shuffle volume when tables are too large to broadcast."""

import re
from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from martwright.cleansing.steps import clean_strict
from martwright.marts.model import SALES
from martwright.operators.joins import (
    Lookup,
    join_on,
    lookup_all,
    split_by_bloom_filter,
)
from martwright.plans.mart_refresh import follow_staging, refresh_marts
from martwright.plans.staging_job import initialize_staging
from martwright.quality.inspection import Inspection
from martwright.storage.scratch import materialize
from martwright.storage.store import TableStore
from martwright.warehouse import analysis, merge, schema
from tests.executed_plans import executed
from tests.helpers import (
    VALID_ORDER_LINE,
    assert_same_rows,
    configured,
    create_file_registry_df,
)

LINE_COUNT = 40_000
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "4k"}
# The first three lines of each file share a customer name, and every customer id is unique.
SPARSE_CONFLICT_EXPRS = {
    "customer_id": "id",
    "customer_name": "if(id % 100 < 3, 'Ann Example', null)",
}


@contextmanager
def measured(spark):
    """Yield shuffle write metrics summed over the block's stages, populated when it exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        status_store.lastStageAttempt(i) for i in stage_ids if tracker.getStageInfo(i)
    ]
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)


def generate_order_lines_df(spark, **expressions):
    """Generate valid order lines, 100 per file, with column overrides given as SQL over ``id``."""
    overrides = {
        "file_name": "concat(id div 100, '.csv')",
        "row_id": "id",
        **expressions,
    }
    columns = {column: F.lit(value) for column, value in VALID_ORDER_LINE.items()}
    columns |= {
        column: F.expr(expr).cast("string") for column, expr in overrides.items()
    }
    lines_df = spark.range(LINE_COUNT).withColumns({"row_pos": F.col("id"), **columns})
    return materialize(lines_df.select("file_name", "row_pos", *VALID_ORDER_LINE))


def test_bloom_filter_split_has_no_false_negatives_at_any_size(spark):
    df = spark.range(5000).select(F.nullif("id", F.lit(0)).alias("id"))
    is_key = F.col("id").isNull() | (F.col("id") % 50 == 0)
    keys_df = df.filter(is_key).select(F.col("id").cast("int"))
    for threshold, max_candidates in (("-1", 5000), ("64", 5000), ("1m", 200)):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            candidates_df, unmatched_df = split_by_bloom_filter(
                df, Lookup(keys_df, ["id"], null_safe=True)
            )
            assert candidates_df.filter(is_key).count() == 100
            assert (
                5000 - unmatched_df.count() == candidates_df.count() <= max_candidates
            )


def test_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path):
    df = spark.range(LINE_COUNT).withColumn("value", F.lit(1))
    store = TableStore(spark, str(tmp_path)).publish({"t": df}, {"t": "id % 2"})
    original_conf = spark.conf.getAll
    with measured(spark) as metrics, store.transaction() as txn:
        txn.upsert("t", spark.range(5).withColumn("value", F.lit(2)), spark.range(300))
    assert dict(store.read("t").groupBy("value").count().collect()) == {
        1: LINE_COUNT - 300,
        2: 5,
    }
    assert metrics.shuffled_rows < LINE_COUNT / 10
    assert spark.conf.getAll == original_conf


def test_fact_load_shuffles_unique_lines_once(spark, tmp_path):
    lines_df = generate_order_lines_df(
        spark, file_name="'a.csv'", row_id=f"id % {LINE_COUNT - 100}"
    )
    staging, marts = (
        TableStore(spark, str(tmp_path / name)) for name in ("staging", "marts")
    )
    initialize_staging(staging, lines_df, create_file_registry_df(spark, {}))
    with measured(spark) as metrics:
        follow_staging(marts, staging)
    totals = marts.read(SALES.name).agg(F.count("*"), F.max("row_pos")).first()
    assert tuple(totals) == (LINE_COUNT - 100, LINE_COUNT - 101)
    assert metrics.shuffled_bytes < LINE_COUNT * 80


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_sparse_lookup_matches_regular_join(spark, how, null_safe):
    df = spark.range(2000).select(F.nullif(F.col("id") % 1000, F.lit(0)).alias("key"))
    lookup_df = spark.range(400).select(
        F.nullif(F.col("id") % 300, F.lit(0)).alias("key"), "id"
    )
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        joined_df = lookup_all(
            df, [Lookup(lookup_df, ["key"], how, null_safe, sparse=True)]
        )
        assert_same_rows(joined_df, join_on(df, lookup_df, ["key"], how, null_safe))


def test_validation_shuffles_only_conflict_candidates(spark, tmp_path):
    lines_df = generate_order_lines_df(spark, **SPARSE_CONFLICT_EXPRS)
    with measured(spark) as metrics:
        valid_df, quarantine_df = Inspection(
            lines_df, create_file_registry_df(spark, {})
        ).split(str(tmp_path))
    assert (valid_df.count(), quarantine_df.count()) == (LINE_COUNT - 1200, 1200)
    assert metrics.shuffled_rows < LINE_COUNT / 4


def test_reread_returns_same_lines_and_shuffles_only_duplicate_candidates(spark):
    row_id_expr = f"string(id % {LINE_COUNT - 100})"
    lines_df = generate_order_lines_df(
        spark, row_id=row_id_expr, product_name=f"sha2({row_id_expr}, 256)"
    )
    with measured(spark) as metrics:
        clean_df = materialize(clean_strict(lines_df, reread=True))
    assert_same_rows(clean_df, clean_strict(lines_df))
    assert metrics.shuffled_bytes < LINE_COUNT * 32


def test_merge_does_not_shuffle_sales_for_foreign_key_checks(
    spark, empty_data, tmp_path
):
    id_exprs = {"customer_id": "id div 100", "product_id": "id div 100"}
    lines_df = generate_order_lines_df(
        spark, **id_exprs, product_name="repeat('x', if(id < 100, 999, 1))"
    )
    clean_df = materialize(clean_strict(lines_df))
    store = TableStore(spark, str(tmp_path))
    merge.initialize_warehouse(store, schema.read_tables(spark, empty_data))
    with measured(spark) as metrics:
        merge.merge_warehouse(store, clean_df)
    quarantine_counts_df = (
        store.read(merge.QUARANTINED_SALES).groupBy("absent_parents").count()
    )
    assert_same_rows(quarantine_counts_df, [([schema.PRODUCTS.name], 100)])
    assert store.read(schema.SALES.name).count() == LINE_COUNT - 100
    assert metrics.shuffled_rows < LINE_COUNT * 2


def test_sales_cube_does_not_hash_aggregate_by_order_id(spark, awkward_data):
    with executed(spark) as plans:
        analysis.sales_cube(schema.read_tables(spark, awkward_data)).collect()
    hash_aggs = [
        node.description for node in plans.nodes if node.name == "HashAggregate"
    ]
    assert hash_aggs and not any(
        re.search(r"keys=\[[^]]*order_id", text) for text in hash_aggs
    )


def test_refresh_selects_many_new_files_without_shuffling_lines(spark, tmp_path):
    lines_df = generate_order_lines_df(spark, ship_mode="sha2(string(id), 512)")
    marts = TableStore(spark, str(tmp_path))
    refresh_marts(marts, lines_df.filter(F.col("file_name") == "0.csv"))
    with measured(spark) as metrics:
        refresh_marts(marts, lines_df)
    run_counts_df = marts.read(SALES.name).groupBy("load_run").count()
    assert_same_rows(run_counts_df, [(1, 100), (2, LINE_COUNT - 100)])
    assert metrics.shuffled_bytes < LINE_COUNT * 128
