"""Tests for the physical plan properties that determine query cost on large tables."""

import re

import pytest

from martwright.cleansing.steps import clean_increment
from martwright.registry import all_queries
from martwright.sources.tables import order_lines
from martwright.storage.scratch import materialize
from tests.executed_plans import executed
from tests.helpers import LARGE_DATA_CONF, configured

UNTRUNCATED_PLAN_CONF = {
    "spark.sql.maxMetadataStringLength": "9999",
    "spark.sql.debug.maxToStringFields": "99",
}


@pytest.fixture
def plan(spark, small_data, capsys):
    """Provide a function that returns the physical plan of a query's final step as text."""

    def explain(name, settings=None):
        with configured(spark, UNTRUNCATED_PLAN_CONF | (settings or {})):
            all_queries()[name](spark, small_data).explain()
        return capsys.readouterr().out

    return explain


def shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


@pytest.fixture
def run(spark, small_data):
    """Provide a function that runs a query and returns the executed plans of all its steps."""

    def run_query(name):
        with executed(spark) as plans:
            all_queries()[name](spark, small_data).collect()
        return plans

    return run_query


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("typed_rows", 0),
        ("row_findings", 0),
        ("warehouse_flat_sales", 0),
        ("clean_basic", 1),
        ("clean_strict", 1),
        ("foreign_key_audit", 1),
    ],
)
def test_final_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan, name, expected
):
    plan_text = plan(name)
    assert shuffles(plan_text) == expected
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("row_findings", 2),
        ("mart_statistics", 1),
    ],
)
def test_query_avoids_redundant_order_lines_scans(run, name, scans):
    assert len(run(name).scans("order_lines.parquet")) == scans


def test_row_findings_shuffles_only_customer_names_and_global_aggregates(run):
    exchanges = [node.description for node in run("row_findings").shuffles()]
    assert exchanges and all(
        re.search("customer_name|SinglePartition", text) for text in exchanges
    )


def test_mart_statistics_has_no_joins_windows_or_writes(run):
    plans = run("mart_statistics")
    assert (
        not plans.named("Join")
        and not plans.named("Window")
        and not plans.named("Write")
    )


def test_row_findings_prunes_unused_columns(plan):
    (read_schema,) = re.findall(
        r"order_lines\.parquet.*ReadSchema: (.*)", plan("row_findings")
    )
    assert "profit" in read_schema
    assert not re.search("product_name|city|order_id", read_schema)


def test_clean_strict_filters_and_partially_deduplicates_before_shuffle(plan):
    post_shuffle, pre_shuffle = plan("clean_strict").split("Exchange ")
    assert "Filter" not in post_shuffle
    assert "partial_min" in pre_shuffle
    assert re.search(r"PushedFilters: .*IsNotNull\(order_id\)", pre_shuffle)


def test_clean_increment_shuffles_each_side_once(spark, small_data, capsys):
    lines_df = order_lines(spark, small_data)
    existing_df = materialize(clean_increment(lines_df, None))
    with configured(spark, LARGE_DATA_CONF):
        clean_increment(lines_df, existing_df).explain()
    expected_shuffles = 2
    assert shuffles(capsys.readouterr().out) == expected_shuffles


@pytest.mark.parametrize("name", ["row_findings", "sales_fact", "warehouse_flat_sales"])
def test_tables_above_broadcast_threshold_use_salted_joins(plan, name):
    plan_text = plan(name, LARGE_DATA_CONF)
    joins = re.findall(r"\w+Join .*", plan_text)
    assert "Broadcast" not in plan_text
    assert joins and all("_salt" in join for join in joins)
