"""Tests for scan counts and edge-case handling in refreshes and merges."""

import pytest
from pyspark.sql import functions as F

from martwright.cleansing.steps import cast_columns
from martwright.marts.model import SALES
from martwright.plans.mart_refresh import (
    LOADED_LINES,
    PROCESSED_FILES,
    follow_staging,
    refresh_marts,
)
from martwright.plans.staging_job import initialize_staging
from martwright.sources.tables import LINES
from martwright.storage.datasets import write_dataset
from martwright.storage.store import TableStore
from martwright.warehouse import merge, schema
from tests.executed_plans import executed
from tests.helpers import (
    assert_same_rows,
    configured,
    create_order_lines_df,
    create_file_registry_df,
)


def stage(spark, folder, registered_files, *overrides):
    registry_df = create_file_registry_df(spark, dict.fromkeys(registered_files, ()))
    return initialize_staging(
        TableStore(spark, str(folder)),
        create_order_lines_df(spark, *overrides),
        registry_df,
    )


def count_rows_read(plans):
    counts = (
        scan.metrics["number of output rows"] or "0" for scan in plans.named("Scan")
    )
    return sum(int(count.replace(",", "")) for count in counts)


@pytest.mark.parametrize(("limit", "passes"), [("1m", 1), ("64", 2)])
@pytest.mark.parametrize("null_safe", [False, True])
def test_upsert_handles_null_and_duplicate_keys(
    spark, tmp_path, limit, passes, null_safe
):
    df = spark.range(40_000).select(
        F.nullif(F.col("id") % 4, F.lit(0)).alias("key"), "id"
    )
    store = TableStore(spark, str(tmp_path)).publish(
        {"t": df}, {"t": "coalesce(key, 0) % 2"}
    )
    keys_df = spark.createDataFrame([(None,), (1,), (1,), (9,)], "key bigint")
    settings = {"spark.sql.autoBroadcastJoinThreshold": limit}
    with configured(spark, settings), executed(
        spark
    ) as plans, store.transaction() as txn:
        txn.upsert(
            "t", keys_df.withColumn("id", F.lit(-1)), keys_df, null_safe=null_safe
        )
    counts = dict(store.read("t").groupBy("key").count().collect())
    assert counts == {
        None: 1 if null_safe else 10_001,
        1: 2,
        2: 10_000,
        3: 10_000,
        9: 1,
    }
    assert len(plans.scans("struct<key:bigint,id:bigint>")) == passes


def test_follow_staging_scans_line_contents_once(spark, tmp_path):
    # Synthetic lines: a duplicate, a null file name, and an unregistered file with no valid lines.
    edge_cases = [{}, {"row_pos": 0, "row_id": "1"}, {"file_name": None}]
    edge_cases.append({"file_name": "b.csv", "profit": None})
    marts = TableStore(spark, str(tmp_path / "marts"))
    first_staging = stage(spark, tmp_path / "first", ["a.csv"], *edge_cases)
    new_lines = [
        {"file_name": "c.csv", "order_date": "soon"},
        {"file_name": "unregistered.csv"},
    ]
    second_staging = stage(
        spark, tmp_path / "second", ["a.csv", "c.csv"], *edge_cases, *new_lines
    )
    with executed(spark) as plans:
        follow_staging(marts, first_staging)
        follow_staging(marts, second_staging)

    fact_df = marts.read(SALES.name).select("file_name", "load_run", "date_id")
    assert_same_rows(fact_df, [("a.csv", 1, 1), ("c.csv", 2, 2)])
    files_df = marts.read(PROCESSED_FILES).select("file_name", "load_run")
    assert_same_rows(files_df, [(None, 1), ("a.csv", 1), ("b.csv", 1), ("c.csv", 2)])
    file_name_and_content_scans = 2
    assert len(plans.scans(f"first/{LINES}/")) == file_name_and_content_scans
    assert len(plans.scans(f"second/{LINES}/")) == 1


def test_incremental_refresh_scans_file_names_and_contents_once_each(spark, tmp_path):
    # Synthetic lines: dated and undated duplicates across runs, and files that add no fact rows.
    dated = {"row_id": "1"}
    undated = {"row_id": "2", "order_date": "soon"}
    initial_lines = [{"file_name": "z.csv", **line} for line in (dated, undated)]
    new_lines = [
        dated,
        undated,
        {},
        {"file_name": None},
        {"file_name": "b.csv", "order_id": None},
    ]
    lines_df = write_dataset(
        create_order_lines_df(spark, *initial_lines, *new_lines),
        str(tmp_path),
        "delivered",
    )
    marts = TableStore(spark, str(tmp_path / "marts"))
    refresh_marts(marts, lines_df.filter(F.col("file_name") == "z.csv"))
    with executed(spark) as plans:
        refresh_marts(marts, lines_df)

    fact_df = marts.read(SALES.name).select("file_name", "row_pos", "load_run")
    assert_same_rows(fact_df, [("z.csv", 0, 1), ("z.csv", 1, 1), ("a.csv", 4, 2)])
    files_df = marts.read(PROCESSED_FILES).select("file_name", "load_run")
    assert_same_rows(files_df, [("z.csv", 1), ("a.csv", 2), (None, 2), ("b.csv", 2)])
    file_name_and_content_scans = 2
    assert len(plans.scans("/delivered")) == file_name_and_content_scans
    assert (
        sum(LOADED_LINES in write.description for write in plans.named("InsertInto"))
        == 1
    )


def test_merge_scans_only_invalid_lines_for_type_violations_and_orphans(
    spark, empty_data, tmp_path
):
    # Synthetic lines with null IDs and with values that are too long or non-numeric.
    invalid_df = create_order_lines_df(
        spark,
        {"order_id": "1", "customer_name": "x" * 101},
        *[{"order_id": "2", "customer_id": "21", "segment": "x" * 51, "row_pos": 1}]
        * 2,
        {"order_id": "3", "customer_id": None, "product_id": None},
        {"order_id": "4", "postal_code": "99999", "region": "x" * 51},
        {"order_id": "O-5"},
        {"order_id": None, "state": None, "ship_date": None},
    )
    valid_count = 5000
    valid_df = (
        spark.range(valid_count)
        .crossJoin(create_order_lines_df(spark, {"file_name": "b.csv"}))
        .drop("id")
    )
    store = TableStore(spark, str(tmp_path))
    merge.initialize_warehouse(store, schema.read_tables(spark, empty_data))
    with executed(spark) as plans:
        merge.merge_warehouse(store, cast_columns(invalid_df.unionByName(valid_df)))

    sales_counts_df = (
        store.read(schema.SALES.name).groupBy("order_id", "geography_id").count()
    )
    assert_same_rows(sales_counts_df, [(1, 1, 1), (None, 3, 1), (10, 1, valid_count)])
    assert_same_rows(
        store.read(merge.QUARANTINED_SALES).select("order_id", "absent_parents"),
        [(2, ["dw_customers"])] * 2
        + [(3, ["dw_customers", "dw_products"]), (4, ["dw_geographies"])],
    )
    assert_same_rows(
        store.read(merge.TYPE_VIOLATIONS).groupBy("table_name").count(),
        [("dw_customers", 3), ("dw_geographies", 1), ("dw_sales", 1)],
    )
    assert count_rows_read(plans) < 12 * valid_count


def test_merge_quarantines_sale_when_existing_geography_has_null_key(
    spark, empty_data, tmp_path
):
    tables = schema.read_tables(spark, empty_data)
    null_key_rows = [(None, "United States", "Astate", "Aville", "01234", None)]
    geographies_df = spark.createDataFrame(
        null_key_rows, tables[schema.GEOGRAPHIES].schema
    )
    store = TableStore(spark, str(tmp_path))
    merge.initialize_warehouse(store, {**tables, schema.GEOGRAPHIES: geographies_df})
    lines_df = create_order_lines_df(
        spark, {}, {"order_id": "11", "postal_code": "99999"}
    )
    merge.merge_warehouse(store, cast_columns(lines_df))
    quarantined_df = store.read(merge.QUARANTINED_SALES).select(
        "order_id", "absent_parents"
    )
    assert_same_rows(quarantined_df, [(10, ["dw_geographies"])])
    assert_same_rows(
        store.read(schema.SALES.name).select("order_id", "geography_id"), [(11, 1)]
    )
