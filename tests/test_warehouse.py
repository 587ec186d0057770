"""Tests for the warehouse's declared column types and its load and merge invariants."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from martwright.cleansing.steps import clean_strict
from martwright.errors import InputError
from martwright.sources.tables import order_lines
from martwright.storage.store import TableStore
from martwright.warehouse import integrity, merge, queries, schema
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.conform import conform_rows
from tests.helpers import assert_same_rows, connect_duckdb, create_order_lines_df

MAX_TEXT_LENGTHS = {"customer_name": 100, "product_name": 100, "postal_code": 20}


def get_expected_catalog(data_dir):
    """Yield the expected catalog row for each column, derived only from the stored tables."""
    conn = connect_duckdb(data_dir)
    table_names = [
        name for (name,) in conn.sql("SHOW TABLES").fetchall() if name.startswith("dw_")
    ]
    table_schemas = {
        name: [row[:2] for row in conn.sql(f"DESCRIBE {name}").fetchall()]
        for name in table_names
    }
    table_by_primary_key = {
        columns[0][0]: name for name, columns in table_schemas.items()
    }
    for name, columns in table_schemas.items():
        max_lengths = {
            c: MAX_TEXT_LENGTHS.get(c, 50) for c, dtype in columns if dtype == "VARCHAR"
        }
        length_predicate = (
            " AND ".join(
                f"ifnull(length({c}), 0) <= {n}" for c, n in max_lengths.items()
            )
            or "true"
        )
        for ordinal, (column, dtype) in enumerate(columns, start=1):
            [(non_null_count,)] = conn.sql(
                f"SELECT count({column}) FROM {name} WHERE {length_predicate}"
            ).fetchall()
            declared_type = (
                f"varchar({max_lengths[column]})"
                if column in max_lengths
                else dtype.lower()
            )
            yield (
                "transaction" if name == "dw_sales" else "master",
                *(
                    name,
                    column,
                    ordinal,
                    declared_type.replace("integer", "int"),
                    ordinal == 1,
                ),
                table_by_primary_key.get(column) if ordinal > 1 else None,
                non_null_count,
            )


def test_warehouse_create(spark, awkward_data):
    assert_same_rows(
        queries.warehouse_create(spark, awkward_data),
        get_expected_catalog(awkward_data),
    )


def test_create_and_load_are_idempotent(spark, awkward_data, tmp_path):
    tables = schema.read_tables(spark, awkward_data)
    for _ in range(2):
        warehouse = (
            Warehouse(spark, "twice", str(tmp_path / "it's here")).create().load(tables)
        )
    summary = warehouse.load_summary().collect()
    source_counts = {table.name: df.count() for table, df in tables.items()}
    assert {
        r.table_name: r.loaded_rows + r.rejected_rows for r in summary
    } == source_counts
    assert spark.catalog.listTables("twice_staging") == []


def test_warehouse_rejects_invalid_prefix(spark, tmp_path):
    with pytest.raises(InputError):
        Warehouse(spark, "a; DROP", str(tmp_path))


def test_amounts_round_half_up_from_shortest_decimal_representation(spark):
    integer_parts = [f"{sign}{7**power}" for sign in "+-" for power in range(10)]
    amount_strings = [
        f"{integer_part}.{cents:02d}5"
        for integer_part in integer_parts
        for cents in range(100)
    ]
    df = spark.createDataFrame(
        [(text, float(text)) for text in amount_strings], "id string, amount double"
    )
    table = schema.Table("amounts", {"id": "varchar(20)", "amount": "decimal(10,2)"})
    expected = [
        (text, Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for text in amount_strings
    ]
    assert_same_rows(conform_rows(df, table), expected)


def test_enforce_keys_resolves_all_violations_except_duplicate_sales_keys(
    spark, medium_data, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    integrity.enforce_keys(schema.read_tables(spark, medium_data), store)
    published_tables = {table: store.read(table.name) for table in schema.TABLES}
    assert store.version == 1
    assert integrity.foreign_key_violations(published_tables).isEmpty()
    violations_df = integrity.primary_key_violations(published_tables).select(
        "table_name", "problem"
    )
    assert_same_rows(violations_df.distinct(), [("dw_sales", "duplicate_key")])


@pytest.mark.parametrize(
    ("apply", "tables"),
    [
        (merge.merge_customers, (schema.CUSTOMERS, schema.SEGMENTS)),
        (
            merge.merge_products,
            (schema.PRODUCTS, schema.SUB_CATEGORIES, schema.CATEGORIES),
        ),
        (merge.merge_geographies, (schema.GEOGRAPHIES,)),
        (merge.merge_sales, (schema.SALES, schema.DATES, schema.GEOGRAPHIES)),
    ],
)
def test_merge_is_idempotent(spark, awkward_data, tmp_path, apply, tables):
    def snapshot_tables():
        store = TableStore(spark, str(tmp_path))
        return [sorted(map(repr, store.read(table.name).collect())) for table in tables]

    store = TableStore(spark, str(tmp_path))
    store.publish({table.name: table.read(spark, awkward_data) for table in tables})
    clean_df = clean_strict(order_lines(spark, awkward_data))
    initial_snapshot = snapshot_tables()
    apply(store, clean_df)
    merged_snapshot = snapshot_tables()
    apply(store, clean_df)
    assert all(
        after != before for after, before in zip(merged_snapshot, initial_snapshot)
    )
    assert snapshot_tables() == merged_snapshot


def test_merge_warehouse_adds_no_orphan_rows(spark, awkward_data, tmp_path):
    def snapshot_tables():
        return [
            sorted(map(repr, df.collect()))
            for df in merge.read_stored_tables(store).values()
        ]

    def get_orphan_counts(audit_table):
        return {row[:-1]: row.orphan_rows for row in store.read(audit_table).collect()}

    store = TableStore(spark, str(tmp_path))
    merge.initialize_warehouse(store, schema.read_tables(spark, awkward_data))
    clean_df = clean_strict(order_lines(spark, awkward_data))
    merge.merge_warehouse(store, clean_df)
    orphans_before = get_orphan_counts(merge.AUDIT_BEFORE)
    orphans_after = get_orphan_counts(merge.AUDIT_AFTER)
    merged_snapshot = snapshot_tables()
    assert store.version == 2 and all(
        count <= orphans_before.get(key, 0) for key, count in orphans_after.items()
    )
    assert (
        store.read(merge.QUARANTINED_SALES).count()
        and store.read(merge.TYPE_VIOLATIONS).count()
    )

    merge.merge_warehouse(store, clean_df)
    assert snapshot_tables() == merged_snapshot


def test_merge_into_empty_warehouse_inserts_all_parent_rows(
    spark, empty_data, tmp_path
):
    null_attributes = dict.fromkeys(["segment", "sub_category", "region", "city"])
    lines_df = create_order_lines_df(
        spark,
        {"city": None, "category": None},
        {"order_id": "11", "city": "Bville", "region": "South"},
        {
            **null_attributes,
            "order_id": "12",
            "customer_id": "21",
            "product_id": "31",
            "postal_code": "22222",
        },
        {"order_id": "13", "city": "x" * 51, "postal_code": "33333"},
    )
    store = merge.initialize_warehouse(
        TableStore(spark, str(tmp_path)), schema.read_tables(spark, empty_data)
    )
    merge.merge_warehouse(store, clean_strict(lines_df))

    tables = merge.read_stored_tables(store)
    geographies_df = tables[schema.GEOGRAPHIES].select(
        "geography_id", "city", "region_id"
    )
    assert_same_rows(geographies_df, [(1, "Bville", 1), (2, None, 0)])
    assert_same_rows(tables[schema.REGIONS], [(0, None), (1, "North"), (2, "South")])
    assert_same_rows(
        tables[schema.SUB_CATEGORIES], [(0, None, None), (1, "Writing", 0)]
    )
    assert_same_rows(tables[schema.CATEGORIES], [(0, None), (1, "Stationery")])
    quarantined_df = store.read(merge.QUARANTINED_SALES).select(
        "order_id", "absent_parents"
    )
    assert_same_rows(quarantined_df, [(13, ["dw_geographies"])])
    assert store.read(merge.AUDIT_AFTER).isEmpty()
