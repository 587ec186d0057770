"""Tests for the command-line interface."""

import json

import pytest

from martwright.cli import main
from martwright.marts.model import SALES
from martwright.sources.tables import LINES, order_lines
from martwright.storage.store import TableStore
from tests.helpers import make_order_file, write_files

pytestmark = pytest.mark.usefixtures("spark")


def test_quality_accepts_custom_separator_and_date_format(tmp_path, capsys):
    content = make_order_file(
        {"order_date": "31.01.2022", "ship_date": "01.02.2022", "profit": "-1"}
    )
    input_dir = write_files(tmp_path / "in", {"a.csv": content.replace(b"|", b";")})
    options = [
        "--separator",
        ";",
        "--date-format",
        "dd.MM.yyyy",
        "--compare-parsed-dates",
    ]
    assert main(["quality", input_dir, str(tmp_path / "out"), *options]) == 0
    stdout = capsys.readouterr().out
    assert "Negative Profit Values" in stdout
    assert "Invalid Data Formats" not in stdout and "Mismatched" not in stdout


def test_refresh_loads_new_and_corrected_files_into_marts(spark, tmp_path):
    staging_dir = str(tmp_path / "staging")
    marts_dir = str(tmp_path / "marts")
    for lines, expected_sales in [
        ([{}, {"profit": "-1"}], [100]),
        ([{"sales": "7"}, {"sales": "8"}], [7, 8]),
    ]:
        input_dir = write_files(tmp_path / "in", {"a.csv": make_order_file(*lines)})
        assert main(["stage", input_dir, staging_dir]) == 0
        assert main(["refresh", staging_dir, marts_dir]) == 0
        assert (
            sorted(
                r.sales for r in TableStore(spark, marts_dir).read(SALES.name).collect()
            )
            == expected_sales
        )


def test_merge_loads_staged_files_into_warehouse(spark, awkward_data, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": make_order_file({"order_id": "777"})}
    )
    staging_dir = str(tmp_path / "staging")
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["stage", input_dir, staging_dir]) == 0
    assert (
        main(["merge", staging_dir, warehouse_dir, "--start-from", awkward_data]) == 0
    )
    assert (
        TableStore(spark, warehouse_dir)
        .read("dw_sales")
        .filter("order_id = 777")
        .count()
        == 1
    )


def test_watch_resumes_after_write_by_another_job(spark, tmp_path):
    staging_dir = str(tmp_path / "staging")
    for name in ("a.csv", "b.csv"):
        assert (
            main(
                [
                    "watch",
                    write_files(tmp_path / "in", {name: make_order_file({})}),
                    staging_dir,
                ]
            )
            == 0
        )
        store = TableStore(spark, staging_dir)
        store.publish({LINES: store.read(LINES)})
    assert sorted(row.file_name for row in store.read(LINES).collect()) == [
        "a.csv",
        "b.csv",
    ]


def test_check_loads_rules_from_file(awkward_data, tmp_path, capsys):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps({"keyed": {"kind": "present", "column": "o_orderkey"}})
    )
    assert main(["check", f"{awkward_data}/orders.parquet", str(rules_path)]) == 0
    assert "|keyed|50|0|" in capsys.readouterr().out.replace(" ", "")


def test_query_writes_result(spark, awkward_data, tmp_path):
    assert (
        main(["query", "missing_columns", awkward_data, "--output", str(tmp_path)]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "missing_columns")).count() == 3


def test_query_writes_auxiliary_tables_to_output_dir(spark, awkward_data, tmp_path):
    assert (
        main(["query", "repair_values", awkward_data, "--output", str(tmp_path)]) == 0
    )
    (repaired_path,) = tmp_path.glob("repairs-*/repaired_lines")
    assert (
        spark.read.parquet(str(repaired_path)).count()
        == order_lines(spark, awkward_data).count()
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["marts", "absent"], "does not exist"),
        (["query", "nothing"], "no query"),
        (["query", "row_findings"], "order_lines.parquet"),
    ],
)
def test_invalid_input_exits_with_error_message(tmp_path, capsys, arguments, message):
    assert main([*arguments, str(tmp_path)]) == 2
    assert message in capsys.readouterr().err
