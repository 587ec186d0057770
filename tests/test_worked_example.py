"""Test both jobs on fifteen synthetic order lines against manually calculated results."""

import pytest

from martwright.cleansing.steps import (
    clean_basic,
    clean_strict,
    drop_invalid,
    cast_columns,
)
from martwright.errors import InputError
from martwright.layout import HEADERS
from martwright.marts import model
from martwright.marts.export import STATISTICS
from martwright.plans.mart_job import run_mart_job
from martwright.quality.inspection import Inspection
from tests.helpers import (
    assert_same_rows,
    create_order_lines_df,
    create_file_registry_df,
    write_files,
)

ANN = "Std|C1|Ann|Consumer|United States"
BO = "Std|C2|Bo|Corporate|United States"
AUSTIN = "Austin|Texas|73301|Central"
BOSTON = "Boston|Massachusetts|02108|East"
STOOL = "P1|Furniture|Chairs|Stool"
DESK = "P2|Furniture|Tables|Desk"
PHONE = "P3|Tech|Phones|Handset"
ANN_IN_RENO = "Std|C9|Ann|Home Office|Reno|Nevada|89501|West"

FILE_A = f"""{"|".join(HEADERS)}
1|O1|2020-01-05|2020-01-08|{ANN}|{AUSTIN}|{STOOL}|100|2|0|20
1|O1|2020-01-05|2020-01-08|{ANN}|{AUSTIN}|{STOOL}|100|2|0|20
2|O1|2020-01-05|2020-01-08|{ANN}|Manor|Texas|73301|Central|{DESK}|50|1|1|0
3|O2|2020-02-01|2020-02-02|{BO}|Salem|Oregon|97301|West|{STOOL}|0|0|0|0
4|O3|2020-02-03|2020-02-03|Std|C3|Bo|Corporate|USA|Salem|Oregon|97301-1234|West|{PHONE}|-5|1|1.5|1
5|O4|2020-03-10|2020-03-01|{BO}|{AUSTIN}|{STOOL}|10|1|0|1
6|O5|2020-03-11|2020-03-12|Std|C4||Consumer|United States|{BOSTON}|{STOOL} II|30|3|0.2|3
7|O6|bad|2020-04-02|{ANN}|{BOSTON}|{PHONE}|40|1|0|4
8|O7|2020-04-05|2020-04-06|{ANN}|Austin|Texas|7330|Central|{STOOL}|10|1|0|2
9|O8|2020-04-07|2020-04-08|{ANN}|{BOSTON}|{STOOL}||1|0|1
10|O9|2020-04-09|2020-04-10|{ANN}|{AUSTIN}|{STOOL}|10|1|0|
11|O10|2020-04-11|2020-04-12|{ANN}|{AUSTIN}|{STOOL}|10|1|0|-3
"""
FILE_B = f"""{"|".join(header for header in HEADERS if header != "Country")}
12|O11|2020-05-01|2020-05-02|{ANN_IN_RENO}|{PHONE}|70|1|0|7
13|O11|2020-05-01|2020-05-02|{ANN_IN_RENO}|{DESK}|80|1|0|8
14|O12|2020-05-03|2020-05-04|{ANN_IN_RENO}|{DESK}|80|1|0|-8
"""


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    files = {
        "a.csv": FILE_A.encode(),
        "b.csv": FILE_B.encode(),
        "c.csv": b"",
        "notes.txt": b"hi",
    }
    return write_files(tmp_path_factory.mktemp("inbox"), files)


def places(rows):
    positions = sorted((row.file_name, row.row_pos) for row in rows)
    return " ".join(f"{file_name[0]}{row_pos}" for file_name, row_pos in positions)


def test_mart_job_exports_expected_results(spark, inbox, tmp_path):
    run_mart_job(spark, inbox, str(tmp_path))
    assert_same_rows(
        STATISTICS.read(spark, str(tmp_path)),
        [
            ("Customer_Dimension", 4, 4, None),
            ("Product_Dimension", 4, 3, None),
            ("Geography_Dimension", 5, 4, None),
            ("Time_Dimension", 6, 6, None),
            ("Segment_Dimension", 3, 3, None),
            ("Product_Category_Dimension", 3, 2, None),
            ("Region_Dimension", 3, 3, None),
            ("Sales_Fact", 10, 6, 6),
        ],
    )
    regions_df = model.REGIONS.export.read(spark, str(tmp_path))
    assert_same_rows(regions_df, [("Central", 1), ("West", 2), ("East", 3)])
    fact_rows = model.SALES.export.read(spark, str(tmp_path)).collect()
    assert sum(row.sales or 0 for row in fact_rows) == 515


def test_rules_skip_files_missing_required_columns(spark):
    headers_without_quantity = [header for header in HEADERS if header != "Quantity"]
    registry_df = create_file_registry_df(spark, {"a.csv": headers_without_quantity})
    lines_df = create_order_lines_df(
        spark, {"sales": "-1"}, {"sales": "-1", "file_name": "unlisted.csv"}
    )
    findings_df = Inspection(lines_df, registry_df).findings()
    assert_same_rows(findings_df, [("unlisted.csv", 1, "Negative Sales Values")])


def test_drop_invalid_applies_only_selected_rules(spark):
    overrides = (
        {"sales": "0", "quantity": "0"},
        {"ship_date": "1/1/2020"},
        {"profit": "NaN"},
    )
    typed_df = cast_columns(create_order_lines_df(spark, *overrides))
    assert places(drop_invalid(typed_df, ["early_shipment"]).collect()) == "a0 a2"
    amount_rules = ["zero_sales_quantity", "negative_profit"]
    assert places(drop_invalid(typed_df, amount_rules).collect()) == "a1 a2"


def test_clean_strict_error_lists_missing_columns(spark):
    with pytest.raises(InputError, match="postal_code, profit"):
        clean_strict(create_order_lines_df(spark, {}).drop("profit", "postal_code"))
