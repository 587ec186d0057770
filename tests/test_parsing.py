"""Tests for the parsing expressions on individual values."""

from datetime import date

import pytest

from martwright.functions.parsing import parse_date, parse_integer_id, parse_number
from martwright.functions.text import fingerprint
from tests.helpers import configured


def parse_texts(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date(spark, ansi):
    valid = {
        "2022-03-07": date(2022, 3, 7),
        "3/7/2022": date(2022, 3, 7),
        "03/07/2022": date(2022, 3, 7),
        "2/29/2024": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "12/31/9999": date(9999, 12, 31),
        "1582-10-10": date(1582, 10, 10),
        "12/30/2011": date(2011, 12, 30),
    }
    invalid = [
        None,
        "",
        "2022",
        "2022-3-7",
        "2/29/2023",
        "0000-01-01",
        "1/1/0000",
        "13/1/2022",
    ]
    invalid += [
        " 2022-03-07",
        "2022-03-07\n",
        "2022-03-07T10:00",
        "２０２２-03-07",
        "3/7/22",
    ]
    expected = valid | dict.fromkeys(invalid)
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_texts(spark, parse_date, expected) == expected


def test_custom_date_formats_override_defaults(spark):
    expected = {
        "31.01.2022": date(2022, 1, 31),
        "20220105": date(2022, 1, 5),
        "1/5/2022": None,
    }
    assert (
        parse_texts(
            spark, lambda c: parse_date(c, ["dd.MM.yyyy", "yyyyMMdd"]), expected
        )
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number(spark, ansi):
    valid = ["5", "5.", ".5", "+2", "-1.25", " 3\t", "1.2e+03", "1E-3", "007", "1e-999"]
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "1e999",
        "-1e999",
        "NaN",
        "inf",
        "Infinity",
    ]
    invalid += ["1d", "2f", "$5", "1,5", "1 5", "1.2.3", "--1", "0x1p3"]
    invalid += ["5\n", "\r5", "５", "1_0"]
    expected = {text: float(text) for text in valid} | dict.fromkeys(invalid)
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_texts(spark, parse_number, expected) == expected


def test_negative_zero_becomes_zero(spark):
    assert repr(parse_texts(spark, parse_number, ["-0.0"])["-0.0"]) == "0.0"


def test_parse_integer_id(spark):
    expected = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["9" * 19, "", "-3", "7 ", "７"]
    )
    assert parse_texts(spark, parse_integer_id, expected) == expected


def test_fingerprints_do_not_collide_for_similar_rows(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null")]
    pairs += [('a","', ""), ("a", '","')]
    pairs += [
        ("", ""),
        (None, None),
        ("a", "þ"),
        ("a", "\ufffd"),
        ("aÿ", ""),
        ("a", "ÿ"),
    ]
    df = spark.createDataFrame(pairs * 2, "x string, y string")
    assert df.select(fingerprint(["x", "y"])).distinct().count() == len(pairs)
