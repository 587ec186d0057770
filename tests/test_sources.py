"""Tests comparing the readers with Python's csv module. The malformed files are synthetic."""

import json
import os
import random

import pytest
from martwright.sources import queries
from martwright.sources.quarantine import find_malformed_lines
from martwright.sources.records import WHOLE_FILE_SETTING
from tests.helpers import assert_same_rows, configured, write_files

SMALL_BLOCK_CONF = {
    WHOLE_FILE_SETTING: "0",
    "spark.sql.files.maxPartitionBytes": "97",
    "spark.sql.files.maxPartitionNum": "4",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}
parametrize_read_modes = pytest.mark.parametrize(
    "settings", [{}, SMALL_BLOCK_CONF], ids=["whole", "in_blocks"]
)


def generate_random_files(count, seed):
    """Generate short fuzz files from characters that are significant to a CSV parser."""
    rng = random.Random(seed)
    tokens = [
        '"',
        '"',
        '""',
        "|",
        "\n",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "a",
        "é",
        "NA",
        "　",
    ]
    headers = [
        "Sales|Note|City|Sales|State\n",
        '"City"|"a\nb"|Profit|x|y\r\n',
        "﻿City|b\r",
        "",
    ]
    return {
        f"{index}.csv": (
            rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(40)))
        ).encode()
        for index in range(count)
    }


def generate_long_quoted_file(line_ending, seed):
    """Generate a valid file whose quoted fields span blocks and embed delimiters and newlines."""
    rng = random.Random(seed)

    def generate_field():
        text = "".join(
            rng.choices(['""', "|", line_ending, "ab", " "], k=rng.randrange(120))
        )
        return rng.choice([f'"{text}"', 'plain 5"', ""])

    records = ("|".join(generate_field() for _ in range(3)) for _ in range(25))
    return line_ending.join(["City|State|Sales", *records]).encode()


@parametrize_read_modes
def test_quarantine_preserves_byte_order_mark(spark, tmp_path, settings):
    files = {"marked.csv": b"\xef\xbb\xbfa\xe9\n\xff\n", "plain.csv": b"\xe9\n"}
    with configured(spark, settings):
        lines = find_malformed_lines(spark, write_files(tmp_path, files)).collect()
    assert {row.line for row in lines} == {b"\xef\xbb\xbfa\xe9", b"\xff", b"\xe9"}


@parametrize_read_modes
def test_quarantine_preserves_raw_bytes_of_malformed_lines(spark, tmp_path, settings):
    content = b"a|b\r\n" + b"1|2\n" * 50 + b'\n "1|2"|3 \r\xe9|2|3\nshort'
    with configured(spark, settings):
        lines = find_malformed_lines(
            spark, write_files(tmp_path, {"a.csv": content})
        ).collect()
    assert_same_rows(
        lines,
        [
            ("a.csv", 53, "too_wide", 3, 2, b' "1|2"|3 '),
            ("a.csv", 54, "undecodable", 3, 2, b"\xe9|2|3"),
        ],
    )
