"""Tests for license detection on synthetic notices and abridged standard licenses."""

import pytest

from martwright.llm.license_scan import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)

PREAMBLE = "Copyright (c) 2020 Made Up. All rights reserved."
GRANT_CLAUSE = "Redistribution and use in source and binary\n * forms, with or without changes, are free:"
SOURCE_CLAUSE = "1. Redistributions of source code must retain the notice."
BINARY_CLAUSE = "2. Redistributions in binary form must reproduce the notice."
NO_ENDORSEMENT_CLAUSE = (
    "3. No name may be used to endorse or promote products derived from this software "
    "without permission."
)
WARRANTY_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
)
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy."
NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies."
GPL = "You can redistribute it and/or modify it under the terms of the GNU General Public License"

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "LICENCED  UNDER THE\n# APACHE LICENCE, VERSION 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        f"{GPL}; either version 2 of the License, or any later one.",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (f"{GPL}.", ["GPL"], "copyleft"),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    ("Released under AGPLv3", ["AGPL-3.0-only"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Shared under a Creative Commons Attribution-ShareAlike licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("This work is in the public domain.", ["Public-Domain"], "public_domain"),
    (
        " ".join(
            [
                PREAMBLE,
                GRANT_CLAUSE,
                SOURCE_CLAUSE,
                BINARY_CLAUSE,
                NO_ENDORSEMENT_CLAUSE,
                WARRANTY_DISCLAIMER,
            ]
        ),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        " ".join(
            [PREAMBLE, GRANT_CLAUSE, SOURCE_CLAUSE, BINARY_CLAUSE, WARRANTY_DISCLAIMER]
        ),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        " ".join([GRANT_CLAUSE, BINARY_CLAUSE, SOURCE_CLAUSE, WARRANTY_DISCLAIMER]),
        [],
        "unknown",
    ),
    (f"{MIT} {NOTICE_CLAUSE}", ["MIT"], "permissive"),
    (f"{MIT} A licence fee is due. {NOTICE_CLAUSE}", [], "unknown"),
    (PREAMBLE, ["All-Rights-Reserved"], "proprietary"),
    (
        "All rights reserved. Licensed under MIT.",
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("They studied at MIT under an Apache scholar.", [], "none"),
    (
        f"{generate_text(100_000, 1)}\nReleased under the ISC license",
        ["ISC"],
        "permissive",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark):
    documents_df = create_documents_df(
        spark, [text for text, _, _ in CASES], [None] * len(CASES)
    )
    return collect_in_input_order(scan_licenses(with_conflicting_columns(documents_df)))


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_and_category(scanned, case):
    assert (
        scanned[case].text,
        scanned[case].licenses,
        scanned[case].category,
    ) == CASES[case]


def test_returns_ordered_sentence_ids_and_preserves_other_columns(scanned):
    sentence_ids_by_text = {row.text: row.sentence_ids for row in scanned}
    assert sentence_ids_by_text[f"{MIT} A licence fee is due. {NOTICE_CLAUSE}"] == [
        "mit_grant",
        "unknown",
        "mit_notice",
    ]
    assert_columns_preserved(scanned)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
