"""Tests for byte- and word-level substring deduplication against brute-force window counts."""

import pytest

from martwright.llm import passages
from martwright.llm.substring_dedup import remove_repeated_words
from martwright.llm.suffix_array_dedup import remove_repeated_bytes
from tests.helpers import LARGE_DATA_CONF, configured
from tests.llm.brute_force import compute_repeat_masks, find_flagged_spans, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    mutate_text,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(70, "passage")
LINE = generate_text(25, "line")
TEXTS = [
    *[generate_text(60, "repeated row")] * 2,
    generate_text(80, "same id") + " " + PASSAGE,
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(20 + n, n)} {PASSAGE}\n{generate_text(30, -n - 1)}"
        for n in range(8)
    ),
    *(
        f"{generate_text(40, n + 100)}\n{LINE}\n{generate_text(40, n % 9 + 200)}"
        for n in range(12)
    ),
    *(mutate_text(generate_text(200, "near"), 2, n) for n in range(4)),
    PASSAGE.replace(" ", " \t\r\n"),
    f"{generate_text(50, 'own')} {generate_text(9, 'gap')} {generate_text(50, 'own')}",
    *("z" * 200, "y" * 201, "xw" * 700, "ho " * 35, "ha " * 36),
    # The two slices would form a duplicate if concatenated, but matches don't span documents.
    *(
        generate_text(40, "whole"),
        generate_text(40, "whole")[:100],
        generate_text(40, "whole")[100:],
    ),
    *(
        "ä" + "q" * 3 + generate_text(45, "cut") + "é",
        "Ĥ" + "q" * 3 + generate_text(45, "cut") + "è",
    ),
    f"{generate_text(30_000, 'long')} {PASSAGE} {generate_text(40_000, 'longer')}",
]
IDS = [7, 7, 7, None, None, *range(5, len(TEXTS) - 1), None]
SMALL_SHARD_OPTIONS = {"shard_bytes": 2000, "max_pieces_per_anchor": 3}


@pytest.fixture(scope="module")
def documents(spark):
    return with_conflicting_columns(create_documents_df(spark, TEXTS, IDS))


@pytest.mark.parametrize(
    "settings, options", [({}, {}), (LARGE_DATA_CONF, SMALL_SHARD_OPTIONS)]
)
def test_byte_dedup_matches_brute_force(spark, documents, settings, options):
    with configured(spark, settings):
        rows = collect_in_input_order(
            remove_repeated_bytes(documents, 200, False, **options)
        )
    encoded_texts = [(text or "").encode() for text in TEXTS]
    for row, content, mask in zip(
        rows, encoded_texts, compute_repeat_masks(encoded_texts, 200)
    ):
        assert row.removed_spans == find_flagged_spans(mask) and row.n_removed == sum(
            mask
        )
        assert row.text == bytes(
            byte for byte, is_repeat in zip(content, mask) if not is_repeat
        )
    assert [row.doc_id for row in rows] == IDS
    assert_columns_preserved(rows)


@pytest.mark.parametrize(
    "settings, options",
    [
        ({}, {}),
        ({}, {"broadcast_bytes": 0}),
        (LARGE_DATA_CONF, {"broadcast_bytes": 3000, **SMALL_SHARD_OPTIONS}),
    ],
)
def test_word_dedup_matches_brute_force(spark, documents, settings, options):
    with configured(spark, settings):
        rows = collect_in_input_order(remove_repeated_words(documents, 35, **options))
    tokenized = [tuple(split_words(text)) for text in TEXTS]
    for row, text, words, mask in zip(
        rows, TEXTS, tokenized, compute_repeat_masks(tokenized, 35)
    ):
        assert row.removed_spans == find_flagged_spans(mask) and row.n_removed == sum(
            mask
        )
        assert split_words(row.text) == [
            word for word, is_repeat in zip(words, mask) if not is_repeat
        ]
        assert any(mask) or row.text == text
    assert_columns_preserved(rows)


def test_byte_dedup_removes_partial_utf8_characters(spark):
    texts = ["<ä shared é>", "[Ĥ shared è]", None, ""]
    rows = collect_in_input_order(
        remove_repeated_bytes(create_documents_df(spark, texts), min_bytes=6)
    )
    assert [(row.text, row.n_removed) for row in rows] == [
        ("<>", 10),
        ("[]", 10),
        (None, 0),
        ("", 0),
    ]


def test_shared_segments_respect_max_per_anchor(spark):
    texts = [
        f"{generate_text(40, n)} {LINE} {generate_text(40, -n - 1)}" for n in range(60)
    ] + [PASSAGE] * 60
    segments = passages.find_shared_segments(
        create_documents_df(spark, texts), passages.WORDS, 35, max_per_anchor=5
    )
    assert (
        segments.distinct.groupBy("anchor").count().agg({"count": "max"}).first()[0]
        <= 5
    )
    assert segments.distinct.agg({"copies": "max"}).first()[0] == 60


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_empty_result(spark, remove):
    result_df = remove(create_documents_df(spark, []))
    assert result_df.columns == [
        "doc_id",
        "text",
        "place",
        "removed_spans",
        "n_removed",
    ]
    assert result_df.collect() == []
