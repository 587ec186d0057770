"""Tests for benchmark decontamination using synthetic questions and documents."""

import pytest

from martwright.llm import decontamination
from martwright.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.helpers import LARGE_DATA_CONF, configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    mutate_text,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)

format_question = (
    "{} walks {} {} to the old mill and {} walks {} {} to the same place. "
    "How much further does {} have to walk than the other?"
).format
ORIGINAL_QUESTION = format_question("Alice", 12, "miles", "Bob", 7, "miles", "Alice")
VARIANT_QUESTION = format_question(
    "Émile", "1,250.5", "km", "Zoe", "nine", "km", "Émile"
)
PASSAGE = generate_text(50, "item")
SHORT = generate_text(9, "short item")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, SHORT),
    (4, "too short"),
    (5, None),
    (6, ""),
]

# (text, expected leaked item IDs, expected reparameterised flag)
CASES = [
    (ORIGINAL_QUESTION, [1], False),
    (ORIGINAL_QUESTION, [1], False),
    (f"{generate_text(30, 1)} {VARIANT_QUESTION} {generate_text(30, 2)}", [1], True),
    (ORIGINAL_QUESTION.upper().replace(" ", " |\n"), [1], False),
    (ORIGINAL_QUESTION.lower(), [1], False),
    (format_question("Carl", 3, "km", "Dora", 2, "km", "Edna"), [], False),
    (format_question("Carl", 3, "km", "Carl", 2, "km", "Carl"), [], False),
    (format_question("Carl", 3, "km", "Dora", 2, "hours", "Carl"), [], False),
    (format_question("Alice", 12, "miles", "Bob", 7, "miles", "Edna"), [1], True),
    (f"{generate_text(80_000, 3)} {PASSAGE}. {ORIGINAL_QUESTION}", [1, 2], False),
    (mutate_text(PASSAGE, 2, 1), [2], False),
    (" ".join(PASSAGE.split()[10:23]), [2], False),
    (" ".join(PASSAGE.split()[10:22]), [], False),
    (f"{generate_text(5, 4)} {SHORT}", [3], False),
    ("too short", [], False),
    (generate_text(300, 5), [], False),
    *((text, [], False) for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def items(spark):
    return with_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def documents(spark):
    ids = [None, None, *[7] * (len(CASES) - 2)]
    return with_conflicting_columns(
        create_documents_df(spark, [text for text, _, _ in CASES], ids)
    )


@pytest.mark.parametrize(
    "settings, broadcast_windows", [({}, 1000), (LARGE_DATA_CONF, 0)]
)
def test_flags_contaminated_documents(
    spark, monkeypatch, documents, items, settings, broadcast_windows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    with configured(spark, settings):
        rows = collect_in_input_order(flag_contaminated(documents, items))
    assert [(row.item_ids, row.reparameterised) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert all(row.contaminated == bool(row.item_ids) for row in rows)
    assert_columns_preserved(rows)


def test_find_leaks_reports_position_and_changed_slots(spark, items):
    (leak,) = find_leaks(
        create_documents_df(spark, [f"{generate_text(30, 1)} {VARIANT_QUESTION}"]),
        items,
    ).collect()
    assert (leak.item_id, leak.first_word, leak.changed_slots) == (1, 30, 7)
    assert leak.matched_words == leak.item_words == len(ORIGINAL_QUESTION.split())


def test_drops_contaminated_documents(documents, items):
    clean_df = drop_contaminated(documents, items)
    assert clean_df.columns == documents.columns
    expected_indices = [
        index for index, (_, item_ids, _) in enumerate(CASES) if not item_ids
    ]
    assert sorted(row.place for row in clean_df.collect()) == expected_indices


def test_flags_contamination_when_item_id_is_null(spark):
    null_id_items_df = spark.createDataFrame(
        [(None, PASSAGE)], "item_id long, text string"
    )
    (row,) = flag_contaminated(
        create_documents_df(spark, [PASSAGE]), null_id_items_df
    ).collect()
    assert row.contaminated and row.item_ids == []


def test_handles_empty_inputs(spark, items):
    assert flag_contaminated(create_documents_df(spark, []), items).collect() == []
    assert (
        not flag_contaminated(
            create_documents_df(spark, [ORIGINAL_QUESTION]), items.limit(0)
        )
        .first()
        .contaminated
    )
