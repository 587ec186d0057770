"""Helpers for generating synthetic documents and checking operator output."""

import random

from pyspark.sql import functions as F

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = """row id_hash text_hash digest node root size spans kept cut anchor content words
    template hash position items names fits key number shard vector _salt odd.name""".split()

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\n",
    "one",
    "One",
    "é\u00a0ü \U0001f600",
    "\0",
    "a\x1cb\x85c",
]


def generate_text(num_words, seed, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocabulary)) for _ in range(num_words))


def mutate_text(text, num_replacements, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = _word(rng.randrange(6))
    return " ".join(words)


def create_documents_df(spark, texts, ids=None):
    """Create a DataFrame of ``doc_id``, ``text`` and ``place``, the index used to restore input order."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, range(len(texts)))
    return spark.createDataFrame(list(rows), "doc_id long, text string, place int")


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_in_input_order(df):
    """Collect rows in input order, asserting that ``place`` runs from 0 without gaps or duplicates."""
    rows = sorted(df.collect(), key=lambda row: row.place)
    assert [row.place for row in rows] == list(range(len(rows)))
    return rows


def assert_columns_preserved(rows, *overwritten_columns):
    for name in set(CONFLICTING_COLUMN_NAMES) - set(overwritten_columns):
        assert {row[name] for row in rows} == {name}


def _word(word_id):
    return "".join("bacedifogu"[int(digit)] for digit in str(word_id)) + "é" * (
        word_id % 7 == 0
    )
