"""Tests for the quality classifier on synthetic high- and low-quality text."""

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from martwright.llm import quality_classifier
from martwright.llm.quality_classifier import (
    NgramHasher,
    FtrlConfig,
    QualityModel,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
FEATURES = NgramHasher(bits=16)


def text_of(number):
    """Generate a sample text. Every fourth is low quality, distinguishable only by word order."""
    return generate_text(30, number).replace(
        " ", " of the " if number % 4 else " the of "
    )


@pytest.fixture(scope="module")
def documents(spark):
    return create_documents_df(
        spark, [*map(text_of, range(400)), *EDGE_CASE_TEXTS, text_of(1) * 3000]
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(0, 0), (None, 1), (1, None), (2, 7), (9999, 0), (400, 1)]
    return spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(200)] + edge_cases, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(documents, labels):
    return train_quality_model(
        documents, with_conflicting_columns(labels), features=FEATURES
    )


def test_classifies_held_out_texts_and_scores_edge_cases(documents, model):
    rows = collect_in_input_order(model.score(with_conflicting_columns(documents)))
    assert model.examples == 201
    assert [row.score >= 0.7 for row in rows[200:400]] == [
        n % 4 > 0 for n in range(200, 400)
    ]
    assert all(0 <= row.score <= 1 for row in rows) and rows[-1].score >= 0.7
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert_columns_preserved(rows)


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    monkeypatch, documents, labels
):
    monkeypatch.setattr(quality_classifier, "_EXAMPLES_PER_SHARD", 50)
    baseline_model, repartitioned_model = (
        train_quality_model(df, labels, max_examples=160, features=FEATURES)
        for df in (documents, documents.repartition(7))
    )
    assert 150 < baseline_model.examples <= 160 and np.array_equal(
        baseline_model.weights, repartitioned_model.weights
    )
    rows = collect_in_input_order(baseline_model.score(documents))
    assert [row.score >= 0.7 for row in rows[200:400]] == [
        n % 4 > 0 for n in range(200, 400)
    ]


def test_ftrl_update_matches_per_coordinate_reference():
    ftrl = FtrlConfig(l1=0.05)
    hasher = NgramHasher(bits=6)
    offsets, columns, values = hasher.of([text_of(n).encode() for n in range(20)])
    state = np.zeros((hasher.width, 2))
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i):
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0
            if abs(z[i]) <= ftrl.l1
            else (math.copysign(ftrl.l1, z[i]) - z[i]) / denominator
        )

    for index in range(20):
        row_slice = slice(offsets[index], offsets[index + 1])
        label = int(index % 4 > 0)
        ftrl.update(state, columns[row_slice], values[row_slice], label)
        example = dict(zip(columns[row_slice], values[row_slice]))
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in example.items())))
            - label
        )
        for i, x in example.items():
            sigma = (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / ftrl.alpha
            z[i], n[i] = (
                z[i] + error * x - sigma * compute_weight(i),
                n[i] + (error * x) ** 2,
            )
    assert ftrl.weights(*state.T) == pytest.approx(
        [compute_weight(i) for i in range(hasher.width)]
    )


def test_texts_repeating_different_words_have_similar_features():
    offsets, columns, values = FEATURES.of([b"ba " * 50, b"ce " * 50, b"ce"])
    repeated_ba, repeated_ce, single_ce = (
        dict(zip(columns[a:b], values[a:b])) for a, b in pairwise(offsets)
    )
    assert (
        sum(repeated_ba[column] * repeated_ce.get(column, 0) for column in repeated_ba)
        > 1.99
    )
    assert set(repeated_ba) & set(single_ce) == {FEATURES.width - 1}


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded.features == model.features and np.array_equal(
        loaded.weights, model.weights
    )


def test_untrained_model_scores_one_half_and_handles_empty_input(spark, documents):
    untrained_model = train_quality_model(
        documents, spark.createDataFrame([], LABEL_SCHEMA), features=FEATURES
    )
    assert {row.score for row in untrained_model.score(documents).collect()} == {0.5}
    assert untrained_model.score(create_documents_df(spark, [])).collect() == []
