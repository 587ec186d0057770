"""Check the corpus queries against reference results on full sample datasets."""

import hashlib
import math
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.llm import queries
from martwright.sql_statements import build_statement
from tests.helpers import assert_same_rows, connect_duckdb
from tests.llm import brute_force


@pytest.fixture(scope="module")
def table(small_data):
    def read_columns(name, *columns):
        arrow_table = pq.read_table(Path(small_data) / f"{name}.parquet")
        return [arrow_table[column].to_pylist() for column in columns]

    return read_columns


@pytest.mark.parametrize("query", [queries.url_filter, queries.substring_dedup])
def test_query_matches_reference_sql(spark, small_data, query):
    result_df = query(spark, small_data)
    expected = connect_duckdb(small_data).sql(build_statement(query.__name__))
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df, expected.fetchall())


def test_suffix_array_dedup(spark, small_data, table):
    ids, texts = table("documents", "doc_id", "text")
    contents = [(text or "").encode() for text in texts]
    expected = []
    for doc_id, content, repeat_mask in zip(
        ids, contents, brute_force.compute_repeat_masks(contents, 200)
    ):
        deduplicated_hash = hashlib.sha256(
            bytes(b for b, is_repeated in zip(content, repeat_mask) if not is_repeated)
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(content),
                sum(repeat_mask),
                len(brute_force.find_flagged_spans(repeat_mask)),
                deduplicated_hash,
            )
        )
    assert_same_rows(queries.suffix_array_dedup(spark, small_data), expected)


def test_jaccard_join(spark, small_data, table):
    ids, texts = table("documents", "doc_id", "text")
    shingle_sets = [brute_force.get_shingles(text) for text in texts]
    component_ids = brute_force.get_component_min_ids(
        ids, brute_force.find_similar_pairs(shingle_sets)
    )
    assert_same_rows(
        queries.jaccard_join(spark, small_data),
        zip(ids, map(len, shingle_sets), component_ids),
    )


def test_decontamination_flags_documents_containing_benchmark_items(
    spark, small_data, table
):
    items = dict(zip(*table("benchmark", "item_id", "text")))
    expected_item_ids = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in zip(*table("documents", "doc_id", "text"))
    }
    rows = queries.benchmark_decontamination(spark, small_data).collect()
    assert (
        any(expected_item_ids.values())
        and {row.doc_id: row.item_ids for row in rows} == expected_item_ids
    )


def test_license_scan_matches_substring_search(spark, small_data, table):
    texts = dict(zip(*table("documents", "doc_id", "text")))
    rows = queries.license_scan(spark, small_data).collect()
    for license_id, phrase in {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
    }.items():
        assert all(
            (license_id in row.licenses) == (phrase in texts[row.doc_id])
            for row in rows
        )
    assert len(rows) == len(texts) and any(row.license for row in rows)


def test_warc_round_trip_returns_every_page(spark, small_data, table):
    expected_sizes = [
        (page_id, len((html or "").encode()))
        for page_id, html in zip(*table("pages", "page_id", "html"))
    ]
    assert_same_rows(
        queries.warc_round_trip(spark, small_data)["page_id", "payload_bytes"],
        expected_sizes,
    )


def test_embedding_dedup_returns_every_vector(spark, small_data, table):
    rows = queries.embedding_dedup(spark, small_data).collect()
    assert sorted(row.vec_id for row in rows) == sorted(*table("embeddings", "vec_id"))
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_quality_classifier_predicts_held_out_labels(spark, medium_data):
    rows = queries.quality_classifier(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    labels = dict(
        connect_duckdb(medium_data).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    for label in (0, 1):
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and labels.get(r.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_packing_is_within_one_sequence_of_lower_bound(spark, medium_data):
    rows = queries.best_fit_packing(spark, medium_data).collect()
    min_sequences = math.ceil(sum(row.length for row in rows) / 4096)
    assert min_sequences <= len({row.sequence_id for row in rows}) <= min_sequences + 1
