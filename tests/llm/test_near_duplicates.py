"""Check text and embedding near-duplicate detection against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations

import pytest

from martwright.llm import shingles
from martwright.llm.embedding_dedup import link_embeddings
from martwright.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tests.helpers import LARGE_DATA_CONF, configured
from tests.llm.brute_force import (
    cosine_similarity,
    get_component_min_ids,
    get_shingles,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    mutate_text,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, place int"
TEXTS = [
    *[generate_text(30, "repeated row")] * 2,
    generate_text(30, "same id"),
    *EDGE_CASE_TEXTS,
    *(
        "Few Words here",
        "few  words\nHERE",
        "É b c d e",
        "é b c d e",
        "la " * 50,
        "la " * 5,
    ),
    # One pair exactly at the Jaccard threshold, and one just below it.
    *(
        generate_text(7, "tie"),
        generate_text(8, "tie"),
        generate_text(78, "miss"),
        generate_text(103, "miss"),
    ),
    *accumulate(
        range(25),
        lambda text, n: mutate_text(text, 2, n),
        initial=generate_text(90, "chain"),
    ),
    *(mutate_text(generate_text(60, "cloud"), 1 + n % 4, n) for n in range(150)),
    *(
        f"{generate_text(60, 'boilerplate')} {generate_text(n % 20, n)}"
        for n in range(60)
    ),
    *(generate_text(12, n, vocabulary=2) for n in range(150)),
    *(
        generate_text(50_000, "long"),
        mutate_text(generate_text(50_000, "long"), 900, 1),
    ),
]
IDS = [900, 900, 900, None, *random.Random(1).sample(range(800), len(TEXTS) - 5), None]


@pytest.mark.parametrize(
    "settings, block_sets, sampled", [({}, 512, 0.004), (LARGE_DATA_CONF, 16, 0.5)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, settings, block_sets, sampled
):
    monkeypatch.setattr(shingles, "_SAMPLE_SHARE", sampled)
    monkeypatch.setattr(shingles, "_TEXT_BYTES_PER_BUCKET", 100_000)
    documents_df = with_conflicting_columns(create_documents_df(spark, TEXTS, IDS))
    with configured(spark, settings):
        rows = collect_in_input_order(
            group_near_duplicates(documents_df, block_sets=block_sets)
        )
    shingle_sets = [get_shingles(text) for text in TEXTS]
    assert [row.n_shingles for row in rows] == [
        len(shingle_set) for shingle_set in shingle_sets
    ]
    assert [row.component_id for row in rows] == get_component_min_ids(
        IDS, find_similar_pairs(shingle_sets)
    )
    assert_columns_preserved(rows)


def test_custom_threshold_and_shingle_size(spark):
    texts = [generate_text(4 + n % 9, n, vocabulary=5) for n in range(120)]
    rows = collect_in_input_order(
        group_near_duplicates(create_documents_df(spark, texts), 0.5, shingle_words=2)
    )
    pairs = find_similar_pairs([get_shingles(text, 2) for text in texts], percent=50)
    assert pairs and [row.component_id for row in rows] == get_component_min_ids(
        range(120), pairs
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(80, 1)
    other_text = generate_text(80, 2)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (9, mutate_text(text, 1, 1)),
        (None, other_text),
    ]
    rows += [(1, None), (2, ""), (2, "")]
    deduplicated_rows = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert Counter(map(tuple, deduplicated_rows)) == Counter(
        [(5, text), (None, other_text), (1, None), (2, "")]
    )


@pytest.mark.parametrize("settings, block_rows", [({}, 8192), (LARGE_DATA_CONF, 40)])
def test_embedding_links_match_brute_force(spark, settings, block_rows):
    rng = random.Random(3)
    centroids = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    vectors = [
        [x + rng.gauss(0, 0.35) for x in rng.choice(centroids)] for _ in range(150)
    ]
    vectors += [vectors[0]] * 40 + [
        [1e300 * x for x in vectors[1]],
        [1e-300 * x for x in vectors[2]],
    ]
    vectors += [
        [1.0, 0.0],
        *(
            [c, s * math.sqrt(1 - c * c)]
            for c, s in [(0.9 + 1e-9, 1), (0.9 - 1e-9, -1)]
        ),
    ]
    vectors += [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    ids = [None, 500, *rng.sample(range(400), len(vectors) - 4), 500, None]
    embeddings_df = spark.createDataFrame(
        list(zip(ids, vectors, range(len(ids)))), VECTOR_SCHEMA
    )
    with configured(spark, settings):
        rows = collect_in_input_order(
            link_embeddings(with_conflicting_columns(embeddings_df), 0.9, block_rows)
        )

    all_pairs = combinations(range(len(ids)), 2)
    similar_pairs = [
        (a, b)
        for a, b in all_pairs
        if (cosine_similarity(vectors[a], vectors[b]) or 0) >= 0.9
    ]
    link_counts = Counter(n for pair in similar_pairs for n in pair)
    component_ids = get_component_min_ids(ids, similar_pairs)
    assert [row.n_links for row in rows] == [link_counts[n] for n in range(len(ids))]
    assert [row.component_id for row in rows] == component_ids
    assert [row.kept for row in rows] == [a == b for a, b in zip(ids, component_ids)]
    assert_columns_preserved(rows, "kept")


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []
    assert link_embeddings(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []
