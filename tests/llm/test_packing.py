"""Check tokenization against direct tokenizer output, and sequence packing against capacity limits."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_chunks,
)
from martwright.llm.tokenization import TOKEN_TYPE, tokenize_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)

CHARACTERS = "aAbsZéÉßΣİK'.,!1 \t\n\x0b\x1c\x85\u00a0\u0301\u3000語"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "It's 12:30, they'LL say <|endoftext|>.",
        "a " * 63,
        "a " * 64,
        generate_text(20_000, 1),
    ),
    *("".join(random.Random(n).choices(CHARACTERS, k=n)) for n in range(150)),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_valid_packing(capacity, placements):
    """Validate (sequence ID, offset, length) placements and return the number of sequences."""
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    for lengths in lengths_by_sequence.values():
        assert (
            [sum(lengths), len(lengths), sum(n * n for n in lengths)] <= capacity.limits
        ).all()
    return len(lengths_by_sequence)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunk_token_ids_match_tokenizer_output(spark, name, by_word):
    ids = [None, None, 1, 1, *range(4, len(TEXTS))]
    documents_df = with_conflicting_columns(create_documents_df(spark, TEXTS, ids))
    chunks_df = tokenize_documents(
        documents_df, get_tokenizer_path(name), 1, max_tokens=64, by_word=by_word
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = Counter()
    for doc_id, text in zip(ids, TEXTS):
        tokens = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], TOKEN_TYPE
        )
        for start in range(0, len(tokens), 64):
            chunk = tokens[start : start + 64]
            expected[doc_id, start // 64, start, len(chunk), chunk.tobytes()] += 1
    assert Counter(map(tuple, chunks_df.collect())) == expected


def test_by_word_mode_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_documents(
            create_documents_df(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            64,
            True,
        )


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
@pytest.mark.parametrize(
    "documents, attention", [(100, None), (3, None), (100, 3600), (4, 4000)]
)
def test_packing_respects_capacity_limits_with_high_utilization(
    rule, documents, attention
):
    capacity = SequenceCapacity(100, documents, attention, (1.0, 1.0, 1.0), rule)
    lengths = np.random.default_rng(1).integers(1, 61, 600)
    num_sequences = assert_valid_packing(
        capacity, zip(*pack_best_fit(lengths, capacity), lengths)
    )
    demand = np.array([lengths.sum(), len(lengths), (lengths**2).sum()])
    assert num_sequences <= 1.25 * (demand / capacity.limits).max()


def test_rule_and_weights_determine_sequence_assignment():
    def get_last_chunk_sequence_id(lengths, **options):
        return pack_best_fit(np.array(lengths), SequenceCapacity(100, 4, **options))[0][
            -1
        ]

    assert get_last_chunk_sequence_id([80, 45, 45, 5]) == 1
    assert get_last_chunk_sequence_id([80, 45, 45, 5], rule="dot_product") == 0
    assert get_last_chunk_sequence_id([90, 40, 40, 5]) == 0
    assert get_last_chunk_sequence_id([90, 40, 40, 5], weights=(1.0, 1.0, 0.0)) == 1
    assert get_last_chunk_sequence_id([60, 60, 5]) == 0


def test_sharded_packing_is_near_optimal_and_leaves_invalid_chunks_unassigned(spark):
    rng = random.Random(2)
    capacity = SequenceCapacity(tokens=256)
    lengths = [
        None,
        0,
        257,
        *(min(256, int(rng.expovariate(1 / 60)) + 1) for _ in range(3000)),
    ]
    chunks_df = spark.createDataFrame(
        list(zip(lengths, range(len(lengths)))), "length int, place int"
    )
    rows = collect_in_input_order(
        pack_chunks(
            with_conflicting_columns(chunks_df), capacity, pieces_per_shard=1000
        )
    )
    assert {(row.sequence_id, row.offset) for row in rows[:3]} == {(None, None)}
    num_sequences = assert_valid_packing(
        capacity, [(row.sequence_id, row.offset, row.length) for row in rows[3:]]
    )
    assert num_sequences <= math.ceil(sum(lengths[3:]) / 256) + 3
    assert_columns_preserved(rows)


def test_assembled_sequences_contain_chunks_at_assigned_offsets(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    packed_df = pack_chunks(
        tokenize_documents(create_documents_df(spark, TEXTS), path, 1, 64),
        SequenceCapacity(64),
    )
    token_ids_by_chunk = {
        (chunk.doc_id, chunk.piece): row.token_ids[4 * chunk.offset :][
            : 4 * chunk.length
        ]
        for row in assemble_sequences(packed_df).collect()
        for chunk in row.pieces
    }
    assert token_ids_by_chunk == {
        (row.doc_id, row.piece): row.token_ids for row in packed_df.collect()
    }
