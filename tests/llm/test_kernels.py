"""Check the per-task kernels against reference results and invariants on generated input."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.embedding_dedup import QuantizedBlock, error_bound
from martwright.llm.groups import UnionFind
from martwright.llm.kernels.arrays import word_hashes
from martwright.llm.kernels.induced_sorting import permuted_lcp, suffix_array
from martwright.llm.kernels.minimizers import split_into_segments
from martwright.llm.kernels.partenum import PartEnum
from martwright.llm.kernels.suffix_automaton import SuffixAutomaton
from martwright.llm.passages import BYTES
from tests.llm.brute_force import get_component_min_ids

examples = settings(max_examples=150, deadline=None, database=None, derandomize=True)
small_alphabet_bytes = st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes)
repetitive_bytes = st.builds(
    lambda unit, n, suffix: unit * n + suffix,
    small_alphabet_bytes,
    st.integers(1, 4),
    small_alphabet_bytes,
)


@examples
@given(repetitive_bytes | st.binary(max_size=200))
def test_suffix_array_and_lcp_match_brute_force(content):
    expected = sorted(range(len(content)), key=lambda start: content[start:])
    suffixes = suffix_array(content)
    assert suffixes.tolist() == expected
    adjacent_pairs = zip([len(content), *expected], expected)
    expected_lcp = [
        len(os.path.commonprefix([content[a:], content[b:]])) for a, b in adjacent_pairs
    ]
    assert permuted_lcp(content, suffixes)[suffixes].tolist() == expected_lcp


def test_suffix_array_handles_worst_case_recursion_on_fibonacci_word():
    previous, content = b"a", b"ab"
    while len(content) < 2000:
        previous, content = content, content + previous
    assert suffix_array(content).tolist() == sorted(
        range(len(content)), key=lambda i: content[i:]
    )


@examples
@given(
    st.lists(st.tuples(small_alphabet_bytes, st.integers(1, 2)), max_size=4),
    small_alphabet_bytes,
)
def test_matching_statistics_return_longest_repeated_substring_lengths(passages, query):
    counts = Counter()
    for text, copies in passages:
        for end in range(len(text) + 1):
            counts.update({text[start:end]: copies for start in range(end)})
    expected = [
        max(
            (end - start for start in range(end) if counts[query[start:end]] > 1),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert SuffixAutomaton(passages).matching_statistics(query) == expected


@examples
@given(st.lists(repetitive_bytes, max_size=4), st.integers(1, 5), st.integers(0, 7))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_length, extra_length
):
    window = anchor_length + extra_length
    seen = []
    anchors = defaultdict(set)
    for segments in split_into_segments(BYTES.symbols(texts), window, anchor_length):
        for text_index, start, length, anchor, is_periodic in zip(*segments):
            starts = range(start, start + length - window + 1)
            windows = [texts[text_index][offset : offset + window] for offset in starts]
            assert length < 2 * window and (
                is_periodic or len(set(windows)) == len(windows)
            )
            seen += [(text_index, offset) for offset in starts]
            for content in windows:
                anchors[content].add(anchor)
    assert seen == [
        (n, p) for n, text in enumerate(texts) for p in range(len(text) - window + 1)
    ]
    assert all(len(window_anchors) == 1 for window_anchors in anchors.values())


@examples
@given(
    st.lists(
        st.lists(st.sampled_from(b"aaaaaaaab\0\x1c\x0b \n"), max_size=60).map(bytes)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(texts)
    words = [word for text in texts for word in text.split()]
    assert hashes.lengths.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.9, 1.0])
@pytest.mark.parametrize("cells, spared", [(3, 1), (4, 2), (1, 0)])
def test_sets_at_similarity_threshold_share_a_signature(threshold, cells, spared):
    scheme = PartEnum(threshold, cells, spared)
    rng = np.random.default_rng(cells)
    for overlap in [*range(1, 120), *range(1, 40), 700]:
        difference_size = int(overlap / threshold + 1e-9) - overlap
        elements = rng.integers(0, 2**64, overlap + difference_size, np.uint64)
        frequencies = rng.integers(2, 5, len(elements))
        frequencies[overlap:] -= rng.integers(0, 2, difference_size)
        side = np.concatenate(
            [np.full(overlap, 2), rng.random(difference_size) < rng.random()]
        )
        signatures = []
        for other_side in (0, 1):
            shared_mask = (side != other_side) & (frequencies > 1)
            size = int((side != other_side).sum())
            signatures.append(
                set(
                    scheme.signatures(
                        size, elements[shared_mask], frequencies[shared_mask]
                    )
                )
            )
        assert signatures[0] & signatures[1]


def test_sets_that_share_only_boilerplate_share_no_signature():
    scheme = PartEnum(0.75)
    rng = np.random.default_rng(1)
    boilerplate = rng.integers(0, 2**64, 100, np.uint64)
    frequencies = np.repeat([5000, 2], 100)
    sets = (
        np.append(boilerplate, rng.integers(0, 2**64, 100, np.uint64))
        for _ in range(100)
    )
    signatures = np.concatenate(
        [scheme.signatures(200, elements, frequencies) for elements in sets]
    )
    assert len(set(signatures)) == len(signatures)


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_quantization_error_bound_holds_without_false_negatives(width):
    rng = np.random.default_rng(width)
    vectors = rng.standard_cauchy(width) + rng.standard_cauchy((300, width)) * 0.05
    block = QuantizedBlock(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dequantized = block.codes * block.scale[:, None]
    exact_similarities = unit_vectors @ unit_vectors.T
    assert block.codes.dtype == np.int8
    assert (
        abs(exact_similarities - dequantized @ dequantized.T)
        <= error_bound(block.error[:, None], block.error)
    ).all()
    candidate_pairs = {
        pair for batch in block.possible_pairs(block, 0.9) for pair in zip(*batch)
    }
    assert (
        set(zip(*np.nonzero(np.triu(exact_similarities >= 0.9, 1)))) <= candidate_pairs
    )


def test_quantization_error_bound_prunes_dissimilar_vectors():
    block = QuantizedBlock(np.random.default_rng(0).normal(size=(500, 64)))
    assert not any(len(left) for left, _ in block.possible_pairs(block, 0.9))


@examples
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=9),
        max_size=3,
    )
)
def test_union_find_computes_connected_components(edge_batches):
    nodes = np.arange(20)[::-1] * 3
    union_find = UnionFind(nodes)
    for edges in edge_batches:
        union_find.link(*np.array(edges, int).reshape(-1, 2).T)
    assert union_find.roots().tolist() == get_component_min_ids(
        nodes.tolist(), sum(edge_batches, [])
    )
