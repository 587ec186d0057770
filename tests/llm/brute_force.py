"""Brute-force reference implementations used to verify the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_repeat_masks(sequences, window):
    """Return a mask per sequence marking windows that occur more than once across all sequences."""
    counts = Counter(
        s[i : i + window] for s in sequences for i in range(len(s) - window + 1)
    )
    masks = []
    for sequence in sequences:
        mask = [False] * len(sequence)
        for start in range(len(sequence) - window + 1):
            if counts[sequence[start : start + window]] > 1:
                mask[start : start + window] = [True] * window
        masks.append(mask)
    return masks


def find_flagged_spans(flags):
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def get_shingles(text, size=5):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(1, len(words) - size + 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def find_similar_pairs(sets, percent=75):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def cosine_similarity(a, b):
    """Return the cosine similarity, or None for invalid or zero vectors and mismatched dimensions."""
    if (
        not a
        or not b
        or len(a) != len(b)
        or any(x is None or not math.isfinite(x) for x in a + b)
    ):
        return None
    norms = math.hypot(*a), math.hypot(*b)
    return (
        sum(x / norms[0] * (y / norms[1]) for x, y in zip(a, b)) if all(norms) else None
    )


def get_component_min_ids(ids, edges):
    """Return the minimum non-null ID in each node's connected component; edges index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
