"""Suffix automaton and matching statistics for a shard's word sequences.

Based on Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

_ROOT = 0
_SEPARATOR = None


class SuffixAutomaton:
    """Index of all word-level substrings in a set of passages, tracking which ones are repeated.

    Built from ``(passage, occurrence count)`` pairs. Substrings never cross passage boundaries.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[Hashable], int]]) -> None:
        transitions: list[dict] = [{}]
        links, depths, repeated = [-1], [0], [True]
        last = _ROOT
        for words, count in passages:
            for word in (*words, _SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(_ROOT)
                depths.append(depths[state] + 1)
                repeated.append(count > 1)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if depths[target] == depths[state] + 1:
                    links[last], repeated[target] = target, True
                    continue
                # Only the target state's shorter substrings recur here, so move them to a clone.
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                depths.append(depths[state] + 1)
                repeated.append(True)
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
        self._moves = transitions
        self._links = links
        self._depths = depths
        self._repeated = repeated

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return the length of the longest match ending at each word that repeats in the index."""
        transitions = self._moves
        links = self._links
        depths = self._depths
        repeated = self._repeated
        state, length, lengths = _ROOT, 0, []
        for word in words:
            while (
                next_state := transitions[state].get(word)
            ) is None and state != _ROOT:
                state = links[state]
                length = depths[state]
            if next_state is not None:
                state, length = next_state, length + 1
            # A suffix link's target has multiple end positions, so its substrings always repeat.
            lengths.append(length if repeated[state] else depths[links[state]])
        return lengths

    def repeated_spans(
        self, words: Iterable[Hashable], min_length: int
    ) -> list[list[int]]:
        """Return the merged spans of repeated substrings with at least ``min_length`` words."""
        spans: list[list[int]] = []
        for end, length in enumerate(self.matching_statistics(words), 1):
            if length < min_length:
                continue
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
        return spans
