"""PartEnum signatures, of which any two similar sets share one.

After Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (2006).

Within a band of sizes, a least Jaccard similarity means a greatest number of differing elements.
The domain is hashed into partitions and each partition into cells. A signature is a set's content
in a subset of one partition's cells, and all subsets that leave out ``spared`` cells are
enumerated. It takes more than ``spared`` differences to spoil all signatures of a partition, and
there are so many partitions that similar sets must agree on one.

Here there are twice as many partitions as that needs. A set then gives out only its rarest
signatures, just enough that no similar set can differ in all of them. So signatures of boilerplate
and of empty cells, which unrelated sets share, are mostly held back. No pair is lost: all sets
order signatures alike, so the first one that two sets have in common is given out by both.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np

from martwright.llm.kernels.arrays import mix64

_MIN_PARTITIONS = 8
_MAX_SUBSETS = 12
_NO_ELEMENT = np.iinfo(np.int64).max


class PartEnum:
    """The signature scheme for sets whose Jaccard similarity is at least ``threshold``."""

    def __init__(self, threshold: float, cells: int = 3, spared: int = 1) -> None:
        if not 0 < threshold <= 1 or not 0 <= spared < cells:
            raise ValueError(
                "The threshold must lie in (0, 1], and a signature needs a cell"
            )
        subsets = [set(subset) for subset in combinations(range(cells), cells - spared)]
        if len(subsets) > _MAX_SUBSETS:
            raise ValueError(f"A partition may have at most {_MAX_SUBSETS} signatures")
        self._above, self._below = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._cells, self._spared = cells, spared
        self._subsets = np.array([sorted(subset) for subset in subsets])
        self._cost_to_spoil = np.array(
            [
                _min_hitting_set_size(
                    [s for n, s in enumerate(subsets) if choice >> n & 1], cells
                )
                for choice in range(1 << len(subsets))
            ]
        )

    def are_similar(self, overlap, size, other_size):
        """Whether two sets reach the threshold. Takes whole numbers, arrays or columns."""
        return (self._above + self._below) * overlap >= self._above * (
            size + other_size
        )

    def largest_partner(self, size: int, shared: int) -> int:
        """The size up to which a set can be similar to one that shares so many of its elements."""
        return (self._above + self._below) * shared // self._above - size

    def signatures(
        self, size: int, shared: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """The signatures of a set of ``size`` elements, given those that any other set holds too.

        Two sets meet in the band of the larger, which is the smaller one's band or the next.
        """
        largest = self.largest_partner(size, len(shared))
        found, top = [np.empty(0, np.uint64)], 0
        while top < max(size, largest):
            top = (top + 1) * self._below // self._above
            tolerance = self._max_differences(size, min(top, largest)) - (
                size - len(shared)
            )
            if top >= size and tolerance >= 0:
                found.append(self._in_band(top, tolerance, shared, frequencies))
        return np.concatenate(found)

    def _max_differences(self, size: int, other_size: int) -> int:
        return (
            (size + other_size)
            * (self._below - self._above)
            // (self._below + self._above)
        )

    def _in_band(
        self, top: int, tolerance: int, elements: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """The rarest signatures in the band up to ``top``, as many as outlast ``tolerance``."""
        needed = self._max_differences(top, top) // (self._spared + 1) + 1
        count = max(2 * needed, _MIN_PARTITIONS) * self._cells
        cell = (elements % np.uint64(count)).astype(np.intp)
        contents = mix64(
            np.arange(count, dtype=np.uint64) + mix64(np.array([top], np.uint64))
        )
        np.add.at(contents, cell, elements)
        rarest = np.full(count, _NO_ELEMENT)
        np.minimum.at(rarest, cell, frequencies.astype(np.int64))

        signatures = contents.reshape(-1, self._cells)[:, self._subsets].sum(axis=2)
        rarity = rarest.reshape(-1, self._cells)[:, self._subsets].min(axis=2)

        # What each signature adds to the cost of spoiling those before it in its partition.
        ranked = rarity.argsort(axis=1, kind="stable")
        gains = np.empty_like(ranked)
        costs = self._cost_to_spoil[(1 << ranked).cumsum(axis=1)]
        np.put_along_axis(gains, ranked, np.diff(costs, axis=1, prepend=0), axis=1)

        order = rarity.argsort(axis=None, kind="stable")
        enough = np.searchsorted(gains.ravel()[order].cumsum(), tolerance, "right") + 1
        return signatures.ravel()[order[:enough]]


def _min_hitting_set_size(subsets: list[set[int]], cells: int) -> int:
    return next(
        count
        for count in range(cells + 1)
        for chosen in combinations(range(cells), count)
        if not any(subset.isdisjoint(chosen) for subset in subsets)
    )
