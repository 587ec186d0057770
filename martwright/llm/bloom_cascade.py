"""Exact set membership as a column expression, using a Bloom filter cascade.

Based on Larisch et al., "CRLite" (2017). The first filter contains the listed keys. The second
contains the first filter's false positives from a known universe, the third contains the second's
false positives from the listed keys, and so on until none remain. A key in the universe is listed
if and only if it passes an odd number of consecutive filters, starting from the first. The cascade
grows with the size of the list, but only logarithmically with the size of the universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.errors import InputError
from martwright.functions.constants import complex_lit
from martwright.llm.runtime import store
from martwright.storage.scratch import scratch_scope

# The filters are embedded in the query plan. This limit allows about ten million listed keys.
MAX_CASCADE_BYTES = 64 << 20

_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with bit array ``words``, ``probes`` hashes per key and its own ``seed``."""

    seed: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def of(cls, keys: DataFrame, seed: int, probes: int, n_words: int) -> BloomFilter:
        """Build a filter of ``n_words`` 64-bit words from the ``key`` column."""
        exploded = keys.withColumn(
            "probe", F.explode(F.sequence(F.lit(1), F.lit(probes)))
        )
        bits = exploded.select(
            _bit_index(F.col("key"), seed, F.col("probe"), n_words).alias("bit")
        )
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), _bit_offset(F.col("bit"))
        )
        word_masks = dict(
            bits.groupBy(_word_index(F.col("bit"))).agg(F.bit_or(mask)).collect()
        )
        return cls(seed, probes, tuple(word_masks.get(i, 0) for i in range(n_words)))

    def might_contain(self, key: Column) -> Column:
        """Test membership, with possible false positives but no false negatives."""
        words = complex_lit(list(self.words), "array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.seed, probe, len(self.words))
            return F.getbit(F.get(words, _word_index(bit)), _bit_offset(bit)) == 1

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade whose levels alternate between listed keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @property
    def size_in_bytes(self) -> int:
        """The total size of all filters."""
        return sum(len(level.words) for level in self.levels) * _WORD_BITS // 8

    def contains(self, key: Column) -> Column:
        """Test whether the key is listed. Exact for listed keys, keys in the universe and null."""
        result = F.when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            result = result.when(~level.might_contain(key), depth % 2 == 1)
        return result.otherwise(len(self.levels) % 2 == 1)


@scratch_scope()
def build_cascade(
    listed: DataFrame,
    universe: DataFrame,
    universe_size: int | None = None,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> Cascade:
    """Build a cascade that distinguishes each ``key`` in ``listed`` from the rest of ``universe``.

    Either input may be empty or contain nulls and duplicates. The universe is scanned once, and
    only keys that pass the first filter are shuffled. Pass ``universe_size`` to skip counting it;
    an inaccurate estimate costs space but does not affect correctness. Raises ``InputError`` if
    the cascade would exceed ``max_bytes``.
    """
    included = store(listed.select("key").dropna().distinct())
    excluded = universe.select("key").dropna()
    n_keys = included.count()
    n_other = excluded.count() if universe_size is None else universe_size
    cascade = Cascade(())
    while n_keys:
        # Target a false positive rate of min(1/4, n_keys / n_other) at each level.
        probes = max(2, math.ceil(math.log2(max(n_other, 1) / n_keys)))
        n_words = math.ceil(n_keys * probes / math.log(2) / _WORD_BITS) + 1
        if cascade.size_in_bytes + n_words * _WORD_BITS // 8 > max_bytes:
            raise InputError(
                f"The list needs more than {max_bytes} bytes of filters; split it."
            )
        level = BloomFilter.of(included, len(cascade.levels), probes, n_words)
        false_positives = excluded.filter(level.might_contain(F.col("key")))
        if not cascade.levels:
            false_positives = _except_distinct(false_positives, included)
        cascade = Cascade((*cascade.levels, level))
        included, excluded = store(false_positives), included
        n_keys, n_other = included.count(), n_keys
    return cascade


def _except_distinct(keys: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return distinct keys not in ``excluded``. Hot keys are pre-aggregated before the shuffle."""
    flagged = keys.withColumn("wanted", F.lit(True)).union(
        excluded.withColumn("wanted", F.lit(False))
    )
    distinct = flagged.groupBy("key").agg(F.bool_and("wanted").alias("wanted"))
    return distinct.filter("wanted").drop("wanted")


def _bit_index(key: Column, seed: int, probe: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(n_words * _WORD_BITS))


def _word_index(bit: Column) -> Column:
    return F.floor(bit / _WORD_BITS).cast("int")


def _bit_offset(bit: Column) -> Column:
    return (bit % _WORD_BITS).cast("int")
