"""Joins between a large, possibly skewed DataFrame and lookup tables."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from martwright.concurrency import map_concurrently
from martwright.functions.constants import complex_lit
from martwright.functions.logic import all_of, is_true
from martwright.storage.scratch import checkpoint

# Keys that account for more than this fraction of rows may be salted across several tasks.
HOT_KEY_SHARE = 0.002

# Enough counters to estimate any key's share to within half of HOT_KEY_SHARE.
_MAX_TRACKED_KEYS = 2048
# Salt buckets are sized so that this many add up to the row count of an average task.
_SALTS_PER_TASK = 4
_SALT = "_salt"
_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8

# The Bloom filter is stored as a table of indexed 64-bit words. Each key sets four bits in one
# word, each selected by six bits of its hash; the remaining hash bits select the word.
_WORD_BYTES = _ROW_OVERHEAD_BYTES + 2 * _FIELD_BYTES
_KEYS_PER_WORD = 3
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
_MAY_MATCH = "_may_match"


@dataclass(frozen=True, eq=False)
class Lookup:
    """A join to ``table`` on shared column names. If ``null_safe``, null matches null.

    Set ``sparse`` if few rows are expected to match. It affects only performance, not the result.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    null_safe: bool = False
    sparse: bool = False

    def __post_init__(self) -> None:
        if self.how not in ("left", "inner", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be a {self.how} join")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a single lookup table using :func:`lookup_all`."""
    return lookup_all(df, [Lookup(lookup_df, on, how, null_safe)])


def lookup_all(df: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Join ``df`` to several lookup tables without sending all rows of a hot key to one task.

    Each table's size is measured first. Tables within ``spark.sql.autoBroadcastJoinThreshold`` are
    broadcast, which avoids shuffling ``df``. Larger tables use a salted shuffle join, with one
    extra pass over ``df`` to detect the hot keys for all of them. They are joined first so that
    broadcast columns are never shuffled. If all large lookups are sparse, only the candidate rows
    from :func:`split_by_bloom_filter` are shuffled.

    Both sides may be scanned twice, so materialize inputs that are expensive to compute.
    """
    can_broadcast = map_concurrently(
        df.sparkSession, lookups, lambda spec: fits_broadcast(spec.table)
    )
    large_lookups = [spec for spec in can_broadcast if not can_broadcast[spec]]
    unmatched_df = None
    if large_lookups and all(spec.sparse for spec in large_lookups):
        df, unmatched_df = split_by_bloom_filter(df, *large_lookups)
    for spec, salt_counts in zip(
        large_lookups, _compute_salt_counts(df, large_lookups)
    ):
        df = _salted_join(df, spec, salt_counts)
    if unmatched_df is not None and all(
        spec.how in ("left", "left_anti") for spec in large_lookups
    ):
        df = union_all([df, unmatched_df])
    for spec in filter(can_broadcast.get, can_broadcast):
        df = join_on(df, F.broadcast(spec.table), spec.on, spec.how, spec.null_safe)
    return df


def split_by_bloom_filter(
    df: DataFrame, *lookups: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a lookup and rows that cannot, without shuffling it.

    Each table is broadcast as a Bloom filter capped at the session's broadcast threshold. Beyond
    that size, more keys mean more false positives. Rows with equal keys go to the same output.
    Each output scans ``df`` separately.
    """
    max_words = _get_broadcast_threshold(df.sparkSession) // _WORD_BYTES
    if max_words < 1:
        return df, df.limit(0)
    flagged_df = df.withColumn(_MAY_MATCH, F.lit(False))
    may_match = F.col(_MAY_MATCH)
    for spec in lookups:
        key_hash = _key_hash(df, spec)
        num_words = min(max_words, spec.table.count() // _KEYS_PER_WORD + 1)
        word_index = F.pmod(F.shiftright(key_hash, _WORD_SHIFT), F.lit(num_words))
        mask = _bloom_filter_mask(key_hash)
        bloom_df = checkpoint(
            spec.table.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
        flagged_df = flagged_df.join(
            F.broadcast(bloom_df), word_index == F.col("_word"), "left"
        )
        might_contain = is_true(F.col("_bits").bitwiseAND(mask) == mask)
        flagged_df = flagged_df.withColumn(_MAY_MATCH, may_match | might_contain).drop(
            "_word", "_bits"
        )
    return flagged_df.filter(may_match).drop(_MAY_MATCH), flagged_df.filter(
        ~may_match
    ).drop(_MAY_MATCH)


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared column names, keeping the left keys. If ``null_safe``, null matches null."""
    right_aliases = {column: f"_right_{column}" for column in on}
    condition = all_of(
        (
            F.col(column).eqNullSafe(F.col(alias))
            if null_safe
            else F.col(column) == F.col(alias)
        )
        for column, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def anti_join(
    df: DataFrame, existing_df: DataFrame | None, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose join keys are not in ``existing_df``, using null-safe equality.

    Intended for keys that are unique on both sides, so no skew handling is needed.
    """
    if existing_df is None:
        return df
    return join_on(df, existing_df.select(*on), on, "left_anti", null_safe=True)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured, uncompressed size is within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    return (
        df.agg(F.sum(_estimate_row_bytes(df.schema))).collect()[0][0] or 0
    ) <= threshold


def _compute_salt_counts(
    df: DataFrame, lookups: Sequence[Lookup]
) -> list[dict[int, int]]:
    """For each lookup, map the hash of each hot key to its number of salt buckets."""
    if not lookups:
        return []
    max_hot_keys = F.lit(round(1 / HOT_KEY_SHARE))
    sketches = [
        F.call_function(
            "approx_top_k", _key_hash(df, spec), max_hot_keys, F.lit(_MAX_TRACKED_KEYS)
        )
        for spec in lookups
    ]
    total_rows, *top_keys_per_lookup = df.agg(F.count("*"), *sketches).collect()[0]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def get_salt_count(count: int) -> int:
        required_salts = math.ceil(
            count / total_rows * num_partitions * _SALTS_PER_TASK
        )
        return (
            min(num_partitions, required_salts)
            if count > total_rows * HOT_KEY_SHARE
            else 1
        )

    return [
        {
            key: get_salt_count(count)
            for key, count in top_keys
            if get_salt_count(count) > 1
        }
        for top_keys in top_keys_per_lookup
    ]


def _salted_join(df: DataFrame, spec: Lookup, salt_counts: dict[int, int]) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its share of the rows.

    Only the lookup rows of hot keys are replicated. A row's salt is a hash of its bigint columns
    (usually IDs or positions) plus its partition ID, which spreads even identical rows. Unlike a
    random or sequential number, this salt is deterministic across task retries.
    """
    num_salts = F.lit(1)
    if salt_counts:
        key_index = F.array_position(
            complex_lit([*salt_counts], "array<bigint>"), _key_hash(df, spec)
        )
        num_salts = F.get(
            complex_lit([1, *salt_counts.values()], "array<int>"), key_index.cast("int")
        )
    bigint_cols = [column for column, data_type in df.dtypes if data_type == "bigint"]
    salt = F.pmod(
        F.hash(*spec.on, *bigint_cols).cast("bigint") + F.spark_partition_id(),
        num_salts,
    )
    salted_df = df.withColumn(_SALT, salt.cast("int"))
    replicated_df = spec.table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).hint("merge")
    return join_on(
        salted_df, replicated_df, [*spec.on, _SALT], spec.how, spec.null_safe
    ).drop(_SALT)


def _key_hash(df: DataFrame, spec: Lookup) -> Column:
    """Hash the join key consistently on both sides, even if their column types differ."""
    return F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in spec.on)
    )


def _bloom_filter_mask(key_hash: Column) -> Column:
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    bit_masks = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bit_masks)


def _estimate_row_bytes(schema: StructType) -> Column:
    size = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return size


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
