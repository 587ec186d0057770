"""Tests comparing the generic operators with brute-force results on skewed data."""

import random
from functools import reduce
from itertools import combinations, pairwise
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from martwright.errors import InputError
from martwright.operators.checks import checks_from_config, count_failures
from martwright.operators.components import connected_components
from martwright.operators.gaps import find_missing_ranges
from martwright.operators.joins import (
    Lookup,
    fits_broadcast,
    join_on,
    lookup,
    lookup_all,
)
from martwright.operators.keys import SurrogateKey, generate_surrogate_keys
from martwright.operators.ordering import forward_fill, lower_medians, number_rows
from martwright.operators.star import Dimension, build_star_schema
from martwright.operators.typos import find_one_edit_pairs
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, configured


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def skewed():
    """Return (n, key, value) rows in random order, with one hot key and mostly null values."""
    rng = random.Random(3)
    keys = ["hot"] * 8 + ["a", "b", "z", None]
    rows = [
        (n, rng.choice(keys), rng.randrange(9) if rng.random() < 0.1 else None)
        for n in range(600)
    ]
    return rng.sample(rows, len(rows))


def create_df(spark, rows):
    return spark.createDataFrame(rows, "n bigint, key string, value bigint")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how, null_safe):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], ["key", "x"]
    )
    args = (create_df(spark, skewed), lookup_df, ["key"], how, null_safe)
    assert_same_rows(lookup(*args), join_on(*args))


def test_salted_lookup_distributes_hot_key_when_key_types_differ(spark):
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key")
    lookup_df = spark.range(40_000).select(
        F.col("id").cast("int").alias("key"), F.lit(1).alias("x")
    )
    joined_df = lookup(
        spark.range(40_000, numPartitions=4).select(key), lookup_df, ["key"], "inner"
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 40_000
    assert max(sizes) < 0.6 * 40_000


def test_salted_lookup_distributes_hot_key_from_single_partition(spark):
    df = spark.range(40_000, numPartitions=1).withColumn(
        "key", F.expr("string(id % 1)")
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup(
            df, spark.createDataFrame([("0", 1)], "key string, x int"), ["key"]
        )
        sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 40_000
    assert max(sizes) < 0.2 * 40_000


def test_mixed_broadcast_and_salted_lookups_match_plain_joins(spark, skewed):
    df = create_df(spark, skewed)
    small_df = spark.createDataFrame([("hot", 1), (None, 2)], "key string, x int")
    large_df = spark.range(500).select(
        F.col("id").alias("value"), (F.col("id") * 2).alias("y")
    )
    even_df = spark.range(0, 2000, 2).toDF("n")
    joins = [
        (small_df, ["key"], "left", True),
        (large_df, ["value"], "left"),
        (even_df, ["n"], "left_semi"),
    ]
    expected_df = reduce(lambda acc, join: join_on(acc, *join), joins, df)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        joined_df = lookup_all(df, [Lookup(*join) for join in joins])
        assert_same_rows(joined_df.select(*expected_df.columns), expected_df)


def test_fits_broadcast_uses_measured_size(spark):
    df = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("text"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50KB"}):
        assert fits_broadcast(df.limit(40))
        assert not fits_broadcast(df)
        assert not fits_broadcast(df.select(F.array("text").alias("nested")))


def test_number_rows(spark, skewed):
    numbered_df = number_rows(create_df(spark, skewed), ["n"], "number", start=2**40)
    assert_same_rows(
        numbered_df.select("n", "number"), [(n, n + 2**40) for n, _, _ in skewed]
    )


def test_forward_fill_crosses_all_null_partitions(spark, skewed):
    rows = [(n, key, None if 100 < n < 550 else value) for n, key, value in skewed]
    last_value_by_key, expected = {}, []
    for n, key, value in sorted(rows):
        if value is None:
            expected.append((key, n, last_value_by_key.get(key)))
        else:
            last_value_by_key[key] = value
    assert_same_rows(
        forward_fill(create_df(spark, rows), ["key"], ["n"], "value"), expected
    )


def test_lower_medians(spark, skewed):
    rows = [(n, key, n * n % 37) for n, key, _ in skewed]
    groups = {key: [v for _, k, v in rows if k == key] for _, key, _ in rows}
    expected = [
        (key, len(values), median_low(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        lower_medians(create_df(spark, rows), ["key"], "value", ["n"]), expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_follow_first_occurrence_regardless_of_partitioning(
    spark, partitions
):
    df = create_df(
        spark, [(5, "z", 1), (6, None, 1), (7, "a", None), (8, "z", 1), (9, "b", 1)]
    )
    df = df.repartition(partitions)
    assert_same_rows(
        generate_surrogate_keys(df, SurrogateKey("id", ("key",)), ["n"]),
        [("z", 1), (None, 0), ("a", 2), ("b", 3)],
    )
    assert_same_rows(
        generate_surrogate_keys(df, SurrogateKey("id", ("key", "value")), ["n"]),
        [("z", 1, 1), (None, 1, 2), ("a", None, 3), ("b", 1, 4)],
    )


def test_new_surrogate_keys_start_after_existing_max(spark):
    existing_df = spark.createDataFrame([("a", 2), ("a", 40)], "key string, id bigint")
    df = create_df(spark, [(1, "z", 0), (2, "a", 0), (3, "b", 0)])
    assert_same_rows(
        generate_surrogate_keys(df, SurrogateKey("id", ("key",)), ["n"], existing_df),
        [("z", 41), ("b", 42)],
    )


def test_star_schema_supports_non_key_dimension_columns(spark):
    df = create_df(spark, [(1, "b", 7), (2, "b", 8), (3, None, 7), (4, "a", 7)])
    dimension = Dimension("things", ("key", "value"), (SurrogateKey("id", ("key",)),))
    tables = build_star_schema(df, [dimension], order=["n"], measures=["value"])
    assert_same_rows(
        tables["things"], [("b", 7, 1), ("b", 8, 1), (None, 7, 0), ("a", 7, 2)]
    )
    assert_same_rows(tables["fact"], [(1, 1, 7), (2, 1, 8), (3, 0, 7), (4, 2, 7)])


@pytest.mark.parametrize(
    "numbers",
    [
        [],
        [5, 5, None],
        [-70, -65, -64, -1, 0, 62, 63, 64, 127, 129, 191, 256, 10**18 - 1],
        random.Random(1).sample(range(2000), 1800),
    ],
    ids=["none", "one", "word_ends", "dense"],
)
def test_find_missing_ranges(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    present = sorted(set(numbers) - {None})
    expected = [(a + 1, b - 1, b - a - 1) for a, b in pairwise(present) if b - a > 1]
    assert_same_rows(find_missing_ranges(df, F.col("n")), expected)


def test_connected_components_handles_long_chains_cycles_and_hubs(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    components = [chain, list(range(40)), [200, 203, 201, 202, 200]]
    edges = [edge for nodes in components for edge in pairwise(nodes)]
    edges += [(999, spoke) for spoke in range(300, 500)] + [(777, 777)]
    components.append([999, *range(300, 500)])
    expected = {
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    }
    assert_same_rows(
        connected_components(spark.createDataFrame(edges * 2, ["a", "b"])), expected
    )


def test_find_one_edit_pairs(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choices("ab😀", k=rng.randrange(6))) for _ in range(200)}
    texts |= {"x" * 2100 + suffix for suffix in ("", "x", "y", "yz")}

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "name string")
    assert_same_rows(find_one_edit_pairs(df, "name"), expected)


def test_count_failures_allows_check_names_matching_column_names(spark):
    config = {
        "key": {"kind": "matches", "column": "key", "pattern": "^a"},
        "has a value": {"kind": "present", "column": "value"},
        "small": {"kind": "in_range", "column": "n", "high": 3},
    }
    df = create_df(spark, [(1, "a", None), (2, "b", 1), (3, None, 1)])
    assert_same_rows(
        count_failures(df, checks_from_config(config)),
        [("key", 3, 2), ("has a value", 3, 1), ("small", 3, 0)],
    )


@pytest.mark.parametrize(
    "entry", [{"kind": "odd"}, {"kind": "present"}, {"column": "a"}]
)
def test_invalid_config_error_includes_rule_name(entry):
    with pytest.raises(InputError, match="Rule mine"):
        checks_from_config({"mine": entry})
