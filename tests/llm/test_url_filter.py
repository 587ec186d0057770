"""Tests for Bloom filter cascades against exact sets, and URL verdicts against brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from martwright.errors import InputError
from martwright.llm.bloom_cascade import build_cascade
from martwright.llm.url_filter import classify_urls
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_in_input_order,
    with_conflicting_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    *(
        None,
        None,
        "",
        "a.b/x",
        "://",
        "x://a.b",
        "x://a.b?q=/x",
        "x://A.B/x#y://b.b/",
        "x://É.a/x",
    ),
    *(
        "x://u@a.b:80/x",
        "x://.b/x",
        "x://a.b./x",
        "?u=x://b.a/x\ny",
        "x://" + "a." * 9000 + "b/x",
    ),
]


def get_expected_verdict(url, rules):
    host, path = (re.findall("://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
    host = host.encode().lower().decode()
    matches = [
        r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
    ]
    best = max(matches, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return (
        (host, path, best[0] + best[1], best[2])
        if best
        else (host, path, None, "allow")
    )


def create_pages_df(spark, urls):
    return spark.createDataFrame(
        list(zip(urls, range(len(urls)))), "url string, place int"
    )


def test_cascade_is_compact_and_exact_over_key_universe(spark):
    universe_df = spark.range(60_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = build_cascade(
        universe_df.filter("id < 2000"), universe_df.union(universe_df.limit(5))
    )
    assert len(cascade.levels) > 3 and cascade.size_in_bytes < 2000 * 3
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("id") < 2000)
    ).isEmpty()


def test_cascade_exceeding_max_bytes_raises(spark):
    keys_df = spark.range(1000).toDF("key")
    with pytest.raises(InputError):
        build_cascade(keys_df, keys_df, max_bytes=100)


def test_longest_matching_rule_determines_verdict(spark):
    rng = random.Random(5)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    rules += [("a.b", "/x", "allow"), ("a.b", "/x", "block"), ("a.b", "", "block")]
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a", "b/", "block"),
        ("b", "/", None),
    ]
    urls = EDGE_CASE_URLS + [
        "http://" + "".join(generate_host_and_path()) for _ in range(600)
    ]
    pages_df = with_conflicting_columns(create_pages_df(spark, urls))
    result_df = classify_urls(
        pages_df, spark.createDataFrame(rules + invalid_rules, RULE_SCHEMA)
    )
    rows = collect_in_input_order(result_df)
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        get_expected_verdict(u, rules) for u in urls
    ]
    assert_columns_preserved(rows)
    assert not re.search(
        "Join|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_pages_and_empty_rules(spark):
    rules_df = spark.createDataFrame([("a", "/", "allow")], RULE_SCHEMA)
    assert classify_urls(create_pages_df(spark, []), rules_df).collect() == []
    (row,) = classify_urls(
        create_pages_df(spark, ["x://a/"]), rules_df.limit(0), default="block"
    ).collect()
    assert (row.rule, row.verdict) == (None, "block")
