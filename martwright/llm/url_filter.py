"""URL classification against allow and block rules, using Bloom filter cascades instead of joins.

A rule's key is its host followed by its path, and its shape is its (host length, path length) pair.
A URL has one candidate key per shape: the host suffix and path prefix of those lengths. The first
cascade tests whether a key is a rule, with all URL keys as its universe. The second tests whether a
rule is a block rule, with all rules as its universe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.errors import InputError
from martwright.functions.constants import complex_lit
from martwright.functions.text import ascii_lower
from martwright.llm.bloom_cascade import build_cascade
from martwright.llm.rows import unwrap_rows, wrap_rows

ALLOW, BLOCK = "allow", "block"
MAX_RULE_SHAPES = 10_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each ``url`` against ``rules``, which has ``host``, ``path`` and ``verdict`` columns.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    matching rule applies. Ties go to the longer host, then to the block rule. Rules with no host, an
    unknown verdict, or a path that doesn't start with a slash are ignored. A null or empty rule path
    matches every path.

    All rows and other columns are preserved. These columns are added or overwritten:

    - ``host``: from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased.
    - ``path``: from there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    - ``rule``: the applied rule's host and path, or null if no rule matches.
    - ``verdict``: the applied rule's verdict, or ``default`` if no rule matches.

    Duplicate rows get the same verdict, and empty input returns an empty result. ``pages`` is not
    shuffled. It is read twice and must not change between reads, because the cascade is exact only
    for the URLs it was built from.
    """
    rule_keys = _build_rule_keys(rules)
    shapes = _collect_rule_shapes(rule_keys)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, n)
        for n in (1, 2)
    )
    parsed = wrap_rows(pages, ascii_lower(host).alias("host"), path.alias("path"))
    url_keys = _build_url_keys(F.col("host"), F.col("path"), shapes)

    universe = parsed.select(F.explode(url_keys).alias("key"))
    rule_cascade = build_cascade(rule_keys, universe, pages.count() * len(shapes))
    block_cascade = build_cascade(
        rule_keys.filter(F.col("verdict") == BLOCK), rule_keys
    )

    with_rule = parsed.withColumn(
        "rule", F.get(F.filter(url_keys, lambda key: rule_cascade.contains(key)), 0)
    )
    rule = F.col("rule")
    verdict = (
        F.when(rule.isNull(), default)
        .when(block_cascade.contains(rule), BLOCK)
        .otherwise(ALLOW)
    )
    return unwrap_rows(
        with_rule, host=F.col("host"), path=F.col("path"), rule=rule, verdict=verdict
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return rules.filter(is_valid).select(
        F.concat(host, path).alias("key"),
        "verdict",
        F.length(host).alias("host_length"),
        F.length(path).alias("path_length"),
    )


def _collect_rule_shapes(rule_keys: DataFrame) -> list[dict[str, int]]:
    """Collect the rules' distinct (host length, path length) pairs in order of precedence."""
    shapes = (
        rule_keys.select("host_length", "path_length")
        .distinct()
        .take(MAX_RULE_SHAPES + 1)
    )
    if len(shapes) > MAX_RULE_SHAPES:
        raise InputError(
            f"The rules have more than {MAX_RULE_SHAPES} pairs of host and path lengths."
        )
    return [
        row.asDict()
        for row in sorted(shapes, key=lambda row: (-sum(row), -row.host_length))
    ]


def _build_url_keys(host: Column, path: Column, shapes: list[dict[str, int]]) -> Column:
    """Build one key per shape; null if the URL is too short or the key would split a host label."""

    def build_key(shape: Column) -> Column:
        dotted_suffix = F.right(F.concat(F.lit("."), host), shape["host_length"] + 1)
        key = F.concat(
            F.right(host, shape["host_length"]), F.left(path, shape["path_length"])
        )
        is_long_enough = F.length(key) == shape["host_length"] + shape["path_length"]
        return F.when(is_long_enough & dotted_suffix.startswith("."), key)

    return F.transform(
        complex_lit(shapes, "array<struct<host_length: int, path_length: int>>"),
        build_key,
    )
