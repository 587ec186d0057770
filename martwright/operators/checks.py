"""Check types for defining data quality rules on any table.

Each check identifies its failing rows. Null and NaN pass unless the check states otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.errors import InputError
from martwright.functions.logic import all_of, is_true
from martwright.operators.joins import Lookup, lookup_all, union_all
from martwright.operators.ordering import group_by_hash
from martwright.storage.scratch import checkpoint


class RowCheck(Protocol):
    """A check evaluated independently for each row."""

    def fails(self) -> Column:
        """Return a predicate that is true for failing rows."""


@dataclass(frozen=True)
class NotNull:
    """A value must not be null."""

    column: str

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class NotAllZero:
    """The columns must not all be zero in the same row."""

    columns: Sequence[str]

    def fails(self) -> Column:
        return all_of(F.col(column) == 0 for column in self.columns)


@dataclass(frozen=True)
class InRange:
    """A number must be within inclusive bounds. Both bounds are optional."""

    column: str
    low: float | None = None
    high: float | None = None

    def fails(self) -> Column:
        value = F.col(self.column)
        return ((value < F.lit(self.low)) | (value > F.lit(self.high))) & ~F.isnan(
            value
        )


@dataclass(frozen=True)
class MatchesRegex:
    """A string must match a regular expression; null fails."""

    column: str
    pattern: str

    def fails(self) -> Column:
        return ~is_true(F.col(self.column).rlike(self.pattern))


@dataclass(frozen=True)
class OneOf:
    """A value must exactly match one of the allowed values; null fails."""

    column: str
    values: Sequence[Any]

    def fails(self) -> Column:
        return ~is_true(F.col(self.column).isin(*self.values))


@dataclass(frozen=True)
class NotBefore:
    """A value must not be less than the value of another column."""

    column: str
    other: str

    def fails(self) -> Column:
        return F.col(self.column) < F.col(self.other)


@dataclass(frozen=True)
class FunctionalDependency:
    """Non-null ``keys`` must determine ``column``. All rows of a conflicting key fail."""

    keys: Sequence[str]
    column: str

    def conflicts(self, df: DataFrame, size: str | None = None) -> DataFrame:
        """Return keys with conflicting values, plus a row count column named ``size`` if given.

        Comparing min and max avoids collecting the distinct values of each key.
        """
        count_aggs = {size: F.count("*").alias(size)} if size else {}
        has_conflict = (F.min(self.column) != F.max(self.column)).alias("_several")
        grouped = group_by_hash(df.dropna(subset=list(self.keys)), self.keys)
        return (
            grouped.agg(has_conflict, *count_aggs.values())
            .filter("_several")
            .select(*self.keys, *count_aggs)
        )


Check = RowCheck | FunctionalDependency

CHECK_KINDS = {
    "present": NotNull,
    "not_all_zero": NotAllZero,
    "in_range": InRange,
    "matches": MatchesRegex,
    "one_of": OneOf,
    "not_before": NotBefore,
    "single_valued": FunctionalDependency,
}


def checks_from_config(config: Mapping[str, Mapping[str, Any]]) -> dict[str, Check]:
    """Build checks from config like ``{"cheap": {"kind": "in_range", "column": "a", "high": 9}}``."""
    if not config:
        raise InputError("There are no rules to check")
    checks = {}
    for name, rule_config in config.items():
        kwargs = dict(rule_config)
        kind = kwargs.pop("kind", None)
        if kind not in CHECK_KINDS:
            raise InputError(
                f"Rule {name}: kind must be one of {', '.join(CHECK_KINDS)}"
            )
        try:
            checks[name] = CHECK_KINDS[kind](**kwargs)
        except TypeError as error:
            raise InputError(f"Rule {name}: {error}") from error
    return checks


def flag_rows(
    df: DataFrame, checks: Mapping[str, Check], lookups: Sequence[Lookup] = ()
) -> DataFrame:
    """Add a boolean column named after each check that is true for failing rows.

    Row checks run in a single projection before any join, so shuffles carry flags, not values.
    Additional ``lookups`` are joined together with those required by the checks.
    """
    group_checks = {
        name: c for name, c in checks.items() if isinstance(c, FunctionalDependency)
    }
    flagged_df = df.withColumns(
        {
            name: is_true(check.fails())
            for name, check in checks.items()
            if name not in group_checks
        }
    )
    conflict_lookups = [
        Lookup(
            checkpoint(check.conflicts(df)).withColumn(name, F.lit(True)),
            check.keys,
            sparse=True,
        )
        for name, check in group_checks.items()
    ]
    return lookup_all(flagged_df, [*conflict_lookups, *lookups]).fillna(
        False, list(group_checks)
    )


def count_failures(
    df: DataFrame, checks: Mapping[str, Check], lookups: Sequence[Lookup] = ()
) -> DataFrame:
    """Return ``rule``, ``checked_rows`` and ``failing_rows`` for every check, even if it passes.

    Row checks may reference columns added by ``lookups``. Since only counts are needed, group-level
    checks sum the sizes of their failing groups instead of joining back to the input.
    """
    count_cols = {name: f"failing_{index}" for index, name in enumerate(checks)}
    row_aggs = [F.count("*").alias("checked")]
    group_count_dfs = []
    for name, check in checks.items():
        if isinstance(check, FunctionalDependency):
            group_count_dfs.append(
                check.conflicts(df, size=count_cols[name]).select(count_cols[name])
            )
        else:
            row_aggs.append(F.count_if(check.fails()).alias(count_cols[name]))
    counts_df = union_all([lookup_all(df, lookups).agg(*row_aggs), *group_count_dfs])
    result_structs = [
        F.struct(
            F.lit(name).alias("rule"),
            F.sum("checked").alias("checked_rows"),
            F.zeroifnull(F.sum(column)).alias("failing_rows"),
        )
        for name, column in count_cols.items()
    ]
    return counts_df.agg(F.array(*result_structs).alias("results")).select(
        F.inline("results")
    )
