"""Per-file validation of order lines against a rule set."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.cleansing.steps import add_parsed_columns
from martwright.functions.logic import any_of, is_true
from martwright.layout import SOURCE_ORDER
from martwright.operators.checks import flag_rows
from martwright.operators.joins import Lookup
from martwright.quality.headers import has_missing_headers, missing_names
from martwright.quality.rules import (
    BUSINESS,
    INVESTIGATE,
    MISSING_COLUMNS,
    RETAIL_RULES,
    Rule,
    RuleBook,
)
from martwright.storage.datasets import write_datasets
from martwright.storage.scratch import materialize


class Inspection:
    """Validation results for order lines. Duplicates are validated like any other line.

    ``register`` provides each file's ``header``; unlisted files are assumed to have all columns.
    ``flagged`` holds the lines with one boolean column per rule, named by the rule's code.
    """

    def __init__(
        self, lines: DataFrame, register: DataFrame, rule_set: RuleBook = RETAIL_RULES
    ) -> None:
        self.lines = lines
        self.register = register.select("file_name", "header")
        self.book = rule_set
        self.flagged = self._flag_lines()

    def stored(self, value_cols: Sequence[str] = ()) -> Inspection:
        """Return a materialized copy that yields the same findings and counts without a rescan.

        Stores each line's position and flags, plus ``value_cols`` for failing lines only.
        """
        codes = [rule.code for rule in self.book.rules]
        values = [
            F.when(any_of(map(F.col, codes)), F.col(column)).alias(column)
            for column in value_cols
        ]
        materialized = copy.copy(self)
        materialized.flagged = materialize(
            self.flagged.select(*SOURCE_ORDER, *codes, *values)
        )
        return materialized

    def findings(self, *columns: str, rules: Sequence[Rule] | None = None) -> DataFrame:
        """Return one row per line and failed ``rule``, with ``columns``. Defaults to row rules."""
        labels = _failed_rule_labels(self.book.row_rules if rules is None else rules)
        findings = self.flagged.select(
            *SOURCE_ORDER, *columns, F.explode(labels).alias("rule")
        )
        return findings.dropna(subset="rule")

    def valid_lines(self) -> DataFrame:
        """Return the lines that pass all row-level rules."""
        return self.flagged.filter(~self._breaks_row_rule()).select(*self.lines.columns)

    def quarantined_lines(self) -> DataFrame:
        """Return invalid lines with their failed ``rules`` and a ``needs_review`` flag."""
        rules = self.book.row_rules
        review_rules = (
            rule for rule in rules if rule.handling in (INVESTIGATE, BUSINESS)
        )
        return self.flagged.filter(self._breaks_row_rule()).select(
            *self.lines.columns,
            F.array_compact(_failed_rule_labels(rules)).alias("rules"),
            any_of(F.col(rule.code) for rule in review_rules).alias("needs_review"),
        )

    def split(self, folder: str) -> tuple[DataFrame, DataFrame]:
        """Write and return the valid and quarantined lines, overwriting any previous output."""
        outputs = {"valid": self.valid_lines(), "quarantine": self.quarantined_lines()}
        written = write_datasets(outputs, folder)
        return written["valid"], written["quarantine"]

    def tallies(self) -> DataFrame:
        """Return validation counts per file, including files with no rows.

        Columns are ``row_count``, ``flagged_rows``, ``missing_names`` and one failure count per
        checked rule, named by its code. The count is null if the file lacks the rule's columns.
        """
        rules = self.book.checked
        counts = self.flagged.groupBy("file_name").agg(
            F.count("*").alias("row_count"),
            F.count_if(self._breaks_row_rule()).alias("flagged_rows"),
            *(F.count_if(rule.code).alias(rule.code) for rule in rules),
        )
        files = counts.join(self.register, "file_name", "full")
        return files.fillna(0).select(
            "file_name",
            "row_count",
            "flagged_rows",
            missing_names(self.book.required_headers).alias("missing_names"),
            *(
                F.when(~has_missing_headers(r.needs), F.col(r.code)).alias(r.code)
                for r in rules
            ),
        )

    def _flag_lines(self) -> DataFrame:
        rule_set = self.book
        # Only the few files with missing columns need to be joined to the lines.
        missing = {
            f"_exempt_{r.code}": has_missing_headers(r.needs) for r in rule_set.checked
        }
        missing[MISSING_COLUMNS.code] = has_missing_headers(rule_set.required_headers)
        files = (
            self.register.withColumns(missing)
            .filter(any_of(map(F.col, missing)))
            .drop("header")
        )

        parsed = add_parsed_columns(self.lines, rule_set.date_formats)
        checks = {rule.code: rule.check for rule in rule_set.checked}
        flagged = flag_rows(parsed, checks, [Lookup(files, ["file_name"], sparse=True)])
        flags = {
            code: F.col(code) & ~is_true(F.col(f"_exempt_{code}")) for code in checks
        }
        flags[MISSING_COLUMNS.code] = is_true(F.col(MISSING_COLUMNS.code))
        return flagged.select(
            *parsed.columns, *(flag.alias(code) for code, flag in flags.items())
        )

    def _breaks_row_rule(self) -> Column:
        return any_of(F.col(rule.code) for rule in self.book.row_rules)


def _failed_rule_labels(rules: Sequence[Rule]) -> Column:
    """Build an array with one element per rule: its label if the line fails it, otherwise null."""
    return F.array(*(F.when(F.col(rule.code), rule.label) for rule in rules)).cast(
        "array<string>"
    )
