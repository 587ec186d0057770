"""Data quality monitoring: per-file scorecards, monthly trends and samples of findings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.layout import SOURCE_ORDER
from martwright.operators.joins import lookup
from martwright.operators.ordering import first_n_per_group
from martwright.quality.inspection import Inspection
from martwright.quality.rules import RETAIL_RULES, RuleBook
from martwright.storage.scratch import checkpoint


def build_scorecard(inspection: Inspection) -> DataFrame:
    """Return each file's finding count per row-level rule and its pass rate (``pass_share``)."""
    passed_count = F.col("row_count") - F.col("flagged_rows")
    return inspection.tallies().select(
        "file_name",
        "row_count",
        "flagged_rows",
        *(rule.code for rule in inspection.book.row_rules),
        F.try_divide(passed_count, "row_count").alias("pass_share"),
    )


def monthly_trend(inspection: Inspection, prior_months: int = 3) -> DataFrame:
    """Compute each row-level rule's failure ``rate`` per order month and over the prior months."""
    counts = [
        F.struct(
            F.lit(rule.label).alias("rule"),
            F.count_if(rule.code).alias("finding_count"),
        )
        for rule in inspection.book.row_rules
    ]
    monthly_counts = (
        inspection.flagged.groupBy(
            F.trunc("parsed_order_date", "month").alias("order_month")
        )
        .agg(F.count("*").alias("row_count"), F.array(*counts).alias("counts"))
        .dropna(subset="order_month")
        .select("order_month", "row_count", F.inline("counts"))
    )
    month_index = F.year("order_month") * 12 + F.month("order_month")
    window = (
        Window.partitionBy("rule").orderBy(month_index).rangeBetween(-prior_months, -1)
    )
    return monthly_counts.select(
        "order_month",
        "rule",
        "row_count",
        "finding_count",
        (F.col("finding_count") / F.col("row_count")).alias("rate"),
        (F.sum("finding_count").over(window) / F.sum("row_count").over(window)).alias(
            "prior_rate"
        ),
    )


def sample_findings(
    inspection: Inspection, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of each rule's findings, with the ``population`` size.

    Selects the findings with the lowest hashes, so the sample is independent of partitioning and
    row order.
    """
    findings = checkpoint(inspection.findings("order_id"))
    sample_hash = F.xxhash64(F.lit(seed), "rule", *SOURCE_ORDER)
    sampled = first_n_per_group(
        findings, ["rule"], [sample_hash, *SOURCE_ORDER], sample_size
    )
    counts_by_rule = findings.groupBy("rule").agg(F.count("*").alias("population"))
    return sampled.join(F.broadcast(counts_by_rule), "rule").drop("place")


def find_failing_lines(
    lines: DataFrame,
    register: DataFrame,
    code: str,
    column: str,
    rule_set: RuleBook = RETAIL_RULES,
) -> DataFrame:
    """Return the lines that fail the given rule, even if it is normally reported per file.

    Each row has its position, its raw ``column`` value and its file's failure count (``in_file``).
    """
    rules = tuple(rule for rule in rule_set.checked if rule.code == code)
    inspection = Inspection(lines, register, replace(rule_set, checked=rules))
    failing = checkpoint(
        inspection.flagged.filter(F.col(code)).select(*SOURCE_ORDER, column)
    )
    counts = failing.groupBy("file_name").agg(F.count("*").alias("in_file"))
    return lookup(failing, counts, ["file_name"])
