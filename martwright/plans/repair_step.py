"""Optional step between reading and cleansing that applies the quality reports' automatic fixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.cleansing.repairs import needs_repair, repair_lines, repair_log
from martwright.cleansing.steps import clean_strict
from martwright.concurrency import run_concurrently
from martwright.customers.corrections import filter_changed_ids, with_canonical_ids
from martwright.functions.logic import is_true
from martwright.layout import LINE_COLUMNS, SOURCE_ORDER
from martwright.marts.model import WAS_REPAIRED
from martwright.quality.inspection import Inspection
from martwright.quality.reports import FileFindings, write_reports
from martwright.quality.rules import retail_rules
from martwright.sources.folder import Delivery
from martwright.storage.datasets import write_dataset
from martwright.storage.scratch import materialize

REPAIR_LOG = "repair_log"


def repair_and_cleanse(
    delivery: Delivery, output_dir: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Repair values and customer ids, then return the lines that are valid for the marts.

    Every changed value is written to ``repair_log``, and remaining issues to the three reports.
    Deduplication compares the repaired text of the standard columns, and negative sales are
    dropped as the reports recommend. Each returned line has a ``was_repaired`` flag.
    """
    canonicalized = with_canonical_ids(delivery.lines)
    id_changes = filter_changed_ids(canonicalized).select(
        *SOURCE_ORDER, F.lit("customer_id"), "old_id", "canonical_id"
    )
    is_changed = needs_repair() | ~F.equal_null("old_id", "customer_id")
    repaired = materialize(
        repair_lines(
            canonicalized.select(*LINE_COLUMNS, is_changed.alias(WAS_REPAIRED))
        )
    )

    rule_set = retail_rules(date_formats=date_formats)
    inspection = Inspection(repaired.drop(WAS_REPAIRED), delivery.register, rule_set)
    run_concurrently(
        repaired.sparkSession,
        lambda: write_dataset(
            repair_log(delivery.lines).union(id_changes), output_dir, REPAIR_LOG
        ),
        lambda: write_reports(FileFindings.of(inspection), output_dir, rule_set),
    )
    clean_lines = clean_strict(repaired, date_formats, carry=[WAS_REPAIRED])
    return clean_lines.filter(~is_true(F.col("sales") < 0))
