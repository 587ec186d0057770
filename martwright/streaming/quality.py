"""Streaming quality checks on order lines. There is no watermark, so late data is never dropped."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.checks import FunctionalDependency
from martwright.operators.joins import lookup
from martwright.quality.inspection import Inspection
from martwright.quality.rules import RETAIL_RULES, RuleBook
from martwright.storage.scratch import materialize, checkpoint
from martwright.storage.store import Snapshot, Transaction, hash_bucket_layout
from martwright.streaming.runner import start_stream

FINDINGS = "findings"
DAILY_COUNTS = "daily_counts"
ALERTS = "alerts"
IDS_BY_NAME = "ids_by_name"

_SECONDS_PER_DAY = 24 * 60 * 60


def start_daily_quality(
    lines: DataFrame,
    register: DataFrame,
    folder: str,
    rule_set: RuleBook = RETAIL_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``findings`` and maintain ``daily_counts`` per UTC arrival day and rule.

    Cross-row rules are excluded because their results would depend on batch boundaries;
    :func:`start_conflict_alerts` covers conflicting IDs.
    """
    single_row_rules = tuple(
        r for r in rule_set.row_rules if not isinstance(r.check, FunctionalDependency)
    )
    rule_set = replace(rule_set, checked=single_row_rules)
    epoch_day = F.floor(F.unix_seconds("arrived_at") / _SECONDS_PER_DAY).cast("int")
    arrivals = register.select(
        "file_name", F.date_from_unix_date(epoch_day).alias("arrival_day")
    )

    def validate_batch(batch_df: DataFrame, txn: Transaction) -> None:
        findings = txn.append(
            FINDINGS, Inspection(batch_df, register, rule_set).findings()
        )
        counts = lookup(
            findings.groupBy("file_name", "rule").count(), arrivals, ["file_name"]
        )
        counts = counts.withColumnsRenamed(
            {"count": "finding_count", "file_name": "first_file"}
        )
        if DAILY_COUNTS in txn:
            counts = counts.unionByName(txn.read(DAILY_COUNTS))
        totals = counts.groupBy("arrival_day", "rule").agg(
            F.sum("finding_count").alias("finding_count"),
            F.min("first_file").alias("first_file"),
        )
        txn.replace(DAILY_COUNTS, totals)

    return start_stream(lines, folder, validate_batch, interval=interval)


def start_conflict_alerts(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert one row into ``alerts`` for each customer name as soon as it has multiple IDs.

    The streaming state holds one count per (name, ID) pair, so state rows stay a fixed size even
    when a name such as ``Unknown`` has many IDs. The pairs are stored in ``ids_by_name``, and each
    alert includes the name's ``id_count`` and ``row_count``. A batch rewrites only the partitions
    of the names it contains.
    """
    name_key = ["customer_name"]
    pair_key = ["customer_name", "customer_id"]
    counts = (
        lines.dropna(subset=pair_key)
        .groupBy(pair_key)
        .agg(F.count("*").alias("row_count"))
    )

    def upsert_alerts(batch_df: DataFrame, txn: Transaction) -> None:
        updates = materialize(batch_df, txn.spark)
        names = checkpoint(updates.select(name_key).distinct())
        layout = hash_bucket_layout(txn.spark, *name_key)
        txn.upsert(IDS_BY_NAME, updates, updates.select(pair_key), layout)
        totals = (
            lookup(txn.read(IDS_BY_NAME, near=names), names, name_key, "left_semi")
            .groupBy(name_key)
            .agg(F.count("*").alias("id_count"), F.sum("row_count").alias("row_count"))
        )
        alerts = checkpoint(totals.filter(F.col("id_count") > 1))
        txn.upsert(ALERTS, alerts, alerts.select(name_key), layout)

    return start_stream(counts, folder, upsert_alerts, "update", interval)


def alerts_with_ids(store: Snapshot) -> DataFrame:
    """Return the stored alerts with each name's sorted ``customer_ids`` and ``row_count``."""
    alerts = store.read(ALERTS)
    ids = store.read(IDS_BY_NAME).drop("row_count")
    grouped_by_name = lookup(ids, alerts, ["customer_name"], "inner").groupBy(
        "customer_name"
    )
    return grouped_by_name.agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        F.max("row_count").alias("row_count"),
    )
