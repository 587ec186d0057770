"""Row-level corrections to customer ids and names, inferred from other order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.customers.identity import has_real_name
from martwright.functions.logic import most_frequent
from martwright.layout import SOURCE_ORDER, UNKNOWN_NAME
from martwright.operators.joins import lookup
from martwright.operators.ordering import forward_fill
from martwright.storage.scratch import checkpoint


def with_canonical_ids(lines: DataFrame) -> DataFrame:
    """Assign each non-placeholder name its most frequent id, keeping the original in ``old_id``."""
    id_counts_df = (
        lines.filter(has_real_name()).groupBy("customer_name", "customer_id").count()
    )
    # Names with a single id need no correction; skipping them keeps the lookup table small.
    canonical_id = F.when(F.count("*") > 1, most_frequent("customer_id", "count"))
    corrections_df = checkpoint(
        id_counts_df.groupBy("customer_name").agg(canonical_id.alias("new_id")).dropna()
    )
    id_columns = {
        "old_id": F.col("customer_id"),
        "customer_id": F.coalesce("new_id", "customer_id"),
    }
    return (
        lookup(lines, corrections_df, ["customer_name"])
        .withColumns(id_columns)
        .drop("new_id")
    )


def filter_changed_ids(corrected_df: DataFrame) -> DataFrame:
    """Return the lines whose id was changed by :func:`with_canonical_ids`."""
    return corrected_df.filter(~F.equal_null("old_id", "customer_id")).select(
        *SOURCE_ORDER,
        "customer_name",
        "old_id",
        F.col("customer_id").alias("canonical_id"),
    )


def forward_fill_names(lines: DataFrame) -> DataFrame:
    """Forward-fill each null name with the last non-placeholder name for the same customer id.

    ``donor_file`` and ``donor_pos`` identify the source line. If none exists, use ``Unknown``.
    """
    is_fill_source = has_real_name() & F.col("customer_id").isNotNull()
    fill_value = F.when(is_fill_source, F.struct(*SOURCE_ORDER, "customer_name"))
    fill_input_df = lines.filter(
        is_fill_source | F.col("customer_name").isNull()
    ).withColumn("donor", fill_value)
    return forward_fill(fill_input_df, ["customer_id"], SOURCE_ORDER, "donor").select(
        *SOURCE_ORDER,
        "customer_id",
        F.coalesce("donor.customer_name", F.lit(UNKNOWN_NAME)).alias("customer_name"),
        F.col("donor.file_name").alias("donor_file"),
        F.col("donor.row_pos").alias("donor_pos"),
    )
