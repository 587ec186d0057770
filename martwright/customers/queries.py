"""Customer queries on the staged order lines in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.customers import corrections, identity
from martwright.sources.tables import order_lines
from martwright.storage.datasets import write_dataset
from martwright.storage.scratch import new_output_path


def customer_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that map to multiple ids across all files, with row and file counts per id."""
    return identity.find_id_conflicts(order_lines(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer id to a cluster of ids connected by shared names."""
    return identity.build_identity_clusters(order_lines(spark, data_dir))


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer names at edit distance 1."""
    return identity.find_similar_names(order_lines(spark, data_dir))


def canonical_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines with one canonical id per customer name, and return those that changed."""
    corrected_df = corrections.with_canonical_ids(order_lines(spark, data_dir))
    written_df = write_dataset(
        corrected_df, new_output_path(spark, "customers"), "order_lines"
    )
    return corrections.filter_changed_ids(written_df)


def fill_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null names from the same customer's earlier lines."""
    return corrections.forward_fill_names(order_lines(spark, data_dir))
