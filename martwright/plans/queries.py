"""Queries that run the batch jobs on a data folder's tables and read back the results."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.marts.export import STATISTICS
from martwright.marts.model import REPAIRED_SALES, SALES
from martwright.operators.joins import lookup
from martwright.plans import monthly_sales
from martwright.plans.mart_job import run_mart_job
from martwright.plans.mart_refresh import follow_staging, refresh_marts
from martwright.plans.staging_job import merge_into_staging, initialize_staging
from martwright.plans.warehouse_job import WarehouseJob
from martwright.quality.inspection import Inspection
from martwright.sources.tables import order_lines, staged_files
from martwright.storage.scratch import new_output_path, checkpoint
from martwright.storage.store import TableStore
from martwright.warehouse.queries import generate_unique_prefix

# The incremental queries first load the files staged before this cutoff, then the remaining files.
FIRST_LOAD_CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged lines into the marts in two runs and return the final fact table."""
    folder = new_output_path(spark, "marts")
    for lines in _split_into_two_loads(spark, data_dir):
        refresh_marts(TableStore(spark, folder), lines)
    return TableStore(spark, folder).read(SALES.name)


def fact_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged sales in two runs and report which month partitions the second changed."""
    folder = new_output_path(spark, "monthly_sales")
    first_batch, second_batch = _split_into_two_loads(spark, data_dir)
    monthly_sales.add_sales(first_batch, folder)
    totals_before = checkpoint(monthly_sales.monthly_totals(spark, folder))
    monthly_sales.add_sales(second_batch, folder)
    return monthly_sales.compare_totals(
        totals_before, monthly_sales.monthly_totals(spark, folder)
    )


def _create_staging_copy(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore(spark, new_output_path(spark, "staging"))
    return initialize_staging(
        store, order_lines(spark, data_dir), staged_files(spark, data_dir)
    )


def _split_into_two_loads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = order_lines(spark, data_dir)
    join_keys = ["file_name"]
    is_before_cutoff = F.col("arrived_at") < FIRST_LOAD_CUTOFF
    initial_files = (
        staged_files(spark, data_dir).filter(is_before_cutoff).select(join_keys)
    )
    return lookup(lines, initial_files, join_keys, "left_semi"), lookup(
        lines, initial_files, join_keys, "left_anti"
    )
