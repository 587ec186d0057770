"""Queries on the archived input files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import union_all
from martwright.sources.quarantine import find_malformed_lines
from martwright.storage.datasets import write_dataset
from martwright.storage.scratch import new_output_path
