"""Queries that replay a data folder's tables through the streaming jobs, restarting midway."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.parsing import parse_number
from martwright.sources.tables import LINES, inbox_files, order_lines, staged_files
from martwright.storage.scratch import new_output_path
from martwright.storage.store import TableStore
from martwright.streaming import quality
from martwright.streaming.ingest import start_ingest
