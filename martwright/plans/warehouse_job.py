"""End-to-end pipeline from order files to reports, marts, a loaded warehouse and key audits."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.cleansing.steps import clean_strict
from martwright.errors import InputError
from martwright.layout import LINE_COLUMNS
from martwright.marts.model import MARTS
from martwright.operators.joins import union_all
from martwright.plans.intake import WORK_FOLDER, validate_delivery
from martwright.plans.mart_job import MartSteps
from martwright.quality.inspection import Inspection
from martwright.quality.reports import REPORTS, FileFindings, write_reports
from martwright.quality.rules import RETAIL_RULES, RuleBook
from martwright.sources.dialects import QUOTED, Dialect
from martwright.sources.folder import data_rows, read_folder
from martwright.storage.datasets import read_dataset, write_dataset, write_datasets
from martwright.storage.progress import JobProgress
from martwright.storage.scratch import scratch_scope
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.conform import build_candidate_tables
from martwright.warehouse.integrity import (
    foreign_key_violations,
    primary_key_violations,
)

STAGES = ("read", "report", "mart", "warehouse", "audit")

_RECORDS = "records"
_REGISTER = "register"


@dataclass(frozen=True)
class WarehouseJob:
    """The pipeline from ``input_dir`` to ``output_dir``. Files are read once for all stages."""

    spark: SparkSession
    input_dir: str
    output_dir: str
    prefix: str = "retail"
    dialect: Dialect = QUOTED
    book: RuleBook = RETAIL_RULES
    text_ids: bool = False

    @property
    def warehouse(self) -> Warehouse:
        """The target warehouse, registered in this session's catalog."""
        location = f"{self.output_dir}/warehouse"
        return Warehouse(self.spark, self.prefix, location, self.text_ids).create()

    @scratch_scope()
    def run(self, until: str = STAGES[-1]) -> None:
        """Run the stages up to and including ``until``, skipping completed stages on resume."""
        if until not in STAGES:
            raise InputError(
                f"The stage must be one of {', '.join(STAGES)}, not {until!r}"
            )
        settings = (self.input_dir, self.prefix, self.dialect, self.book, self.text_ids)
        progress = JobProgress(
            self.spark, self.output_dir, job="warehouse", settings=settings
        )
        mart_steps = MartSteps(self.spark, self.output_dir, progress, full_key=True)
        stage_handlers = {
            "read": self._read,
            "report": self._report,
            "mart": lambda: self._build_marts(mart_steps),
            "warehouse": lambda: self.warehouse.load(
                build_candidate_tables(mart_steps.marts(MARTS))
            ),
            "audit": self._audit,
        }
        for stage in STAGES[: STAGES.index(until) + 1]:
            progress.step(stage, stage_handlers[stage])
        if until == STAGES[-1]:
            progress.complete()

    def count_outputs(self) -> DataFrame:
        """Return the ``row_count`` of each written report, mart and warehouse table."""
        spark, folder = self.spark, self.output_dir
        outputs = [
            ("report", report.name, report.read(spark, folder)) for report in REPORTS
        ]
        outputs += [
            ("mart", mart.name, mart.export.read(spark, folder)) for mart in MARTS
        ]
        outputs += [
            ("warehouse", t.name, df) for t, df in self.warehouse.tables().items()
        ]
        return union_all(
            df.agg(
                F.lit(stage).alias("stage"),
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
            )
            for stage, name, df in outputs
        )

    def _read(self) -> None:
        write_records = partial(write_dataset, folder=self._work_dir, name=_RECORDS)
        delivery = read_folder(
            self.spark, self.input_dir, self.dialect, keep=write_records
        )
        write_dataset(
            validate_delivery(delivery, self.output_dir).register,
            self._work_dir,
            _REGISTER,
        )

    def _report(self) -> None:
        register = read_dataset(self.spark, self._work_dir, _REGISTER)
        inspection = Inspection(self._lines(), register, self.book)
        write_reports(FileFindings.of(inspection), self.output_dir, self.book)

    def _build_marts(self, steps: MartSteps) -> None:
        steps.prepare(lambda: clean_strict(self._lines(), self.book.date_formats))
        steps.build_fact()
        steps.export(MARTS)

    def _audit(self) -> None:
        tables = self.warehouse.tables()
        audits = {
            "primary_key_audit": primary_key_violations(tables),
            "foreign_key_audit": foreign_key_violations(tables),
        }
        write_datasets(audits, self.output_dir)

    @property
    def _work_dir(self) -> str:
        return f"{self.output_dir}/{WORK_FOLDER}"

    def _lines(self) -> DataFrame:
        return data_rows(read_dataset(self.spark, self._work_dir, _RECORDS)).select(
            *LINE_COLUMNS
        )
