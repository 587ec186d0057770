"""Build eight marts from order files and export them with their bundle and statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.cleansing.steps import clean_strict
from martwright.concurrency import map_concurrently, run_concurrently
from martwright.layout import COLUMN_TO_HEADER, SOURCE_ORDER
from martwright.marts import build
from martwright.marts.export import BUNDLE, STATISTICS, compute_statistics, write_bundle
from martwright.marts.model import (
    DIMENSIONS,
    MARTS,
    REQUIRED_COLUMNS,
    REPAIRED_SALES,
    SALES,
    WAS_REPAIRED,
    Mart,
)
from martwright.plans.intake import WORK_FOLDER, validate_delivery
from martwright.plans.repair_step import repair_and_cleanse
from martwright.sources.dialects import RAW, Dialect
from martwright.sources.folder import read_folder
from martwright.storage.datasets import mark_superseded, read_dataset, write_dataset
from martwright.storage.progress import JobProgress
from martwright.storage.scratch import scratch_scope

REQUIRED_MART_HEADERS = tuple(COLUMN_TO_HEADER[column] for column in REQUIRED_COLUMNS)

_CLEAN_LINES = "clean_lines"


@scratch_scope()
def run_mart_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    dialect: Dialect = RAW,
    *,
    full_key: bool = False,
    repair: bool = False,
    date_formats: Sequence[str] = (),
    dimensions_only: bool = False,
) -> None:
    """Cleanse the order lines in ``input_dir`` and export the marts, overwriting previous exports.

    To resume an interrupted or ``dimensions_only`` run, rerun it with the same folders. At any
    point, only exports from a single run have a ``_SUCCESS`` marker.

    ``full_key`` produces exactly one fact row per line. ``repair`` implies ``full_key``, applies
    :func:`repair_and_cleanse` first, and adds each line's file, position and ``was_repaired`` flag
    to the fact table.
    """
    settings = (input_dir, dialect, full_key, repair, date_formats)
    progress = JobProgress(spark, output_dir, job="marts", settings=settings)
    steps = MartSteps(spark, output_dir, progress, full_key, repair)

    def cleanse() -> DataFrame:
        delivery = validate_delivery(
            read_folder(spark, input_dir, dialect), output_dir, REQUIRED_MART_HEADERS
        )
        if repair:
            return repair_and_cleanse(delivery, output_dir, date_formats)
        return clean_strict(delivery.rows, date_formats)

    steps.prepare(cleanse)
    if dimensions_only:
        steps.export(DIMENSIONS)
        return
    run_concurrently(
        spark,
        partial(steps.export, DIMENSIONS),
        steps.build_fact,
        steps.export_statistics,
    )
    run_concurrently(spark, partial(steps.export, [steps.fact]), steps.export_bundle)
    progress.complete()


class MartSteps:
    """Resumable steps that build and export marts from order lines. Each executes once per run.

    Cleansed lines and marts are stored in the work folder. A resumed run reuses them, so the fact
    table stays consistent with the exported dimensions even if the input folder has since changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        progress: JobProgress,
        full_key: bool,
        repaired: bool = False,
    ) -> None:
        self.fact = REPAIRED_SALES if repaired else SALES
        self._spark = spark
        self._output_dir = output_dir
        self._work_dir = f"{output_dir}/{WORK_FOLDER}"
        self._progress = progress
        self._full_key = full_key or repaired
        self._carried = [WAS_REPAIRED] if repaired else []
        self._tables: dict[str, DataFrame] = {}

    def prepare(self, cleanse: Callable[[], DataFrame]) -> None:
        """Store the cleansed lines and dimensions, and mark previous exports as superseded."""

        def store_lines() -> None:
            self._store(
                _CLEAN_LINES,
                cleanse().select(*SOURCE_ORDER, *REQUIRED_COLUMNS, *self._carried),
            )

        def store_dimensions() -> None:
            dimensions = build.dimensions(self._stored(_CLEAN_LINES))
            map_concurrently(
                self._spark,
                dimensions,
                lambda mart: self._store(mart.name, dimensions[mart]),
            )

        self._progress.step("cleanse", store_lines)
        self._progress.step("build_dimensions", store_dimensions)
        self._progress.step("supersede_exports", self._supersede_exports)

    def build_fact(self) -> None:
        """Build and store the fact table once, for reuse by downstream steps."""

        def store_fact() -> None:
            clean_lines = self._stored(_CLEAN_LINES)
            dimensions = self.marts(build.FACT_DIMENSIONS)
            if self._full_key:
                fact = build.build_full_key_fact(clean_lines, dimensions, self._carried)
            else:
                fact = build.build_postal_code_fact(clean_lines, dimensions)
            self._store(self.fact.name, fact.select(*self.fact.columns))

        self._progress.step("build_fact", store_fact)

    def export(self, marts: Sequence[Mart]) -> None:
        """Write marts as CSV. Each completed export is recorded and skipped on resume."""

        def write_mart(mart: Mart) -> None:
            mart.export.write(self._stored(mart.name), self._output_dir)

        map_concurrently(
            self._spark,
            marts,
            lambda mart: self._progress.step(mart.name, partial(write_mart, mart)),
        )

    def export_bundle(self) -> None:
        """Write all marts as one compressed bundle."""
        marts = self.marts([*DIMENSIONS, self.fact])
        self._progress.step(BUNDLE, partial(write_bundle, marts, self._output_dir))

    def export_statistics(self) -> None:
        """Write the row and key counts for each mart."""
        counts = compute_statistics(self._stored(_CLEAN_LINES), self._full_key)
        self._progress.step(
            STATISTICS.name, partial(STATISTICS.write, counts, self._output_dir)
        )

    def marts(self, requested: Sequence[Mart]) -> build.Marts:
        """Return the requested marts, which must already have been built."""
        return {mart: self._stored(mart.name) for mart in requested}

    def _supersede_exports(self) -> None:
        mark_superseded(self._spark, self._output_dir, STATISTICS.name)
        for folder in (self._output_dir, f"{self._output_dir}/{BUNDLE}"):
            for mart in MARTS:
                mark_superseded(self._spark, folder, mart.name)

    def _store(self, name: str, df: DataFrame) -> None:
        self._tables[name] = write_dataset(df, self._work_dir, name)

    def _stored(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_dataset(self._spark, self._work_dir, name)
        return self._tables[name]
