"""Tracking of completed steps, so that an interrupted job can resume where it left off."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from martwright.storage.files import Folder

_SETTINGS = "settings.json"
_COMPLETE = "complete"
_DONE = ".done"


class JobProgress:
    """The progress of a job run, stored as marker files in ``progress/`` under its output folder.

    The latest run is resumed if it is incomplete and has the same ``job`` and ``settings``.
    Otherwise a new run starts and every step is rerun.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, job: str, settings: object
    ) -> None:
        progress_dir = Folder(spark, f"{output_dir}/progress")
        settings_json = json.dumps({"job": job, "settings": settings}, default=repr)
        latest_run_id = max(map(int, progress_dir.names("[0-9]*")), default=0)
        self._run = Folder(spark, progress_dir.path_of(f"{latest_run_id:06d}"))
        is_incomplete = self._run.exists(_SETTINGS) and not self._run.exists(_COMPLETE)
        if not (is_incomplete and self._run.read_text(_SETTINGS) == settings_json):
            self._run = Folder(spark, progress_dir.path_of(f"{latest_run_id + 1:06d}"))
            self._run.create_text(_SETTINGS, settings_json)

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run a step unless this run has completed it. Mark it done once ``action`` returns."""
        if not self._run.exists(name + _DONE):
            action()
            self._run.create_text(name + _DONE)

    def complete(self) -> None:
        """Mark the run as complete, so that the next invocation starts a new one."""
        self._run.create_text(_COMPLETE)
