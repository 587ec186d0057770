"""Input validation, the first step of every job that ingests a folder of order files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from martwright.sources.folder import MANIFEST, Delivery
from martwright.storage.datasets import write_dataset

# Subfolder of the output folder where a job stores intermediate datasets for later steps.
WORK_FOLDER = "work"

log = logging.getLogger(__name__)


def validate_delivery(
    delivery: Delivery, output_dir: str, required_headers: Sequence[str] = ()
) -> Delivery:
    """Write the manifest of file statuses, and raise if there is no usable input."""
    write_dataset(delivery.manifest, output_dir, MANIFEST)
    log.info(
        "Each file's status, and why any was skipped, is in %s/%s", output_dir, MANIFEST
    )
    return delivery.require_input(required_headers)
