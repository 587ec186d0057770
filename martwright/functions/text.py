"""String column expressions."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_spaces(text: Column) -> Column:
    """Collapse consecutive spaces and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def value_pattern(text: Column) -> Column:
    """Return a value's format mask: ``9`` for each ASCII digit and ``A`` for each ASCII letter."""
    mask_chars = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return F.translate(text, string.digits + string.ascii_letters, mask_chars)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 hash of string columns that identifies a row across runs.

    The separator and null sentinel are bytes that never occur in UTF-8. This distinguishes null
    from the empty string and keeps column boundaries unambiguous.
    """
    separator, null_sentinel = (
        F.lit(byte).cast("string") for byte in (b"\xff", b"\xfe")
    )
    return F.unhex(
        F.sha2(
            F.call_function("array_join", F.array(*columns), separator, null_sentinel),
            256,
        )
    )
