"""Tests for how repairs and the choice of reader affect quality findings and mart input."""

import pytest
from martwright.cleansing.repairs import repair_lines, repair_log
from martwright.sources.tables import order_lines


def test_repairs_are_idempotent(spark, awkward_data):
    assert repair_log(repair_lines(order_lines(spark, awkward_data))).isEmpty()
