"""Prediction errors per group of applicants against a plain count."""

from __future__ import annotations

import pytest

from riskloom.operators.segments import errors_by_segment
from riskloom.sources.tables import read_prediction_log_table


def test_no_compared_rows_give_no_segments(spark, small):
    assert errors_by_segment(read_prediction_log_table(spark, small).where("prediction = 7")).count() == 0
