"""Calibrated probabilities follow observed default rates; as many rows are flagged as default."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from conftest import data_dir
from riskloom.plans import training


def test_calibrated_test_rows(spark):
    rows = training.calibrate_default_probability_job(spark, data_dir("sf0.1")).collect()
    observed = sum(r.Default for r in rows) / len(rows)
    assert sum(r.Default for r in rows) >= 500
    assert abs(sum(r.calibrated for r in rows) / len(rows) - observed) < 0.05 and abs(sum(r.prediction for r in rows) / len(rows) - observed) < 0.05

    ranked = sorted(rows, key=lambda r: r.probability)
    assert all(a.calibrated <= b.calibrated and a.prediction <= b.prediction for a, b in zip(ranked, ranked[1:]))
    assert all(n == 1 for n in Counter(p for p, _, _ in {(r.probability, r.calibrated, r.prediction) for r in rows}).values())
    assert all(0 <= r.calibrated <= 1 for r in rows)

    loss = lambda p: -sum(math.log(min(max(p(r) if r.Default else 1 - p(r), 1e-4), 1)) for r in rows) / len(rows)
    assert loss(lambda r: r.calibrated) < loss(lambda r: r.probability)
    caught = lambda flagged: sum(r.Default for r in rows if flagged(r))
    assert caught(lambda r: r.prediction) > 2 * caught(lambda r: r.probability > 0.5)
