"""The strongest change of a rate against a plain loop over every cut."""

from __future__ import annotations

import math
import random

import pytest

from riskloom.operators import change_points


def plain(values: list[tuple[int, int]]) -> tuple:
    values = sorted(values)
    n, s = len(values), sum(v for _, v in values)
    if not 0 < s < n:
        return n, None, None, None, None, None
    best, ones = (-1, 0, 0), 0
    for k, (_, v) in enumerate(values[:-1], 1):
        ones += v
        best = max(best, (abs(n * ones - k * s), -k, ones))
    distance, k, ones = best[0], -best[1], best[2]
    score = distance / n / math.sqrt(s * (n - s) / n)
    return n, values[k][0], ones / k, (s - ones) / (n - k), score, score > 1.36


def check(got, want: tuple) -> None:
    assert tuple(got)[1:3] == want[:2] and got.changed == want[5]
    for have, exact in zip(tuple(got)[3:6], want[2:5]):
        assert have == exact if exact is None else have == pytest.approx(exact, rel=1e-12)


@pytest.mark.parametrize("block", [1, 7, 1 << 16])
def test_any_division_equals_the_loop(spark, monkeypatch, block):
    monkeypatch.setattr(change_points, "BLOCK", block)
    rng = random.Random(block)
    series = {"planted": [(3 * k, int(rng.random() < (0.1 if k < 400 else 0.4))) for k in range(700)],
              "even": [(k, k % 2) for k in range(300)], "ties": [(1, 1), (2, 0), (5, 0), (9, 1)], "ones": [(k, 1) for k in range(9)],
              "single": [(4, 0)], "none": []}
    rows = [(name, seq, v) for name, values in series.items() for seq, v in values]
    rng.shuffle(rows)
    out = change_points.rate_changes(spark.createDataFrame(rows, "series string, seq long, value int").repartition(5), tuple(series))
    got = {r.series: r for r in out.collect()}
    assert set(got) == set(series)
    for name, values in series.items():
        check(got[name], plain(values))
    assert got["planted"].changed and abs(got["planted"].change_seq - 1200) < 120 and not got["even"].changed
