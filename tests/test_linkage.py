"""Linking of near-identical loan records against a comparison of all pairs."""

from __future__ import annotations

import math
import random
import re

import pytest

from riskloom.operators import linkage
from riskloom.schema import CATEGORICALS, HISTORY_SCHEMA, NUMERICS


def key_of(row: dict) -> tuple:
    plain = lambda v: None if v is None else re.sub(r"[\s\-'’]", "", v).lower() or None
    number = lambda v: "NaN" if isinstance(v, float) and math.isnan(v) else v
    return (*(plain(row[c]) for c in CATEGORICALS), *(number(row[c]) for c in NUMERICS))


def groups_by_pairs(rows: list[dict]) -> dict[int, int]:
    """Lowest seq connected with each row, by comparing every pair."""
    root = {r["seq"]: r["seq"] for r in rows}

    def find(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    keys = [(r["seq"], key_of(r)) for r in rows]
    for k, (a, x) in enumerate(keys):
        for b, y in keys[:k]:
            if sum(u != v for u, v in zip(x, y)) <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in root}


def made_up(rng: random.Random) -> dict:
    """An invented application with few values per field, so that chance links occur too."""
    row = {c: rng.choice(["Aa", "a-A", "B b", "c", None, " "]) for c in CATEGORICALS} | {c: rng.choice([1, 2, 3, 4, 5, None]) for c in NUMERICS}
    return row | {"InterestRate": rng.choice([1.5, 2.5, float("nan"), None]), "DTIRatio": rng.choice([0.1, 0.2, 0.3]), "LoanID": "1-A", "Default": 0}


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng, out = random.Random(4), []
    while len(out) < 260:
        row = made_up(rng)
        for _ in range(rng.choice([1, 1, 1, 2, 5])):  # copies with up to three changes, each made from the one before
            out.append(row)
            row = row | {c: made_up(rng)[c] for c in rng.sample([*CATEGORICALS, *NUMERICS], rng.randrange(4))}
    chain = made_up(rng) | dict.fromkeys(NUMERICS, 100) | {"InterestRate": 100.0, "DTIRatio": 100.0}
    for k in range(70):  # a long chain: only neighbours are linked
        out.append(chain | {c: (101 if k // 2 % 9 > j else 100) + k // 18 for j, c in enumerate(NUMERICS[:6])} | {"LoanTerm": k // 3})
    out += [made_up(random.Random(9)) | {"Income": 1000 + k} for k in range(60)]  # all linked with each other
    rng.shuffle(out)
    return [r | {"seq": k} for k, r in enumerate(out)]


def frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(float(r[f.name]) if f.dataType.typeName() == "double" and r[f.name] is not None else r[f.name]
                                        for f in HISTORY_SCHEMA.fields) for r in rows], HISTORY_SCHEMA)


def test_groups_equal_a_comparison_of_all_pairs(spark, rows):
    got = {r.seq: r.group_seq for r in linkage.link_records(frame(spark, rows).repartition(5)).collect()}
    want = groups_by_pairs(rows)
    assert got == want and len(set(want.values())) < len(want) - 60


def test_long_chains_end_at_their_lowest_node(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(500, 400), (400, 450)], "a long, b long")
    got = {r.node: r.low for r in linkage.lowest_connected(links).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 400: 400, 450: 400, 500: 400}


def test_empty_history(spark):
    assert linkage.link_records(frame(spark, [])).collect() == []


def test_only_fields_that_can_differ_are_left_out(spark, monkeypatch):
    """Two invented records that differ in two fields need few keys, however many fields there are."""
    sizes, write = {}, linkage.workspace.written

    def counted(df, purpose):
        out = write(df, purpose)
        sizes[purpose] = out.count()
        return out

    monkeypatch.setattr(linkage.workspace, "written", counted)
    row = {c: "Yes" for c in CATEGORICALS} | {c: 7 for c in NUMERICS} | {"InterestRate": 1.5, "DTIRatio": 0.1, "LoanID": "1-A", "Default": 0}
    rows = [row | {"seq": 1}, row | {"seq": 2, "Age": 30, "Income": 5}]
    assert sorted(map(tuple, linkage.link_records(frame(spark, rows)).collect())) == [(1, 1), (2, 1)]
    assert sizes["linkage/keys"] == 2 * 28
