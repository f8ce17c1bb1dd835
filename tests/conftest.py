from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(scale: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[8]").appName("riskloom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in ("loan_history", "application_messages", "prediction_log", "loan_csv_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_matches_sql_by_key(df, folder: str, sql: str, keys: list[str]) -> None:
    """Large keyed results: Spark writes Parquet and DuckDB joins it with the
    SQL result on ``keys``; doubles agree to a relative 1e-9."""
    from riskloom import workspace

    path = workspace.fresh_folder(df.sparkSession, "compare")
    df.write.parquet(path)
    con = duck(folder)
    want = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    names = [d[0] for d in want.description]
    assert df.columns == names
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    checks = []
    for c in names:
        if c in keys:
            continue
        g, w = f'g."{c}"', f'w."{c}"'
        if types[c] == "double":
            checks.append(f"NOT (({g} IS NULL AND {w} IS NULL) OR (isnan({g}) AND isnan({w})) OR "
                          f"abs({g} - {w}) <= 1e-9 * (1 + abs({w})))")
        else:
            checks.append(f"{g} IS DISTINCT FROM {w}")
    on = " AND ".join(f'g."{k}" = w."{k}"' for k in keys)
    missing = " OR ".join([f'g."{keys[0]}" IS NULL', f'w."{keys[0]}" IS NULL'] + checks)
    q = (f"WITH g AS (SELECT * FROM read_parquet('{path}/*.parquet')), w AS ({sql}) "
         f"SELECT (SELECT count(*) FROM g), (SELECT count(*) FROM w), "
         f"(SELECT count(*) FROM g FULL OUTER JOIN w ON {on} WHERE {missing})")
    n_got, n_want, bad = con.execute(q).fetchone()
    assert (n_got, bad) == (n_want, 0)


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """The DataFrame equals the SQL run in DuckDB over the same tables, as a multiset."""
    con = duck(folder)
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    assert df.columns == names
    want = rows_of(expected.fetchall())
    got = rows_of(df.collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
