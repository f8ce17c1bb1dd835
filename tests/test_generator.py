"""Synthetic applications: determinism, domains and uniform levels."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from riskloom.operators.generator import HUNDREDTHS_RANGES, INTEGER_RANGES, LEVELS, LOAN_TERMS, generate_applications
from riskloom.plans import generation
from riskloom.plans.profiling import PROFILE_APPLICATION_FIELDS_SQL, profile_application_fields_job
from riskloom.schema import APPLICATION_FIELDS


def test_same_rows_for_any_partitioning(spark):
    a = generate_applications(spark, 5000, 7).collect()
    b = generate_applications(spark, 5000, 7).repartition(5).collect()
    assert sorted(a) == sorted(b)
    assert generate_applications(spark, 5000, 8).collect() != a


def test_fields_stay_in_their_domains_and_levels_are_uniform(spark):
    n = 20000
    df = generate_applications(spark, n, 42)
    assert df.where(F.greatest(*[F.col(c).isNull() for c in APPLICATION_FIELDS])).count() == 0
    for c, (lo, hi) in INTEGER_RANGES.items():
        r = df.agg(F.min(c), F.max(c)).first()
        assert lo <= r[0] and r[1] <= hi
    for c, (lo, hi) in HUNDREDTHS_RANGES.items():
        r = df.agg(F.min(c), F.max(c), F.max(F.abs(F.col(c) * 100 - F.round(F.col(c) * 100)))).first()
        assert lo / 100 <= r[0] and r[1] <= hi / 100 and r[2] < 1e-6
    assert {r[0] for r in df.select("LoanTerm").distinct().collect()} == set(LOAN_TERMS)
    assert df.where(~F.col("LoanID").rlike(r"^[1-9][0-9]{3}-[A-Z]$")).count() == 0
    for c, levels in LEVELS.items():
        counts = {r[0]: r[1] for r in df.groupBy(c).count().collect()}
        assert set(counts) == set(levels)
        p = 1 / len(levels)
        se = (p * (1 - p) / n) ** 0.5
        for k in counts.values():
            assert abs(k / n - p) <= 5 * se


def test_published_messages_are_complete_json(spark, small):
    out = generation.publish_application_stream_job(spark, small)
    n = spark.read.parquet(f"{small}/loan_history.parquet").count()
    assert out.count() == n == out.select("seq").distinct().count()
    for r in out.limit(100).collect():
        body = json.loads(r.value)
        assert set(body) == set(APPLICATION_FIELDS) and all(v is not None for v in body.values())


def test_profile_matches_sql(spark, odd):
    from conftest import assert_matches_sql

    assert_matches_sql(profile_application_fields_job(spark, odd), odd, PROFILE_APPLICATION_FIELDS_SQL)
