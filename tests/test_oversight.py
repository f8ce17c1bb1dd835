"""Extract types, history clean-up, live performance, drift and the model in use."""

from __future__ import annotations

import datetime
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom import workspace
from riskloom.operators import models
from riskloom.plans import  training
from riskloom.schema import APPLICATION_FIELDS, CATEGORICALS, HISTORY_SCHEMA
from riskloom.sources.tables import read_loan_history


def records(spark, *changes: dict):
    """Made-up applications: one base record with the given changes."""
    base = dict.fromkeys(APPLICATION_FIELDS) | {"LoanID": "A", "Age": 30, "Education": "PhD", "DTIRatio": 0.5}
    rows = [{"seq": k} | base | change for k, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r[f.name] for f in HISTORY_SCHEMA.fields) for r in rows], HISTORY_SCHEMA)


def test_categories_are_filtered_by_the_levels_of_the_history(spark, small):
    from riskloom.plans import messaging

    history = read_loan_history(spark, small).collect()
    # A required field counts only rows whose earlier required fields are present.
    levels, seen = {c: set() for c in CATEGORICALS}, messaging.decode_application_messages_job(spark, small).where("not corrupt").collect()
    fill = lambda r, c: r[c] if r[c] is not None or c in CATEGORICALS[:4] else "Unknown"
    for r in history:
        for k, c in enumerate(CATEGORICALS):
            if all(r[x] is not None for x in CATEGORICALS[:min(k, 4)]) and fill(r, c) is not None:
                levels[c].add(fill(r, c))
    want = Counter(r.seq for r in seen if all(fill(r, c) in levels[c] for c in CATEGORICALS))
    job = messaging.drop_invalid_categories_job(spark, small)
    assert Counter(r.seq for r in job.collect()) == want
    assert "Join" not in job._jdf.queryExecution().executedPlan().toString()


def test_a_changed_history_gets_a_model_of_its_own(spark, small):
    history = read_loan_history(spark, small)
    state = training.fingerprint(history)
    assert training.fingerprint(history.repartition(5)) == state
    assert training.fingerprint(history.where("seq != 5")) != state
    assert training.fingerprint(history.withColumn("Age", F.when(F.col("seq") == 5, 1).otherwise(F.col("Age")))) != state


TRAIN = """
import sys
from pyspark.sql import SparkSession
from riskloom.operators import models
from riskloom.sources.tables import read_loan_history
spark = (SparkSession.builder.master(f"local[{sys.argv[1]}]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[3]).getOrCreate())
history = read_loan_history(spark, sys.argv[2]).where("Default IS NOT NULL")
for kind, params in (("forest", {"numTrees": 5, "maxDepth": 4}), ("boosted", {"maxIter": 3, "maxDepth": 3, "subsamplingRate": 0.7})):
    scored = models.score(models.train_classifier(history, kind, params=params), history, ["seq"])
    print("SUM", kind, scored.selectExpr("sum(xxhash64(seq, round(probability, 12)) % 1000003)").first()[0])
"""


def test_training_does_not_depend_on_the_cores(tmp_path):
    from conftest import data_dir

    root = Path(__file__).resolve().parents[1]
    runs = [subprocess.run([sys.executable, "-c", TRAIN, cores, data_dir("sf0.01"), str(tmp_path)], cwd=root, capture_output=True, text=True,
                           timeout=600) for cores in ("2", "4")]
    sums = [[line for line in run.stdout.splitlines() if line.startswith("SUM")] for run in runs]
    assert len(sums[0]) == 2 and sums[0] == sums[1]


@pytest.mark.parametrize("name", ["drain_message_stream_job", "land_messages_stream_job", "stream_reject_counts_job"])
def test_streams_read_tables_of_several_files(spark, small, name):
    from riskloom.streaming import message_streams

    folder = workspace.fresh_folder(spark, "split-table")
    spark.read.parquet(f"{small}/application_messages.parquet").repartition(3).write.parquet(f"{folder}/application_messages.parquet")
    job = getattr(message_streams, name)
    assert sorted(map(str, job(spark, folder).collect())) == sorted(map(str, job(spark, small).collect()))


def test_log_streams_read_tables_of_several_files(spark, small):
    from riskloom.streaming import log_streams

    folder = workspace.fresh_folder(spark, "split-table")
    spark.read.parquet(f"{small}/prediction_log.parquet").repartition(3).write.parquet(f"{folder}/prediction_log.parquet")
    for job in (log_streams.stream_prediction_counts_job, log_streams.dashboard_stream_refresh_job):
        assert sorted(job(spark, folder).collect(), key=str) == sorted(job(spark, small).collect(), key=str)


# Made-up bodies that a lenient parser would let through.
@pytest.mark.parametrize("body, reason", [('{"LoanID": 123}', "type"), ("{'Age': 5}", "malformed"), ('{"Age":1}{"Age":2}', "malformed"),
                                          ('{"Age":1} junk }', "malformed"), ('{"InterestRate": +INF}', "type"), ('{"Education": null}', None),
                                          ('{"InterestRate": -Infinity, "note": "} {"}', None)])
def test_strict_bodies(spark, body, reason):
    from riskloom.sources import messages as msg

    df = spark.createDataFrame([(1, body)], "seq long, value string")
    assert msg.with_reasons(df, ("seq",)).first().reason == reason
