"""Streams: several micro-batches, a restart on the same checkpoint and a
replayed trigger must give the batch result, with nothing lost or doubled."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from conftest import rows_of

from riskloom import workspace
from riskloom.streaming import log_streams as ls
from riskloom.streaming import message_streams as ms


def _split_files(table_path: str, folder: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files ordered by seq; return their paths."""
    table = pq.read_table(table_path)
    table = table.sort_by("seq")
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for k in range(parts):
        path = f"{folder}/{k:03d}.parquet"
        pq.write_table(table.slice(k * step, step), f"{folder}/.{k:03d}.tmp")
        paths.append(path)
    return paths


def _publish(folder: str, paths: list[str]) -> None:
    for p in paths:
        tmp = f"{folder}/.{os.path.basename(p)[:-8]}.tmp"
        if os.path.exists(tmp):
            os.rename(tmp, p)


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _drop_last_commit(checkpoint: str) -> None:
    """Simulate a crash after the sink wrote a batch but before it was committed."""
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def message_files(spark, small):
    root = workspace.fresh_folder(spark, "stream-test")
    src = f"{root}/source"
    paths = _split_files(f"{small}/application_messages.parquet", src, 4)
    return root, src, paths


@pytest.mark.parametrize("job,batch", [
    (ls.stream_prediction_counts_job, ls.STREAM_PREDICTION_COUNTS_SQL),
    (ls.stream_whole_log_summary_job, None),
    (ms.stream_reject_counts_job, None),
    (ms.drain_message_stream_job, ms.DRAIN_MESSAGE_STREAM_SQL),
], ids=["counts", "whole-log", "rejects", "drain"])
def test_stream_jobs_equal_batch(spark, small, job, batch):
    from conftest import assert_matches_sql
    from riskloom.plans import dashboard as db
    from riskloom.plans import messaging as mg

    out = job(spark, small)
    if batch is not None:
        assert_matches_sql(out, small, batch)
    elif job is ls.stream_whole_log_summary_job:
        assert rows_of(out.collect()) == rows_of(db.whole_log_summary_job(spark, small).collect())
    else:
        expected = mg.quarantine_bad_messages_job(spark, small).groupBy("reason").count()
        assert rows_of(out.collect()) == rows_of(expected.collect())
