"""Streams over the growing prediction log: running counts, running whole-log
statistics, and the dashboard summary of the newest 100 rows.

Running aggregates keep only their groups as state (a handful of rows). The
dashboard keeps the newest 100 rows as its state: each micro-batch merges its
own top 100 (computed per task, then merged) with the previous snapshot and
writes the new one under its batch id, so a replayed trigger recomputes the
same snapshot instead of counting twice, and the log is never rescanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskloom import workspace
from riskloom.operators import monitoring as mon
from riskloom.schema import PREDICTION_FIELDS, PREDICTION_SCHEMA
from riskloom.streaming import sinks
from riskloom.streaming.runner import REFRESH_EVERY, finish, table_stream, trigger_options

LOG_SCHEMA = T.StructType([T.StructField("_id", T.StringType(), True)] + list(PREDICTION_SCHEMA.fields))
LOG_COLUMNS = ("_id",) + PREDICTION_FIELDS


def log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    return table_stream(spark, folder, "prediction_log", LOG_SCHEMA, max_files_per_trigger)


def _snapshots(counts: DataFrame, result_root: str, checkpoint: str, trigger: str | None,
               finalize=lambda df: df) -> StreamingQuery:
    return (counts.writeStream.outputMode("complete")
            .foreachBatch(lambda df, bid: sinks.write_snapshot(finalize(df), result_root, bid))
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def start_prediction_counts(stream: DataFrame, result_root: str, checkpoint: str,
                            trigger: str | None = None) -> StreamingQuery:
    """Rows per prediction value (null is its own group), kept current per trigger."""
    counts = stream.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))
    return _snapshots(counts, result_root, checkpoint, trigger)


def start_whole_log_summary(stream: DataFrame, result_root: str, checkpoint: str,
                            trigger: str | None = None) -> StreamingQuery:
    """The dashboard statistics over every log row read so far."""
    return _snapshots(stream.agg(*mon.summary_aggregates()), result_root, checkpoint, trigger, mon.with_texts)


def refresh_dashboard(batch: DataFrame, batch_id: int, state_root: str, summary_root: str,
                      n: int = mon.WINDOW_ROWS) -> None:
    """Merge the batch into the newest-``n`` state and write state and summary."""
    spark = batch.sparkSession
    newest = batch.select(*LOG_COLUMNS).orderBy(*mon.newest_first()).limit(n)
    if batch_id > 0:
        previous = sinks.read_snapshot(spark, state_root, batch_id - 1, LOG_SCHEMA)
        if previous is None:
            raise RuntimeError(f"dashboard state of batch {batch_id - 1} is missing under {state_root}")
        newest = newest.unionByName(previous.select(*LOG_COLUMNS)).orderBy(*mon.newest_first()).limit(n)
    sinks.write_snapshot(newest, state_root, batch_id)
    state = sinks.read_snapshot(spark, state_root, batch_id, LOG_SCHEMA)
    sinks.write_snapshot(mon.dashboard_summary(state), summary_root, batch_id)


def start_dashboard_refresh(stream: DataFrame, state_root: str, summary_root: str, checkpoint: str,
                            trigger: str | None = REFRESH_EVERY) -> StreamingQuery:
    """Refresh the dashboard summary every ``trigger`` (5 seconds by default)."""
    return (stream.writeStream.foreachBatch(lambda df, bid: refresh_dashboard(df, bid, state_root, summary_root))
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


#: Size of a quantile sketch: ranks are off by about a thousandth, where a hundredth is allowed.
SKETCH_SIZE = 2048


def start_amount_quantiles(stream: DataFrame, result_root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep a mergeable sketch of the loan amounts per purpose; each trigger merges its own rows into it."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("LoanPurpose").agg(F.count("LoanAmount").alias("amounts"),
                                                F.kll_sketch_agg_bigint(F.col("LoanAmount").cast("bigint"), SKETCH_SIZE).alias("sketch"))
        sinks.merge_snapshot(part, result_root, batch_id, lambda both: both.groupBy("LoanPurpose").agg(
            F.sum("amounts").alias("amounts"), F.kll_merge_agg_bigint("sketch").alias("sketch")))

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def amount_quantiles(spark: SparkSession, result_root: str) -> DataFrame:
    """Count and typical range of the loan amounts per purpose, from the newest sketches."""
    sketches = sinks.latest_snapshot(spark, result_root)
    if sketches is None:
        return spark.createDataFrame([], "LoanPurpose string, amounts bigint, p10 int, median int, p90 int")
    at = lambda rank: F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))).cast("int")
    return sketches.select("LoanPurpose", "amounts", at(0.1).alias("p10"), at(0.5).alias("median"), at(0.9).alias("p90"))


def _empty_summary(spark: SparkSession) -> DataFrame:
    return mon.dashboard_summary(spark.createDataFrame([], LOG_SCHEMA))


def dashboard_stream_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    root = workspace.fresh_folder(spark, "dashboard-stream")
    finish(start_dashboard_refresh(log_stream(spark, folder), f"{root}/state", f"{root}/summary",
                                   f"{root}/checkpoint", trigger=None))
    result = sinks.latest_snapshot(spark, f"{root}/summary")
    return _empty_summary(spark) if result is None else result.select(*mon.SUMMARY_COLUMNS)


def stream_prediction_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    root = workspace.fresh_folder(spark, "prediction-counts")
    finish(start_prediction_counts(log_stream(spark, folder), f"{root}/result", f"{root}/checkpoint"))
    result = sinks.latest_snapshot(spark, f"{root}/result")
    if result is None:
        return spark.createDataFrame([], "prediction int, count bigint")
    return result.select("prediction", "count")


def stream_whole_log_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    root = workspace.fresh_folder(spark, "whole-log-summary")
    finish(start_whole_log_summary(log_stream(spark, folder), f"{root}/result", f"{root}/checkpoint"))
    result = sinks.latest_snapshot(spark, f"{root}/result")
    return _empty_summary(spark) if result is None else result.select(*mon.SUMMARY_COLUMNS)


def loan_amount_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    root = workspace.fresh_folder(spark, "amount-quantiles")
    finish(start_amount_quantiles(log_stream(spark, folder), f"{root}/result", f"{root}/checkpoint"))
    return amount_quantiles(spark, f"{root}/result")


# Reference SQL over the table ``prediction_log`` (run in DuckDB by the tests).
STREAM_PREDICTION_COUNTS_SQL = 'SELECT prediction, CAST(count(*) AS BIGINT) AS "count" FROM prediction_log GROUP BY prediction'
