"""Streams over delivered application messages: drain, land, reject counts.

All start from the earliest message and checkpoint their progress, so a
restart resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import workspace
from riskloom.schema import APPLICATION_FIELDS, MESSAGE_SCHEMA
from riskloom.sources import messages as msg
from riskloom.sources import topics
from riskloom.streaming import sinks
from riskloom.streaming.runner import finish, keyed_state_session, trigger_options


def start_drain(stream: DataFrame, landing: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Deliver every message, copies included, to a Parquet landing folder.

    The file sink commits each micro-batch in its own log, so a restart
    neither loses nor repeats a file.
    """
    return (stream.writeStream.format("parquet").option("path", landing)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def start_landing(stream: DataFrame, landing: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Land decoded messages once per ``seq`` (redelivered copies are identical)."""

    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = msg.decode_messages(batch).dropDuplicates(["seq"])
        sinks.append_new_by_key(decoded, landing, keys=batch)

    return (stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())


def start_reject_counts(stream: DataFrame, result_root: str, checkpoint: str,
                        trigger: str | None = None) -> StreamingQuery:
    """Running count of undecodable messages per reason, copies included."""
    counts = (msg.with_reasons(stream, ()).where(F.col("reason").isNotNull())
              .groupBy("reason").agg(F.count(F.lit(1)).alias("count")))
    return (counts.writeStream.outputMode("complete")
            .foreachBatch(lambda df, bid: sinks.write_snapshot(df, result_root, bid))
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


HOUR = 3_600_000_000  # microseconds
GRACE = HOUR // 6


def start_reject_rates(stream: DataFrame, root: str, checkpoint: str, trigger: str | None = None, grace: int = GRACE) -> StreamingQuery:
    """Count applications and undecodable ones per UTC hour of their broker time, while the stream runs.

    Copies of a message count once, however late they come. An hour counts as
    reported ``grace`` microseconds after its end, by the newest message of
    earlier batches. What arrives for it later still corrects its row, and is
    listed in a table of its own (``late`` under ``root``).
    """
    flagged = msg.with_reasons(stream, ("seq", "ts")).select(
        "seq", "ts", F.timestamp_micros(F.floor(F.unix_micros("ts") / HOUR) * HOUR).alias("hour"),
        F.col("reason").isNotNull().alias("rejected")).dropDuplicates(["seq"])

    def count(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy("hour").agg(F.count(F.lit(1)).alias("applications"), F.count_if("rejected").alias("rejected"), F.max("ts").alias("newest"))
        before = sinks.read_snapshot(batch.sparkSession, f"{root}/hours", batch_id - 1, hours.schema) if batch_id else None
        newest = None if before is None else before.agg(F.max(F.unix_micros("newest"))).first()[0]
        late = F.lit(False) if newest is None else F.unix_micros("hour") + HOUR + grace <= newest
        batch.persist()
        try:
            batch.where(late).write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
            sinks.merge_snapshot(hours, f"{root}/hours", batch_id, lambda both: both.groupBy("hour").agg(
                F.sum("applications").alias("applications"), F.sum("rejected").alias("rejected"), F.max("newest").alias("newest")))
        finally:
            batch.unpersist()

    return (flagged.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def reject_rates(spark: SparkSession, root: str) -> DataFrame:
    """The hours counted so far."""
    hours = sinks.latest_snapshot(spark, f"{root}/hours")
    if hours is None:
        return spark.createDataFrame([], "hour timestamp, applications bigint, rejected bigint, reject_rate double")
    return hours.select("hour", "applications", "rejected", (F.col("rejected") / F.col("applications")).alias("reject_rate"))


def _source(spark: SparkSession, folder: str) -> DataFrame:
    return topics.message_stream(spark, topics.table_topic(folder, "application_messages"))


def drain_message_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    root = workspace.fresh_folder(spark, "drain")
    finish(start_drain(_source(spark, folder), f"{root}/landing", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/landing").select("seq", "partition", "offset", "ts", "value")


def land_messages_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    root = workspace.fresh_folder(spark, "landing")
    finish(start_landing(_source(spark, folder), f"{root}/table", f"{root}/checkpoint"))
    landed = sinks.read_keyed_table(spark, f"{root}/table")
    columns = ["seq", "partition", "offset", "ts", *APPLICATION_FIELDS, "corrupt"]
    if landed is None:
        return msg.decode_messages(spark.createDataFrame([], MESSAGE_SCHEMA)).select(*columns)
    return landed.select(*columns)


def stream_reject_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    root = workspace.fresh_folder(spark, "reject-counts")
    finish(start_reject_counts(_source(spark, folder), f"{root}/result", f"{root}/checkpoint"))
    result = sinks.latest_snapshot(spark, f"{root}/result")
    if result is None:
        return spark.createDataFrame([], "reason string, count bigint")
    return result.select("reason", "count")


def reject_rate_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """The share of undecodable applications per hour, counted by a stream over all delivered messages."""
    root = workspace.fresh_folder(spark, "reject-rates")
    finish(start_reject_rates(_source(keyed_state_session(spark), folder), root, f"{root}/checkpoint"))
    return reject_rates(spark, root)


# Reference SQL over the table ``application_messages`` (run in DuckDB by the tests).
DRAIN_MESSAGE_STREAM_SQL = 'SELECT seq, "partition", "offset", ts, value FROM application_messages'
