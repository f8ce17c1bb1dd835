"""Message jobs: decode and quarantine delivered messages, encode and publish
applications, and find messages the scoring stream has not scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import workspace
from riskloom.operators import cleaning
from riskloom.operators.layout import spread
from riskloom.operators import preprocessing as pp
from riskloom.schema import CATEGORICALS, DEFAULT_SPEC
from riskloom.sources import messages as msg
from riskloom.sources import topics
from riskloom.sources.tables import read_application_messages, read_loan_history, read_prediction_log_table


def decode_application_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return msg.decode_messages(spread(read_application_messages(spark, folder)))


def quarantine_bad_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the undecodable messages to their own rejects folder and read it back."""
    rejects = workspace.fresh_folder(spark, "message-rejects")
    msg.quarantine_messages(spread(read_application_messages(spark, folder))).write.mode("errorifexists").parquet(rejects)
    return spark.read.parquet(rejects)


def encode_applications_json_job(spark: SparkSession, folder: str) -> DataFrame:
    return msg.encode_applications(read_loan_history(spark, folder))


def publish_history_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the whole history, one keyless message per record, and read the topic back."""
    topic = topics.Topic("folder", workspace.fresh_folder(spark, "application-topic"))
    topics.publish(msg.encode_applications(read_loan_history(spark, folder)), topic)
    return topics.read_published(spark, topic)


def unscored_messages(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct message positions without a prediction in the log.

    Bodies are decoded before the shuffle so only a flag travels; the dedupe
    and the anti join share one hash partitioning on ``seq``.
    """
    keep = ("seq", "partition", "offset", "ts")
    flagged = msg.with_parsed(messages, keep).select(*keep, (~F.col("corrupt")).alias("decodable"))
    distinct = flagged.dropDuplicates(["seq"])
    return distinct.join(log.select("seq"), "seq", "left_anti")


def unscored_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return unscored_messages(spread(read_application_messages(spark, folder)), read_prediction_log_table(spark, folder))


def drop_invalid_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages whose categoricals are all levels fitted on the history."""
    history = read_loan_history(spark, folder)
    levels: dict[str, list[str]] = {}
    for r in pp.category_counts(history, DEFAULT_SPEC).select("column", "level").collect():
        levels.setdefault(r["column"], []).append(r["level"])
    decoded = msg.decode_messages(spread(read_application_messages(spark, folder))).where(~F.col("corrupt"))
    kept = cleaning.drop_invalid_categories(decoded, levels, DEFAULT_SPEC)
    return kept.select("seq", "partition", "offset", *CATEGORICALS)


def match_unseen_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the unknown category values of the live applications most likely mean, and how many applications hold each."""
    live = msg.decode_messages(spread(read_application_messages(spark, folder))).where(~F.col("corrupt")).dropDuplicates(["seq"])
    return cleaning.match_unseen_levels(live, read_loan_history(spark, folder))


LATENESS_BLOCK = 1 << 22


def message_lateness_profile(messages: DataFrame, block: int = LATENESS_BLOCK) -> DataFrame:
    """Per broker partition: distinct messages, late messages and the largest lateness.

    A message is late when some message at a lower ``seq`` has a later broker
    time; its lateness is that latest earlier time minus its own, in seconds.
    The running maximum over ``seq`` is computed in two levels so no task sees
    the whole stream: block maxima (one row per block of ``block`` positions)
    get a running maximum over blocks, and rows get a running maximum inside
    their own block.
    """
    from pyspark.sql import Window

    rows = (messages.dropDuplicates(["seq"]).select("seq", "partition", "ts")
            .withColumn("__blk", F.floor(F.col("seq") / F.lit(block)).cast("bigint")))
    before = Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("__blk").agg(F.max("ts").alias("__blk_max"))
              .select("__blk", F.max("__blk_max").over(before).alias("__prior")))
    inside = Window.partitionBy("__blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("__inside", F.max("ts").over(inside)).join(blocks, "__blk")
    latest_before = F.greatest(F.col("__inside"), F.col("__prior"))
    lateness = (F.unix_micros(latest_before) - F.unix_micros(F.col("ts"))) / 1e6
    flagged = ranked.select("partition", F.when(latest_before > F.col("ts"), lateness).alias("__late"))
    return (flagged.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.count("__late").alias("late_messages"),
                 F.max("__late").alias("max_lateness_seconds")))


def message_lateness_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return message_lateness_profile(read_application_messages(spark, folder))


# Reference SQL over the table ``application_messages`` (run in DuckDB by the tests).
MESSAGE_LATENESS_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) seq, "partition", ts FROM application_messages ORDER BY seq),
r AS (SELECT "partition", ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d)
SELECT "partition", CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE prev > ts) AS BIGINT) AS late_messages,
       max(CASE WHEN prev > ts THEN (epoch_us(prev) - epoch_us(ts)) / 1e6 END) AS max_lateness_seconds
FROM r GROUP BY "partition"
"""
