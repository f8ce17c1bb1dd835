"""Applications whose LoanID was used shortly before, flagged while they arrive.

Applications are kept by week of their broker time. A micro-batch looks again
only at the weeks it brings something for, and at those after them, where an
application's predecessor may have changed. A late message thus takes its place
by time, and the flags end up the same for any order of arrival.

One LoanID may hold a large share of all applications. They are therefore
ordered hour by hour, and each hour learns the last application before it from
a small table of hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import workspace
from riskloom.schema import CATEGORICALS, NUMERICS
from riskloom.sources import messages as msg
from riskloom.sources import topics
from riskloom.sources.tables import read_table
from riskloom.streaming.runner import finish, trigger_options

HOUR = 3_600_000_000  # microseconds
WITHIN = 7 * 24 * HOUR
SEEN = "seq bigint, LoanID string, ts timestamp, marks array<bigint>, week bigint"
FLAGS = "seq bigint, LoanID string, ts timestamp, previous_seq bigint, changed_fields int"


def identified(messages: DataFrame) -> DataFrame:
    """Decodable applications with a LoanID, one per ``seq``, with a hash per model field: null equals null, NaN equals NaN."""
    marks = F.array(*[F.xxhash64(F.col(c).isNull(), F.col(c)) for c in (*CATEGORICALS, *NUMERICS)])
    return msg.decode_messages(messages, ("seq", "ts")).where(~F.col("corrupt") & F.col("LoanID").isNotNull()).select(
        "seq", "LoanID", "ts", marks.alias("marks"), F.floor(F.unix_micros("ts") / WITHIN).alias("week")).dropDuplicates(["seq"])


def repeats(seen: DataFrame) -> DataFrame:
    """The applications of ``seen`` that follow another one of the same LoanID within seven days, with its week."""
    rows = seen.dropDuplicates(["seq"]).withColumn("hour", F.floor(F.unix_micros("ts") / HOUR)).withColumn("own", F.struct("ts", "seq", "marks"))
    lasts = rows.groupBy("LoanID", "hour").agg(F.max("own").alias("last"))
    carried = lasts.select("LoanID", "hour", F.lag("last").over(Window.partitionBy("LoanID").orderBy("hour")).alias("carried"))
    inside = Window.partitionBy("LoanID", "hour").orderBy("ts", "seq")
    followed = rows.withColumn("before", F.lag("own").over(inside)).join(carried, ["LoanID", "hour"]).withColumn(
        "before", F.coalesce("before", "carried"))
    changed = F.size(F.filter(F.zip_with("marks", "before.marks", lambda a, b: a != b), lambda differs: differs))
    return followed.where(F.unix_micros("ts") - F.unix_micros("before.ts") <= WITHIN).select(
        "seq", "LoanID", "ts", F.col("before.seq").alias("previous_seq"), changed.alias("changed_fields"), "week")


def start_flagging(stream: DataFrame, root: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the flags under ``root`` up to date with ``stream``; a replayed batch changes nothing."""

    def flag(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = workspace.written(identified(batch), "repeats")
        new.write.mode("append").partitionBy("week").parquet(f"{root}/seen")
        weeks = {w for (week,) in new.select("week").distinct().collect() for w in (week, week + 1)}
        around = sorted(weeks | {w - 1 for w in weeks})
        found = repeats(spark.read.schema(SEEN).parquet(f"{root}/seen").where(F.col("week").isin(around)))
        # Only the weeks looked at are replaced; more applications never take a flag away, so none is left empty.
        found.where(F.col("week").isin(sorted(weeks))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "week").parquet(f"{root}/flags")

    return stream.writeStream.foreachBatch(flag).option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start()


def flagged_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All repeats flagged so far."""
    flags = read_table(spark, f"{root}/flags")
    return spark.createDataFrame([], FLAGS) if flags is None else flags.drop("week")


def flag_repeat_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    """Live applications whose LoanID was used within the seven days before, and how many fields changed."""
    root = workspace.fresh_folder(spark, "repeat-applications")
    finish(start_flagging(topics.message_stream(spark, topics.table_topic(folder, "application_messages")), root, f"{root}/checkpoint"))
    return flagged_repeats(spark, root)
