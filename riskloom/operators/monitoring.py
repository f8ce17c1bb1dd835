"""Dashboard statistics over a prediction log.

The dashboard shows the newest predictions (a top-k by source position) and a
few statistics over them. Every function takes any DataFrame with the log's
columns, so the same code serves the newest-100 window and the whole log.
Top-k is planned as ``TakeOrderedAndProject``: each task keeps only its own k
best rows, so no global sort or single-task shuffle of the log is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.formatting import dollar_text, outcome_name, percent_text
from riskloom.schema import PREDICTION_FIELDS

WINDOW_ROWS = 100

SUMMARY_COLUMNS = ("total_predictions", "no_default_count", "default_count", "default_rate",
                   "default_rate_text", "average_loan_amount", "average_loan_amount_text")


def newest_first() -> list[Column]:
    """Order of recency: higher source position first, then the later store key."""
    return [F.col("seq").desc(), F.col("_id").desc()]


def latest_predictions(log: DataFrame, n: int | None = WINDOW_ROWS) -> DataFrame:
    """The ``n`` newest rows, newest first (the whole log when ``n`` is None)."""
    ordered = log.orderBy(*newest_first())
    return ordered if n is None else ordered.limit(n)


def recent_predictions_view(window: DataFrame) -> DataFrame:
    """The five fields the dashboard table shows, after the position."""
    return window.select("seq", "LoanID", "LoanAmount", "CreditScore", "prediction", "LoanPurpose")


def prediction_distribution(window: DataFrame) -> DataFrame:
    """Rows per non-null predicted class, named as the dashboard chart names them."""
    return (window.where(F.col("prediction").isNotNull())
            .groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))
            .select(outcome_name(F.col("prediction")).alias("outcome"), "count")
            .orderBy(F.col("count").desc(), F.col("outcome")))


def summary_aggregates(prediction: Column | None = None, amount: Column | None = None) -> list[Column]:
    """Aggregate expressions of the dashboard statistics (partial-aggregatable)."""
    p = F.col("prediction") if prediction is None else prediction
    a = F.col("LoanAmount") if amount is None else amount
    return [
        F.count(F.lit(1)).alias("total_predictions"),
        F.count(F.when(p == 0, 1)).alias("no_default_count"),
        F.count(F.when(p == 1, 1)).alias("default_count"),
        (F.avg(p) * 100).alias("default_rate"),
        F.avg(a).alias("average_loan_amount"),
    ]


def with_texts(summary: DataFrame) -> DataFrame:
    return summary.select(
        "total_predictions", "no_default_count", "default_count", "default_rate",
        percent_text(F.col("default_rate")).alias("default_rate_text"),
        "average_loan_amount",
        dollar_text(F.col("average_loan_amount")).alias("average_loan_amount_text"),
    )


def dashboard_summary(rows: DataFrame) -> DataFrame:
    """One row: counts, default rate and average loan amount over ``rows``.

    An empty input gives counts 0 and nulls elsewhere.
    """
    return with_texts(rows.agg(*summary_aggregates()))


def summary_by_loan_purpose(log: DataFrame) -> DataFrame:
    """Per stored ``LoanPurpose`` value (null is its own group)."""
    return log.groupBy("LoanPurpose").agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.count(F.when(F.col("prediction") == 1, 1)).alias("default_count"),
        (F.avg("prediction") * 100).alias("default_rate"),
        F.avg("LoanAmount").alias("average_loan_amount"),
    )


def upsert_by_seq(log: DataFrame) -> DataFrame:
    """One row per ``seq``: the latest write (highest ``_id``) wins.

    A rank-1 filter over a window partitioned by ``seq``; Spark inserts a
    partial group limit before the shuffle, so at most one row per seq and
    task crosses the network.
    """
    w = Window.partitionBy("seq").orderBy(F.col("_id").desc())
    return (log.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") == 1).drop("__rank"))


def without_store_key(log: DataFrame) -> DataFrame:
    return log.select(*PREDICTION_FIELDS)
