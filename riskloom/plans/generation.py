"""Synthetic traffic: generate applications as a table and publish them as
keyless JSON messages, sized like the loan history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom import workspace
from riskloom.operators.generator import generate_applications
from riskloom.sources import messages as msg
from riskloom.sources import topics
from riskloom.sources.tables import read_loan_history

SEED = 42


def generate_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic applications as the loan history holds rows."""
    return generate_applications(spark, read_loan_history(spark, folder).count(), SEED)


def publish_application_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Generate, encode and publish one message per application; read the topic back."""
    n = read_loan_history(spark, folder).count()
    topic = topics.Topic("folder", workspace.fresh_folder(spark, "application-topic"))
    topics.publish(msg.encode_applications(generate_applications(spark, n, SEED)), topic)
    return topics.read_published(spark, topic)
