"""Readers for the four loan tables.

Each reader takes the folder holding the tables and projects to a declared
schema, so a column that is missing fails at once and Parquet column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.schema import CSV_LINE_SCHEMA, HISTORY_SCHEMA, MESSAGE_SCHEMA, PREDICTION_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def stream_path(folder: str, name: str) -> str:
    """The table as a streaming source. A file stream takes a folder or a
    pattern, never the path of one file; this pattern matches only the table."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_loan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled historical applications: ``seq`` and the 18 fields."""
    return _conform(spark.read.parquet(table_path(folder, "loan_history")), HISTORY_SCHEMA)


def read_application_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered application messages: position, broker time and raw body."""
    return _conform(spark.read.parquet(table_path(folder, "application_messages")), MESSAGE_SCHEMA)


def read_prediction_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored prediction log including its store key ``_id``."""
    df = spark.read.parquet(table_path(folder, "prediction_log"))
    return df.select(
        F.col("_id").cast("string").alias("_id"),
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in PREDICTION_SCHEMA.fields],
    )


def read_loan_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the headered CSV extracts."""
    return _conform(spark.read.parquet(table_path(folder, "loan_csv_lines")), CSV_LINE_SCHEMA)
