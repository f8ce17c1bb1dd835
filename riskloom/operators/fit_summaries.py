"""Mergeable summaries of rows, from which the preprocessing can be fitted.

A summary holds what the fit needs to know of its rows: sums, counts, bounds
and the number of rows per category level. Summaries of different sources add
up, so new extracts are taken in without reading earlier rows again, and the
result is the same as that of one fit over all rows.

Summaries lie in an append-only table, a few rows per source and level. A
source is written in one append, so it is either in the table or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import preprocessing as pp
from riskloom.schema import DEFAULT_SPEC, FeatureSpec
from riskloom.sources.tables import read_table

SOURCE = "source"


def summarise(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row of numeric statistics per ``source`` of ``df``, and one row per source, field and level."""
    numbers = pp.numeric_statistics(df, spec, (SOURCE,))
    packed = numbers.select(SOURCE, F.struct(*[c for c in numbers.columns if c != SOURCE]).alias("numbers"))
    return packed.unionByName(pp.category_counts(df, spec, (SOURCE,)), allowMissingColumns=True)


def known_sources(spark: SparkSession, table: str) -> DataFrame:
    """The sources that the summaries at ``table`` cover."""
    rows = read_table(spark, table)
    return spark.createDataFrame([], f"{SOURCE} string") if rows is None else rows.where("numbers IS NOT NULL").select(SOURCE)


def add_sources(df: DataFrame, table: str, spec: FeatureSpec = DEFAULT_SPEC) -> None:
    """Append the summaries of the sources of ``df`` that ``table`` does not cover yet."""
    new = df.join(known_sources(df.sparkSession, table), SOURCE, "left_anti")
    summarise(new, spec).write.mode("append").parquet(table)


def merged_state(spark: SparkSession, table: str, spec: FeatureSpec = DEFAULT_SPEC) -> pp.PreprocessingState:
    """The preprocessing fitted to the rows behind all summaries together."""
    rows = spark.read.parquet(table)
    numbers = rows.where("numbers IS NOT NULL").select("numbers.*")
    how = {"lo": F.min, "hi": F.max, "gap": F.max, "exact": F.try_sum}
    stats = numbers.agg(*[how.get(c.rpartition("__")[2], F.sum)(c).alias(c) for c in numbers.columns]).first().asDict()
    counts = rows.where("numbers IS NULL").groupBy("column", "level").agg(F.sum("count").alias("count"), F.sum("surviving").alias("surviving"))
    return pp.state_from_statistics(stats, counts.collect(), spec)
