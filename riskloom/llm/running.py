"""Running sums over tables of any size: sums per block, joined with sums within blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TASK_BITS = 33  # monotonically_increasing_id puts the task above these bits


def running_start(df: DataFrame, keys: list[str], block: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of n over all earlier rows, by ``block`` and then ``order``, within ``keys``."""
    blocks = df.groupBy(*keys, block).agg(F.sum("n").alias("held"))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    base = blocks.select(*keys, block, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(base, [*keys, block]).withColumn(
        name, F.col("base") + F.col("inside")).drop("base", "inside")
