"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores before heavy per-row work.

    An input with fewer partitions than the cluster has cores (a few large
    files, or one row group) would leave cores idle in parsing or scoring; it
    is repartitioned round-robin. Inputs that already have enough partitions,
    as large tables do, and streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
