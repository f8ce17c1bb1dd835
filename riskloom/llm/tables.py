"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom import workspace

Settle = Callable[[DataFrame, str], DataFrame]

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage, so a lost executor costs a read and not a recomputation,
    and gives the planner the measured size of the table for its join choices.
    """
    return _stored(df, workspace.fresh_folder(df.sparkSession, f"corpus/{purpose}"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path``; what was shuffled for it is freed then, not when the driver next collects garbage."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settle_result(build: Callable[[Settle], DataFrame], purpose: str) -> DataFrame:
    """Settle what ``build`` returns, then remove the tables it made on the way.

    ``build`` gets a function like :func:`settle` for those tables, so that
    only the result goes on taking space.
    """
    made = []

    def passing(df: DataFrame, name: str) -> DataFrame:
        path = workspace.fresh_folder(df.sparkSession, f"corpus/{name}")
        made.append((df.sparkSession, path))
        return _stored(df, path)

    try:
        return settle(build(passing), purpose)
    finally:
        for spark, path in made:
            workspace.remove_fresh_folder(spark, path)
