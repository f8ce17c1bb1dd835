"""Shared working folders.

Jobs that write files (models, CSV exports, stream checkpoints, landing tables)
put them under the cluster's shared folder, the one named by
``spark.checkpoint.dir``. Every call gets a fresh, uniquely named subfolder so
concurrent or repeated runs never collide and nothing has to be deleted. What
later runs must find again, such as the record of the model in use, lies in a
lasting folder named after the tables it belongs to.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a machine-local folder would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared root for one job's output."""
    return f"{shared_root(spark)}/riskloom/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written to the shared folder and read back: it is computed once,
    a lost executor costs a read, and joins see the table's true size."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_fresh_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`fresh_folder` named earlier in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def lasting_folder(spark: SparkSession, tables: str, purpose: str) -> str:
    """The path that every run over the folder ``tables`` shares for ``purpose``."""
    name = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/riskloom/{purpose}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the shared root, then return it."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/riskloom/rdd-checkpoints")
    return root
