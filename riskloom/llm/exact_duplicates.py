"""Exact duplicates of documents through a stream with keyed state.

Texts are equal when identical after lower-casing A-Z. The state holds, for
every digest ever seen, how many rows had it, the identifier of the one that
stays (the largest) and the locator of its content. It lives in RocksDB on the
executors' disks and in the checkpoint, and never expires, so documents that
arrive later are still recognised. Rows are combined before they reach the
state, so one text that makes up a third of all rows is no hot spot.

A digest hit alone decides nothing: the full texts behind every repeated digest
are fetched by locator and compared byte by byte, as minimum and maximum per
digest. Should two different texts ever share a digest, they are told apart.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import workspace
from riskloom.llm.tables import settle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FINGERPRINT = "id bigint, locator bigint, digest binary"
GROUP = "digest binary, n bigint, id bigint, locator bigint"


def normalised(text: Column) -> Column:
    """A-Z in lower case, everything else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def locator(text: Column) -> Column:
    """Tells apart the texts filed under one id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fingerprints(docs: DataFrame) -> DataFrame:
    """(id, locator, SHA-256 digest of the normalised text) of docs (id, text)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
            digests = [hashlib.sha256(t.as_buffer().to_pybytes().lower()).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("locator"), pa.array(digests, pa.binary())],
                                             names=["id", "locator", "digest"])

    return docs.select("id", locator(F.col("text")).alias("locator"), "text").mapInArrow(digest, FINGERPRINT)


def start_digest_state(arriving: DataFrame, groups: str, checkpoint: str, key_bytes: int = 32) -> StreamingQuery:
    """Run a stream of fingerprints through the keyed state until it is drained.

    Each trigger appends the groups it changed to the table ``groups``.
    Restarted on its checkpoint, it goes on with everything it remembers.
    """
    one = F.max(F.struct("id", "locator"))
    state = arriving.groupBy(F.substring("digest", 1, key_bytes).alias("digest")).agg(
        F.count(F.lit(1)).alias("n"), one.alias("one")).select("digest", "n", "one.*")
    return (state.writeStream.outputMode("update")
            .foreachBatch(lambda changed, batch: changed.write.mode("overwrite").parquet(f"{groups}/batch={batch}"))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_groups(spark: SparkSession, groups: str) -> DataFrame:
    """The newest state of every digest; counts only grow, so the largest is the newest."""
    return (spark.read.schema(GROUP).parquet(groups).groupBy("digest")
            .agg(F.max(F.struct("n", "id", "locator")).alias("one")).select("digest", "one.*"))


def _stateful_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Else every state partition reserves megabytes that small ones never fill.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return session


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_bytes: int = 32) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest id stays; a null text equals an
    empty one. Rows repeated under that id all stay. A row without an id stays
    only if no equal text has an id. ``key_bytes`` is how much of the digest
    the state keeps as its key. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    root = workspace.fresh_folder(spark, "corpus/digests")
    fingerprints(docs).write.parquet(f"{root}/arrived")
    arriving = _stateful_session(spark).readStream.schema(FINGERPRINT).parquet(f"{root}/arrived")
    start_digest_state(arriving, f"{root}/groups", f"{root}/checkpoint", key_bytes).awaitTermination()

    seen = spark.read.schema(FINGERPRINT).parquet(f"{root}/arrived").withColumn("key", F.substring("digest", 1, key_bytes))
    # Settled first: a join of its own lets Spark split a digest that very many rows share.
    groups = settle(current_groups(spark, f"{root}/groups").select(
        F.col("digest").alias("key"), F.col("n").alias("group_size"), F.col("id").alias("keep_id")), "groups")
    placed = settle(seen.join(groups, "key"), "placed")

    hits = placed.where("group_size > 1").select(F.col("id").alias("hit"), F.col("locator").alias("at"), "key").distinct()
    texts = docs.join(hits, F.col("id").eqNullSafe(F.col("hit")) & (locator(F.col("text")) == F.col("at"))).select(
        "id", "at", "key", normalised(F.col("text")).alias("text"))
    unequal = settle(texts.groupBy("key").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                     .where("low != high").select("key"), "unequal")
    if not unequal.isEmpty():
        apart = texts.join(unequal, "key", "left_semi")
        groups = apart.groupBy("key", "text").agg(F.max("id").alias("true_keep"), F.count(F.lit(1)).alias("true_size"))
        exact = apart.select("id", "at", "key", "text").distinct().join(groups, ["key", "text"]).select(
            F.col("id").alias("own"), F.col("at").alias("locator"), "key", "true_keep", "true_size")
        placed = placed.join(exact, placed["id"].eqNullSafe(exact["own"]) & (placed["locator"] == exact["locator"])
                             & (placed["key"] == exact["key"]), "left").select(
            placed["id"], placed["digest"],
            F.when(F.col("true_size").isNull(), F.col("keep_id")).otherwise(F.col("true_keep")).alias("keep_id"),
            F.coalesce("true_size", "group_size").alias("group_size"))
    return placed.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving copy of every document in the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without exact duplicates: of equal texts the largest id stays."""
    dropped = settle(exact_duplicates(docs).where("not kept").select("doc_id").distinct(), "exact-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
