"""Shards of equal size that keep linked documents together.

Documents with equal texts are linked and form a community. Large communities
are placed first, one by one; one that no shard has room for fills as few shards
as it can. Balanced label propagation places the small ones: their documents
start in shards given by a hash, and each community moves to the shard where
most of its documents are, as far as the quota has room. Those refused try their
other shards and then any shard with room, until none has. Unlinked documents
fill every shard up, so row counts differ by one at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.running import TASK_BITS, running_start
from riskloom.llm.tables import settle

LARGE = 64  # a community is large from this part of a quota on


def fill(communities: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """(community, low, high, shard): where rows ``low`` to ``high`` of each (size, community) go; lowers ``room``.

    A community goes to the fullest shard that has room for all of it, or fills the emptiest shards.
    """
    pieces = []
    for size, community in sorted(communities, reverse=True):
        low = 0
        while low < size:
            fitting = [s for s, r in enumerate(room) if r >= size - low]
            shard = min(fitting, key=lambda s: room[s]) if fitting else max(range(len(room)), key=lambda s: room[s])
            high = min(size, low + room[shard])
            pieces.append((community, low, high, shard))
            room[shard] -= high - low
            low = high
    return pieces


def propagate(members: DataFrame, quotas: list[int]) -> DataFrame:
    """(row, shard) for members (row, task, community, size): communities gathered under the quotas.

    Only rows that are placed count against a quota. The quotas leave room for
    ``LARGE`` large communities per shard at most. In each round a shard takes in
    the small communities that want it, in order, up to its room; members of
    communities that fit into no shard any more are left out.
    """
    shards, room = len(quotas), list(quotas)
    large = F.col("size") * LARGE > max(quotas)
    sizes = members.where(large).select("size", "community").distinct().collect()
    pieces = settle(members.sparkSession.createDataFrame(fill([tuple(r) for r in sizes], room), "piece bigint, low bigint, high bigint, shard int"), "pieces")
    numbered = running_start(members.where(large).withColumn("n", F.lit(1)), ["community"], "task", ["row"], "turn")
    placed = numbered.join(pieces, (F.col("community") == F.col("piece")) & (F.col("turn") >= F.col("low")) & (F.col("turn") < F.col("high"))).select(
        "row", "shard")

    small = members.where(~large)
    label = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    counts = small.groupBy("community", "size", label.alias("label")).agg(F.count(F.lit(1)).alias("n"))
    votes = F.sort_array(F.collect_list(F.struct("n", F.xxhash64("community", "label").alias("tie"), "label")), asc=False)
    waiting = settle(counts.groupBy("community", "size").agg(votes["label"].alias("labels")).withColumn(
        "number", F.monotonically_increasing_id()), "communities")
    moves = []
    while True:
        free = F.array(*map(F.lit, room))
        own, others = (F.filter(c, lambda s: F.get(free, s) >= F.col("size")) for c in (F.col("labels"), F.sequence(F.lit(0), F.lit(shards - 1))))
        other = F.get(others, F.pmod(F.xxhash64("community", F.lit(len(moves))), F.greatest(F.size(others), F.lit(1))).cast("int"))
        trying = waiting.withColumn("target", F.coalesce(F.get(own, F.lit(0)), other)).where("target is not null")
        queued = running_start(trying.withColumn("task", F.shiftright("number", TASK_BITS)).withColumn("n", F.col("size")),
                               ["target"], "task", ["number"], "before")
        tried = settle(queued.withColumn("taken", F.col("before") + F.col("size") <= F.get(free, F.col("target"))).select(
            *waiting.columns, "target", "taken"), "moves")
        taken = tried.where("taken").groupBy("target").agg(F.sum("size").alias("n")).collect()
        moves.append(tried.where("taken").select("community", F.col("target").alias("shard")))
        if not taken:
            return placed.unionByName(small.join(reduce(DataFrame.unionByName, moves), "community").select("row", "shard"))
        for r in taken:
            room[r["target"]] -= r["n"]
        waiting = tried.where("not taken").select(waiting.columns)


def balanced_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 40) -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes (null: none) plus 16; ``slot`` numbers
    each shard's documents from 0; ``grown_shard`` is null, since this law says
    nothing of other shard counts. A null text is linked with nothing. Repeated
    rows count one by one. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    nodes = settle(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                               (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("crc"),
                               F.unhex(F.sha2(F.col(text_col), 256)).alias("text_key")), "nodes")
    count = nodes.count()
    quotas = [count // shards + (s < count % shards) for s in range(shards)]
    groups = settle(nodes.where("text_key is not null").groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "linked-texts")
    task = F.shiftright("row", TASK_BITS)
    members = settle(nodes.join(groups, "text_key").select(
        "row", task.alias("task"), F.xxhash64("text_key").alias("community"), F.col("n").alias("size")), "members")
    placed = propagate(members, quotas).withColumn("task", F.shiftright("row", TASK_BITS)).withColumn("n", F.lit(1))
    stay = settle(running_start(placed, ["shard"], "task", ["row"], "slot").select("row", "shard", "slot"), "kept-labels")

    held = {r["shard"]: r["count"] for r in stay.groupBy("shard").count().collect()}
    free = nodes.select("row", task.alias("task"), F.lit(1).alias("n"), F.lit(0).alias("all")).join(stay, "row", "left_anti")
    queue = running_start(settle(free, "unplaced"), ["all"], "task", ["row"], "turn").select("row", "turn")
    gaps, first = [], 0
    for shard, size in enumerate(quotas):
        room = size - held.get(shard, 0)
        gaps.append((first, first + room, shard, held.get(shard, 0)))
        first += room
    # The gap that a turn falls into: its shard, and the slot it leads to.
    gap = F.filter(F.array(*[F.struct(*[F.lit(v).cast("bigint").alias(c) for v, c in zip(g, ("low", "high", "shard", "held"))]) for g in gaps]),
                   lambda g: (F.col("turn") >= g["low"]) & (F.col("turn") < g["high"]))[0]
    filled = queue.withColumn("gap", gap).select("row", F.col("gap.shard").cast("int").alias("shard"),
                                                 (F.col("gap.held") + F.col("turn") - F.col("gap.low")).alias("slot"))
    return nodes.join(stay.unionByName(filled), "row").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def balanced_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the whole ``documents`` table."""
    return balanced_shards(spark.read.parquet(f"{folder}/documents.parquet"))
