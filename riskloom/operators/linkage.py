"""Loan records so alike that they are one application exported again.

Two records are linked when they differ in at most two of the model's fields.
Then all but some two fields are equal, so linked records meet under a key made
of the other fields; a key's records are all linked with one another, and one
link from each to the lowest is enough. No pair is ever compared, and very many
alike records make no more links than rows.

A record has such a key for every two fields left out. To spare most of these,
the fields are first dealt into four blocks: two differences touch two blocks at
most, so a record that shares no two whole blocks with another has no link at
all, and one that does differs from it only in fields of the other blocks.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import workspace
from riskloom.operators.cleaning import level_key
from riskloom.schema import DEFAULT_SPEC, FeatureSpec

BLOCKS = 4
TWO_BLOCKS = list(combinations(range(BLOCKS), 2))


def field_hashes(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """One hash per model field. Spelling variants of a category are equal, null equals null and NaN equals NaN."""
    values = [F.nullif(level_key(F.col(c)), F.lit("")) for c in spec.categoricals] + [F.col(c) for c in spec.numerics]
    return F.array(*[F.xxhash64(F.lit(k), v.isNull(), v) for k, v in enumerate(values)])


def _block_hashes(fields: int) -> list[Column]:
    """One hash per block of the ``hashes``."""
    # Dealt in turn, so that every block gets some of the fields with many values, which come last.
    return [F.xxhash64(*[F.col("hashes")[k] for k in range(b, fields, BLOCKS)]).alias(f"block_{b}") for b in range(BLOCKS)]


def _possible(records: DataFrame) -> DataFrame:
    """(seq, shared): the records that share two whole blocks of fields with another record, one bit per such two blocks."""
    keys = F.array(*[F.xxhash64(F.lit(k), f"block_{a}", f"block_{b}") for k, (a, b) in enumerate(TWO_BLOCKS)])
    each = records.select("seq", F.posexplode(keys).alias("k", "key"))
    shared = workspace.written(each.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "linkage/shared")
    return workspace.written(each.join(shared, "key", "left_semi").groupBy("seq").agg(F.bit_or(F.expr("shiftleft(1, k)")).alias("shared")), "linkage/possible")


def _links(records: DataFrame, fields: int) -> DataFrame:
    """(a, b): each record and the lowest one that it differs from in two fields at most, per key."""
    xor = lambda parts: reduce(lambda a, b: a.bitwiseXOR(b), parts)
    hashes = [F.col("hashes")[k] for k in range(fields)]
    whole = records.select("seq", "shared", "hashes", F.transform("hashes", lambda h: F.xxhash64(h)).alias("again")).select(
        "*", xor(hashes).alias("all"), xor([F.col("again")[k] for k in range(fields)]).alias("all_again"))
    # Records that differ in fields i and j share the blocks without these, so only such two fields are left out.
    apart = lambda i, j: sum(1 << k for k, two in enumerate(TWO_BLOCKS) if not {i % BLOCKS, j % BLOCKS} & set(two))
    pairs = F.filter(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(apart(i, j)).alias("apart"))
                               for i, j in combinations(range(fields), 2)]), lambda p: p["apart"].bitwiseAND(F.col("shared")) != 0)
    # Two independent hashes of the remaining fields: 128 bits, so that unlike records never meet.
    without = lambda total, part, p: F.col(total).bitwiseXOR(F.get(part, p["i"])).bitwiseXOR(F.get(part, p["j"]))
    keyed = workspace.written(whole.select("seq", F.explode(F.transform(pairs, lambda p: F.struct(
        without("all", "hashes", p).alias("x"), without("all_again", "again", p).alias("y")))).alias("key")),
        "linkage/keys")
    lowest = workspace.written(keyed.groupBy("key").agg(F.min("seq").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                               "linkage/lowest")
    return keyed.join(lowest, "key").where("seq != low").select(F.col("seq").alias("a"), F.col("low").alias("b")).distinct()


def lowest_connected(links: DataFrame) -> DataFrame:
    """(node, low): the lowest node that links (a, b), in either direction, lead to.

    In every round a node takes the lowest mark of its neighbours, then the
    mark of the node it is marked with, which shortens long chains by half.
    """
    around = workspace.written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "linkage/around")
    marks = workspace.written(around.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("low")), "linkage/marks")
    while True:
        near = around.join(marks, F.col("b") == F.col("node")).groupBy("a").agg(F.min("low").alias("near"))
        nearer = marks.join(near, F.col("node") == F.col("a")).select("node", F.col("low").alias("before"), F.least("low", "near").alias("low"))
        target = marks.select(F.col("node").alias("to"), F.col("low").alias("lower"))
        moved = workspace.written(nearer.join(target, F.col("low") == F.col("to")).select("node", "before", F.least("low", "lower").alias("low")),
                                  "linkage/marks")
        marks = moved.select("node", "low")
        if moved.where("low != before").isEmpty():
            return marks


def link_records(history: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """(seq, group_seq) per row: the lowest ``seq`` of the rows that links connect it with, itself included."""
    fields = len(spec.categoricals) + len(spec.numerics)
    rows = history.select("seq", field_hashes(spec).alias("hashes"))
    # Equal rows are one record from here on, however many there are. Two hashes stand for a record's
    # fields, and the single ones are taken from the history again for the few records that need them.
    again = F.xxhash64(F.lit("again"), F.reverse("hashes"))
    marked = rows.select("seq", F.xxhash64("hashes").alias("x"), again.alias("y"), *_block_hashes(fields))
    records = workspace.written(marked.groupBy("x", "y").agg(
        F.min("seq").alias("seq"), *[F.first(f"block_{b}").alias(f"block_{b}") for b in range(BLOCKS)]), "linkage/records")
    links = workspace.written(_links(rows.join(_possible(records), "seq"), fields), "linkage/links")
    groups = lowest_connected(links)
    placed = records.join(groups, F.col("seq") == F.col("node"), "left").select("x", "y", F.coalesce("low", "seq").alias("group_seq"))
    return marked.select("seq", "x", "y").join(placed, ["x", "y"]).select("seq", "group_seq")
