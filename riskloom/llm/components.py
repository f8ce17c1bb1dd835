"""Connected components by alternating large-star and small-star steps.

Every step is an aggregate of neighbour minima and a join back, so the
neighbours of a hub are never gathered in one place; the minima are written
first, which lets Spark split a hub's rows in the join. Both steps keep the
components and move every node towards the smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import settle


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step over edges (u, v) with u > v.

    Large-star links each node's larger neighbours to its smallest neighbour
    or itself; small-star links its smaller neighbours and itself to it.
    """
    if large:
        around = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = settle(around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "minima")
        moved = around.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        lowest = settle(edges.groupBy("u").agg(F.min("v").alias("low")), "minima")
        moved = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            lowest.select("u", F.col("low").alias("v")))
    return moved.where("u != v").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    Links with a null end or from a node to itself are ignored; repeated links
    and either direction are fine; no links give an empty result.
    """
    edges = settle(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    state = _state(edges)
    while state[0]:
        edges = settle(_star(_star(edges, True), False), "edges")
        if state == (state := _state(edges)):
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
