"""When a rate of ones changed most: a cumulative-sum scan split over blocks.

The scan compares the ones seen up to each row with what an even spread would
have given. Sums per block of positions give every block its start, so blocks
are scanned side by side and no task reads a whole series. Distances are whole
numbers, so ties are exact and nothing depends on the order of summation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16
#: Chance alone exceeds this about once in twenty series.
CRITICAL = 1.36


def rate_changes(values: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """One row per series in ``names``, from ``values`` (series, seq, value) with values 0 and 1.

    ``change_seq`` is the first row after the change; ``rate_before`` and
    ``rate_after`` are the shares of ones on either side; ``score`` is the
    distance from an even spread in standard terms, and ``changed`` is true
    where chance does not explain it. Series without both values have no change.
    """
    rows = values.withColumn("block", F.floor(F.col("seq") / BLOCK))
    blocks = rows.groupBy("series", "block").agg(F.count(F.lit(1)).alias("held"), F.sum("value").alias("ones"))
    earlier = Window.partitionBy("series").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("series")
    starts = blocks.select("series", "block", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("k_before"),
                           F.coalesce(F.sum("ones").over(earlier), F.lit(0)).alias("s_before"),
                           F.sum("held").over(whole).alias("n"), F.sum("ones").over(whole).alias("s"))
    inside = Window.partitionBy("series", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.select("series", "block", "seq", F.count(F.lit(1)).over(inside).alias("k"), F.coalesce(F.sum("value").over(inside), F.lit(0)).alias("s_k"))
    cuts = counted.join(starts, ["series", "block"]).select(
        "series", "seq", "n", "s", (F.col("k") + F.col("k_before")).alias("k"), (F.col("s_k") + F.col("s_before")).alias("s_k"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    distance = F.abs(exact("n") * exact("s_k") - exact("k") * exact("s"))
    best = cuts.withColumn("distance", distance).groupBy("series", "n", "s").agg(
        F.max(F.when(F.col("k") > 0, F.struct("distance", (-F.col("k")).alias("minus_k"), "seq", "s_k"))).alias("cut"))

    varied = (F.col("s") > 0) & (F.col("s") < F.col("n"))
    only = lambda value: F.when(varied, value)
    k, score = -F.col("cut.minus_k"), F.col("cut.distance").cast("double") / F.col("n") / F.sqrt(F.col("s") * ((F.col("n") - F.col("s")) / F.col("n")))
    series = values.sparkSession.createDataFrame([(name,) for name in names], "series string")
    return series.join(best, "series", "left").select(
        "series", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"), only(F.col("cut.seq")).alias("change_seq"),
        only(F.col("cut.s_k") / k).alias("rate_before"), only((F.col("s") - F.col("cut.s_k")) / (F.col("n") - k)).alias("rate_after"),
        only(score).alias("score"), only(score > CRITICAL).alias("changed"))
