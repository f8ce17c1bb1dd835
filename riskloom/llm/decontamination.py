"""Benchmark items inside documents: size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity to it, so
whole signatures never meet. Containment is asked instead: the item's MinHash
sample, its own shingles of lowest hash, is looked up in the document, and the
share found estimates how much of the item the document holds. Items are
partitioned by size; each partition has its own sample size and the least
number of sampled shingles that a document must hold. Items of few shingles
are sampled whole. Every candidate is confirmed on the complete shingles of
both texts. All work is in Spark's own functions.

Words are runs of letters and digits in lower case; other characters only
separate them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import settle

NOT_WORDS = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class ContainmentParams:
    """``containment``: least share of an item's shingles that a document holds.
    ``sample``: sampled shingles in the smallest size partition (up to twice as
    many shingles); each partition of doubled sizes samples ``step`` more."""

    shingle_words: int = 5
    containment: float = 0.8
    sample: int = 12
    step: int = 4


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORDS), lambda w: w != "")


def _runs(array: str, size: str, make: str) -> Column:
    """Distinct runs of ``size`` words; ``make`` turns the run starting at i into a value."""
    return F.expr(f"CASE WHEN size({array}) >= {size} THEN array_distinct(transform(sequence(0, size({array}) - {size}), "
                  f"i -> {make})) ELSE array() END")


def _hashes(array: str, size: int) -> Column:
    return _runs(array, str(size), f"xxhash64({', '.join(f'{array}[i + {k}]' for k in range(size))})")


def items_with_samples(benchmark: DataFrame, params: ContainmentParams) -> DataFrame:
    """(item, width, shingles, sample, least) of benchmark (item, text).

    ``width`` is the words per shingle: fewer than usual only for items that
    have fewer words. Items without words are left out.
    """
    full = params.shingle_words
    each = benchmark.select("item", words(F.col("text")).alias("w")).where("size(w) > 0").withColumn(
        "width", F.least(F.size("w"), F.lit(full)))
    hashed = F.coalesce(*[F.when(F.col("width") == k, _hashes("w", k)) for k in range(1, full + 1)])
    sized = each.select("item", "width", _runs("w", "width", "array_join(slice(w, i + 1, width), ' ')").alias("shingles"),
                        F.array_sort(hashed).alias("hashes")).withColumn("n", F.size("shingles"))
    doublings = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / (2 * params.sample)))).cast("int")
    sampled = sized.withColumn("partition", doublings).withColumn(
        "sample", F.slice("hashes", 1, params.sample + params.step * F.col("partition")))
    # Whole samples obey the containment exactly; partial ones may fall short of it by chance.
    least = F.when(F.size("sample") == F.col("n"), F.ceil(F.col("n") * params.containment - 1e-9)).otherwise(
        F.floor(F.size("sample") * params.containment / 3))
    return sampled.select("item", "width", "partition", "shingles", "sample", F.greatest(least, F.lit(1)).alias("least"))


def contained_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text",
                    params: ContainmentParams = ContainmentParams()) -> DataFrame:
    """One row per document and benchmark item it contains: both ids,
    ``n_shingles`` of the item, ``n_found`` of them in the document, ``containment``.

    Null and wordless texts contain nothing and are contained nowhere; an item
    of fewer words than a shingle must appear as a whole. Repeated rows give
    one result. Rows without an id are ignored. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    items = settle(items_with_samples(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
                                      .where("item is not null").distinct(), params), "benchmark-items")
    widths = sorted(r[0] for r in items.select("width").distinct().collect())
    probes = settle(items.select("item", "width", "least", F.explode("sample").alias("shingle")), "benchmark-samples")

    split = docs.select("id", words(F.col("text")).alias("w"))
    found = None
    for width in widths:
        hits = split.select("id", F.explode(_hashes("w", width)).alias("shingle")).join(
            probes.where(F.col("width") == width), "shingle")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        types = dict(docs.dtypes) | dict(items.dtypes)
        return docs.sparkSession.createDataFrame([], f"`{id_col}` {types['id']}, `{item_col}` {types['item']}, "
                                                     "n_shingles int, n_found int, containment double")
    candidates = settle(found.groupBy("id", "item").agg(F.countDistinct("shingle").alias("hits"), F.first("least").alias("least"))
                        .where("hits >= least").select("id", "item"), "leak-candidates")

    texts = docs.join(candidates.select("id").distinct(), "id", "left_semi").select("id", words(F.col("text")).alias("w"))
    held = F.size(F.array_intersect(F.col("shingles"), _runs("w", "width", "array_join(slice(w, i + 1, width), ' ')")))
    exact = candidates.join(items.select("item", "width", "shingles"), "item").join(texts, "id").select(
        "id", "item", F.size("shingles").alias("n_shingles"), held.alias("n_found"))
    return exact.groupBy("id", "item").agg(F.max(F.struct("n_found", "n_shingles")).alias("best")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.n_shingles", "best.n_found",
        (F.col("best.n_found") / F.col("best.n_shingles")).alias("containment")).where(F.col("containment") >= params.containment)


def contained_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the whole ``documents`` table."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = settle(contained_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
