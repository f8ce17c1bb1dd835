"""Near-duplicate documents: MinHash banding, exact confirmation, components.

Two documents are linked when their sets of word shingles have at least the
given Jaccard similarity; linked documents form components and the smallest id
of each stays. Texts with the same set form one class and only its smallest id
is compared.

Candidates share a band of signature minima. Within a bucket every member is
compared with one leader, never with every other member, and where several
components remain, with a second one from their middle. What is still apart
goes through an exact set-similarity join: two sets can only be similar enough
if they share one of their rarest shingles, early enough in both. So a large
cloud of half-similar texts costs few pairs, and no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.tables import settle
from riskloom.llm.text import mix, random_words, shingle_sets


@dataclass(frozen=True)
class NearDuplicateParams:
    """``similarity`` in percent; ``bands`` x ``rows`` minima per signature.

    With 24 bands of 6 rows a pair at 85 percent shares no band once in
    80,000 cases, a pair at 90 percent practically never.
    """

    shingle_words: int = 5
    similarity: int = 85
    bands: int = 24
    rows: int = 6

    @property
    def least_minima(self) -> int:
        """Equal minima below which a pair cannot reach the similarity: six
        standard deviations under the expected count."""
        n, p = self.bands * self.rows, self.similarity / 100
        return int(n * p - 6 * (n * p * (1 - p)) ** 0.5)


def _minima(values: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    low = np.full(factors.size, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, values.size, 512):
        low = np.minimum(low, (factors[:, None] * values[None, k:k + 512] + terms[:, None]).min(axis=1))
    return low


def signatures(docs: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """(id, n_shingles, digest of the set, band buckets, low byte of each minimum) of docs (id, text)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, terms = random_words(params.bands * params.rows, 21), random_words(params.bands * params.rows, 22)
        weights = random_words(params.rows, 23)
        bands = np.arange(params.bands, dtype=np.uint64)
        for batch in batches:
            sizes, digests, buckets, low = [], [], [], []
            for _, values in shingle_sets(batch.column("text"), params.shingle_words):
                sizes.append(values.size)
                if not values.size:
                    digests.append(None), buckets.append(None), low.append(None)
                    continue
                minima = _minima(values, factors, terms)
                digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                buckets.append(mix((minima.reshape(params.bands, params.rows) * weights).sum(axis=1) + bands).view(np.int64))
                low.append((minima >> np.uint64(56)).astype(np.uint8).view(np.int8))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64())), pa.array(low, pa.list_(pa.int8()))],
                names=["id", "n_shingles", "digest", "buckets", "minima"])

    return docs.mapInArrow(sign, "id bigint, n_shingles bigint, digest binary, buckets array<bigint>, minima array<tinyint>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """(id, shingles): the distinct shingle hashes of docs (id, text)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            rows, sets, held = [], [], 0
            for row, values in shingle_sets(batch.column("text"), size):
                rows.append(row), sets.append(values.view(np.int64))
                held += values.size
                if held > 1 << 20 or row == len(ids) - 1:
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(sets, pa.list_(pa.int64()))],
                                                     names=["id", "shingles"])
                    rows, sets, held = [], [], 0

    return docs.mapInArrow(gather, "id bigint, shingles array<bigint>")


def _sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with ``column`` of both documents."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def close_signatures(pairs: DataFrame, signed: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """The pairs (a, b) whose signatures leave the similarity possible."""
    agree = F.size(F.filter(F.zip_with("minima_a", "minima_b", lambda x, y: x == y), lambda same: same))
    return settle(_sides(pairs, signed, "minima").where(agree >= params.least_minima).select("a", "b"), "candidates")


def confirmed(pairs: DataFrame, sets: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """The pairs (a, b) that reach the similarity on their full sets."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    whole = F.size("shingles_a") + F.size("shingles_b") - shared
    return settle(_sides(pairs, sets, "shingles").where(shared.cast("bigint") * 100 >= whole.cast("bigint") * params.similarity)
                  .select("a", "b"), "links")


def sets_of(ids: DataFrame, docs: DataFrame, params: NearDuplicateParams) -> DataFrame:
    return settle(full_sets(docs.join(ids, "id", "left_semi"), params.shingle_words), "shingle-sets")


def rare_shingle_pairs(placed: DataFrame, sets: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """Pairs (a, b) of different components that may reach the similarity.

    Shingles are ranked from rare to common. Similar sets share ``needed``
    shingles, so the first one they share leaves room for the others behind it
    in both rankings; pairs without such a shingle are never made.
    """
    each = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    order = Window.partitionBy("id").orderBy("holders", "shingle")
    ranked = each.join(common, "shingle", "left").withColumn("holders", F.coalesce("holders", F.lit(1))).select(
        "id", "n", "shingle", "holders", F.row_number().over(order).alias("place"))
    first = settle(ranked.where((F.col("holders") > 1) & ((F.col("n") - F.col("place") + 1) * 100 >= F.col("n") * params.similarity))
                   .join(placed, "id").select("id", "component", "n", "shingle", "place"), "rare-shingles")
    x, y = first.alias("x"), first.alias("y")
    needed = (F.col("x.n") + F.col("y.n")) * params.similarity / (100 + params.similarity) - 1e-6
    room = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) + 1
    return settle(x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id"))
                         & (F.col("x.component") != F.col("y.component")) & (room >= needed))
                  .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "remaining-pairs")


def find_components(docs: DataFrame, signed: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """(node, component) over documents with different sets; unlinked ones are absent."""
    members = signed.select("id", F.explode("buckets").alias("bucket"))
    leaders = settle(members.groupBy("bucket").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
                     .drop("n"), "leaders")
    others = settle(members.join(leaders, "bucket").where("id != leader"), "buckets")
    pairs = close_signatures(others.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), signed, params)
    named = settle(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    links = confirmed(pairs, sets_of(named, docs, params), params)
    groups = settle(connected_components(links, "a", "b"), "groups")

    unsettled = still_mixed(others, groups)
    if unsettled.isEmpty():
        return groups
    sets = sets_of(unsettled.select("id").distinct(), docs, params)
    # A second leader, from the middle of what is left: its shingles are the most widely held.
    each = sets.select("id", F.explode("shingles").alias("shingle"))
    held = settle(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")), "holders")
    central = settle(each.join(held, "shingle").groupBy("id").agg(F.avg("holders").alias("middle")), "middles")
    members = settle(unsettled.join(central, "id"), "led-again")
    second = settle(members.groupBy("bucket").agg(F.max(F.struct("middle", "id", "component")).alias("one")).select(
        "bucket", F.col("one.id").alias("a"), F.col("one.component").alias("own")), "second-leaders")
    tried = members.join(second, "bucket").where("component != own").select("a", F.col("id").alias("b")).distinct()
    links = settle(links.unionByName(confirmed(tried, sets, params)), "links")
    groups = settle(connected_components(links, "a", "b"), "groups")

    rest = still_mixed(unsettled, groups).select("id", "component").distinct()
    more = confirmed(rare_shingle_pairs(rest, sets.join(rest.select("id"), "id", "left_semi"), params), sets, params)
    return groups if more.isEmpty() else connected_components(links.unionByName(more), "a", "b")


def still_mixed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, bucket, component) of the members of buckets that hold several components."""
    placed = settle(members.select("id", "bucket").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")), "placed")
    mixed = settle(placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low != high").select("bucket"), "mixed")
    return settle(placed.join(mixed, "bucket", "left_semi"), "unsettled")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    params: NearDuplicateParams = NearDuplicateParams()) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, itself included;
    ``kept`` marks that document. Null, empty and wordless texts have no
    shingles and stay alone. Rows repeated under one id get the same answer;
    a row without an id is kept and has no component. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = settle(signatures(docs, params), "signatures")
    classes = settle(signed.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min(F.struct("id", "n_shingles", "buckets", "minima")).alias("one")).select("digest", "one.*"), "classes")
    components = find_components(docs, classes.drop("digest"), params)
    roots = classes.select("digest", "id").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("root"))
    placed = signed.select("id", "n_shingles", "digest").join(roots, "digest", "left")
    component = F.coalesce("root", "id")
    return placed.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicates_job(spark, folder: str) -> DataFrame:
    """Components of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_of_each(spark, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near-duplicates of 80 percent or more: one of each component stays.

    With 29 bands of 5 rows a pair at 80 percent shares no band once in 100,000 cases.
    """
    params = NearDuplicateParams(similarity=80, bands=29, rows=5)
    dropped = settle(near_duplicates(docs, params=params).where("not kept").select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
