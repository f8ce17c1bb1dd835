"""Importance resampling of documents towards the distribution of a target corpus.

The features of a text are its runs of one to three consecutive words, hashed
into buckets. A bucket that is more frequent in the target than in the corpus
gains, any other loses; a document weighs the sum of its gains. Adding Gumbel
noise to the weights and keeping the highest sums draws documents without
replacement, each in proportion to its weight's exponential.

Texts are read as Arrow columns: lower-cased, split and dictionary-encoded by
Arrow's kernels. Word runs are pairs of dictionary indices (a run of three is a
pair of a run of two and a word), so only distinct runs are ever hashed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.running import TASK_BITS
from riskloom.llm.tables import settle

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 1 << 20
BLOCK_WORDS = 1 << 17


@dataclass(frozen=True)
class ResamplingParams:
    """``percent`` of the documents with at least ``least_words`` words are drawn; ``seed`` fixes the noise."""

    buckets: int = 10_000
    least_words: int = 20
    percent: int = 5
    seed: int = 42


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of about ``SLICE_BYTES`` each; a longer text is a slice of its own. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield first, texts[first:last]
        first = last


def _distinct_pairs(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair's index among the distinct ones, and both sides of those."""
    coded = pc.dictionary_encode(pa.array(left * width + right))
    return coded.indices.to_numpy(), *np.divmod(coded.dictionary.to_numpy(), width)


def _extend(crcs: np.ndarray, left: np.ndarray, endings: np.ndarray, right: np.ndarray) -> np.ndarray:
    """CRC-32 of the runs ``left``, each followed by one more word of ``endings``."""
    return np.fromiter(map(zlib.crc32, endings[right].tolist(), crcs[left].tolist()), np.int64, len(left))


def word_run_crcs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(text's position, CRC-32, words per run) of every run of one to three words, repeats included.

    Long texts come in blocks of ``BLOCK_WORDS`` words, with the runs that reach into the next one.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), NOT_WORDS)
    words = pc.list_flatten(lists)
    real = pc.not_equal(words, "")  # a separator at either end of a text leaves an empty word
    owner = pc.list_parent_indices(lists).filter(real).to_numpy()
    coded = pc.dictionary_encode(words.filter(real))
    index, known = coded.indices.to_numpy().astype(np.int64), [w.encode() for w in coded.dictionary.to_pylist()]
    singles = np.fromiter(map(zlib.crc32, known), np.int64, len(known))
    endings = np.empty(len(known), object)
    endings[:] = [b" " + w for w in known]
    for a in range(0, len(index), BLOCK_WORDS):
        w, text = index[a:a + BLOCK_WORDS + 2], owner[a:a + BLOCK_WORDS + 2]
        yield text[:BLOCK_WORDS], singles[w[:BLOCK_WORDS]], 1
        pair, left, right = _distinct_pairs(w[:-1], w[1:], len(known))
        pairs = _extend(singles, left, endings, right)
        inside = np.flatnonzero(text[:-1] == text[1:])
        inside = inside[inside < BLOCK_WORDS]
        yield text[inside], pairs[pair[inside]], 2
        inside = np.flatnonzero(text[:-2] == text[2:])
        triple, left, right = _distinct_pairs(pair[inside].astype(np.int64), w[inside + 2], len(known))
        yield text[inside], _extend(pairs, left, endings, right)[triple], 3


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows of ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, rows in text_slices(batch.column("text")):
                for _, crcs, _ in word_run_crcs(rows):
                    total += np.bincount(crcs % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequencies, rounded down."""
    k = len(corpus)
    ratio = (target + 1.0) * float(corpus.sum() + k) / ((corpus + 1.0) * float(target.sum() + k))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(id, n_words, n_features, weight) of docs (id, text)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for first, rows in text_slices(batch.column("text")):
                for text, crcs, size in word_run_crcs(rows):
                    if not text.size:
                        continue
                    starts = np.flatnonzero(np.diff(text, prepend=-1))
                    held, at = np.diff(starts, append=text.size), first + text[starts]
                    features[at] += held
                    words[at] += held * (size == 1)
                    weight[at] += np.add.reduceat(gains.take(crcs % len(gains)), starts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (words, features, weight))],
                                             names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint")


def resample_towards(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     target_text_col: str = "text", params: ResamplingParams = ResamplingParams()) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_features``, ``weight``, ``score`` (weight and noise), ``rank``.

    ``rank`` numbers the drawn documents by falling score, ties by smaller id,
    and is null for the others. Null and wordless texts have no features and
    weigh 0. A row without an id has no noise, hence no score, and is never
    drawn; rows repeated under one id are weighed and drawn each. An empty
    target makes frequent features lose. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(docs, params.buckets),
                         bucket_counts(target.select(F.col(target_text_col).alias("text")), params.buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{params.seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = settle(weighed(docs, gains).withColumn("score", F.col("weight") + noise).withColumn(
        "open", F.col("score").isNotNull() & (F.col("n_words") >= params.least_words)).withColumn(
        "row", F.monotonically_increasing_id()), "weights")

    # One sort by ranges; a row's rank is its place in its range after the rows of all ranges before.
    order = [F.desc("open"), F.desc("score"), F.asc("id"), F.asc("row")]
    placed = settle(scored.repartitionByRange(*order).sortWithinPartitions(*order).drop("row").withColumn(
        "place", F.monotonically_increasing_id()), "ranked").withColumn("part", F.shiftright("place", TASK_BITS))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    drawn = placed.where("open").count() * params.percent // 100
    rank = F.col("before") + F.col("place").bitwiseAND((1 << TASK_BITS) - 1) + 1
    return placed.join(parts, "part").select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score",
                                             F.when(F.col("open") & (rank <= drawn), rank).alias("rank"))


def resampled_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the whole ``documents`` table, towards the language of ``benchmark``."""
    return resample_towards(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "doc_id", "n_features", "weight", "score", "rank")
