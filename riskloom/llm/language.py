"""Language of a text by sparse multinomial logistic regression.

Features are TF-IDF weights of character 1- to 3-grams, hashed into a fixed
number of slots. Document frequencies count every training text. The weights
are learned by follow-the-regularised-leader with an elastic-net penalty, which
leaves most of them at zero, on a bounded sample of labelled rows; a part of
that sample sets the temperature that makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.text import random_words

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageParams:
    """``train_rows`` bounds the labelled rows that the weights are learned
    from, chosen by a hash of the id; a quarter of them sets the temperature."""

    slots: int = 1 << 15
    orders: int = 3
    train_rows: int = 4000
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slots x languages, the inverse document frequencies multiplied in
    idf: np.ndarray
    temperature: float


def gram_counts(text: str, params: LanguageParams) -> tuple[np.ndarray, np.ndarray]:
    """Slots and counts of the character n-grams of a text in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    factors, shift = random_words(params.orders, 31).astype(np.uint32) | np.uint32(1), np.uint32(33 - params.slots.bit_length())
    total, slots = np.zeros(codes.size, np.uint32), []
    for k in range(min(params.orders, codes.size)):
        total = total[:codes.size - k] + codes[k:] * factors[k]
        slots.append((total * np.uint32(2654435761) + np.uint32(k * 97)) >> shift)
    counts = np.bincount(np.concatenate(slots), minlength=params.slots) if slots else np.zeros(params.slots, np.int64)
    used = np.flatnonzero(counts)
    return used, counts[used]


def tf_idf(text: str, idf: np.ndarray, params: LanguageParams) -> tuple[np.ndarray, np.ndarray]:
    used, counts = gram_counts(text, params)
    values = (1 + np.log(counts)) * idf[used]
    return used, values / max(float(np.sqrt(values @ values)), 1e-12)


def document_frequencies(texts: DataFrame, params: LanguageParams) -> tuple[int, np.ndarray]:
    """Number of texts and, per slot, of texts that use it; one row per task and used slot is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(params.slots + 1, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                held[gram_counts(text.as_py(), params)[0]] += 1
                rows += 1
        held[-1] = rows
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(held[used], pa.int64())], names=["slot", "n"])

    total = np.zeros(params.slots + 1, np.int64)
    for slot, n in texts.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n")).collect():
        total[slot] = n
    return int(total[-1]), total[:-1]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(samples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, params: LanguageParams) -> np.ndarray:
    """Weights (slots x classes) learned from (slots, values, class) samples."""
    z, n = np.zeros((params.slots, classes)), np.zeros((params.slots, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - params.l1, 0)
        return -shrunk / ((params.beta + np.sqrt(n)) / params.alpha + params.l2)

    order = np.random.Generator(np.random.PCG64(32))
    for _ in range(params.epochs):
        for k in order.permutation(len(samples)):
            used, values, label = samples[k]
            w = weights(z[used], n[used])
            error = _softmax(values @ w)
            error[label] -= 1
            g = values[:, None] * error
            n_new = n[used] + g * g
            z[used] += g - (np.sqrt(n_new) - np.sqrt(n[used])) / params.alpha * w
            n[used] = n_new
    return weights(z, n)


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, from a geometric grid."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 5, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def training_sample(labelled: DataFrame, rows: int, params: LanguageParams) -> DataFrame:
    """(lang, key, text): about ``train_rows`` of the ``rows`` labelled ones, those whose hash lies under the wanted share.

    The hash is that of the id; rows without one are drawn each by itself, so any number of them keeps the bound.
    """
    own = F.when(F.col("id").isNull(), F.xxhash64("text", F.monotonically_increasing_id())).otherwise(F.xxhash64("id"))
    return labelled.select("lang", F.pmod(own, F.lit(1 << 30)).alias("key"), "text").where(
        F.col("key") < int((1 << 30) * min(1.0, params.train_rows / max(rows, 1))))


def train_language_model(labelled: DataFrame, params: LanguageParams = LanguageParams()) -> LanguageModel:
    """Learn from labelled (id, text, lang) rows without nulls."""
    rows, held = document_frequencies(labelled.select("text"), params)
    idf = np.log((1 + rows) / (1 + held)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, key, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "key", "text"))):
                used, values = tf_idf(text, idf, params)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([key], pa.int64()), pa.array([used.astype(np.int32).tobytes()], pa.binary()),
                     pa.array([values.astype(np.float32).tobytes()], pa.binary())], names=["lang", "key", "slots", "values"])

    got = sorted(training_sample(labelled, rows, params).mapInArrow(features, "lang string, key bigint, slots binary, values binary").collect(),
                 key=lambda r: (r["key"], r["lang"], r["slots"], r["values"]))
    languages = sorted({r["lang"] for r in got})
    samples = [(np.frombuffer(r["slots"], np.int32), np.frombuffer(r["values"], np.float32), languages.index(r["lang"])) for r in got]
    fitted = [s for k, s in enumerate(samples) if k % 4]
    kept = [s for k, s in enumerate(samples) if not k % 4]
    weights = follow_the_leader(fitted or samples, len(languages), params)
    logits = np.array([values @ weights[used] for used, values, _ in kept]).reshape(len(kept), len(languages))
    return LanguageModel(languages, weights, idf, best_temperature(logits, np.array([s[2] for s in kept], int)))


def identify(docs: DataFrame, model: LanguageModel, params: LanguageParams = LanguageParams()) -> DataFrame:
    """(id, held_out, lang_pred, score) of docs (id, held_out, text): the likeliest language and its probability.

    A text that is null or has no letter is ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text, lettered in zip(batch.column("text"), batch.column("lettered").to_pylist()):
                if not lettered or not model.languages:
                    names.append(UNDETERMINED), scores.append(0.0)
                    continue
                used, values = tf_idf(text.as_py(), model.idf, params)
                p = _softmax(values @ model.weights[used] / model.temperature)
                names.append(model.languages[int(p.argmax())]), scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], names=["id", "held_out", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("id", "held_out", "text", lettered.alias("lettered")).mapInArrow(
        predict, "id bigint, held_out boolean, lang_pred string, score double")


def held_out(id_col: str, parts: int, part: int):
    """True where the CRC-32 of the id as text leaves ``part`` modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       params: LanguageParams = LanguageParams()) -> DataFrame:
    """One row per document: id, ``held_out``, ``lang_pred``, ``score``.

    Learns from the texts and non-null languages of rows that are not held out
    (a quarter of the ids is) and predicts from the text alone. Without any
    labelled row every text is ``und``. Repeated rows are scored each. Other
    columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), held_out(id_col, 4, 2).alias("held_out"),
                       F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    model = train_language_model(docs.where("not held_out and text is not null and lang is not null").select("id", "text", "lang"), params)
    return identify(docs.drop("lang"), model, params).withColumnRenamed("id", id_col)


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text in the whole ``documents`` table."""
    return document_languages(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, least: float = 0.5) -> DataFrame:
    """The documents whose language is determined with a probability of at least ``least``."""
    rejected = document_languages(docs).where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least))
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
