"""Text quality by a generalised additive model with pairwise interactions.

A text becomes a few dozen measurements of its words, characters and repeats.
Each measurement is cut into bins, and shallow trees, boosted in turns over the
measurements, add up to one lookup table per measurement; a few pairs of
measurements with the most left to explain get a two-way table each. A score is
the sum of one entry per table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.language import held_out
from riskloom.llm.tables import settle
from riskloom.llm.text import hash_runs, hash_words, utf8_slices

FEATURES = ("words", "bytes_per_word", "distinct_words", "top_word", "repeated_next", "distinct_pairs", "distinct_runs", "upper",
            "digits", "symbols", "exclamation", "pipes", "commas", "stops", "non_ascii", "non_ascii_drift", "line_breaks",
            "words_per_stop", "symbol_drift", "longest_word")
_KIND = np.zeros(256, np.uint8)  # byte -> character class, counted with one bincount
for _k, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@\\^_`{}~[]", b"!?", b"|", b",;:", b".", b"\n",
                             b" \t\r\x0b\x0c", bytes(range(0xC2, 0xF5)), bytes(range(0x80, 0xC0))), 1):
    _KIND[np.frombuffer(_bytes, np.uint8)] = _k


@dataclass(frozen=True)
class QualityParams:
    """``train_rows`` bounds the labelled rows learned from, chosen by a hash of the id."""

    train_rows: int = 20_000
    bins: int = 64
    pair_bins: int = 12
    pairs: int = 8
    rounds: int = 150
    leaves: int = 3
    rate: float = 0.1
    threshold: float = 0.3


def _drift(flags: np.ndarray) -> float:
    """How much the share of flagged bytes differs between the eighths of a text."""
    parts = [part.mean() for part in np.array_split(flags, 8) if part.size]
    return max(parts) - min(parts) if parts else 0.0


def measure(data: np.ndarray, words: np.ndarray) -> list[float]:
    """The measurements of one text, given as bytes and word hashes."""
    n, size = max(1, words.size), max(1, data.size)
    kinds = _KIND[data]
    count = np.bincount(kinds, minlength=12)
    repeats = np.unique(words, return_counts=True)[1]
    pairs, runs = hash_runs(words, 2), hash_runs(words, 5)
    gaps = np.flatnonzero((kinds == 8) | (kinds == 9))
    longest = int(np.diff(np.concatenate(([-1], gaps, [data.size]))).max()) - 1
    return [np.log1p(words.size), data.size / n, repeats.size / n, repeats.max(initial=0) / n,
            float((words[1:] == words[:-1]).mean()) if words.size > 1 else 0.0,
            np.unique(pairs).size / max(1, pairs.size), np.unique(runs).size / max(1, runs.size),
            *(count[k] / size for k in range(1, 8)), count[10] / size, _drift(kinds == 10), count[8] / n,
            np.log1p(words.size / (1 + count[7])), _drift(kinds == 3), np.log1p(longest)]


def measured(docs: DataFrame) -> DataFrame:
    """(id, held_out, features) of docs (id, held_out, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, data, offsets in utf8_slices(batch.column("text")):
                words, bounds = hash_words(data, offsets)
                rows += [measure(data[offsets[k]:offsets[k + 1]], words[bounds[k]:bounds[k + 1]]) for k in range(len(offsets) - 1)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), pa.array(rows, pa.list_(pa.float32()))],
                                             names=["id", "held_out", "features"])

    return docs.mapInArrow(run, "id bigint, held_out boolean, features array<float>")


@dataclass
class AdditiveModel:
    """``edges`` and ``tables`` per feature; ``pairs`` of features with coarser edges and two-way tables."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of measurements."""
        total = np.full(len(x), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, k], "right")]
        for i, j, edges_i, edges_j, table in self.pairs:
            total += table[np.searchsorted(edges_i, x[:, i], "right"), np.searchsorted(edges_j, x[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Values per bin of a tree over ordered bins: the best cuts, one after the other."""
    cuts = [0, len(gradient)]
    g, w = np.concatenate(([0], np.cumsum(gradient))), np.concatenate(([0], np.cumsum(weight)))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)
    for _ in range(leaves - 1):
        best = max(((float((v := gain(a, m) + gain(m, b) - gain(a, b)).max()), int(m[v.argmax()]))
                    for a, b in zip(cuts, cuts[1:]) if b - a > 1 for m in [np.arange(a + 1, b)]), default=(0, 0))
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1)
    return out


def _cross_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a grid into four quarters."""
    def quarters(a: np.ndarray) -> np.ndarray:
        c = np.pad(a, ((1, 0), (1, 0))).cumsum(0).cumsum(1)
        low, left, top, whole = c[1:-1, 1:-1], c[1:-1, -1:], c[-1:, 1:-1], c[-1, -1]
        return np.stack([low, left - low, top - low, whole - left - top + low])

    if min(gradient.shape) < 2:
        return 0.0, np.zeros_like(gradient)
    g, w = quarters(gradient), quarters(weight)
    gains = (g ** 2 / (w + 1)).sum(0)
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    v, out = g[:, i, j] / (w[:, i, j] + 1), np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = v
    return float(gains[i, j] - gradient.sum() ** 2 / (weight.sum() + 1)), out


def fit_additive(x: np.ndarray, y: np.ndarray, params: QualityParams) -> AdditiveModel:
    """Boost the tables on rows x with labels y (0 or 1)."""
    rate = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    base = float(np.log(rate / (1 - rate)))
    cut = lambda k, bins: np.unique(np.quantile(x[:, k], np.arange(1, bins) / bins)) if len(x) else np.empty(0)
    edges = [cut(k, params.bins) for k in range(x.shape[1])]
    slots = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(x), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(params.rounds if len(x) else 0):
        for k, table in enumerate(tables):
            g, w = slopes()
            step = params.rate * _shallow_tree(np.bincount(slots[k], g, len(table)), np.bincount(slots[k], w, len(table)), params.leaves)
            table += step
            total += step[slots[k]]

    coarse = [cut(k, params.pair_bins) for k in range(x.shape[1])]
    places = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(coarse)]

    def grids(i: int, j: int) -> list[np.ndarray]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        return [np.bincount(places[i] * shape[1] + places[j], v, shape[0] * shape[1]).reshape(shape) for v in slopes()]

    ranked = sorted(((_cross_tree(*grids(i, j))[0], i, j) for i, j in combinations(range(x.shape[1]), 2)), reverse=True) if len(x) else []
    pairs = [(i, j, coarse[i], coarse[j], np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1))) for _, i, j in ranked[:params.pairs]]
    for _ in range(params.rounds // 2):
        for i, j, _, _, table in pairs:
            step = params.rate * _cross_tree(*grids(i, j))[1]
            table += step
            total += step[places[i], places[j]]
    return AdditiveModel(base, edges, tables, pairs)


def document_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                     params: QualityParams = QualityParams()) -> DataFrame:
    """One row per document: id, ``held_out``, ``score`` (higher: label 1 likelier), ``predicted``.

    Learns from labels of ids that are not held out (a fifth of the ids is) and
    scores the text alone; a null text counts as empty. Null labels are not
    learned from; without any label every score is 0.5. Repeated rows are
    scored each. Other columns are not read.
    """
    rows = settle(measured(docs.select(F.col(id_col).cast("bigint").alias("id"), held_out(id_col, 5, 0).alias("held_out"),
                                       F.col(text_col).alias("text"))), "measurements")
    known = labels.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & ~held_out("id", 5, 0))
    share = F.lit(int(min(1.0, params.train_rows / max(1, known.count())) * (1 << 30)))
    sample = sorted(rows.join(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share), "id").select("id", "label", "features").collect())
    x = np.array([r["features"] for r in sample], np.float32).reshape(len(sample), len(FEATURES))
    model = fit_additive(x, np.array([r["label"] for r in sample], float), params)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            p = model.score(values)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), pa.array(p, pa.float64()),
                                              pa.array((p >= params.threshold).astype(np.int32), pa.int32())],
                                             names=["id", "held_out", "score", "predicted"])

    return rows.mapInArrow(score, "id bigint, held_out boolean, score double, predicted int").withColumnRenamed("id", id_col)


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every text in the whole ``documents`` table."""
    return document_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
