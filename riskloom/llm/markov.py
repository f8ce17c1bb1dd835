"""Likelihood of texts under a hidden Markov language model.

Tokens are words and one end per text. Frequent words are symbols of their own;
every other word belongs to a class given by its last letters, and has its
smoothed share of that class. A text's probability is the exact sum over all
state paths of its symbols, by the scaled forward recursion, times the shares
of its words in their classes. The states are trained by Baum-Welch: every
pass computes expected counts on all training texts, in the tasks that hold
them, and adds them up.

Word counts cover the whole training corpus. The most frequent words, at most
``known_words``, travel with the tasks; the many rare ones are counted and
looked up by joins, which their removal from the hot words keeps even.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.language import held_out
from riskloom.llm.tables import settle
from riskloom.llm.text import BYTE_CODES, hash_words, mix, random_words, utf8_slices, word_starts

END = random_words(1, 41)  # stands for the end of a text, as a word hash
SMOOTHING = 0.1


@dataclass(frozen=True)
class MarkovParams:
    """``known_words`` bounds the words sent to the tasks, ``symbols`` those with a
    probability of their own per state. About ``warm_texts`` texts of at most
    ``warm_tokens`` tokens give the first pass its starting values; ``passes``
    then run over all texts."""

    states: int = 8
    symbols: int = 8_000
    classes: int = 256
    known_words: int = 200_000
    warm_texts: int = 1_500
    warm_tokens: int = 10_000
    warm_passes: int = 25
    passes: int = 4
    seed: int = 42


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the known words with their counts; ``symbol`` is a word's own
    symbol or -1. ``tokens`` and ``types`` count the training corpus, ``class_tokens``
    and ``class_types`` what lies in each class."""

    words: np.ndarray
    counts: np.ndarray
    symbol: np.ndarray
    tokens: int
    types: int
    class_tokens: np.ndarray
    class_types: np.ndarray

    def class_share(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        return (counts + SMOOTHING) / (self.class_tokens[classes] + SMOOTHING * (self.class_types[classes] + 1))


def tokens(data: np.ndarray, offsets: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes and classes of a slice with an end after every text, and the texts' offsets."""
    words, bounds = hash_words(data, offsets)
    starts = word_starts(data, offsets)
    inside = np.append(BYTE_CODES[data] != 0, False)
    limits = np.append(starts[1:], data.size) if starts.size else starts
    # The last byte of a word lies before the first gap after its start.
    gaps = np.flatnonzero(~inside)
    last = np.minimum(gaps[np.searchsorted(gaps, starts)], limits) - 1
    codes = np.append(BYTE_CODES[data], np.uint64(0))
    ending = sum((codes[np.maximum(last - k, starts)] * random_words(3, 42)[k] for k in range(3)), np.zeros(starts.size, np.uint64))
    kinds = (mix(ending) % np.uint64(classes)).astype(np.int32)
    return np.insert(words, bounds[1:], END[0]), np.insert(kinds, bounds[1:], 0), bounds + np.arange(len(bounds))


def word_counts(texts: DataFrame, params: MarkovParams) -> DataFrame:
    """(word, kind, n) over the training texts (text), combined per batch before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens(data, offsets, params.classes)[:2] for _, data, offsets in utf8_slices(batch.column("text"))]
            if parts:
                words, first, n = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
                kinds = np.concatenate([p[1] for p in parts])[first]
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(kinds), pa.array(n)], names=["word", "kind", "n"])

    return texts.mapInArrow(count, "word bigint, kind int, n bigint").groupBy("word").agg(F.max("kind").alias("kind"), F.sum("n").alias("n"))


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach, in steps of an eighth."""
    step = F.floor(F.log2(F.col("n").cast("double")) * 8)
    held = 0
    least = 1
    for r in sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).collect(),
                    key=lambda r: -r["step"]):
        held += r["words"]
        if held > most:
            return least + (least == 1)
        least = r["least"]
    return 1


def build_vocabulary(counts: DataFrame, params: MarkovParams) -> tuple[Vocabulary, int]:
    """The known words of counts (word, kind, n), and the least count of a known word."""
    end = int(END.view(np.int64)[0])
    least = max(1, _least_count(counts, params.known_words))
    known = sorted(tuple(r) for r in counts.where((F.col("n") >= least) | (F.col("word") == end)).select("word", "kind", "n").collect())
    words, kinds, n = (np.array([r[k] for r in known], np.int64) for k in range(3))
    order = np.argsort(words.view(np.uint64))
    words, kinds, n = words[order].view(np.uint64), kinds[order], n[order]
    symbol = np.full(len(n), -1, np.int32)
    own = sorted(range(len(n)), key=lambda k: (words[k] != END[0], -n[k], words[k]))[:params.symbols]
    symbol[own] = np.arange(len(own))
    tokens_of, types_of = np.zeros(params.classes), np.zeros(params.classes)
    for r in counts.groupBy("kind").agg(F.sum("n"), F.count(F.lit(1))).collect():
        tokens_of[r[0]], types_of[r[0]] = r[1], r[2]
    total, types = int(tokens_of.sum()), int(types_of.sum())
    np.subtract.at(tokens_of, kinds[own], n[own])
    np.subtract.at(types_of, kinds[own], 1)
    return Vocabulary(words, n, symbol, total, types, tokens_of, types_of), least


ENCODED = ("row bigint, id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, shares double, "
           "symbols binary, rare array<bigint>, rare_kinds array<int>")


def encoded(docs: DataFrame, vocabulary: Vocabulary, params: MarkovParams) -> DataFrame:
    """Symbols of docs (row, id, held_out, text), and what the known words add to both scores; rare words are left to a join."""
    v = vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch.column("text")):
                words, kinds, bounds = tokens(data, offsets, params.classes)
                at = np.minimum(np.searchsorted(v.words, words), max(0, len(v.words) - 1))
                known = v.words[at] == words if len(v.words) else np.zeros(words.size, bool)
                counts = np.where(known, v.counts[at], 0) if len(v.words) else np.zeros(words.size)
                own = np.where(known, v.symbol[at], -1) if len(v.words) else np.full(words.size, -1)
                symbols = np.where(own >= 0, own, params.symbols + kinds).astype(np.uint16)
                base = np.where(known, np.log10((counts + SMOOTHING) / (v.tokens + SMOOTHING * (v.types + 1))), 0)
                shares = np.where(known & (own < 0), np.log10(v.class_share(counts, kinds)), 0)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (known.astype(np.int64), base, shares)]
                rows = range(len(offsets) - 1)
                rare = [np.flatnonzero(~known[bounds[k]:bounds[k + 1]]) + bounds[k] for k in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(first, len(rows)) for c in ("row", "id", "held_out")]
                    + [pa.array(np.diff(bounds)), *map(pa.array, sums),
                       pa.array([symbols[bounds[k]:bounds[k + 1]].tobytes() for k in rows], pa.binary()),
                       pa.array([words[r].view(np.int64) for r in rare], pa.list_(pa.int64())),
                       pa.array([kinds[r] for r in rare], pa.list_(pa.int32()))],
                    names=[c.split()[0] for c in ENCODED.split(", ")])

    return docs.mapInArrow(encode, ENCODED)


@dataclass
class HiddenMarkov:
    """``start`` (states), ``moves`` (states x states) and ``emits`` (symbols x states) as probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def _forward(self, symbols: np.ndarray, alive: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Emissions, scaled forward states and scales of symbols (time x texts) that follow ``state``."""
        emits = self.emits[symbols]
        emits[~alive] = 1.0
        forward, scale = np.empty_like(emits), np.empty((*alive.shape, 1))
        for t in range(len(symbols)):
            state = (forward[t - 1] @ self.moves if t else state) * emits[t]
            scale[t] = state.sum(1, keepdims=True) + 1e-300
            forward[t] = state / scale[t]
        return emits, forward, scale

    def expected_counts(self, texts: list[np.ndarray], cells: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of whole texts: first states, moves between states, symbols per state.

        All texts run side by side, in blocks of about ``cells`` symbols. Only the
        states between blocks are kept; the backward recursion computes each
        block's forward states again, so memory does not grow with a text's states.
        """
        texts = sorted((t for t in texts if t.size), key=lambda t: -t.size)
        start, moves, used = np.zeros_like(self.start), np.zeros_like(self.moves), np.zeros_like(self.emits)
        if not texts:
            return start, moves, used
        sizes = np.array([t.size for t in texts])
        flat, firsts = np.concatenate(texts), np.concatenate(([0], np.cumsum(sizes)[:-1]))

        def block(at: int, width: int, live: int) -> tuple[np.ndarray, np.ndarray]:
            times = at + np.arange(width)[:, None]
            alive = times < sizes[None, :live]
            return flat[np.where(alive, firsts[:live] + times, 0)], alive

        entered, at, state = [], 0, np.tile(self.start, (len(texts), 1))
        while at < sizes[0]:
            live = int(np.searchsorted(-sizes, -at, "left"))
            width = min(max(1, cells // live), int(sizes[0]) - at)
            entered.append((at, width, state[:live]))
            at += width
            if at < sizes[0]:
                state = self._forward(*block(*entered[-1][:2], live), state[:live])[1][-1] @ self.moves

        ahead = np.empty((0, len(self.start)))  # what the symbols after a block say of the states entering the next one
        for at, width, state in reversed(entered):
            symbols, alive = block(at, width, len(state))
            emits, forward, scale = self._forward(symbols, alive, state)
            posterior, back = np.empty_like(emits), np.ones_like(state)
            for t in range(width - 1, -1, -1):
                moves += forward[t, :len(ahead)].T @ ahead
                back[:len(ahead)] = ahead @ self.moves.T
                posterior[t] = forward[t] * back
                live = int(alive[t].sum())
                ahead = emits[t, :live] * back[:live] / scale[t, :live]
            seen, weight = symbols[alive], posterior[alive]
            used += np.stack([np.bincount(seen, weight[:, k], len(used)) for k in range(len(self.start))], axis=1)
        return posterior[0].sum(0), moves * self.moves, used

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of every text's symbols; longest texts run on as others end."""
        order = np.array(sorted(range(len(texts)), key=lambda k: -texts[k].size), int)
        sizes = np.array([texts[k].size for k in order])
        flat = np.concatenate([texts[k] for k in order]) if len(order) else np.empty(0, np.uint16)
        firsts = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(int)
        total, state = np.zeros(len(order)), np.tile(self.start, (len(order), 1))
        for t in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes, -t, "left"))
            state = (state[:live] @ self.moves if t else state) * self.emits[flat[firsts[:live] + t]]
            scale = state.sum(1)
            total[:live] += np.log10(scale)
            state /= scale[:, None]
        out = np.empty(len(order))
        out[order] = total
        return out


def normalised(start: np.ndarray, moves: np.ndarray, used: np.ndarray, prior: np.ndarray) -> HiddenMarkov:
    """Probabilities from counts; every state keeps a little of the corpus-wide symbol shares ``prior``."""
    emits = used + prior[:, None] * (1 + 0.002 * used.sum(0))
    return HiddenMarkov((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True), emits / emits.sum(0))


def train(symbols: DataFrame, rows: int, params: MarkovParams) -> HiddenMarkov:
    """Fit the model on symbols (row, symbols) of ``rows`` training texts."""
    size, k = params.symbols + params.classes, params.states
    share = (F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < int(min(1.0, params.warm_texts / max(1, rows)) * (1 << 30))) & (
        F.octet_length("symbols") <= 2 * params.warm_tokens)
    warm = [np.frombuffer(r["symbols"], np.uint16) for r in sorted(symbols.where(share).collect())]
    prior = np.bincount(np.concatenate(warm), minlength=size) + 0.01 if warm else np.ones(size)
    prior = prior / prior.sum()
    random = np.random.Generator(np.random.PCG64(params.seed))
    used = np.zeros((size, k))
    for text in warm:  # every state starts from the symbols of its own random texts
        used[:, random.integers(k)] += np.bincount(text, minlength=size)
    model = normalised(np.zeros(k), np.eye(k) * 50, used, prior)
    for _ in range(params.warm_passes if warm else 0):
        model = normalised(*model.expected_counts(warm), prior)

    columns = [f"s{i}" for i in range(k)]
    for _ in range(params.passes if rows else 0):
        def expect(batches: Iterator[pa.RecordBatch], model: HiddenMarkov = model) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros_like(model.start), np.zeros_like(model.moves), np.zeros_like(model.emits)]
            for batch in batches:
                texts = [np.frombuffer(x.as_py(), np.uint16) for x in batch.column("symbols")]
                for total, part in zip(sums, model.expected_counts(texts)):
                    total += part
            table = np.vstack([sums[0][None], sums[1], sums[2]])
            slots = np.flatnonzero(table.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), *(pa.array(table[slots, i]) for i in range(table.shape[1]))],
                                             names=["slot", *columns])

        counted = symbols.select("symbols").mapInArrow(expect, "slot bigint, " + ", ".join(f"{c} double" for c in columns))
        table = np.zeros((1 + k + size, k))
        for r in counted.groupBy("slot").agg(*[F.sum(c).alias(c) for c in columns]).collect():
            table[r["slot"]] = r[1:]
        prior = table[1 + k:].sum(1) + 0.01
        model = normalised(table[0], table[1:1 + k], table[1 + k:], prior / prior.sum())
    return model


def text_likelihoods(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", params: MarkovParams = MarkovParams()) -> DataFrame:
    """One row per document: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Learns from documents that are not held out (a tenth of the ids is).
    ``score`` is the log10 probability of the whole text, ``base_score`` that
    under smoothed word frequencies alone. A null or empty text is its end
    alone; without training texts all words are equally unlikely. Repeated rows
    count and are scored each. Other columns are not read.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"),
                       held_out(id_col, 10, 0).alias("held_out"), F.col(text_col).alias("text"))
    counts = settle(word_counts(docs.where("not held_out").select("text"), params), "word-counts")
    vocabulary, least = build_vocabulary(counts, params)
    texts = settle(encoded(docs, vocabulary, params), "symbols")
    training = texts.where("not held_out").select("row", "symbols")
    model = train(training, training.count(), params)

    rare = texts.select("row", F.explode(F.arrays_zip("rare", "rare_kinds")).alias("w")).select(
        "row", F.col("w.rare").alias("word"), F.col("w.rare_kinds").alias("kind"))
    n = F.coalesce("n", F.lit(0))
    of_class = lambda values: F.array(*[F.lit(float(x)) for x in values])[F.col("kind")]
    held = rare.groupBy("row", "word", "kind").agg(F.count(F.lit(1)).alias("times")).join(
        counts.where(F.col("n") < least).select("word", "n"), "word", "left")
    added = held.groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((n + SMOOTHING) / (vocabulary.tokens + SMOOTHING * (vocabulary.types + 1)))).alias("more_base"),
        F.sum(F.col("times") * F.log10((n + SMOOTHING) / (of_class(vocabulary.class_tokens) + SMOOTHING * (
            of_class(vocabulary.class_types) + 1)))).alias("more_shares"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likelihood = model.log10_likelihood([np.frombuffer(x.as_py(), np.uint16) for x in batch.column("symbols")])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(likelihood, pa.float64())], names=[*batch.schema.names[:-1], "paths"])

    columns = "row bigint, id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, shares double"
    scored = texts.select(*[c.split()[0] for c in columns.split(", ")], "symbols").mapInArrow(score, columns + ", paths double")
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.join(added, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", plus("n_known", "more_known").alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"), plus("base", "more_base").alias("base_score"),
        (F.col("paths") + plus("shares", "more_shares")).alias("score"))


def text_likelihoods_job(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every text in the whole ``documents`` table."""
    return text_likelihoods(spark.read.parquet(f"{folder}/documents.parquet"))
