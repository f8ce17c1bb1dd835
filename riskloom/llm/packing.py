"""Packing documents into training sequences with a controlled source mixture.

Every source is a queue of documents. Deficit round-robin serves the queues: in
each round, one per window, a source earns its share of the window's tokens and
sends its next document once it has earned enough for it; what it has not spent
is carried on. A document therefore leaves in the round in which the tokens
earned reach its end in the queue, which needs no queue at all: running token
counts per source give the round, and running counts over the rounds give each
document's place in the token stream. Both are sums per block joined with sums
within blocks, so deficits carry across windows and partitions, no task holds a
whole source, and the stream has no gaps.

The stream is cut every ``length`` tokens. The rest at its end is cut into
powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.running import TASK_BITS, running_start
from riskloom.llm.tables import settle

# The split pattern and the one special token of the vocabulary file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@dataclass(frozen=True)
class PackingParams:
    """``proportions``: target share per source, each above 0; without it,
    every source's own share of all tokens, so that all queues end together.
    ``slow_vocabulary``: the same vocabulary as a tokenizer file, for texts that
    the fast encoder refuses, such as a million spaces in a row."""

    length: int = 1024
    end_id: int = 0
    vocabulary: str = field(default_factory=lambda: os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken"))
    slow_vocabulary: str = field(default_factory=lambda: os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json"))
    proportions: dict[str, float] | None = None
    rounds_per_block: int = 1 << 14


def load_encoding(path: str):
    """The byte-level vocabulary at ``path`` (base64 token and rank per line)."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encoder(params: PackingParams) -> Callable[[str], np.ndarray]:
    """Turns any text into its token ids."""
    fast, slow = load_encoding(params.vocabulary), []

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all").astype(np.uint16)
        except ValueError:  # its pattern search runs out of stack on very long white space
            if not slow:
                from tokenizers import Tokenizer

                slow.append(Tokenizer.from_file(params.slow_vocabulary))
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint16)

    return encode


def tokenized(docs: DataFrame, params: PackingParams) -> DataFrame:
    """(row, id, source, n, ids) of docs (id, source, text); ids as 16-bit numbers, the end id included."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(params)
        end = np.array([params.end_id], np.uint16)
        for batch in batches:
            ids = [np.append(encode_text(t.as_py() or ""), end) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), batch.column("source"),
                 pa.array([x.size for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["row", "id", "source", "n", "ids"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "id", F.coalesce("source", F.lit("")).alias("source"),
                       "text").mapInArrow(encode, "row bigint, id bigint, source string, n bigint, ids binary")


def stream_places(lengths: DataFrame, params: PackingParams) -> DataFrame:
    """(row, place): where each document of lengths (row, source, n) starts in the token stream."""
    queued = running_start(lengths.withColumn("task", F.shiftright("row", TASK_BITS)), ["source"], "task", ["row"], "queued")
    totals = lengths.groupBy("source").agg(F.sum("n").alias("all_tokens"))
    if params.proportions is None:
        whole = totals.agg(F.sum("all_tokens")).first()[0] or 1
        share = totals.select("source", (F.col("all_tokens") / F.lit(float(whole))).alias("share"))
    else:
        rows = [(name, value / sum(params.proportions.values())) for name, value in params.proportions.items()]
        share = totals.select("source").join(lengths.sparkSession.createDataFrame(rows, "source string, share double"), "source", "left")
        share = share.withColumn("share", F.coalesce("share", F.lit(min(value for _, value in rows))))
    served = queued.join(share, "source").withColumn(
        "round", F.ceil((F.col("queued") + F.col("n")) / (F.col("share") * params.length)).cast("bigint"))
    served = settle(served.select("row", "source", "n", "round", F.floor(F.col("round") / params.rounds_per_block).alias("block"))
                    .withColumn("all", F.lit(0)), "rounds")
    return running_start(served, ["all"], "block", ["round", "source", "row"], "place").select("row", "place")


def sequence_ends(total: int, length: int) -> list[int]:
    """Where the sequences after the last full one end: powers of two, largest first."""
    ends, at = [], total - total % length
    for bit in reversed(range(length.bit_length())):
        if (total % length) >> bit & 1:
            ends.append(at := at + (1 << bit))
    return ends


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
           params: PackingParams = PackingParams()) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` and ``length`` give the piece in the document's ids, ``ids`` are
    its token ids and ``ids_crc32`` their checksum as little-endian 32-bit
    numbers, ``doc_tokens`` counts the document's ids with the end id,
    ``sequence_id`` and ``offset`` give its place. A null or empty text is its
    end id alone; a null source is a queue of its own. Repeated rows are packed
    each by itself. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                       F.col(source_col).cast("string").alias("source"))
    tokens = settle(tokenized(docs, params), "tokens")
    total = tokens.agg(F.sum("n")).first()[0] or 0
    ends = np.array([total - total % params.length, *sequence_ends(total, params.length)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = int(ends[0])
        for batch in batches:
            pieces: list[tuple] = []
            for doc, place, raw in zip(*(batch.column(c).to_pylist() for c in ("id", "place", "ids"))):
                ids, start = np.frombuffer(raw, np.uint16), 0
                while start < ids.size:
                    at = place + start
                    if at < full:
                        sequence, begin = divmod(at, params.length)
                        begin, end = at - begin, at - begin + params.length
                    else:
                        k = int(np.searchsorted(ends, at, "right"))
                        sequence, begin, end = full // params.length + k - 1, int(ends[k - 1]), int(ends[k])
                    part = ids[start:start + end - at].astype("<u4")
                    pieces.append((doc, start, part.size, zlib.crc32(part.tobytes()), ids.size, sequence, at - begin, part.view(np.int32)))
                    start += part.size
                if len(pieces) > 4096:
                    yield _pieces(pieces)
                    pieces = []
            yield _pieces(pieces)

    # One place per document: the table grows with the corpus, so it is never broadcast.
    places = stream_places(tokens.select("row", "source", "n"), params).hint("merge")
    placed = tokens.select("row", "id", "ids").join(places, "row")
    return placed.select("id", "place", "ids").mapInArrow(cut, PIECE).withColumnRenamed("doc_id", id_col)


PIECE = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
         "ids array<int>")
_TYPES = [pa.int64()] * 7 + [pa.list_(pa.int32())]
_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_NAMES)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, _TYPES)], names=_NAMES)


def packed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the whole ``documents`` table goes; the ids themselves are left out."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet")).drop("ids")


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences' pieces with their token ids."""
    return packed(docs)
