"""Byte-level BPE over whole texts, with long texts encoded in overlapping chunks.

Short texts are encoded as they are. A long text is read in chunks that overlap. Every chunk is
split into pre-tokens on its own, starting anywhere, even inside a word. Where a pre-token starts
depends only on where the one before ended, so from the first boundary that two neighbouring
chunks share in their overlap they agree on all that follows: the text is cut there, and the pieces
are encoded in parallel and joined again. Neighbours without a shared boundary stay one piece.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.llm.tables import once_per_process, read_table, saved

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of a chunk, and of the text that it shares with the next one.
CHUNK, OVERLAP = 1 << 15, 1 << 9


class Vocabulary:
    """The tokens of a rank file, given as its bytes."""

    def __init__(self, data: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        # Every id as it stands in a digest.
        self.names = [str(i) for i in range(max(ranks.values(), default=-1) + 1)]


def _vocabulary(spark: SparkSession, path: str) -> Callable[[], Vocabulary]:
    with open(path, "rb") as file:
        return once_per_process(spark, Vocabulary, file.read())


def id_lists(rows: list[list[int]]) -> pa.ListArray:
    """An Arrow column of id lists."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1])))


def boundaries(text: str, start: int) -> list[int]:
    """Where the pre-tokens of ``text`` begin, shifted by ``start``; its end is no boundary."""
    return [start + m.start() for m in regex.finditer(PATTERN, text)]


def cuts(chunks: list[tuple[list[int], list[int]]]) -> list[int]:
    """Where to cut a text whose chunks, in order, have these (head, tail) boundaries.

    ``head`` are a chunk's boundaries in the overlap with the chunk before, ``tail`` those in the
    overlap with the next. A chunk's tail counts only behind the point where it joined the text.
    """
    found = [0]
    for (_, tail), (head, _) in zip(chunks, chunks[1:], strict=False):
        shared = set(tail) & {b for b in head if b > found[-1]}
        if not shared:
            # The next chunk isn't known to be in step, so nothing can be cut after it either.
            break
        found.append(min(shared))
    return found


def _encoded(df: DataFrame, keys: str, vocabulary: Callable[[], Vocabulary]) -> DataFrame:
    """``df(*keys, text)`` with ``ids`` in place of the text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary().encoding
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                ids = [encoding.encode_ordinary(t or "") for t in part.column(part.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], id_lists(ids)], [*part.schema.names[:-1], "ids"])

    return df.mapInArrow(encode, f"{keys}, ids array<int>")


def _pieces(long: DataFrame) -> DataFrame:
    """``(row, piece, text)``: the texts of ``long(row, text)`` cut where neighbouring chunks agree."""
    windows = long.select("row", F.expr(f"posexplode(sequence(0, length(text) - 1, {CHUNK}))").alias("chunk", "start"), "text")
    windows = windows.select("row", "chunk", "start", F.expr(f"substring(text, start + 1, {CHUNK + OVERLAP})").alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for start, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist(), strict=True):
                # What follows the window could still change its last pre-tokens.
                sure = start + len(text) - OVERLAP // 4 if len(text) == CHUNK + OVERLAP else start + len(text)
                found = [b for b in boundaries(text, start) if b < sure]
                heads.append([b for b in found if b < start + OVERLAP])
                tails.append([b for b in found if b >= start + CHUNK])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["chunk"], id_lists(heads), id_lists(tails)], ["row", "chunk", "head", "tail"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, chunks in zip(*(batch[c].to_pylist() for c in ("row", "text", "chunks")), strict=True):
                at = [*cuts([(c["head"], c["tail"]) for c in chunks]), len(text)]
                texts = [text[a:b] for a, b in zip(at, at[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(texts), pa.int64()), pa.array(range(len(texts)), pa.int32()), pa.array(texts, pa.string())],
                    ["row", "piece", "text"])

    chunks = (
        windows.repartition("row", "chunk")
        .mapInArrow(split, "row long, chunk int, head array<int>, tail array<int>")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("chunk", "head", "tail"))).alias("chunks"))
    )
    return long.select("row", "text").join(chunks, "row").mapInArrow(cut, "row long, piece int, text string")


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``, as without special tokens.

    Whole texts are encoded; a null or empty text has no ids. Other columns are ignored, and rows
    that repeat an id, or have none, are encoded each for itself.
    """
    vocabulary = _vocabulary(docs.sparkSession, ranks_path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    short = _encoded(texts.filter(F.length("text") <= CHUNK), "doc_id long", vocabulary)
    long = saved(texts.filter(F.length("text") > CHUNK).withColumn("row", F.monotonically_increasing_id()), "long_texts")
    joined = (
        _encoded(_pieces(long).repartition("row", "piece"), "row long, piece int", vocabulary)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    )
    return short.union(long.select("row", "doc_id").join(joined, "row").select("doc_id", F.flatten("pieces.ids").alias("ids")))


def decode_ids(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, data)``: the bytes that the ids of ``tokens(doc_id, ids)`` stand for."""
    vocabulary = _vocabulary(tokens.sparkSession, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary().encoding
        for batch in batches:
            data = [encoding.decode_bytes(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(data, pa.binary())], ["doc_id", "data"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, data binary")


def decoded(spark: SparkSession, ranks_path: str) -> Callable[[str], Column]:
    """A function of a column of id lists that gives the bytes they stand for, as in :func:`decode_ids`."""
    vocabulary = _vocabulary(spark, ranks_path)

    def decode(lists: pa.Array) -> pa.Array:
        return pa.array((vocabulary().encoding.decode_bytes(ids.as_py() or []) for ids in lists), pa.binary())

    return F.arrow_udf(decode, "binary")


def token_digests(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Per row of ``tokens``: number of ids, and SHA-256 of the ids as text and of the decoded bytes."""
    vocabulary = _vocabulary(tokens.sparkSession, ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, names = vocabulary().encoding, vocabulary().names
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for ids in batch["ids"]:
                ids = ids.values.to_numpy().tolist()
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(encoding.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every whole document encoded by the multilingual ranks and decoded again, as digests."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(encode_texts(read_table(spark, folder, "documents"), path), path)
