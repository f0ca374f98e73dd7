"""Token ids in ORC files: sorted by document, pruned by row indexes and Bloom filters.

ORC run-length encodes the integers, keeps minimum and maximum of every row group and a Bloom
filter of the document ids, so a reader fetches single documents without scanning a file, and
separate tasks read separate stripes.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epistrata.llm.tables import once_per_process, read_table
from epistrata.session import new_work_dir

# Latin text splits into the tokenizer's own pre-tokens. In other text Python's character classes may
# differ from the tokenizer's, so it splits only before white space, which no pre-token spans. Some
# control characters are white space to Python alone; a text that has them stays whole.
LATIN = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
NOT_LATIN, WORD, UNSURE = re.compile("[^\x00-\u024f\u2010-\u2027]|[²³¹¼½¾]"), re.compile(r"\s*\S+|\s+"), re.compile("[\x1c-\x1f]")
FILE_COLUMNS = "part int, part_start long, doc_id long, n_ids int, ids array<int>"
# Words whose ids a process keeps.
CACHED_WORDS = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in visible else next(others)) for b in range(256)}


class WordEncoder:
    """A tokenizer, given as its JSON, that looks up the ids of words it has met."""

    def __init__(self, json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known, self.letters = Tokenizer.from_str(json), {}, _byte_letters()
        # The names of special tokens are ordinary text where a document holds them.
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers, exactly as the tokenizer gives them for the whole text."""
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        known = self.known
        whole = UNSURE.search(text)
        latin = not whole and not NOT_LATIN.search(text)
        words = [text] if whole else (LATIN if latin else WORD).findall(text)
        for word in set(words).difference(known):
            if latin:
                # A pre-token goes straight to the tokenizer's model.
                ids = [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            known[word] = pack(f"={len(ids)}i", *ids)
        return b"".join(map(known.__getitem__, words))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode ``docs(doc_id, text)`` into ORC files under ``path``, in ascending order of ``doc_id``.

    Every document, empty and null texts too, ends in ``end_id``. Rows that repeat an id follow each
    other, ordered by text; rows without an id come first. ``part`` numbers the files in order and
    ``part_start`` counts the ids before a document in its file, ``n_ids`` its own.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        encoder = once_per_process(docs.sparkSession, WordEncoder, f.read())

    end = pack("=i", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                rows = batch.slice(k, 512)
                ids = [encoder().encode(t or "") + end for t in rows["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ids), pa.int32()), pa.array(start + ends[:-1], pa.int64()), rows["doc_id"], pa.array(np.diff(ends), pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))],
                    ["part", "part_start", "doc_id", "n_ids", "ids"])
                start += int(ends[-1])

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, FILE_COLUMNS)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", "1000")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents written to ``path``; with ``doc_ids`` only these, found by the files' indexes."""
    files = spark.read.schema(FILE_COLUMNS).orc(path)
    return files if doc_ids is None else files.filter(F.col("doc_id").isin(doc_ids))


def token_file_index(files: DataFrame) -> DataFrame:
    """Per document of the files: ``start`` in the sequence of all ids, their number and CRC-32."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.asarray(x.values, "<u4") for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("part", "part_start", "doc_id")), pa.array(map(len, lists), pa.int64()),
                 pa.array((zlib.crc32(x.tobytes()) for x in lists), pa.int64())],
                ["part", "part_start", "doc_id", "n_tokens", "ids_crc32"])

    rows = files.mapInArrow(check, "part int, part_start long, doc_id long, n_tokens long, ids_crc32 long")
    # One row for each file: its size, then the ids in all files before it.
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return rows.join(before, "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents as ORC files and return what the files hold per document."""
    path = new_work_dir(spark, "token_files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer)
    return token_file_index(read_token_files(spark, path))
