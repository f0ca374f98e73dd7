"""Token counts of whole texts, with merges run only for words that aren't one token.

Which strings of the vocabulary encode alone as one token is found out once, before any text is read:
merges don't reach every string of a vocabulary. A text is split as the tokenizer would split it; each
piece among those strings counts one, and only the rest goes through the merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from epistrata.llm.tables import once_per_process, read_table
from epistrata.llm.token_files import LATIN, NOT_LATIN, UNSURE, WORD

# Words besides the whole tokens whose counts a process keeps.
CACHED_WORDS = 500_000
# Tokens that fit into the context of the model to be trained.
CONTEXT_TOKENS = 1024


def load_tokenizer(config: str) -> Tokenizer:
    """The tokenizer of a JSON configuration, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(config)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(config: str) -> list[str]:
    """The strings of the vocabulary that the tokenizer encodes, alone, as one token; no special tokens."""
    tokenizer = load_tokenizer(config)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    texts = {tokenizer.decode([i], skip_special_tokens=False) for i in tokenizer.get_vocab(with_added_tokens=False).values()}
    # Parts of a character don't decode to text; a replacement character may stand for one.
    texts = [t for t in texts - special if t and "�" not in t]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return sorted(t for t, e in zip(texts, encoded, strict=True) if len(e.ids) == 1)


class TokenCounter:
    """Counts the tokens of texts, given a tokenizer's JSON and its :func:`whole_tokens`."""

    def __init__(self, data: tuple[str, list[str]]):
        config, self.whole = data
        self.tokenizer = load_tokenizer(config)
        self.model, self.letters = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.known = dict.fromkeys(self.whole, 1)
        parts = json.loads(config)
        split = parts["pre_tokenizer"] or {}
        self.splits = not parts["normalizer"] and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or "(?!)")

    def count(self, text: str) -> int:
        """The tokens of a text, as many as the tokenizer gives for the whole text."""
        if not self.splits or UNSURE.search(text) or self.special.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self.known) > len(self.whole) + CACHED_WORDS:
            self.known = dict.fromkeys(self.whole, 1)
        known, latin = self.known, not NOT_LATIN.search(text)
        words = (LATIN if latin else WORD).findall(text)
        for word in set(words).difference(known):
            if latin:
                known[word] = len(self.model.tokenize(self.letters(word)[0][0]))
            else:
                # Such a word may hold several of the tokenizer's own pieces.
                known[word] = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return sum(map(known.__getitem__, words))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    Counts what the tokenizer gives for the whole text without adding special tokens; names of special
    tokens inside a text are read as such, as is its default. ``n_bytes`` is the length in UTF-8. Null and
    empty texts have 0 of both. Other columns are ignored; rows that repeat an id, or have none, are counted
    each for itself.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        config = file.read()
    counter = once_per_process(docs.sparkSession, TokenCounter, (config, whole_tokens(config)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [counter().count(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the model's context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
