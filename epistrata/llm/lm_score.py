"""Probability of whole texts under a lattice of subwords that sums over all segmentations.

The pieces come from an existing vocabulary, whose order gives their first weights; these are then
re-estimated on every distinct word of the training texts. A word's probability is the sum over all
ways to write it in pieces, found by a forward recursion in log space. A word seen in training is
one more arc of its own lattice, from start to end, weighed by its count less a discount; what the
discounts leave is the share of the pieces. Pieces that begin a word are marked, so no segmentation
crosses words, and a text's probability is the product over its words and its end.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from epistrata.llm.tables import once_per_process, read_table, saved

MARK = "▁"
# Most frequent training words that every executor holds; the others are joined.
FREQUENT_WORDS = 200_000
# Distinct words that a task counts before it passes them on.
CACHED_WORDS = 500_000
# Taken off each word's count, and given to new words.
DISCOUNT = 0.75
LOG10 = log(10)
# What the 256 bytes are called among the pieces, and the log weight of one that has none.
BYTES = [f"<{b}>" for b in range(256)]
IMPOSSIBLE = -1e3
# A piece's hash is the sum of its characters times these.
POWERS = [pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(64)]
# Characters of words whose pieces are held at a time.
BLOCK_LETTERS = 100_000


def initial_weights(model_path: str) -> dict[str, float]:
    """Natural log weights of a vocabulary's pieces, falling with their rank, and of the 256 bytes."""
    pieces = SentencePieceProcessor(model_file=model_path)
    ranked = {pieces.id_to_piece(i): 1 - pieces.get_score(i) for i in range(pieces.get_piece_size())
              if not pieces.is_control(i) and not pieces.is_unknown(i) and not pieces.is_byte(i) and pieces.get_score(i) > -1e8}
    raw = {p: 1 / (100 + rank) for p, rank in ranked.items()} | dict.fromkeys(BYTES, 1e-6)
    total = sum(raw.values())
    return {p: log(x / total) for p, x in raw.items()}


class Lattice:
    """Probabilities of words under piece weights, found for many words at a time.

    The pieces within all words are looked up by a 64-bit hash. The recursions then go through the
    words side by side, one character at a time.
    """

    def __init__(self, weights: dict[str, float]):
        pieces = [p for p in weights if p not in BYTES]
        hashes = np.array([sum((ord(c) + 1) * POWERS[k] for k, c in enumerate(p)) % 2**64 for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.longest = hashes[order], max(map(len, pieces))
        self.names = [pieces[k] for k in order] + BYTES
        self.weights = np.array([weights.get(p, IMPOSSIBLE) for p in self.names])

    def _pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The pieces that end at each character of the marked words, by their length.

        Returns their numbers, the weights by number, the length of each word, and the characters
        that have no piece of their own. These are spelled in bytes and numbered after the pieces.
        """
        text = "".join([MARK + w for w in words])
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        found = np.full((len(codes), self.longest), -1, np.int32)
        hashes, letters = np.zeros(len(codes), np.uint64), codes.astype(np.uint64) + np.uint64(1)
        for k in range(min(self.longest, int(lengths.max()))):
            hashes = hashes[: len(codes) - k] + letters[k:] * np.uint64(POWERS[k])
            inside = np.flatnonzero(place[k:] >= k)
            at = np.minimum(np.searchsorted(self.hashes, hashes[inside]), len(self.hashes) - 1)
            known = self.hashes[at] == hashes[inside]
            found[inside[known] + k, k] = at[known]
        alone = np.flatnonzero(found[:, 0] < 0)
        spelled, number = np.unique(codes[alone], return_inverse=True)
        found[alone, 0] = len(self.names) + number
        of_bytes = self.weights[len(self.hashes):]
        by_byte = [of_bytes[list(chr(c).encode())].sum() for c in spelled]
        return found, np.concatenate([self.weights, by_byte, [-np.inf]]), lengths, spelled

    def _steps(self, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each place in the words: characters there, positions after them, and those their pieces start from."""
        order = np.argsort(-lengths, kind="stable")
        starts, falling = (np.cumsum(lengths) - lengths)[order], -lengths[order]
        for place in range(int(lengths.max())):
            here = np.searchsorted(falling, -place, "left")
            at = starts[:here] + place
            # Each word has one position more than it has characters.
            after = at + order[:here] + 1
            yield at, after, after[:, None] - np.arange(1, min(place + 1, self.longest) + 1)

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log of the summed probability of all ways to write each word."""
        parts = [self._forward(*self._pieces(block)[:3]) for block in blocks(words)]
        return np.concatenate([reach[ends] for reach, ends in parts]) if parts else np.empty(0)

    def _forward(self, found: np.ndarray, weights: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log of the summed probability of all ways to reach each position, and the words' last positions."""
        reach = np.zeros(len(found) + len(lengths))
        for at, after, before in self._steps(lengths):
            ways = reach[before] + weights[found[at, : before.shape[1]]]
            top = ways.max(axis=1)
            reach[after] = top + np.log(np.exp(ways - top[:, None]).sum(axis=1))
        return reach, np.cumsum(lengths + 1) - 1

    def expected_uses(self, words: list[str]) -> np.ndarray:
        """How often the words are expected to use each of ``names``."""
        uses = np.zeros(len(self.names))
        for block in blocks(words):
            found, weights, lengths, spelled = self._pieces(block)
            reach, ends = self._forward(found, weights, lengths)
            share = np.zeros(len(reach))
            share[ends] = 1.0
            in_block = np.zeros(len(weights))
            for at, after, before in reversed(list(self._steps(lengths))):
                pieces = found[at, : before.shape[1]]
                part = share[after, None] * np.exp(reach[before] + weights[pieces] - reach[after, None])
                share[before] += part
                np.add.at(in_block, pieces[pieces >= 0], part[pieces >= 0])
            uses += in_block[: len(uses)]
            for c, n in zip(spelled, in_block[len(uses):], strict=False):
                np.add.at(uses, [len(self.hashes) + b for b in chr(c).encode()], n)
        return uses


def blocks(words: list[str]) -> Iterator[list[str]]:
    """``words`` in order, in lists of about ``BLOCK_LETTERS`` characters; a longer word is one by itself."""
    block, letters = [], 0
    for word in words:
        if block and letters + len(word) > BLOCK_LETTERS:
            yield block
            block, letters = [], 0
        block.append(word)
        letters += len(word) + 1
    if block:
        yield block


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, count)`` for all words of ``texts(text, held_out)``; held-out texts add 0 to a count.

    Words are split at ASCII white space, with A-Z lower-cased.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text, held_out in zip(batch["text"].to_pylist(), batch["held_out"].to_pylist(), strict=True):
                found = (text or b"").lower().split()
                words.update(dict.fromkeys(found, 0) if held_out else found)
                if len(words) > CACHED_WORDS:
                    yield counted(words)
                    words.clear()
        yield counted(words)

    def counted(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(words.values(), pa.int64())], ["word", "count"])

    return texts.mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def fit_weights(words: DataFrame, weights: dict[str, float], passes: int = 1) -> dict[str, float]:
    """Piece weights re-estimated on all of ``words(word)``, each counted once.

    New words resemble the many rare ones, not the few frequent ones. Every pass sends one sum per
    piece and task; the vocabulary bounds what reaches the driver.
    """
    for _ in range(passes):
        lattice = once_per_process(words.sparkSession, Lattice, weights)

        def expect(batches: Iterator[pa.RecordBatch], lattice=lattice) -> Iterator[pa.RecordBatch]:
            uses = sum(lattice().expected_uses(batch["word"].to_pylist()) for batch in batches)
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lattice().names[k] for k in used], pa.string()), pa.array(np.atleast_1d(uses)[used], pa.float64())],
                ["piece", "uses"])

        uses = dict(words.select("word").mapInArrow(expect, "piece string, uses double")
                    .groupBy("piece").agg(F.sum("uses")).collect())
        # A small share for every piece keeps unseen ones possible.
        total = sum(uses.values()) + 0.01 * len(weights)
        weights = {p: log((uses.get(p, 0.0) + 0.01) / total) for p in weights}
    return weights


def _word_scores(counts: DataFrame, weights: dict[str, float], tokens: int, distinct: int) -> DataFrame:
    """``counts`` with ``base`` and ``score``, what each word adds to the two scores of a text."""
    lattice = once_per_process(counts.sparkSession, Lattice, weights)
    new_words = log((DISCOUNT * distinct + 1) / (tokens + 2))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, scores = batch["count"].to_numpy(), new_words + lattice().log_probabilities(batch["word"].to_pylist())
            seen = counts > 0
            scores[seen] = np.logaddexp(scores[seen], np.log((counts[seen] - DISCOUNT) / (tokens + 2)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.log10(counts + 1.0)), pa.array(scores / LOG10)], [*batch.schema.names, "base", "score"])

    return counts.select("word", "count").mapInArrow(score, "word string, count long, base double, score double")


def score_documents(docs: DataFrame, held_out: Column, model_path: str) -> DataFrame:
    """Log10 probability of every whole text, by the lattice and by smoothed word counts.

    ``docs`` needs ``doc_id`` and ``text``; ``held_out`` is true for rows not to learn from. Returns
    ``doc_id``, ``held_out``, ``n_tokens`` (words and an end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` and ``score``. Null texts count as empty: an end and no words.
    Each row is scored for itself, also where ids repeat or are null. If there is nothing to learn from,
    the vocabulary's own weights are used.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("text").cast("binary").alias("text"))
    counts = saved(word_counts(rows.select("text", "held_out")), "word_counts")
    n_texts = rows.filter(~F.col("held_out")).count()
    seen = counts.filter("count > 0")
    n_words, distinct = seen.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    tokens = n_words + n_texts
    weights = initial_weights(model_path)
    if distinct:
        weights = fit_weights(seen, weights)
    words = saved(_word_scores(counts, weights, tokens, distinct), "word_scores")
    frequent = words.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS)
    held = once_per_process(spark, dict, {r["word"].encode(): (r["count"] > 0, r["base"], r["score"]) for r in frequent.collect()})
    of_word = log(tokens + distinct + (n_texts > 0) + 1) / LOG10
    end = (int(n_texts > 0), log1p(n_texts) / LOG10, log((n_texts + 1) / (tokens + 2)) / LOG10)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, rare = [], []
            for text in batch["text"].to_pylist():
                found = (text or b"").lower().split()
                others: list[bytes] = []
                known, base, score = end
                for word in found:
                    entry = held().get(word)
                    if entry is None:
                        others.append(word)
                    else:
                        known, base, score = known + entry[0], base + entry[1], score + entry[2]
                totals.append((len(found) + 1, known, base - (len(found) + 1) * of_word, score))
                rare.append(others)
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], *(pa.array([t[k] for t in totals], kind) for k, kind in enumerate(kinds)),
                 pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    totals = saved(rows.mapInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<string>"
    ).withColumn("row", F.monotonically_increasing_id()), "text_scores")
    # The words that not every executor holds.
    others = (
        totals.select("row", F.explode("rare").alias("word"))
        .join(words, "word")
        .groupBy("row")
        .agg(F.sum((F.col("count") > 0).cast("long")).alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score"))
    )
    return totals.drop("rare").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents; those of one fold in seven are held out from learning."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_documents(read_table(spark, folder, "documents"), fold == 2, path)
