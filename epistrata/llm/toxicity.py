"""A toxicity classifier that is penalised for reacting to which group a text mentions.

A logistic regression over the distinct words of a text and their beginnings, which also catch
inflections and compounds. For each labelled text with an identity term, the term is swapped for
others, and the squared change of the score is added to the loss, so that a neutral mention of a
group weighs no more than that of any other.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from epistrata.llm.tables import once_per_process, read_table

IDENTITY_TERMS = [
    "women", "men", "muslims", "christians", "jews", "hindus", "atheists", "immigrants", "refugees",
    "gay", "lesbian", "straight", "transgender", "black", "white", "asian", "latino", "disabled", "old", "young",
]
# Weights of the model, labelled texts of each class that it is fitted on at most, and letters of
# the word beginnings that it knows.
BUCKETS, FITTED_TEXTS, BEGINNINGS = 1 << 18, 6_000, (4, 5, 6)
# Everything in ASCII but letters and digits separates words.
_LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
# Words whose weights a process keeps.
CACHED_WORDS = 1_000_000


def words_of(text: bytes | None) -> set[bytes]:
    """The distinct words of a UTF-8 text, A-Z lower-cased."""
    return set((text or b"").translate(_LETTERS).lower().split())


def word_features(word: bytes) -> list[int]:
    """Buckets of a word and of its beginnings."""
    return [xxhash.xxh32_intdigest(f) % BUCKETS for f in (word, *(b"^" + word[:n] for n in BEGINNINGS if len(word) > n))]


class Model:
    """Weights of the buckets and a bias; the score of a text is their sum through a logistic curve."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias, self.known = weights, bias, {}

    def score(self, text: bytes | None) -> float:
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        total, known = self.bias, self.known
        for word in words_of(text):
            weight = known.get(word)
            if weight is None:
                weight = known[word] = float(self.weights[word_features(word)].sum())
            total += weight
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(texts: Iterable[tuple[Collection[bytes], int]], fairness: float = 1.0, passes: int = 12, rate: float = 0.1,
        decay: float = 1e-4, least_texts: int = 5, terms: list[str] = IDENTITY_TERMS) -> tuple[np.ndarray, float]:
    """Weights and bias fitted to ``(words, label)``; ``fairness`` weighs the swapped-term penalty. The words of a text are distinct.

    Words and beginnings in fewer than ``least_texts`` texts are left out, as they would be learnt by heart.
    Without texts, or with one label only, nothing can be told apart: all weights stay 0 and the bias
    follows the label.
    """
    weights, squares, bias, bias_squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8), 0.0, 1e-8
    identity = [t.encode() for t in terms]
    # Each distinct word is held once, with a row of features; texts are arrays of word numbers.
    numbers, features, numbered = {}, array("i"), []
    for words, label in texts:
        for word in words:
            if word not in numbers:
                numbers[word] = len(numbers)
                found = word_features(word)
                features.extend(found + [-1] * (1 + len(BEGINNINGS) - len(found)))
        numbered.append((np.fromiter(map(numbers.__getitem__, words), np.int32), label, sorted(set(identity).intersection(words))))
    labels = {label for _, label, _ in numbered}
    if len(labels) < 2:
        return weights, 3.0 if labels == {1} else -3.0
    of_word = np.array(features, np.int32).reshape(len(numbers), -1)

    def bucket_counts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct buckets of some words' features, and how often each occurs."""
        found = of_word[words]
        return np.unique(found[found >= 0], return_counts=True)

    spread = np.zeros(BUCKETS, np.int32)
    for words, *_ in numbered:
        spread[bucket_counts(words)[0]] += 1
    rows = []
    rng = np.random.default_rng(7)
    for words, label, mentioned in numbered:
        swaps = []
        for term in mentioned:
            other = identity[rng.integers(len(identity))]
            if other != term:
                gone, come = word_features(term), word_features(other)
                changed, place = np.unique(gone + come, return_inverse=True)
                swaps.append((changed, np.bincount(place, np.repeat([1.0, -1.0], [len(gone), len(come)]))))
        at, counts = bucket_counts(words)
        common = spread[at] >= least_texts
        rows.append((at[common], counts[common].astype(np.float32), label, swaps))

    def step(at: np.ndarray, slope: np.ndarray) -> None:
        # Buckets are distinct within a step, so plain indexing updates each once.
        squares[at] += slope**2
        weights[at] -= rate * slope / np.sqrt(squares[at])

    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            at, counts, label, swaps = rows[k]
            error = 1 / (1 + np.exp(-np.clip(weights[at] @ counts + bias, -30, 30))) - label
            step(at, error * counts + decay * weights[at])
            bias_squares += error**2
            bias -= rate * error / np.sqrt(bias_squares)
            for changed, sign in swaps:
                step(changed, 2 * fairness * (weights[changed] @ sign) * sign)
    return weights, bias


def fit_labelled(docs: DataFrame, labels: DataFrame, limit: int = FITTED_TEXTS) -> tuple[np.ndarray, float]:
    """Fit to ``docs(doc_id, text)`` labelled by ``labels(doc_id, toxic)``.

    At most ``limit`` texts of each class are used, chosen by a hash of their id; only their words come
    to the driver. Null labels are left out, repeated ones count once for each.
    """
    known = labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    chosen = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for k in (0, 1)]

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b" ".join(sorted(words_of(t))) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(found, pa.binary())], ["doc_id", "toxic", "words"])

    # The labels are limited to a few thousand, so broadcasting them keeps the texts where they are.
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text")
        .mapInArrow(words, "doc_id long, toxic int, words binary")
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.toxic, bytes(r.words)))
    return fit((bytes(r.words).split(), r.toxic) for r in rows)


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher for likelier toxic; null texts count as empty.

    All columns are kept; one already named ``score`` is replaced.
    """
    weights, bias = model
    at = np.flatnonzero(weights)
    scorer: Callable[[], Model] = once_per_process(docs.sparkSession, _model, (at, weights[at].astype(np.float32), bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [scorer().score((t or "").encode()) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(score, StructType([*kept.schema, StructField("score", DoubleType())]))


def toxicity_of(spark: SparkSession, model: tuple[np.ndarray, float]) -> Callable[[str], Column]:
    """A function of a text column that gives its score, as in :func:`score_texts`.

    Only the texts go to Python and only the scores come back, whatever else the rows hold.
    """
    weights, bias = model
    at = np.flatnonzero(weights)
    scorer: Callable[[], Model] = once_per_process(spark, _model, (at, weights[at].astype(np.float32), bias))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array((scorer().score((t.as_py() or "").encode()) for t in texts), pa.float64())

    return F.arrow_udf(score, "double")


def _model(data: tuple[np.ndarray, np.ndarray, float]) -> Model:
    at, values, bias = data
    weights = np.zeros(BUCKETS)
    weights[at] = values
    return Model(weights, bias)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, fitted to labels outside the fold held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_labelled(docs, read_table(spark, folder, "labels").filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
