"""Near-duplicate documents: bottom-k MinHash sketches, inverted lists, exact verification.

One hash function orders the word shingles of every text; a document's sketch is its ``k`` smallest
shingle hashes (the whole set where it has no more). Then:

1. Documents with equal shingle sets fall into one class, led by the smallest id, so exact copies
   cost one row from here on.
2. Keys of the inverted lists are values that follow each other in a sketch. Two sets as similar as asked
   have a known number of them in common, all but certainly, so common shingles alone rarely put documents together.
3. Short lists give pairs of documents, which stay if the union of both sketches estimates a
   similarity near the threshold or above. Long lists, where pairs would grow with the square of the
   list, tie documents to one of them instead; only documents that have so many long lists that a
   similar one might share no short list are tied, by their rarest such keys.
4. What these candidates connect is a cluster. Inside a cluster the full shingle sets of all
   documents are compared exactly, in blocks of bounded size; the exact links decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.llm.graph import connected_components
from epistrata.llm.tables import read_table, saved

SKETCH_SIZE = 64
# Documents a key's list may hold and still be expanded into pairs.
SHORT_LIST = 32
# Keys of a document.
KEYS = 48
# Joins with tables that grow with the documents have a merge hint: one of them is never sent to all executors.
# Shingles in one block of a cluster; a task compares two blocks at a time.
BLOCK_SHINGLES = 250_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISHER = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _FINISHER
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles of a UTF-8 text, A-Z lower-cased.

    Words are separated by ASCII white space. A text with fewer words is one shingle; one without
    words, or null, has none.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    words = min(words, len(hashes))
    count = len(hashes) - words + 1
    shingles = hashes[:count]
    for k in range(1, words):
        shingles = _mixed(shingles * _MULTIPLIER + hashes[k : k + count])
    return np.unique(_mixed(shingles) >> np.uint64(1)).view(np.int64)


def _sketches(docs: DataFrame, words: int, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, set_ids, parts = [], [], []
            for text in batch["text"]:
                grams = shingle_set(text.as_py(), words)
                counts.append(len(grams))
                set_ids.append(xxhash.xxh3_128_digest(grams.tobytes()))
                parts.append(grams[:size])
            offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            values = np.concatenate(parts) if parts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(set_ids, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                ["doc_id", "n_shingles", "set_id", "sketch"],
            )

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def _keys(classes: DataFrame) -> DataFrame:
    """``(key, doc_id, n_shingles)``: every two values that follow each other among a sketch's first ones."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["sketch"].value_lengths().to_numpy()
            values = batch["sketch"].flatten().to_numpy().view(np.uint64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = np.flatnonzero((place < KEYS) & (place + 1 < sizes[owner]))
            found = _mixed(values[at] * _MULTIPLIER + values[at + 1]) >> np.uint64(1)
            docs = pa.array(owner[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), batch["doc_id"].take(docs), batch["n_shingles"].take(docs)], ["key", "doc_id", "n_shingles"])

    return classes.select("doc_id", "n_shingles", "sketch").mapInArrow(keys, "key long, doc_id long, n_shingles long")


def _common_keys(similarity: float) -> Column:
    """How many keys a document of ``n_shingles`` shares with any document as similar as asked, at least.

    Every shingle that only one of two sets has parts two neighbours, which bounds small sets. In large ones each
    place is common with a chance of ``similarity``; 4.5 standard deviations below the mean are as good as certain.
    """
    both = similarity**2
    spread = both * (1 - both) + 2 * (similarity**3 - similarity**4)
    large = math.floor(KEYS * both - 4.5 * math.sqrt(KEYS * spread))
    small = F.ceil(F.col("n_shingles") * (2 * similarity - 1) - 1 - 1e-9)
    return F.greatest(F.when(F.col("n_shingles") > KEYS + 1, large).otherwise(small), F.lit(1)).cast("int")


def _candidates(classes: DataFrame, similarity: float, size: int) -> DataFrame:
    """``(a, b)`` documents to be put in one cluster."""
    lists = saved(_keys(classes), "lists")
    # Counts are written before they are joined, so that Spark can split a key that very many documents have.
    long = saved(lists.groupBy("key").agg(F.count("*").alias("held_by")).filter(F.col("held_by") > SHORT_LIST), "long_lists")
    entry = F.struct("doc_id", "n_shingles")
    pairs = (
        lists.join(long, "key", "left_anti")
        .groupBy("key").agg(F.collect_list(entry).alias("docs"))
        .filter(F.size("docs") > 1)
        .select(F.explode("docs").alias("x"), "docs")
        .select("x", F.explode(F.filter("docs", lambda y: (y["doc_id"] > F.col("x")["doc_id"]) & (
            F.least(y["n_shingles"], F.col("x")["n_shingles"])
            >= F.greatest(y["n_shingles"], F.col("x")["n_shingles"]) * (similarity - 1e-9)))).alias("y"))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )
    rarest = F.slice(F.sort_array("keys"), F.lit(1), F.greatest(F.size("keys") - _common_keys(similarity) + 1, F.lit(0)))
    tied = saved(
        lists.join(long, "key")
        .groupBy("doc_id", "n_shingles").agg(F.collect_list(F.struct("held_by", "key")).alias("keys"))
        .select("doc_id", F.explode(rarest).alias("k"))
        .select("k.key", "doc_id"), "tied")
    first = saved(tied.groupBy("key").agg(F.min("doc_id").alias("first")), "first_of_list")
    ties = tied.join(first, "key").filter("first <> doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    sketch = classes.select("doc_id", "sketch")
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, size)
    both = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    margin = 4.5 * math.sqrt(similarity * (1 - similarity) / size)
    near = (
        pairs.join(sketch.toDF("a", "sketch_a").hint("merge"), "a")
        .join(sketch.toDF("b", "sketch_b").hint("merge"), "b")
        .filter(both >= F.size(union) * (similarity - margin))
        .select("a", "b")
    )
    return near.union(ties)


def linked(left: list, right: list | None, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join up all ``(doc_id, shingle set)`` of 100 * shared >= percent * union.

    Compares ``left`` with ``right``, or the documents of ``left`` with each other. Of links that
    form a ring, all but one are returned.
    """
    against = left if right is None else right
    sizes = np.array([len(s) for _, s in against])
    values = np.concatenate([s for _, s in against])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(against)), sizes)[order]
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for doc, grams in left:
        low, high = np.searchsorted(values, grams, "left"), np.searchsorted(values, grams, "right")
        found = high - low
        at = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        shared = np.bincount(owner[at], minlength=len(against))
        for k in np.flatnonzero(100 * shared >= percent * (len(grams) + sizes - shared)):
            other = against[k][0]
            a, b = find(doc), find(other)
            if a != b:
                root[max(a, b)] = min(a, b)
                yield doc, other


def _verified(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """``(a, b)``: exact links that join up each cluster ``(doc_id, cluster, n_shingles)``."""
    blocks = clusters.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = clusters.join(blocks, "cluster").select(
        "doc_id", "cluster", "blocks", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)").alias("block"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingle_set(t.as_py(), words).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "cluster", "blocks", "block")), pa.array(grams, pa.binary())],
                ["doc_id", "cluster", "blocks", "block", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for (_, low, high), group in groupby(rows, key=lambda r: r[:3]):
            sides: dict[int, list] = {low: [], high: []}
            for *_, block, doc, grams in group:
                sides[block].append((doc, np.frombuffer(grams, np.int64)))
            if sides[low] and sides[high]:
                found = list(linked(sides[low], None if low == high else sides[high], percent))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (
        docs.join(members.hint("merge"), "doc_id")
        .select("doc_id", "text", "cluster", "blocks", "block")
        .mapInArrow(sets, "doc_id long, cluster long, blocks int, block int, grams binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "doc_id", "grams")
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Groups of documents linked by shingle sets with 100 * shared >= ``percent`` * union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per row of
    ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (true for that smallest id). Texts without words, empty or null, are linked with
    nothing. Each of several rows under one id is grouped by its own text. A row without an id is
    never linked: its ``component_id`` is null and it is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = saved(_sketches(texts, words, sketch_size), "sketches")
    usable = sketches.filter("n_shingles > 0 and doc_id is not null")
    leaders = saved(usable.groupBy("set_id").agg(F.min("doc_id").alias("leader")), "leaders")
    classes = saved(
        usable.join(leaders.hint("merge"), "set_id").filter("doc_id = leader").select("doc_id", "n_shingles", "sketch"), "classes")
    clusters = connected_components(_candidates(classes, percent / 100, sketch_size))
    sized = saved(clusters.withColumnRenamed("node", "doc_id").withColumnRenamed("component", "cluster").join(
        classes.select("doc_id", "n_shingles"), "doc_id"), "clusters")
    components = connected_components(_verified(texts, sized, words, percent))
    of_set = leaders.join(components.withColumnRenamed("node", "leader"), "leader", "left").select(
        "set_id", F.coalesce("component", "leader").alias("found"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(of_set, "set_id", "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` by two-word shingles and a similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"), words=2)
