"""Benchmark passages in documents, found by spaced seeds and verified word by word.

A seed is a window of words of which a mask ignores some, so a copy with substituted words still
agrees with the benchmark on a seed wherever the substitutions fall on ignored places. Document
seeds are looked up in the benchmark's; around each hit both texts are aligned and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.llm.tables import read_table, saved

# 1: the word counts, 0: it may differ. Whichever words differ in a passage that is accepted below, one mask fits.
MASKS = ["1111011", "1110100011", "10011111", "111101001"]
# Words of a passage, and those compared before and after it; the percentage of them that must agree.
SPAN, FLANK, PERCENT = 12, 4, 80
# How far before a seed a passage may begin that it still lies in, with the words around the passage.
BEFORE = SPAN + FLANK - min(map(len, MASKS))
# Words up to which a benchmark is broadcast; a larger one meets the documents in shuffles.
BROADCAST_WORDS = 100_000

WORD_BREAK = "[\\x20\\x09-\\x0D]+"


def _word_hashes(table: DataFrame, key: str, *more: str) -> DataFrame:
    """``table(key, text)`` with the hashes of its lower-cased words in place of the text."""
    words = F.array_remove(F.split(F.lower("text"), WORD_BREAK), "")
    return table.filter("text is not null").select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("words"), *more)


def _seeds(hashed: DataFrame, key: str, masks: list[str], keep: str | None = None) -> DataFrame:
    """``(key, at, seed)`` for every window and mask; ``keep`` names a column to carry along."""
    kept = [keep] if keep else []
    least = min(map(len, masks))
    windows = hashed.filter(F.size("words") >= least).select(
        key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - least)).alias("at"))
    seeds = [
        "xxhash64('{}', {})".format(mask, ", ".join(f"get(words, at + {k})" for k, used in enumerate(mask) if used == "1"))
        for mask in masks
    ]
    return windows.select(key, "at", *kept, F.expr(f"explode(array({', '.join(seeds)}))").alias("seed"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, n_matches, best_percent)`` of documents that hold a passage of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; whole texts are
    searched. A passage is 12 words and up to 4 more on either side, as far as the item goes, of which at
    least 80 % agree in place; an item of fewer than 12 words must be there as a whole. The counts are of
    distinct alignments. Null and empty texts match nothing. Rows that repeat an id count as one.
    """
    items = _word_hashes(benchmark, "item_id").filter(F.size("words") > 0)
    n_words = F.size("words")
    size, short = items.agg(F.sum(n_words), F.collect_set(F.when(n_words < SPAN, n_words))).first()
    whole = {n: "1" * n for n in sorted(short)}
    texts = _word_hashes(docs, "doc_id")
    of_items = _seeds(items.filter(n_words >= SPAN), "item_id", MASKS)
    for n, mask in whole.items():
        of_items = of_items.union(_seeds(items.filter(n_words == n), "item_id", [mask]))
    of_items = of_items.select("seed", "item_id", F.col("at").alias("item_at")).distinct()
    item_words = items.select("item_id", F.col("words").alias("item_words"))
    masks = [*MASKS, *whole.values()]
    if (size or 0) <= BROADCAST_WORDS:
        found = _seeds(texts, "doc_id", masks, "words").join(F.broadcast(of_items), "seed")
        item_words = F.broadcast(item_words)
    else:
        # Only ids and places are shuffled by seed; documents with a hit get their words back afterwards.
        # Written first, the benchmark's seeds leave Spark free to split those that very many documents have.
        found = _seeds(texts, "doc_id", masks).join(saved(of_items, "benchmark_seeds"), "seed").withColumnRenamed("doc_id", "hit_id")
        found = found.join(texts, F.col("hit_id").eqNullSafe(F.col("doc_id")))
    # Of the document, only the words around the seed go on.
    start = F.greatest(F.lit(0), F.col("at") - BEFORE - FLANK)
    hits = found.select(
        "doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), start.alias("start"),
        F.slice("words", start + 1, BEFORE + SPAN + 3 * FLANK).alias("near"),
    ).join(item_words, "item_id")
    length = F.size("item_words")

    def agree(first: Column, end: Column) -> Column:
        return F.size(F.filter(F.sequence(first, end - 1), lambda i: F.get("item_words", i) == F.get("near", i + F.col("shift") - F.col("start"))))

    def percent(at: Column) -> Column:
        first, end = F.greatest(F.lit(0), at - FLANK), F.least(F.size("item_words"), at + SPAN + FLANK)
        return agree(first, end) * 100 / (end - first)

    # Most seeds agree by chance; few of them have enough equal words around.
    likely = hits.filter(agree(F.greatest(F.lit(0), F.col("item_at") - BEFORE - FLANK), F.least(length, F.col("item_at") + SPAN + 2 * FLANK))
                         >= F.least(length, F.lit(-(-SPAN * PERCENT // 100))))
    passages = F.sequence(F.greatest(F.lit(0), F.col("item_at") - BEFORE), F.least(F.col("item_at") + FLANK, F.greatest(F.lit(0), length - SPAN)))
    verified = likely.select("doc_id", "item_id", "shift", length.alias("length"), F.array_max(F.transform(passages, percent)).alias("percent")).filter(
        F.col("percent") >= F.when(F.col("length") < SPAN, 100).otherwise(PERCENT))
    return verified.groupBy("doc_id", "item_id", "shift").agg(F.max("percent").alias("percent")).groupBy(
        "doc_id", "item_id").agg(F.count("*").alias("n_matches"), F.max("percent").alias("best_percent"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they repeat."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
