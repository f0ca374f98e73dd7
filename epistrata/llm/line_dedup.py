"""Passages of several lines that repeat across documents, removed from all but the first.

From every line a window of lines goes on until it has the words of a passage, downwards and upwards;
a rolling hash over the hashes of its lines names it. Where a window begins and ends depends on its own
lines alone, so text inserted before or after doesn't shift it. Windows that an earlier document has are
joined into passages, and each passage is compared with that document's, byte by byte, before it goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistrata.llm.tables import read_table, saved

# Words that a repeated passage has at least.
PASSAGE_WORDS = 50
WORD = "[^\\x20\\x09-\\x0D]+"


def _lines() -> Column:
    """The lines of ``text`` that have words: their place among all lines, and their text."""
    numbered = F.transform(F.split("text", "\n"), lambda line, at: F.named_struct(F.lit("at"), at, F.lit("line"), line))
    return F.filter(numbered, lambda x: x["line"].rlike(WORD))


def _windows(lines: Column, least_words: int, upwards: bool) -> Column:
    """For each of ``lines(line, words, at)``: ``from`` and ``to``, as places among them, and the ``window`` hash.

    ``lines`` is a column, or turned upside down if ``upwards``. ``first_at`` and ``last_at`` are the window's places
    among all lines. A window has ``least_words`` or more; lines too near the end have none.
    """
    size = F.size(lines)
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"), F.lit(int(upwards)).cast("long").alias("hash"))

    def grow(window: Column, line: Column) -> Column:
        longer = F.struct(
            (window["words"] + line["words"]).alias("words"), (window["lines"] + 1).alias("lines"),
            F.xxhash64(window["hash"], line["line"]).alias("hash"))
        return F.when(window["words"] >= least_words, window).otherwise(longer)

    def window(at: Column) -> Column:
        # Every line has a word, so this many lines are enough.
        found = F.aggregate(F.slice(lines, at + 1, F.lit(least_words)), start, grow)
        first, last = at, at + found["lines"] - 1
        ends = [F.get(lines, k)["at"] for k in (first, last)]
        if upwards:
            first, last, ends = size - 1 - last, size - 1 - first, ends[::-1]
        return F.named_struct(
            F.lit("from"), first, F.lit("to"), last, F.lit("first_at"), ends[0], F.lit("last_at"), ends[1],
            F.lit("window"), found["hash"], F.lit("full"), found["words"] >= least_words)

    return F.filter(F.transform(F.sequence(F.lit(0), size - 1), window), lambda w: w["full"])


def _passages(docs: DataFrame, least_words: int) -> DataFrame:
    """``(doc_id, text_id, from, to, first_at, last_at, source)``: stretches of lines that an earlier document has too.

    ``source`` holds the first four for that document. ``from`` and ``to`` count lines with words only.
    """
    hashed = docs.select(
        "doc_id", "text_id",
        F.transform(_lines(), lambda x: F.struct(F.xxhash64(x["line"]).alias("line"), F.regexp_count(x["line"], F.lit(WORD)).alias("words"), x["at"].alias("at"))).alias("lines"),
    ).filter(F.size("lines") > 0).withColumn("upwards", F.reverse("lines"))
    both = F.concat(_windows(F.col("lines"), least_words, False), _windows(F.col("upwards"), least_words, True))
    windows = saved(hashed.select("doc_id", "text_id", F.explode(both).alias("w")).select(
        "doc_id", "text_id", "w.from", "w.to", "w.first_at", "w.last_at", "w.window"), "windows")
    # Written before it is joined, so that Spark can split a window that very many documents have.
    shared = saved(
        windows.groupBy("window")
        .agg(F.min(F.struct("doc_id", "text_id", "from")).alias("first"), F.max("doc_id").alias("last"))
        .filter("first.doc_id < last").select("window", "first"), "shared_windows")
    order = Window.partitionBy("doc_id", "text_id", "source_id", "source_text", "shift").orderBy("from", "to")
    joined = (
        windows.join(shared, "window").filter("first.doc_id < doc_id")
        .select("doc_id", "text_id", "from", "to", "first_at", "last_at", F.col("first.doc_id").alias("source_id"), F.col("first.text_id").alias("source_text"),
                (F.col("from") - F.col("first.from")).alias("shift"))
        .withColumn("reached", F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("passage", F.count_if(F.coalesce(F.col("from") > F.col("reached") + 1, F.lit(True))).over(order))
        .groupBy("doc_id", "text_id", "source_id", "source_text", "shift", "passage")
        .agg(*[F.min(c).alias(c) for c in ("from", "first_at")], *[F.max(c).alias(c) for c in ("to", "last_at")])
    )
    source = F.struct(F.col("source_id").alias("doc_id"), F.col("source_text").alias("text_id"),
                      (F.col("from") - F.col("shift")).alias("from"), (F.col("to") - F.col("shift")).alias("to"))
    return joined.select("doc_id", "text_id", "from", "to", "first_at", "last_at", source.alias("source"))


def repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages of at least ``least_words`` words taken out of ``text``.

    A line goes if it lies in a stretch of whole lines, with that many words, that a document with a
    smaller ``doc_id`` has in the same order; lines without words don't count, and those inside a stretch
    go along. Other lines stay as they are. All columns are kept, and ``removed_lines`` (with words) and
    ``removed_words`` are added, replacing any of that name; words are what stands between white space.

    Repeats inside one document, or under one repeated id, are no repeats across documents. Null and
    empty texts, and rows without an id, stay as they are.
    """
    names = [c for c in docs.columns if c not in ("removed_lines", "removed_words")]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"), F.struct(*[c for c in names if c != "text"]).alias("row"))
    texts = rows.filter("doc_id is not null and text is not null").drop("row")
    passages = saved(_passages(texts, least_words), "passages")
    # Both places of every passage, under the place in the earlier document.
    places = passages.drop("first_at", "last_at").union(passages.select("source.*", "source").distinct())
    of_text = places.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("from", "to", "source")).alias("places"))
    stretch = F.array_join(F.slice("lines", F.col("from") + 1, F.col("to") - F.col("from") + 1), "\n")
    # The tables of places grow with the documents, so they are merged and never sent to all executors.
    differing = (
        texts.join(of_text.hint("merge"), ["doc_id", "text_id"])
        .select(_lines()["line"].alias("lines"), F.explode("places").alias("p"))
        .select("lines", "p.*")
        .groupBy("source").agg((F.min(stretch) != F.max(stretch)).alias("differs"))
        .filter("differs")
    )
    gone = saved(
        passages.join(differing, "source", "left_anti")
        .groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("first_at", "last_at")).alias("gone")), "removed_passages")

    def inside(at: Column) -> Column:
        return F.exists("gone", lambda g: at.between(g["first_at"], g["last_at"]))

    # Only stored columns are used inside these functions, so nothing is worked out again for every line.
    found = (
        rows.join(gone.hint("merge"), ["doc_id", "text_id"], "left")
        .withColumn("removed", F.when(F.col("gone").isNotNull(), F.filter(_lines(), lambda x: inside(x["at"]))["line"]))
        .withColumn("left", F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~inside(at)), "\n"))
    )
    words = F.regexp_count(F.array_join("removed", "\n"), F.lit(WORD))
    return found.select(
        *[F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.col("left")).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names],
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("removed")).alias("removed_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(words).alias("removed_words"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each repeated passage left in one of them only."""
    return repeated_passages(read_table(spark, folder, "documents")).select("doc_id", "removed_lines", "removed_words", "text")
