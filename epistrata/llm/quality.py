"""Rule-based text quality: a table of thresholds compiled into one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.llm.tables import read_table

WORD_BREAK = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# Frequent words by language; running text has some of them.
STOP_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "with", "was"],
    "de": ["der", "die", "das", "und", "ist", "nicht", "ein", "von", "zu", "den"],
    "fr": ["le", "la", "les", "de", "des", "et", "est", "un", "une", "que"],
    "es": ["el", "los", "las", "en", "y", "por", "se", "del", "con", "no"],
}

# Measure: what it is, its least and its greatest value in a text worth keeping.
RULES: dict[str, tuple[str, float | None, float | None]] = {
    "words": ("n_words", 50, None),
    "repeated_words": ("100 * n_repeat_words / n_words", None, 50),
    "word_length": ("word_chars / n_words", 2, 15),
    "symbols": ("n_symbols / n_words", None, 0.3),
    "stop_words": ("n_stop_words / n_words", 0.02, None),
    "repeated_lines": ("n_dup_lines / n_lines", None, 0.5),
}
# The rules that decide ``base_failed``, and hold whatever other rules are given.
BASE_RULES = ["words", "repeated_words"]


def _repeat_words(words: str) -> str:
    """SQL for the words in three-word windows that occur more than once in a text.

    Each window becomes one number: its hash above, its position in the lowest ``bits`` bits. Sorted,
    equal windows are neighbours; that their words are equal is checked.
    """
    def same(other: str) -> str:
        i, j = "(x & (shiftleft(1L, bits) - 1))", f"({other} & (shiftleft(1L, bits) - 1))"
        equal = " and ".join(f"{words}[cast({i} as int) + {k}] = {words}[cast({j} as int) + {k}]" for k in range(3))
        return f"coalesce(shiftright(x, bits) = shiftright({other}, bits) and {equal}, false)"

    found = f"filter(windows, (x, k) -> {same('get(windows, k - 1)')} or {same('get(windows, k + 1)')})"
    return f"""size(array_distinct(flatten(transform({found},
        x -> transform(sequence(0, 2), d -> (x & (shiftleft(1L, bits) - 1)) + d)))))"""


def failed(rules: dict[str, tuple[str, float | None, float | None]]) -> Column:
    """True where a text breaks one of the rules; a ratio over nothing breaks none."""
    broken = F.lit(False)
    for measure, least, most in rules.values():
        value = F.expr(measure.replace("/ ", "/ nullif(") + ", 0)" if "/ " in measure else measure)
        for limit, beyond in ((least, value < F.lit(least)), (most, value > F.lit(most))):
            if limit is not None:
                broken = broken | F.coalesce(beyond, F.lit(False))
    return broken


def quality_rules(
    docs: DataFrame, rules: dict[str, tuple[str, float | None, float | None]] = RULES, stop_words: dict[str, list[str]] = STOP_WORDS
) -> DataFrame:
    """Measures and verdict for every row of ``docs(doc_id, text)``, over its whole text.

    Stop words count in upper and lower case. If ``docs`` has a column ``lang``, texts in a language that
    ``stop_words`` doesn't list have no ``n_stop_words``, and the rule on them doesn't apply; texts
    without a language are held against the words of all languages.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and the further counts. Words are separated by ASCII
    white space. A null or empty text has no words and fails. Repeated rows and rows without an id are
    judged like others; other columns are ignored.
    """
    lang = F.lower("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang")).select(
        "doc_id", "text", "lang",
        F.array_remove(F.split("text", WORD_BREAK), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"))
    hashed = text.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn(
        "bits", F.expr("cast(ceil(log2(size(words) + 2)) as int)"))
    windows = hashed.withColumn("windows", F.expr("""
        sort_array(transform(if(size(words) < 3, array(), sequence(0, size(words) - 3)),
            i -> shiftleft(xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]), bits) | cast(i as bigint)))"""))
    base = {name: RULES[name] for name in BASE_RULES}
    listed = sorted({w for words in stop_words.values() for w in words})
    known_language = F.lit(bool(listed)) & (F.col("lang").isNull() | F.col("lang").isin(list(stop_words)))
    counts = windows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.when(F.col("text").rlike(SYMBOLS), F.regexp_count("text", F.lit(SYMBOLS))).otherwise(0).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_repeat_words("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(known_language, F.size(F.filter("words", lambda w: F.lower(w).isin(listed)))).cast("long").alias("n_stop_words"),
    )
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed(base).alias("base_failed"), (~failed(base | rules)).alias("kept"),
        "n_lines", "n_stop_words")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules(read_table(spark, folder, "documents"))
