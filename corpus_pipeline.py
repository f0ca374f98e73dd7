"""Training text from raw documents: filter, deduplicate, decontaminate and encode.

Every stage takes the session, the documents that the stage before kept, and the folder of tables. All
but the last return the columns they were given. Each result is written before the next stage reads
it, so a lost executor never repeats finished stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistrata.llm.byte_bpe import decoded, encode_texts
from epistrata.llm.decontaminate import contaminated
from epistrata.llm.line_dedup import repeated_passages
from epistrata.llm.near_dedup import near_duplicates
from epistrata.llm.tables import read_table, saved
from epistrata.llm.toxicity import fit_labelled, toxicity_of


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted to the folder's labels, doesn't take for toxic."""
    model = fit_labelled(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity_of(spark, model)("text") < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every passage of 50 words or more once; documents that held nothing else go."""
    left = repeated_passages(docs).filter(r"removed_lines = 0 or text rlike '\\S'")
    return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
        docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles and a similarity of 0.8."""
    gone = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    leaks = contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The kept documents as token ids, with digests of the ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_texts(docs, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, path)("ids"), 256).alias("decoded_sha256"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
