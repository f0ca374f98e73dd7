"""Every stage of the corpus pipeline on odd rows: nulls, an empty table and extra columns."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars long, score double, gone string, key int"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    real = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").filter("text is not null").limit(20)
    long = [" ".join(f"w{k}x{i}" for i in range(30)) for k in range(4)]
    made_up = [(9001, None), (9002, ""), (None, "no id"), (9003, "\n".join(long)), (9004, "\n\n".join(["other line", *long])), (9005, "one")]
    rows = [(d, t, len(t or "")) for d, t in made_up]
    kept = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").union(real.select("doc_id", "text", F.length("text").cast("long")))
    return kept.select("*", F.lit(42.0).alias("score"), F.lit("x").alias("gone"), F.lit(7).alias("key")).cache()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_takes_odd_rows(spark, data_dir, docs, name, stage):
    folder = f"{data_dir}/sf0.001"
    assert stage(spark, docs.limit(0), folder).count() == 0
    found = stage(spark, docs, folder)
    rows = {r.doc_id: r for r in found.collect()}
    if name == "encoding":
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        assert {d: r.decoded_sha256 for d, r in rows.items()} == {d: hashlib.sha256(t.encode()).hexdigest() for d, t in texts.items()}
        assert all(r.n_tokens == len(r.ids) for r in rows.values())
        return
    assert found.columns == docs.columns
    assert {(r.score, r.gone, r.key) for r in rows.values()} == {(42.0, "x", 7)}
    assert {9001, 9002, 9003, 9005} <= rows.keys()
    if name == "line dedup":
        assert (rows[9004].text, rows[9004].n_chars) == ("other line\n", 11)


def test_stages_follow_each_other(spark, data_dir):
    found = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < found.count() <= spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).count()
