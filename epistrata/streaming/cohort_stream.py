"""Keeping cohort results up to date while cohort rows arrive as a stream.

Two continuously maintained tables:

* :func:`cases_by_stratum_stream`: distinct people entering a cohort per entry year, gender and age
  decile. Each (person, year) pair is remembered in the state store, so a repeated row, in the same
  or a later micro-batch, is never counted twice; the stratum counts are rewritten after each batch.
* :func:`first_outcomes_stream`: each person's earliest entry, upserted into a table keyed by
  person. The state store holds the running minimum per person, so each batch only emits the
  people whose earliest date moved, and only those keys are replaced in the table.

Both restart from their checkpoint folder: the source offsets and the state are restored, and a
batch that was running at the stop is replayed into the same result. With a new checkpoint folder the
stream begins again, and so does its table.

A table is a folder of snapshots, one for each batch that changed it, named
``version=<generation>-<batch>-<query>-<attempt>``. A snapshot counts once it is complete, so a reader never sees
half of one, and a batch replayed after a stop writes a fresh folder beside any partial one it left.
The query is the one that the checkpoint folder belongs to; another checkpoint opens a new generation,
which takes the place of the one before with its first batch.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epistrata.functions.columns import age_decile, calendar_year
from epistrata.operators.strata import STRATUM
from epistrata.sources.cdm import COHORT
from epistrata.sources.reports import ReportFiles

# Parts of a table keyed by person, of which a batch rewrites those it touches.
BUCKETS = 64


def read_table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Stream the rows of ``{base}/{name}.parquet`` (a folder of files, or one file) as they arrive."""
    files = ReportFiles(spark, base)
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(COHORT)
    if files.fs.getFileStatus(files.path(path)).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def cases_by_stratum_stream(cohort_stream: DataFrame, strata: DataFrame, cohort_id: int) -> DataFrame:
    """Streaming distinct people per entry year, gender and age decile of one cohort.

    ``strata`` is the static ``person_id, gender, year_of_birth`` table. Entries are reduced to
    distinct (person, year) pairs before they meet it.
    """
    pairs = (
        cohort_stream.where(F.col("cohort_definition_id") == F.lit(cohort_id))
        .select("subject_id", calendar_year("cohort_start_date").alias("index_year"))
        .dropDuplicates(["subject_id", "index_year"])
    )
    return (
        pairs.join(strata, F.col("subject_id") == F.col("person_id"))
        .select("index_year", "gender", age_decile("index_year", "year_of_birth").alias("age_decile"))
        .groupBy(*STRATUM)
        .agg(F.count(F.lit(1)).alias("person_count"))
    )


def first_outcomes_stream(cohort_stream: DataFrame, cohort_id: int) -> DataFrame:
    """Streaming earliest entry per person of one cohort (emit changed people in update mode)."""
    return (
        cohort_stream.where(F.col("cohort_definition_id") == F.lit(cohort_id))
        .groupBy("subject_id")
        .agg(F.min("cohort_start_date").alias("condition_start_date"))
        .select(
            F.col("subject_id").alias("person_id"),
            F.lit(cohort_id).cast("long").alias("condition_concept_id"),
            "condition_start_date",
        )
    )


class Snapshot(NamedTuple):
    """One complete batch of a streamed table, ordered from the oldest."""

    generation: int
    epoch: int
    query: str
    path: str


def snapshots(spark: SparkSession, table_path: str) -> list[Snapshot]:
    """The complete snapshots of a streamed table, oldest first."""
    files, base = ReportFiles(spark, table_path), table_path.rstrip("/")
    if not files.exists(base):
        return []
    named = (re.fullmatch(r"version=(\d+)-(\d+)-(.+)-[0-9a-f]{32}", n) for n in files.list_names(base))
    found = [Snapshot(int(m[1]), int(m[2]), m[3], f"{base}/{m[0]}") for m in named if m]
    return sorted(s for s in found if files.exists(f"{s.path}/_SUCCESS"))


def current_parts(spark: SparkSession, table_path: str) -> dict[str, str]:
    """The folders that hold the table now: for each bucket the newest, or the newest snapshot as a whole."""
    files, parts = ReportFiles(spark, table_path), {}
    done = snapshots(spark, table_path)
    for snapshot in done:
        if snapshot.generation == done[-1].generation:
            buckets = [n for n in files.list_names(snapshot.path) if n.startswith("bucket=")]
            parts |= {n: f"{snapshot.path}/{n}" for n in buckets}
    return parts or ({"": done[-1].path} if done else {})


def read_current_table(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The current contents of a table maintained by :func:`start_complete_table` or
    :func:`start_upsert_table`; empty with ``schema`` before the first batch."""
    parts = current_parts(spark, table_path)
    return spark.read.schema(schema).parquet(*parts.values()) if parts else spark.createDataFrame([], schema)


def _start(
    result: DataFrame,
    mode: str,
    table_path: str,
    checkpoint: str,
    available_now: bool,
    write: Callable[[DataFrame, str, dict[str, str]], list[str]],
) -> StreamingQuery:
    """Run ``result``, passing each new batch, the snapshot folder to fill and the current parts to ``write``.

    ``write`` returns the folders that its snapshot replaces; those made in this run are removed.
    """
    spark = result.sparkSession
    made_in_run: set[str] = set()

    def take(batch: DataFrame, epoch: int) -> None:
        query = spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]
        done = snapshots(spark, table_path)
        own = [s for s in done if s.query == query]
        if own and own[-1].epoch >= epoch:
            # Spark needs every batch read, also one replayed after a stop.
            batch.write.format("noop").mode("overwrite").save()
            return
        generation = own[-1].generation if own else done[-1].generation + 1 if done else 0
        target = f"{table_path.rstrip('/')}/version={generation:06d}-{epoch:012d}-{query}-{uuid.uuid4().hex}"
        replaced = write(batch, target, current_parts(spark, table_path) if own else {})
        files = ReportFiles(spark, table_path)
        for old in replaced:
            if any(old == made or old.startswith(f"{made}/") for made in made_in_run):
                files.remove_tree(old)
        made_in_run.add(target)

    writer = result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(take)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_complete_table(
    result: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run ``result`` in complete mode, writing the whole result table after each batch.

    The complete result of a stratified count is small (one row per stratum).
    """
    def replace(batch: DataFrame, target: str, parts: dict[str, str]) -> list[str]:
        batch.write.mode("errorifexists").parquet(target)
        return list(parts.values())

    return _start(result, "complete", table_path, checkpoint, available_now, replace)


def start_upsert_table(
    updates: DataFrame,
    table_path: str,
    key: str,
    checkpoint: str,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Run ``updates`` in update mode, upserting each batch into the table at ``table_path``.

    The table lies in ``buckets`` by a hash of ``key``. A batch reads and rewrites only the buckets that
    its keys fall into; the others stay where an earlier snapshot wrote them. A large table needs
    more buckets, since one task writes a whole one. The number can't change while a checkpoint is in use.
    """
    def upsert(batch: DataFrame, target: str, parts: dict[str, str]) -> list[str]:
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        rows = batch.withColumn("bucket", bucket).persist()
        touched = [f"bucket={r.bucket}" for r in rows.select("bucket").distinct().collect()]
        before = [parts[b] for b in touched if b in parts]
        merged = rows
        if before:
            old = batch.sparkSession.read.schema(batch.schema).parquet(*before)
            merged = old.join(rows.select(key), key, "left_anti").withColumn("bucket", bucket).unionByName(rows)
        merged.repartition("bucket").sortWithinPartitions("bucket", key).write.partitionBy("bucket").mode(
            "errorifexists"
        ).parquet(target)
        rows.unpersist()
        return before

    return _start(updates, "update", table_path, checkpoint, available_now, upsert)
