"""How far cohorts have the same people, and which cohort those enter first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.functions.columns import ratio
from epistrata.operators.cohorts import first_outcomes_all


def cohort_overlap(cohort: DataFrame) -> DataFrame:
    """Per pair of cohorts with a common person: people in each, in both, and the order of entry.

    The pairs of a person are formed from the person's own list of cohorts, one first entry for each,
    and summed before they are shuffled, so neither many entries nor large cohorts meet in one
    task. ``overlap`` is the share of people in either cohort who are in both.
    """
    firsts = first_outcomes_all(cohort)
    sizes = firsts.groupBy("condition_concept_id").agg(F.count(F.lit(1)).alias("persons"))
    entry = F.struct(F.col("condition_concept_id").alias("id"), F.col("condition_start_date").alias("day"))
    pairs = (
        firsts.groupBy("person_id")
        .agg(F.collect_list(entry).alias("entries"))
        .where(F.size("entries") > 1)
        .select("entries", F.explode("entries").alias("a"))
        .select("a", F.explode(F.filter("entries", lambda x: x["id"] > F.col("a.id"))).alias("b"))
    )
    both = pairs.groupBy(
        F.col("a.id").alias("cohort_definition_id_a"), F.col("b.id").alias("cohort_definition_id_b")
    ).agg(
        F.count(F.lit(1)).alias("persons_both"),
        F.count_if(F.col("a.day") < F.col("b.day")).alias("a_first"),
        F.count_if(F.col("a.day") == F.col("b.day")).alias("same_day"),
        F.count_if(F.col("a.day") > F.col("b.day")).alias("b_first"),
    )
    for side in ("a", "b"):
        both = both.join(sizes.toDF(f"cohort_definition_id_{side}", f"persons_{side}"), f"cohort_definition_id_{side}")
    either = F.col("persons_a") + F.col("persons_b") - F.col("persons_both")
    return both.select(
        "cohort_definition_id_a",
        "cohort_definition_id_b",
        "persons_a",
        "persons_b",
        "persons_both",
        "a_first",
        "same_day",
        "b_first",
        ratio("persons_both", either).alias("overlap"),
    )
