"""Prevalence: the share of observed people who are in a cohort at some time in a calendar year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.functions.columns import age_decile, calendar_year, ratio
from epistrata.operators.strata import STRATUM, expand_years, period_spans, person_strata, reporting_years
from epistrata.plans.incidence import cohort_ids
from epistrata.sources.cdm import Cdm


def stay_spans(cohort: DataFrame) -> DataFrame:
    """``person_id, cohort_id, y0, y1``: first and last calendar year of each stay, without repeats.

    A stay without an end, or with an end before its start, lasts for its first day.
    """
    start, end = F.col("cohort_start_date"), F.col("cohort_end_date")
    return cohort.select(
        F.col("subject_id").alias("person_id"),
        F.col("cohort_definition_id").alias("cohort_id"),
        calendar_year(start).alias("y0"),
        calendar_year(F.greatest(start, end)).alias("y1"),
    ).distinct()


def cohort_prevalence(cdm: Cdm) -> DataFrame:
    """People in each cohort over people observed, per calendar year, gender and age decile.

    Unlike incidence, a stay counts in every year that it touches, also if it began in an earlier one.
    Only people observed in the year count, so the share never exceeds 1. Each cohort has a row for
    every stratum with someone observed; ``person_count`` and ``prevalence`` are NULL where none of them
    is in the cohort. People without a known gender are left out.

    Periods and stays are stacked and meet the person table in one join. What follows, up to the counts
    of each task, stays within that join's partitions.
    """
    spans = period_spans(cdm.observation_period).distinct().withColumn("cohort_id", F.lit(None).cast("long"))
    people = person_strata(cdm.person, cdm.concept)
    stacked = spans.unionByName(stay_spans(cdm.cohort)).join(people, "person_id")
    person_years = (
        expand_years(stacked, reporting_years(cdm.observation_period))
        .groupBy("person_id", "index_year", "gender", "year_of_birth")
        .agg(F.collect_set("cohort_id").alias("cohorts"), F.count_if(F.col("cohort_id").isNull()).alias("periods"))
        .where(F.col("periods") > 0)
    )
    # A NULL cohort stands for everyone observed.
    counted = (
        person_years.select(
            "index_year",
            "gender",
            age_decile("index_year", "year_of_birth").alias("age_decile"),
            F.explode(F.array_append("cohorts", F.lit(None).cast("long"))).alias("cohort_id"),
        )
        .groupBy("cohort_id", *STRATUM)
        .agg(F.count(F.lit(1)).alias("people"))
    )
    everyone = F.col("cohort_id").isNull()
    ids = F.array(*[F.lit(i) for i in cohort_ids(cdm.cohort)]).cast("array<bigint>")
    return (
        counted.select(
            F.explode(F.when(everyone, ids).otherwise(F.array("cohort_id"))).alias("cohort_definition_id"),
            *STRATUM,
            F.when(~everyone, F.col("people")).alias("members"),
            F.when(everyone, F.col("people")).alias("observed"),
        )
        .groupBy("cohort_definition_id", *STRATUM)
        .agg(F.sum("members").alias("person_count"), F.sum("observed").alias("total_count"))
        .withColumn("prevalence", ratio("person_count", "total_count"))
    )
