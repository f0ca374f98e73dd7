"""Kaplan-Meier curves: the share of a drug's new users still free of an outcome as time passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistrata.functions.columns import days_between
from epistrata.operators.cohorts import first_exposures, first_outcomes_all, periods_around_index
from epistrata.operators.totals import totals_by_cohort
from epistrata.plans.incidence import cohort_ids
from epistrata.sources.cdm import Cdm

DRUG = "cohort_definition_id"


def followed_users(cdm: Cdm, washout_days: int = 365) -> DataFrame:
    """``subject_id``, the drug, ``index`` and ``last_day``: every new user once, however periods overlap.

    ``last_day`` is the latest end of the observation periods that contain the index date.
    """
    passed = F.col("cohort_start_date") >= F.date_add(F.col("op_start"), washout_days)
    return (
        periods_around_index(first_exposures(cdm.drug_era), cdm.observation_period)
        .groupBy("subject_id", DRUG, F.col("cohort_start_date").alias("index"))
        .agg(F.max("op_end").alias("last_day"), F.bool_or(passed).alias("passed"))
        .where("passed")
        .drop("passed")
    )


def drug_outcome_survival(cdm: Cdm, washout_days: int = 365) -> DataFrame:
    """Per drug and outcome: people at risk, cases and the share free of the outcome on each day with a case.

    Time runs from the first exposure to the outcome, or else to the end of follow-up. People with the
    outcome on or before the day of their first exposure are left out. ``event_free`` is the
    Kaplan-Meier estimate after that day.

    People are counted by the day on which they leave, once for all outcomes; each outcome only moves
    those who have it. A curve is thus worked out from one row a day, whatever its number of people.
    """
    users = followed_users(cdm, washout_days).withColumn("day", days_between("index", "last_day"))
    everyone = users.groupBy(DRUG, "day").agg(F.count(F.lit(1)).alias("leaving"))
    onset, index = F.col("condition_start_date"), F.col("index")

    def leaves(day: str, people: int, cases: int):
        return F.struct(F.expr(day).alias("day"), F.lit(people).alias("leaving"), F.lit(cases).alias("cases"))

    stays_no_longer = leaves("day", -1, 0)
    has_outcome = leaves("datediff(condition_start_date, index)", 1, 1)
    moved = (
        users.join(first_outcomes_all(cdm.cohort).withColumnRenamed("person_id", "subject_id"), "subject_id")
        .where(onset <= F.col("last_day"))
        .select(
            F.col("condition_concept_id").alias("cohort_id"),
            DRUG,
            F.inline(F.when(onset > index, F.array(stays_no_longer, has_outcome)).otherwise(F.array(stays_no_longer))),
        )
        .groupBy("cohort_id", DRUG, "day")
        .agg(F.sum("leaving").alias("leaving"), F.sum("cases").alias("cases"))
    )
    curve = Window.partitionBy("cohort_id", DRUG)
    return (
        totals_by_cohort(everyone, moved, cohort_ids(cdm.cohort), [DRUG, "day"])
        .withColumn("at_risk", F.sum("leaving").over(curve.orderBy(F.desc("day"))))
        .where(F.col("cases") > 0)
        .withColumn("event_free", F.product(1 - F.col("cases") / F.col("at_risk")).over(curve.orderBy("day")))
        .select(DRUG, F.col("cohort_id").alias("condition_concept_id"), "day", "at_risk", "cases", "event_free")
    )
