"""Self-controlled drug screen: outcomes while on a drug against those just before it, in the same people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistrata.functions.columns import DAYS_PER_YEAR, days_between, ratio
from epistrata.operators.cohorts import first_exposures, first_outcomes_all, periods_around_index
from epistrata.operators.totals import totals_by_cohort
from epistrata.plans.incidence import cohort_ids
from epistrata.sources.cdm import Cdm

DRUG = "cohort_definition_id"


def mirrored_users(cdm: Cdm, washout_days: int = 365) -> DataFrame:
    """``subject_id``, the drug, ``index`` and ``days``: first eras with equally long windows around their start.

    ``days`` is the greatest length for which the era lasts to the end of the second window and one
    observation period, begun at least ``washout_days`` before the index date, holds both windows.
    Eras that leave no day, or have no end, are dropped.
    """
    index, era_end = F.col("cohort_start_date"), F.col("cohort_end_date")
    held = F.least(days_between("op_start", index), days_between(index, "op_end"), days_between(index, era_end))
    return (
        periods_around_index(first_exposures(cdm.drug_era).where(era_end > index), cdm.observation_period)
        .where(index >= F.date_add(F.col("op_start"), washout_days))
        .groupBy("subject_id", DRUG, index.alias("index"))
        .agg(F.max(held).alias("days"))
        .where(F.col("days") > 0)
    )


def self_controlled_drug_screen(cdm: Cdm, washout_days: int = 365) -> DataFrame:
    """Per drug and outcome: cases and years at risk before and after the start of the drug, and their rate ratio.

    Each person is compared with themselves, so what doesn't change within a person cancels out. The
    day of the first exposure belongs to neither window. People are at risk up to the day of
    their first outcome. Only drugs with an outcome in some user's window are returned;
    ``rate_ratio`` is NULL where a rate before the drug can't be told or is 0.
    """
    users = mirrored_users(cdm, washout_days)
    days = F.col("days")
    everyone = users.groupBy(DRUG).agg(
        F.count(F.lit(1)).alias("users"), F.sum(days).alias("days_before"), F.sum(days).alias("days_after")
    )
    # Days from the index date to the first outcome, negative before it.
    onset = days_between("index", "condition_start_date")

    def lost(days_to_onset: Column) -> Column:
        """Days of a window after an outcome on its day number ``days_to_onset``, negative."""
        return F.least(F.greatest(days_to_onset, F.lit(0)), days) - days

    changed = (
        users.join(first_outcomes_all(cdm.cohort).withColumnRenamed("person_id", "subject_id"), "subject_id")
        .where(onset <= days)
        .groupBy(F.col("condition_concept_id").alias("cohort_id"), DRUG)
        .agg(
            F.lit(0).cast("long").alias("users"),
            F.sum(lost(onset + days + 1)).alias("days_before"),
            F.sum(lost(onset)).alias("days_after"),
            F.count_if((onset < 0) & (onset >= -days)).alias("cases_before"),
            F.count_if(onset > 0).alias("cases_after"),
        )
    )
    before, after = (F.col(c) / F.lit(DAYS_PER_YEAR) for c in ("days_before", "days_after"))
    return (
        totals_by_cohort(everyone, changed, cohort_ids(cdm.cohort), [DRUG])
        .where(F.col("cases_before") + F.col("cases_after") > 0)
        .select(
            DRUG,
            F.col("cohort_id").alias("condition_concept_id"),
            "users",
            "cases_before",
            before.alias("years_before"),
            "cases_after",
            after.alias("years_after"),
            ratio(ratio("cases_after", after), ratio("cases_before", before)).alias("rate_ratio"),
        )
    )
