"""Outcomes observed among a drug's new users against those expected at the rates of all new users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.functions.columns import age_decile, calendar_year, days_between, ratio
from epistrata.operators.cohorts import first_outcomes_all
from epistrata.operators.strata import person_strata
from epistrata.operators.totals import totals_by_cohort
from epistrata.plans.drug_outcome import follow_up
from epistrata.plans.incidence import cohort_ids
from epistrata.sources.cdm import Cdm

PERSON_STRATUM = ["gender", "age_decile"]


def drug_outcome_strata(cdm: Cdm, washout_days: int = 365) -> DataFrame:
    """Per outcome, drug, gender and age decile: user rows at risk, their cases and days on the drug.

    Users are followed per protocol, from the index date to the outcome or the end of the first
    era; a missing or earlier end adds no days. Rows with the outcome on or before the index date
    aren't at risk. An unknown gender or birth year forms strata of its own. Columns: ``cohort_id``
    (the outcome), ``cohort_definition_id`` (the drug), the stratum, ``users``, ``cases``, ``days``.
    """
    index, end, onset = F.col("cohort_start_date"), F.col("cohort_end_date"), F.col("condition_start_date")
    people = person_strata(cdm.person, cdm.concept, "left").withColumnRenamed("person_id", "subject_id")
    copies, days = F.col("copies"), F.greatest(days_between(index, end), F.lit(0))
    users = (
        follow_up(cdm, washout_days)
        .join(people, "subject_id", "left")
        .withColumns({"age_decile": age_decile(calendar_year(index), "year_of_birth"), "days": days})
    )
    keys = ["cohort_definition_id", *PERSON_STRATUM]
    everyone = users.groupBy(*keys).agg(F.sum(copies).alias("users"), F.sum(copies * F.col("days")).alias("days"))
    prior = onset <= index
    # With the outcome before the index date a row loses all its days, else those after the outcome.
    lost = F.when(prior, F.col("days")).otherwise(days_between(onset, end))
    changed = (
        users.join(first_outcomes_all(cdm.cohort).withColumnRenamed("person_id", "subject_id"), "subject_id")
        .where(prior | (onset <= end))
        .groupBy(F.col("condition_concept_id").alias("cohort_id"), *keys)
        .agg(
            (-F.coalesce(F.sum(F.when(prior, copies)), F.lit(0))).alias("users"),
            (-F.sum(copies * lost)).alias("days"),
            F.sum(F.when(~prior, copies)).alias("cases"),
        )
    )
    return totals_by_cohort(everyone, changed, cohort_ids(cdm.cohort), keys)


def drug_outcome_observed_expected(cdm: Cdm, washout_days: int = 365) -> DataFrame:
    """Per drug and outcome: observed cases, those expected, and their ratio (indirect standardisation).

    ``expected`` applies to each stratum's days on the drug the rate of the outcome among the new users
    of all drugs in that stratum, so observed and expected have the same total for every outcome.
    ``ratio`` is NULL where nothing is expected.
    """
    # One row per outcome, drug and stratum, needed for the rates and again for the drugs.
    strata = drug_outcome_strata(cdm, washout_days).checkpoint()
    by_stratum = ["cohort_id", *PERSON_STRATUM]
    rates = strata.groupBy(*by_stratum).agg(
        F.coalesce(ratio(F.sum("cases"), F.sum("days")), F.lit(0.0)).alias("rate")
    ).select(*[F.col(c).alias(f"of_{c}") for c in by_stratum], "rate")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in by_stratum]
    return (
        strata.join(rates, same)
        .groupBy("cohort_definition_id", F.col("cohort_id").alias("condition_concept_id"))
        .agg(
            F.sum("users").alias("users"),
            F.sum("cases").alias("observed"),
            F.sum(F.col("days") * F.col("rate")).alias("expected"),
        )
        .where(F.col("users") > 0)
        .select(
            "cohort_definition_id",
            "condition_concept_id",
            "observed",
            "expected",
            ratio("observed", "expected").alias("ratio"),
        )
    )
