"""Drug-outcome screen: every drug's new users followed to their first outcome.

New users are people whose first era of a drug starts at least ``washout_days`` into an observation
period. Each is followed per protocol (to the era's end) and intent to treat (to the end of the
observation period containing the index date), and the incidence proportion and rate of the outcome
cohort are reported per drug.

All joins are keyed by the person id, so after the first-exposure shuffle the user rows, the
periods and the outcomes meet partition by partition; the per-drug aggregate then merges partial
sums, so the few drugs holding a large share of rows never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.operators.cohorts import (
    first_exposures,
    first_outcomes,
    first_outcomes_all,
    follow_new_users,
    new_user_cohorts,
    with_follow_up,
)
from epistrata.operators.exposure import (
    time_at_risk,
    time_at_risk_by_outcome,
    with_drug_names,
    with_incidence_measures,
)
from epistrata.sources.cdm import Cdm

SUMMARY_COLUMNS = [
    "cohort_definition_id",
    "drug_cohort_definition_name",
    "condition_concept_id",
    "phenotype_cohort_definition_name",
    "num_persons_pp_risk",
    "num_persons_post_pp",
    "pt_pp",
    "ip_pp_1000pp",
    "ir_pp_1000pp",
    "num_persons_post_itt",
    "pt_itt",
    "ip_itt_1000pp",
    "ir_itt_1000pp",
]

MEASURE_COLUMNS = [c for c in SUMMARY_COLUMNS if c not in ("drug_cohort_definition_name",
                                                          "condition_concept_id",
                                                          "phenotype_cohort_definition_name")]


def new_users(cdm: Cdm, washout_days: int = 365) -> DataFrame:
    """New-user cohorts of every drug, in cohort shape (one row per qualifying period)."""
    return new_user_cohorts(first_exposures(cdm.drug_era), cdm.observation_period, washout_days)


def follow_up(cdm: Cdm, washout_days: int = 365, users: DataFrame | None = None) -> DataFrame:
    """User rows: new users with the end of each observation period containing the index date.

    Each row stands for ``copies`` rows. Saved ``users`` are joined to the periods as they are.
    """
    if users is not None:
        return with_follow_up(users, cdm.observation_period).withColumn("copies", F.lit(1))
    return follow_new_users(first_exposures(cdm.drug_era), cdm.observation_period, washout_days)


def drug_outcome_measures(
    cdm: Cdm, outcome_id: int, washout_days: int = 365, users: DataFrame | None = None
) -> DataFrame:
    """Per drug id, named or not: people at risk and the PP and ITT measures per 1,000."""
    risk = time_at_risk(
        follow_up(cdm, washout_days, users), first_outcomes(cdm.cohort, outcome_id), outcome_id
    )
    return with_incidence_measures(risk)


def drug_outcome_summary(
    cdm: Cdm, outcome_id: int, washout_days: int = 365, users: DataFrame | None = None
) -> DataFrame:
    """The drug-outcome report for one outcome cohort, one row per drug found in ``concept``.

    A drug is reported only if one of its new users has the outcome at some time, even before the
    index date or after follow-up ends. ``condition_concept_id`` and
    ``phenotype_cohort_definition_name`` both hold the outcome cohort id. Pass ``users`` to reuse
    new-user cohorts already built (and saved) for another outcome.
    """
    measures = drug_outcome_measures(cdm, outcome_id, washout_days, users)
    named = with_drug_names(measures, cdm.concept)
    return named.select(
        *[
            F.lit(outcome_id).cast("long").alias(c) if c == "phenotype_cohort_definition_name" else c
            for c in SUMMARY_COLUMNS
        ]
    )


def drug_outcome_screen(
    cdm: Cdm, washout_days: int = 365, users: DataFrame | None = None
) -> DataFrame:
    """The drug-outcome summary for every cohort of the table as outcome, in one job.

    The new-user rows are built once and shared by all outcomes: each drug's totals over them are
    computed once, and each outcome only subtracts what its prior outcomes and cases remove. One
    row per (drug, outcome) with some user having that outcome, for drugs found in ``concept``.
    """
    risk = time_at_risk_by_outcome(
        follow_up(cdm, washout_days, users), first_outcomes_all(cdm.cohort)
    )
    named = with_drug_names(with_incidence_measures(risk), cdm.concept)
    return named.select(*[c for c in SUMMARY_COLUMNS if c != "phenotype_cohort_definition_name"])
