"""Incidence rates among people who are still susceptible, for every cohort at once.

A person is at risk of a cohort on each observed day up to the first entry. The observed days of all
people are summed once per stratum; for each cohort only the days after its members' first entries are
taken off, so the work grows with the entries and not with people times cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.functions.columns import DAYS_PER_YEAR, age_decile, calendar_year, days_between, ratio
from epistrata.operators.cohorts import first_outcomes_all
from epistrata.operators.periods import END, START, disjoint_spans
from epistrata.operators.strata import STRATUM, expand_years, person_strata, reporting_years
from epistrata.operators.totals import totals_by_cohort
from epistrata.plans.incidence import cohort_ids
from epistrata.sources.cdm import Cdm


def observed_stretches(periods: DataFrame, years: DataFrame) -> DataFrame:
    """``person_id, index_year, first_day, last_day, opens_year``: observed days by reporting year.

    Every observed day lies in exactly one stretch, however the person's periods overlap. ``opens_year``
    marks the first stretch of a person in that year. Periods without an end, or ending before they
    start, cover no day.
    """
    spans = disjoint_spans(periods.where(F.col(END) >= F.col(START)))
    by_year = expand_years(
        spans.withColumns({"y0": calendar_year(START), "y1": calendar_year(END)}), years
    )
    january, december = (F.make_date("index_year", F.lit(m), F.lit(d)) for m, d in ((1, 1), (12, 31)))
    return by_year.select(
        "person_id",
        "index_year",
        F.greatest(F.col(START), january).alias("first_day"),
        F.least(F.col(END), december).alias("last_day"),
        F.coalesce(F.col("previous_end") < january, F.lit(True)).alias("opens_year"),
    )


def incidence_rates_at_risk(cdm: Cdm) -> DataFrame:
    """First-ever entries per 1,000 person-years at risk, per cohort, year, gender and age decile.

    Days at risk are the observed days up to and including a person's first entry into the cohort.
    A case is a first entry on an observed day. Years are those in which some observation period
    starts. Only strata with someone at risk are returned; people without a known gender are left out.
    """
    people = person_strata(cdm.person, cdm.concept)
    years = reporting_years(cdm.observation_period)
    stretches = observed_stretches(cdm.observation_period, years).join(people, "person_id").withColumn(
        "age_decile", age_decile("index_year", "year_of_birth")
    )
    first, last, entry = F.col("first_day"), F.col("last_day"), F.col("condition_start_date")
    everyone = stretches.groupBy(*STRATUM).agg(
        F.count_if("opens_year").alias("persons_at_risk"),
        F.sum(days_between(first, last) + 1).alias("days"),
    )
    # A stretch counts up to the entry; the days after it, or all if it begins later, are taken off.
    after = days_between(F.greatest(entry, F.date_sub(first, 1)), last)
    entered = (
        stretches.join(first_outcomes_all(cdm.cohort), "person_id")
        .where(entry <= last)
        .groupBy(F.col("condition_concept_id").alias("cohort_id"), *STRATUM)
        .agg(
            (-F.count_if(F.col("opens_year") & (entry < first))).alias("persons_at_risk"),
            (-F.sum(after)).alias("days"),
            F.count_if(entry >= first).alias("cases"),
        )
    )
    person_years = F.col("days") / F.lit(DAYS_PER_YEAR)
    return (
        totals_by_cohort(everyone, entered, cohort_ids(cdm.cohort), STRATUM)
        .where(F.col("persons_at_risk") > 0)
        .select(
            F.col("cohort_id").alias("cohort_definition_id"),
            *STRATUM,
            "persons_at_risk",
            "cases",
            person_years.alias("person_years"),
            ratio(1000 * F.col("cases"), person_years).alias("rate_per_1000_years"),
        )
    )
