"""Which drugs the members of each cohort take in the year before and the year after they enter it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistrata.functions.columns import calendar_year, ratio
from epistrata.operators.cohorts import first_outcomes_all
from epistrata.operators.strata import expand_years
from epistrata.sources.cdm import Cdm

# Days of each window: the one before ends the day before the entry, the one after begins with it.
WINDOW_DAYS = 365


def cohort_members(cohort: DataFrame, periods: DataFrame, washout_days: int = 365) -> DataFrame:
    """``cohort_definition_id, person_id, entry``: people observed for a while before their first entry.

    Some observation period must start at least ``washout_days`` before the entry and contain it.
    """
    firsts = first_outcomes_all(cohort).select(
        F.col("condition_concept_id").alias("cohort_definition_id"),
        "person_id",
        F.col("condition_start_date").alias("entry"),
    )
    held = periods.select(
        F.col("person_id").alias("observed"),
        F.date_add("observation_period_start_date", washout_days).alias("from_day"),
        F.col("observation_period_end_date").alias("to_day"),
    )
    return firsts.join(
        held,
        (F.col("person_id") == F.col("observed")) & F.col("entry").between(F.col("from_day"), F.col("to_day")),
        "left_semi",
    )


def cohort_drug_profile(cdm: Cdm) -> DataFrame:
    """Per cohort and drug: members taking it in the year before and the year after their first entry.

    An era without an end, or ending before it starts, covers its first day. Drugs no member takes
    in either window have no row; ``drug_name`` is NULL for drugs missing from ``concept``.

    Eras and windows meet by person and calendar year, so an era is only compared with entries
    around its own years, and a person with very many eras is spread over many tasks.
    """
    members = cohort_members(cdm.cohort, cdm.observation_period)
    opens, closes = F.date_sub("entry", WINDOW_DAYS), F.date_add("entry", WINDOW_DAYS - 1)
    windows = members.select("*", F.explode(F.sequence(calendar_year(opens), calendar_year(closes))).alias("index_year"))
    start, end = F.col("drug_era_start_date"), F.col("drug_era_end_date")
    eras = (
        cdm.drug_era.where(F.col("drug_concept_id") > 0)
        .select("person_id", "drug_concept_id", start.alias("first_day"), F.greatest(start, end).alias("last_day"))
        .groupBy("person_id", "drug_concept_id", "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    # Years that any entry's windows can touch, so that an open-ended era isn't expanded forever.
    entry = F.col("cohort_start_date")
    years = cdm.cohort.select(
        F.explode(
            F.sequence(calendar_year(F.date_sub(entry, WINDOW_DAYS)), calendar_year(F.date_add(entry, WINDOW_DAYS - 1)))
        ).alias("index_year")
    ).distinct()
    by_year = expand_years(
        eras.withColumns({"y0": calendar_year("first_day"), "y1": calendar_year("last_day")}), years
    )
    first, last = F.col("first_day"), F.col("last_day")
    taken = (
        windows.join(by_year, ["person_id", "index_year"])
        .where((first <= closes) & (last >= opens))
        .groupBy("cohort_definition_id", "drug_concept_id", "person_id")
        .agg(
            F.bool_or(first < F.col("entry")).alias("before"),
            F.bool_or(last >= F.col("entry")).alias("after"),
        )
        .groupBy("cohort_definition_id", "drug_concept_id")
        .agg(F.count_if("before").alias("persons_before"), F.count_if("after").alias("persons_after"))
    )
    sizes = members.groupBy("cohort_definition_id").agg(F.count(F.lit(1)).alias("members"))
    names = cdm.concept.select(F.col("concept_id").alias("drug_concept_id"), F.col("concept_name").alias("drug_name"))
    return (
        taken.join(sizes, "cohort_definition_id")
        .join(names, "drug_concept_id", "left")
        .select(
            "cohort_definition_id",
            "drug_concept_id",
            "drug_name",
            "members",
            "persons_before",
            "persons_after",
            ratio("persons_before", "members").alias("share_before"),
            ratio("persons_after", "members").alias("share_after"),
        )
    )
