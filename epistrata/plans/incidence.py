"""Stratified and overall incidence of a cohort, and the chart-ready series.

Stratified incidence divides, per calendar year, gender and age decile, the distinct people who
enter the cohort in that year by the distinct people observed in it. Overall incidence divides the
distinct people who ever enter it by the whole person-years of observation, per 100,000.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistrata.functions.columns import age_decile, calendar_year, ratio, within_years
from epistrata.operators.cohorts import select_cohort
from epistrata.operators.person_time import count_cases, count_cases_by_cohort, total_person_years
from epistrata.operators.strata import (
    STRATUM,
    denominator_members,
    entry_years,
    expand_years,
    period_spans,
    person_strata,
    population_by_stratum,
    reporting_years,
    stratum_counts,
)
from epistrata.sources.cdm import Cdm

STRATIFIED_COLUMNS = ["index_year", "gender", "age_decile", "person_count", "total_count", "incidence"]


def _stratified(population: DataFrame, cases: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join cases onto the population strata and divide.

    Strata without cases keep NULL ``person_count`` and ``incidence``; cases outside every
    population stratum are dropped. Both sides are small aggregates.
    """
    return population.join(cases, keys, "left").select(
        *keys[:-3],
        "index_year",
        "gender",
        "age_decile",
        F.col("person_count").cast("long").alias("person_count"),
        F.col("total_count").cast("long").alias("total_count"),
        ratio("person_count", "total_count").alias("incidence"),
    )


def stratified_incidence(
    cdm: Cdm,
    cohort_id: int,
    year_start: int | None = None,
    year_end: int | None = None,
) -> DataFrame:
    """Share of observed people entering cohort ``cohort_id``, per year, gender and age decile.

    Reporting years are those in which some observation period starts, within the optional bounds;
    a period counts in each reporting year from its start year to its end year, even when it
    reaches outside the bounds. Cases are distinct people entering in the year, observed or not, so
    the ratio can exceed 1. Rows are ordered by year, gender and decile. Both counts come from one
    join with the person strata (see :func:`epistrata.operators.strata.stratum_counts`).
    """
    strata = person_strata(cdm.person, cdm.concept)
    entries = select_cohort(cdm.cohort, cohort_id, year_start, year_end)
    years = reporting_years(cdm.observation_period, year_start, year_end)
    counts = stratum_counts(cdm.observation_period, years, entries, strata)
    return counts.select(
        *STRATUM,
        F.col("person_count").cast("long").alias("person_count"),
        F.col("total_count").cast("long").alias("total_count"),
        ratio("person_count", "total_count").alias("incidence"),
    ).orderBy(*STRATUM)


def cohort_ids(cohort: DataFrame) -> list[int]:
    """The cohort definition ids in a cohort table, ascending.

    One number for each definition, however many entries the table has; reports are named by them.
    """
    rows = cohort.select("cohort_definition_id").distinct().collect()
    return sorted(r.cohort_definition_id for r in rows)


def stratified_incidence_all_cohorts(
    cdm: Cdm,
    ids: list[int] | None = None,
    year_start: int | None = None,
    year_end: int | None = None,
) -> DataFrame:
    """Stratified incidence of every cohort in the table, in one job.

    The optional year bounds apply as in :func:`stratified_incidence`, to the entry years and to
    the reporting years. The denominators are computed once and shared. Every cohort gets every
    denominator stratum: the few cohort ids are attached to the strata as a literal array and
    exploded.
    """
    ids = cohort_ids(cdm.cohort) if ids is None else ids
    strata = person_strata(cdm.person, cdm.concept)
    years = reporting_years(cdm.observation_period, year_start, year_end)
    population = population_by_stratum(cdm.observation_period, years, strata).select(
        F.explode(F.array(*[F.lit(i) for i in ids]).cast("array<bigint>")).alias("cohort_definition_id"),
        *STRATUM,
        "total_count",
    )
    entries = cdm.cohort.where(
        F.col("cohort_definition_id").isin(ids) & within_years("cohort_start_date", year_start, year_end)
    )
    firsts = (
        entries.select(
            "cohort_definition_id", "subject_id", calendar_year("cohort_start_date").alias("index_year")
        )
        .distinct()
        .join(strata, F.col("subject_id") == F.col("person_id"))
    )
    cases = (
        firsts.select(
            "cohort_definition_id",
            "index_year",
            "gender",
            age_decile("index_year", "year_of_birth").alias("age_decile"),
        )
        .groupBy("cohort_definition_id", *STRATUM)
        .agg(F.count(F.lit(1)).alias("person_count"))
    )
    return _stratified(population, cases, ["cohort_definition_id", *STRATUM]).orderBy(
        "cohort_definition_id", *STRATUM
    )


def approx_stratified_incidence(cdm: Cdm, cohort_id: int, rsd: float = 0.01) -> DataFrame:
    """Stratified incidence with HyperLogLog distinct counts, for very large populations.

    The strata are exactly those of :func:`stratified_incidence`; only the two distinct counts are
    estimated, with relative standard deviation ``rsd``. No (person, year) de-duplication shuffle is
    needed: period spans and cohort entries are stacked, meet the person strata in one join, and
    each stratum keeps one sketch per count, merged map-side. A stratum whose case sketch is empty
    gets a NULL ``person_count``, as does any stratum with a NULL key.
    """
    strata = person_strata(cdm.person, cdm.concept)
    years = reporting_years(cdm.observation_period)
    spans = period_spans(cdm.observation_period).select(
        "person_id", F.lit(True).alias("observed"), "y0", "y1"
    )
    entered = select_cohort(cdm.cohort, cohort_id).select(
        F.col("subject_id").alias("person_id"),
        F.lit(False).alias("observed"),
        calendar_year("cohort_start_date").alias("y0"),
        calendar_year("cohort_start_date").alias("y1"),
    )
    rows = expand_years(spans.unionByName(entered).join(strata, "person_id"), years).select(
        "observed",
        "person_id",
        "index_year",
        "gender",
        age_decile("index_year", "year_of_birth").alias("age_decile"),
    )
    person = F.col("person_id")
    keyed = F.col("gender").isNotNull() & F.col("age_decile").isNotNull()
    # This sketch counts small strata exactly; its error is about 1.04 / sqrt(2 ** bits).
    bits = math.ceil(2 * math.log2(1.04 / rsd))

    def estimate(kept: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(kept, person), bits))

    return (
        rows.groupBy(*STRATUM)
        .agg(
            estimate(F.col("observed")).alias("total_count"),
            estimate(~F.col("observed")).alias("entered"),
        )
        .where(F.col("total_count") > 0)
        .select(
            *STRATUM,
            F.when(keyed & (F.col("entered") > 0), F.col("entered")).cast("long").alias("person_count"),
            F.col("total_count").cast("long").alias("total_count"),
        )
        .select(*STRATUM, "person_count", "total_count", ratio("person_count", "total_count").alias("incidence"))
        .orderBy(*STRATUM)
    )


def source_name_frame(cdm_source: DataFrame) -> DataFrame:
    """One row, ``cdm_source_name``, exactly as stored; fails unless the table has one row."""
    return cdm_source.agg(
        F.when(
            F.count(F.lit(1)) == 1, F.max("cdm_source_name")
        ).otherwise(
            F.raise_error(F.lit("cdm_source must hold exactly one row")).cast("string")
        ).alias("cdm_source_name")
    )


def _only_source(cdm_source: DataFrame, column: str) -> object:
    rows = cdm_source.select(column).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"cdm_source must hold exactly one row, found {len(rows)}+")
    return rows[0][0]


def source_name(cdm_source: DataFrame) -> str:
    """The data source name, for labels and file names; fails unless there is exactly one row."""
    return _only_source(cdm_source, "cdm_source_name")


def release_date(cdm_source: DataFrame) -> dt.date:
    """The day the data was released, after which nothing is observed; fails unless there is one row."""
    released = _only_source(cdm_source, "cdm_release_date")
    if released is None:
        raise ValueError("cdm_source has no cdm_release_date")
    return released


def _per_100k(cases: Column, person_time: Column) -> Column:
    return ratio(cases, person_time) * F.lit(100000.0)


def overall_incidence(
    cdm: Cdm,
    cohort_id: int,
    year_start: int | None = None,
    year_end: int | None = None,
) -> DataFrame:
    """Distinct people entering the cohort per 100,000 whole person-years, labelled by source.

    Cases are distinct subjects with an entry (within the entry-year bounds), with no check against
    ``person`` or observation. Person-years are whole years per period, summed over the periods
    lying wholly inside the bounds. The ratio is NULL when there is no person-time.

    The two aggregates read different tables; the person-time and the source name enter the
    one-row result as scalar subqueries, so no join is planned.
    """
    cases = count_cases(select_cohort(cdm.cohort, cohort_id, year_start, year_end))
    person_time = total_person_years(cdm.observation_period, year_start, year_end).scalar()
    name = source_name_frame(cdm.cdm_source).scalar()
    return cases.select(
        name.alias("cdm_source_name"),
        _per_100k(F.col("person_count"), person_time).alias("incidence_per_100k_years"),
    )


def overall_incidence_all_cohorts(
    cdm: Cdm, year_start: int | None = None, year_end: int | None = None
) -> DataFrame:
    """Overall incidence of every cohort in the table, sharing one person-time total.

    The optional year bounds apply as in :func:`overall_incidence`: entries by entry year, and
    only periods lying wholly inside the bounds. Every cohort of the table gets a row.
    """
    person_time = total_person_years(cdm.observation_period, year_start, year_end).scalar()
    name = source_name_frame(cdm.cdm_source).scalar()
    return count_cases_by_cohort(cdm.cohort, year_start, year_end).select(
        name.alias("cdm_source_name"),
        "cohort_definition_id",
        _per_100k(F.col("person_count"), person_time).alias("incidence_per_100k_years"),
    )


def approx_overall_incidence(cdm: Cdm, cohort_id: int, rsd: float = 0.004) -> DataFrame:
    """Overall incidence with a HyperLogLog estimate of the distinct cases; person-time is exact."""
    cases = select_cohort(cdm.cohort, cohort_id).agg(
        F.approx_count_distinct("subject_id", rsd).alias("person_count")
    )
    person_time = total_person_years(cdm.observation_period).scalar()
    name = source_name_frame(cdm.cdm_source).scalar()
    return cases.select(
        name.alias("cdm_source_name"),
        _per_100k(F.col("person_count"), person_time).alias("incidence_per_100k_years"),
    )


def incidence_series(stratified: DataFrame) -> DataFrame:
    """Chart-ready series: one panel per age decile, one series per gender, shared year range.

    ``incidence_per_1000`` is the incidence times 1,000 (NULL stays NULL). Strata with a NULL decile
    have no panel and are left out. ``panel`` numbers the deciles present from 1 without gaps, and
    ``year_min``/``year_max`` span all strata. The year range enters as scalar subqueries. No window spans the whole result.
    """
    rows = stratified.where(F.col("age_decile").isNotNull())
    deciles = rows.select("age_decile").distinct()
    panels = deciles.select(
        "age_decile",
        F.dense_rank().over(Window.orderBy("age_decile")).alias("panel"),
    )
    bounds = stratified.agg(F.min("index_year").alias("lo"), F.max("index_year").alias("hi"))
    return rows.join(panels, "age_decile").select(
        F.col("panel").cast("int").alias("panel"),
        "age_decile",
        "gender",
        "index_year",
        (F.col("incidence") * F.lit(1000.0)).alias("incidence_per_1000"),
        bounds.select("lo").scalar().cast("int").alias("year_min"),
        bounds.select("hi").scalar().cast("int").alias("year_max"),
    )


__all__ = [
    "STRATIFIED_COLUMNS",
    "approx_overall_incidence",
    "approx_stratified_incidence",
    "cohort_ids",
    "denominator_members",
    "entry_years",
    "incidence_series",
    "overall_incidence",
    "overall_incidence_all_cohorts",
    "release_date",
    "source_name",
    "source_name_frame",
    "stratified_incidence",
    "stratified_incidence_all_cohorts",
]
