"""Strata of calendar year, gender and age band: the numerators and denominators of incidence.

A stratum is ``(index_year, gender, age_decile)``: gender is the concept name of the person's
gender concept, and the age decile is taken at ``index_year``. People missing from ``person`` or
whose gender is not a concept are dropped. Keys are compared with plain equality, so a NULL decile
forms a stratum of its own that never matches a case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistrata.functions.columns import age_decile, calendar_year, within_years
from epistrata.functions.sizing import LITERAL_VALUES, broadcast_if_small, small_rows

STRATUM = ["index_year", "gender", "age_decile"]


def _gender_lookup(person: DataFrame, concept: DataFrame) -> tuple[DataFrame, bool]:
    """The gender lookup and whether its size is already bounded by a short list of ids."""
    used = person.select(F.col("gender_concept_id").alias("concept_id")).where(
        F.col("concept_id").isNotNull()
    ).distinct()
    listed = small_rows(used, LITERAL_VALUES)
    if listed is not None:
        kept = concept.where(F.col("concept_id").isin(sorted(r.concept_id for r in listed)))
    else:
        kept = concept.join(used, "concept_id", "left_semi")
    names = kept.select(
        F.col("concept_id").alias("gender_concept_id"), F.col("concept_name").alias("gender")
    )
    return names, listed is not None


def gender_names(person: DataFrame, concept: DataFrame) -> DataFrame:
    """``gender_concept_id, gender`` for the gender concepts people actually use.

    A full vocabulary has millions of concepts; only the handful used as genders is needed. The
    used ids are read first (one narrow scan of ``person``) and, when there are at most
    :data:`LITERAL_VALUES` of them, reach the ``concept`` scan as a pushed-down ``IN`` filter, so
    the vocabulary is never shuffled. Otherwise a semi join cuts the dictionary down.
    """
    return _gender_lookup(person, concept)[0]


def person_strata(person: DataFrame, concept: DataFrame, how: str = "inner") -> DataFrame:
    """``person_id, gender, year_of_birth`` for people whose gender is a concept.

    With ``how="left"`` the others are kept, with a NULL gender.

    The gender lookup is broadcast, so the person table is never shuffled by its few gender
    values. Concept ids are unique, so a lookup cut down to a listed set of ids has at most that
    many rows and is broadcast as it is; any other lookup is broadcast only after a size check.
    """
    names, bounded = _gender_lookup(person, concept)
    names = F.broadcast(names) if bounded else broadcast_if_small(names)
    return person.select("person_id", "gender_concept_id", "year_of_birth").join(
        names, "gender_concept_id", how
    ).select("person_id", "gender", "year_of_birth")


def entry_years(entries: DataFrame) -> DataFrame:
    """Distinct ``subject_id, index_year`` of cohort entries.

    Deduplicating before any join combines map-side, so a person with many entries, or a cohort
    table with repeated rows, sends at most one row per year and map task to the shuffle.
    """
    return entries.select(
        "subject_id", calendar_year("cohort_start_date").alias("index_year")
    ).distinct()


def with_strata(entries: DataFrame, strata: DataFrame) -> DataFrame:
    """Each cohort entry with its index year, gender and age decile at that year.

    Repeated entries stay repeated; entries of people outside ``strata`` are dropped.
    """
    return (
        entries.select("subject_id", "cohort_start_date")
        .join(strata, F.col("subject_id") == F.col("person_id"))
        .select(
            "subject_id",
            "cohort_start_date",
            calendar_year("cohort_start_date").alias("index_year"),
            "gender",
            age_decile(calendar_year("cohort_start_date"), "year_of_birth").alias("age_decile"),
        )
    )


def cases_by_stratum(entries: DataFrame, strata: DataFrame) -> DataFrame:
    """Distinct people with an entry, per entry year, gender and age decile.

    A person counts in every year with an entry, observed or not; entries within one year count
    once. After :func:`entry_years` each (person, year) row is distinct, so a plain count is the
    distinct count.
    """
    return (
        entry_years(entries)
        .join(strata, F.col("subject_id") == F.col("person_id"))
        .select("index_year", "gender", age_decile("index_year", "year_of_birth").alias("age_decile"))
        .groupBy(*STRATUM)
        .agg(F.count(F.lit(1)).alias("person_count"))
    )


def reporting_years(
    periods: DataFrame, year_start: int | None = None, year_end: int | None = None
) -> DataFrame:
    """Calendar years in which some observation period starts, optionally bounded.

    Years in which periods only continue or end are not reporting years.
    """
    return (
        periods.where(within_years("observation_period_start_date", year_start, year_end))
        .select(calendar_year("observation_period_start_date").alias("index_year"))
        .where(F.col("index_year").isNotNull())
        .distinct()
    )


def period_spans(periods: DataFrame) -> DataFrame:
    """``person_id, y0, y1``: start and end year of each period that covers at least one year."""
    y0 = calendar_year("observation_period_start_date")
    y1 = calendar_year("observation_period_end_date")
    return periods.select("person_id", y0.alias("y0"), y1.alias("y1")).where(
        F.col("y0").isNotNull() & F.col("y1").isNotNull() & (F.col("y0") <= F.col("y1"))
    )


def disjoint_year_spans(spans: DataFrame) -> DataFrame:
    """``person_id, y0, y1``: the years that a person's ``spans`` cover, each year in one span only.

    Spans that start in one year are joined before they are sorted, so a person has at most one row
    for each start year in the window, however many periods there are.
    """
    by_start = spans.groupBy("person_id", "y0").agg(F.max("y1").alias("y1"))
    earlier = Window.partitionBy("person_id").orderBy("y0").rowsBetween(Window.unboundedPreceding, -1)
    return (
        by_start.withColumn("reached", F.max("y1").over(earlier))
        .select("person_id", F.greatest(F.col("y0"), F.col("reached") + 1).alias("y0"), "y1")
        .where(F.col("y0") <= F.col("y1"))
    )


def expand_years(spans: DataFrame, years: DataFrame) -> DataFrame:
    """One row per span and reporting year it covers, in column ``index_year``.

    The span is clipped to the range of reporting years before it is expanded, so an open-ended
    9999-12-31 end expands only up to the last reporting year. The reporting years are few, so
    they normally become a literal IN filter; above :data:`LITERAL_VALUES` of them a semi join
    takes over.
    """
    keep = [c for c in spans.columns if c not in ("y0", "y1")]
    listed = small_rows(years, LITERAL_VALUES)
    if listed is not None:
        values = sorted(r.index_year for r in listed)
        if not values:
            return spans.select(*keep, F.lit(None).cast("int").alias("index_year")).where(F.lit(False))
        lo, hi = F.lit(values[0]), F.lit(values[-1])
    else:
        bounds = years.agg(F.min("index_year").alias("lo"), F.max("index_year").alias("hi"))
        lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    first, last = F.greatest(F.col("y0"), lo), F.least(F.col("y1"), hi)
    expanded = spans.where(first <= last).select(
        *keep, F.explode(F.sequence(first, last)).alias("index_year")
    )
    if listed is not None:
        return expanded.where(F.col("index_year").isin(values))
    return expanded.join(years, "index_year", "left_semi")


def observed_years(periods: DataFrame, years: DataFrame) -> DataFrame:
    """``person_id, index_year`` for every reporting year some period of the person covers.

    A period covers the years from its start year to its end year; one with a NULL date, or ending
    in an earlier year than it starts, covers none. Several periods covering a year give one row.
    """
    return expand_years(disjoint_year_spans(period_spans(periods)), years).select("person_id", "index_year")


def _strata_by_year(spans: DataFrame, years: DataFrame, strata: DataFrame) -> DataFrame:
    """``spans`` by reporting year, with the person's gender and age decile, each stratum once.

    ``spans`` must not repeat a year of a person, unless in another column the rows differ. A person
    listed several times in ``strata`` counts once per gender and decile: at any year the decile falls
    as the birth year rises, so in order of birth year a row repeats a stratum only if the row before
    it has the same one. Rows are therefore compared with a neighbour, and no task holds the people of
    every year in memory.
    """
    order = Window.partitionBy("person_id").orderBy("gender", "year_of_birth")
    listed = strata.withColumn("before", F.lag(F.struct("gender", "year_of_birth")).over(order))
    decile = age_decile("index_year", "year_of_birth")
    repeated = (
        F.col("before").isNotNull()
        & F.col("before.gender").eqNullSafe(F.col("gender"))
        & age_decile("index_year", "before.year_of_birth").eqNullSafe(decile)
    )
    return (
        expand_years(spans.join(listed, "person_id"), years)
        .where(~repeated)
        .withColumn("age_decile", decile)
        .drop("year_of_birth", "before")
    )


def denominator_members(periods: DataFrame, years: DataFrame, strata: DataFrame) -> DataFrame:
    """The people behind each denominator: ``person_id, index_year, gender, age_decile``.

    Overlapping periods are parted before their years are expanded, so the shuffles move at most one
    row per period rather than one per covered year, and the expanded rows need no de-duplication.
    """
    spans = disjoint_year_spans(period_spans(periods))
    return _strata_by_year(spans, years, strata).select("person_id", *STRATUM)


def population_by_stratum(periods: DataFrame, years: DataFrame, strata: DataFrame) -> DataFrame:
    """Distinct people observed in each reporting year, per gender and age decile."""
    return (
        denominator_members(periods, years, strata)
        .groupBy(*STRATUM)
        .agg(F.count(F.lit(1)).alias("total_count"))
    )


def stratum_counts(
    periods: DataFrame, years: DataFrame, entries: DataFrame, strata: DataFrame
) -> DataFrame:
    """Per observed stratum: ``index_year, gender, age_decile, total_count, person_count``.

    ``total_count`` is :func:`population_by_stratum`'s distinct observed people and
    ``person_count`` is :func:`cases_by_stratum`'s distinct people entering ``entries`` in that
    stratum, NULL when there are none. Only strata with an observed person are returned, and a
    stratum with a NULL key never has cases, as with a left join on plain equality.

    Both counts come from one pass: the disjoint year spans of observation and the distinct (person,
    entry year) rows are stacked and meet the person strata in a single join keyed by the person, so
    the person table is shuffled once; the expansion and the partial counts then run in that join's
    partitions. Entry years that are not reporting years are dropped on the way, since no observed
    stratum could take them.
    """
    spans = disjoint_year_spans(period_spans(periods)).select("person_id", F.lit(True).alias("observed"), "y0", "y1")
    entered = entry_years(entries).select(
        F.col("subject_id").alias("person_id"),
        F.lit(False).alias("observed"),
        F.col("index_year").alias("y0"),
        F.col("index_year").alias("y1"),
    )
    rows = _strata_by_year(spans.unionByName(entered), years, strata)
    keyed = F.col("gender").isNotNull() & F.col("age_decile").isNotNull()
    return (
        rows.groupBy(*STRATUM)
        .agg(
            F.count_if(F.col("observed")).alias("total_count"),
            F.count_if(~F.col("observed")).alias("entered"),
        )
        .where(F.col("total_count") > 0)
        .select(
            *STRATUM,
            "total_count",
            F.when(keyed & (F.col("entered") > 0), F.col("entered")).alias("person_count"),
        )
    )
