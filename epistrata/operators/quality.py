"""Checks on the inputs whose violations change the incidence and drug-outcome numbers.

These report and never alter data: drugs that vanish for want of a name, first eras whose choice
is decided by a tie, washout attrition, overlapping observation periods that multiply follow-up
rows, and per-table rule violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistrata.functions.columns import calendar_year
from epistrata.functions.sizing import broadcast_if_small
from epistrata.operators.cohorts import first_exposures
from epistrata.operators.strata import gender_names


def drugs_missing_from_concept(drug_era: DataFrame, concept: DataFrame) -> DataFrame:
    """Mapped drug ids used in ``drug_era`` with no ``concept`` row: era rows and distinct people.

    The eras are aggregated per drug first, so only one row per drug meets the dictionary.
    """
    per_drug = (
        drug_era.where(F.col("drug_concept_id") > 0)
        .groupBy("drug_concept_id")
        .agg(
            F.count(F.lit(1)).alias("era_rows"),
            F.count_distinct("person_id").alias("persons"),
        )
    )
    ids = concept.select(F.col("concept_id").alias("drug_concept_id"))
    return per_drug.join(ids, "drug_concept_id", "left_anti")


def tied_first_eras(drug_era: DataFrame) -> DataFrame:
    """Person-drug pairs whose earliest eras tie on start date but differ in end date.

    A NULL end counts as a value of its own. ``tied_eras`` counts the eras on that date, repeated
    rows included; ``earliest_end``/``latest_end`` are the extreme non-NULL ends.

    Eras are first summarised per person, drug and start date (combining map-side); only those
    summaries are ranked per person and drug.
    """
    per_start = (
        drug_era.where(F.col("drug_concept_id") > 0)
        .groupBy("person_id", "drug_concept_id", "drug_era_start_date")
        .agg(
            F.count(F.lit(1)).alias("tied_eras"),
            F.count("drug_era_end_date").alias("dated"),
            F.min("drug_era_end_date").alias("earliest_end"),
            F.max("drug_era_end_date").alias("latest_end"),
        )
    )
    earliest = Window.partitionBy("person_id", "drug_concept_id").orderBy("drug_era_start_date")
    firsts = per_start.withColumn("rn", F.row_number().over(earliest)).where(F.col("rn") == 1)
    has_null = F.col("dated") < F.col("tied_eras")
    two_dates = F.col("earliest_end") < F.col("latest_end")
    return firsts.where(two_dates | (has_null & (F.col("dated") > 0))).select(
        "person_id",
        "drug_concept_id",
        "drug_era_start_date",
        "tied_eras",
        "earliest_end",
        "latest_end",
    )


def new_user_attrition(
    drug_era: DataFrame, periods: DataFrame, washout_days: int = 365
) -> DataFrame:
    """Per drug: people with a first era, those passing the washout, and their follow-up rows.

    ``follow_up_rows`` is the sum over first eras of (qualifying periods) x (containing periods),
    the number of rows the drug-outcome follow-up produces. Each first era meets its person's
    periods once; both counts come from that single join.
    """
    first = first_exposures(drug_era)
    op = periods.select(
        F.col("person_id").alias("subject_id"),
        F.col("observation_period_start_date").alias("op_start"),
        F.col("observation_period_end_date").alias("op_end"),
    )
    index = F.col("cohort_start_date")
    qualifies = (index >= F.date_add("op_start", washout_days)) & (index <= F.col("op_end"))
    contains = (index >= F.col("op_start")) & (index <= F.col("op_end"))
    per_era = (
        first.join(op, "subject_id", "left")
        .groupBy("subject_id", "cohort_definition_id")
        .agg(
            F.count_if(F.coalesce(qualifies, F.lit(False))).alias("qualifying"),
            F.count_if(F.coalesce(contains, F.lit(False))).alias("containing"),
        )
    )
    return per_era.groupBy(F.col("cohort_definition_id").alias("drug_concept_id")).agg(
        F.count(F.lit(1)).alias("first_users"),
        F.count_if(F.col("qualifying") > 0).alias("new_users"),
        F.sum(F.col("qualifying") * F.col("containing")).cast("long").alias("follow_up_rows"),
    )


def overlapping_periods(periods: DataFrame) -> DataFrame:
    """Pairs of a person's observation periods sharing at least one day, ends inclusive.

    Only periods with both dates and start <= end take part. Each pair appears once, with
    ``observation_period_id_a < observation_period_id_b`` and ``overlap_days`` = days from the later
    start to the earlier end, plus one.

    Periods are not compared with every other period of their person. Only periods that overlap
    some other period (found by :func:`overlapping_period_rows` without forming pairs) are paired
    at all. Each is listed under the calendar years it spans (clipped to the last start year in
    the data), and pairs are only formed within a person and year; a pair is kept in the year its
    overlap begins, so it is found once. The window step leaves the rows partitioned by person, so
    the self join needs no further shuffle.
    """
    valid = overlapping_period_rows(periods, keep_dates=True).select(
        "observation_period_id",
        "person_id",
        F.col("observation_period_start_date").alias("s"),
        F.col("observation_period_end_date").alias("e"),
    )
    last_start = valid.agg(F.max(calendar_year("s"))).scalar()
    listed = valid.where(calendar_year("s") <= last_start).select(
        "*",
        F.explode(
            F.sequence(calendar_year("s"), F.least(calendar_year("e"), last_start))
        ).alias("bucket"),
    )
    a, b = listed.alias("a"), listed.alias("b")
    shared_from = F.greatest(F.col("a.s"), F.col("b.s"))
    return (
        a.join(
            b,
            (F.col("a.person_id") == F.col("b.person_id"))
            & (F.col("a.bucket") == F.col("b.bucket"))
            & (F.col("a.observation_period_id") < F.col("b.observation_period_id"))
            & (F.col("a.s") <= F.col("b.e"))
            & (F.col("b.s") <= F.col("a.e")),
        )
        .where(F.col("a.bucket") == calendar_year(shared_from))
        .select(
            F.col("a.person_id").alias("person_id"),
            F.col("a.observation_period_id").alias("observation_period_id_a"),
            F.col("b.observation_period_id").alias("observation_period_id_b"),
            (F.datediff(F.least(F.col("a.e"), F.col("b.e")), shared_from) + 1)
            .cast("int")
            .alias("overlap_days"),
        )
    )


def overlapping_period_rows(periods: DataFrame, keep_dates: bool = False) -> DataFrame:
    """The periods that share at least one day with another period of the same person.

    Only periods with both dates and start <= end take part, ends inclusive. With a person's
    periods ordered by start, a period overlaps an earlier one exactly when some earlier end
    reaches its start, and a later one exactly when the next start is on or before its end, since
    the next start is the earliest of all later starts. Two window steps over the ordered periods
    decide this for every period, so no pairs are formed however many periods a person has.
    ``keep_dates`` keeps the two dates of each period.
    """
    start, end = F.col("observation_period_start_date"), F.col("observation_period_end_date")
    valid = periods.where(start.isNotNull() & end.isNotNull() & (start <= end))
    ordered = Window.partitionBy("person_id").orderBy(start, F.col("observation_period_id"))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    flagged = valid.select(
        "observation_period_id",
        "person_id",
        (F.max(end).over(earlier) >= start).alias("meets_earlier"),
        (F.lead(start).over(ordered) <= end).alias("meets_later"),
        start,
        end,
    ).where(F.col("meets_earlier") | F.col("meets_later"))
    kept = ["observation_period_id", "person_id"]
    if keep_dates:
        kept += ["observation_period_start_date", "observation_period_end_date"]
    return flagged.select(*kept)


def _check_counts(df: DataFrame, table: str, **counts: F.Column) -> DataFrame:
    """One row per named count of ``df``: ``table_name, check_name, violating_rows``."""
    wide = df.agg(*[c.cast("long").alias(name) for name, c in counts.items()])
    return wide.unpivot([], list(counts), "check_name", "violating_rows").select(
        F.lit(table).alias("table_name"), "check_name", "violating_rows"
    )


def validate_cdm_inputs(
    person: DataFrame,
    periods: DataFrame,
    drug_era: DataFrame,
    cohort: DataFrame,
    concept: DataFrame,
) -> DataFrame:
    """Count the rows breaking each assumption, per table and check; all ten checks, always.

    Each table is read by one aggregate that counts all of its checks together. Cohort rows are
    matched to ``person`` after they are summed per subject, and overlapping periods are found
    without forming pairs (see :func:`overlapping_period_rows`).
    """
    names = broadcast_if_small(gender_names(person, concept))
    person_checks = _check_counts(
        person.join(names, "gender_concept_id", "left"),
        "person",
        gender_not_in_concept=F.count_if(F.col("gender").isNull()),
        null_year_of_birth=F.count_if(F.col("year_of_birth").isNull()),
    )
    start, end = F.col("observation_period_start_date"), F.col("observation_period_end_date")
    period_checks = _check_counts(
        periods,
        "observation_period",
        null_date=F.count_if(start.isNull() | end.isNull()),
        end_before_start=F.count_if(end < start),
    )
    overlapping = (
        overlapping_period_rows(periods)
        .agg(F.count(F.lit(1)).alias("violating_rows"))
        .select(
            F.lit("observation_period").alias("table_name"),
            F.lit("overlapping").alias("check_name"),
            "violating_rows",
        )
    )
    era_checks = _check_counts(
        drug_era,
        "drug_era",
        unmapped_drug=F.count_if(F.col("drug_concept_id").isNull() | (F.col("drug_concept_id") <= 0)),
        null_end=F.count_if(F.col("drug_era_end_date").isNull()),
        end_before_start=F.count_if(F.col("drug_era_end_date") < F.col("drug_era_start_date")),
    )
    per_subject = cohort.groupBy("subject_id").agg(F.count(F.lit(1)).alias("rows"))
    orphan = (
        per_subject.join(
            person.select(F.col("person_id").alias("subject_id")), "subject_id", "left_anti"
        )
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violating_rows"))
        .select(
            F.lit("cohort").alias("table_name"),
            F.lit("subject_not_in_person").alias("check_name"),
            "violating_rows",
        )
    )
    repeats = (
        cohort.groupBy(*cohort.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("violating_rows"))
        .select(
            F.lit("cohort").alias("table_name"),
            F.lit("repeated_row").alias("check_name"),
            "violating_rows",
        )
    )
    return (
        person_checks.unionByName(period_checks)
        .unionByName(overlapping)
        .unionByName(era_checks)
        .unionByName(orphan)
        .unionByName(repeats)
    )
