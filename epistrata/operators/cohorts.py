"""Cohort-shaped building blocks: picking entries, first exposures, new users and outcomes.

A cohort-shaped table has ``cohort_definition_id, subject_id, cohort_start_date, cohort_end_date``.
Drug cohorts use the drug's concept id as their definition id. Everything here is keyed by person,
so the joins below all hash-partition on the person id and share that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistrata.functions.columns import within_years

COHORT_COLUMNS = ["cohort_definition_id", "subject_id", "cohort_start_date", "cohort_end_date"]
# Drug cohorts lead with the person, the key they are partitioned and joined by.
USER_COLUMNS = ["subject_id", "cohort_definition_id", "cohort_start_date", "cohort_end_date"]


def select_cohort(
    cohort: DataFrame,
    cohort_id: int,
    year_start: int | None = None,
    year_end: int | None = None,
) -> DataFrame:
    """Entries of one cohort, optionally bounded by entry year (both bounds inclusive).

    Every matching row is kept as stored, repeated rows included. Both predicates reach the
    Parquet scan as pushed filters.
    """
    return cohort.where(
        (F.col("cohort_definition_id") == F.lit(cohort_id))
        & within_years("cohort_start_date", year_start, year_end)
    ).select(*COHORT_COLUMNS)


def first_exposures(drug_era: DataFrame) -> DataFrame:
    """The earliest era of each mapped drug for each person, in cohort shape.

    Unmapped drugs (id 0, negative or NULL) are dropped. Among eras tied on the earliest start the
    earliest end wins, and a NULL end loses to any date, so the pick is deterministic.

    Spark plans the top-1 filter after ``row_number`` as a group limit, applied before the shuffle
    as well as after it, so only about one row per person, drug and map task crosses the network.
    """
    ranked = Window.partitionBy("person_id", "drug_concept_id").orderBy(
        F.col("drug_era_start_date").asc(), F.col("drug_era_end_date").asc_nulls_last()
    )
    return (
        drug_era.where(F.col("drug_concept_id") > 0)
        .select("person_id", "drug_concept_id", "drug_era_start_date", "drug_era_end_date")
        .withColumn("rn", F.row_number().over(ranked))
        .where(F.col("rn") == 1)
        .select(
            F.col("person_id").alias("subject_id"),
            F.col("drug_concept_id").alias("cohort_definition_id"),
            F.col("drug_era_start_date").alias("cohort_start_date"),
            F.col("drug_era_end_date").alias("cohort_end_date"),
        )
    )


def _periods(periods: DataFrame) -> DataFrame:
    return periods.select(
        F.col("person_id").alias("op_person_id"),
        F.col("observation_period_start_date").alias("op_start"),
        F.col("observation_period_end_date").alias("op_end"),
    )


def new_user_cohorts(first: DataFrame, periods: DataFrame, washout_days: int = 365) -> DataFrame:
    """First exposures that start at least ``washout_days`` into an observation period.

    One row per first exposure and qualifying period: start + washout <= index <= end, both ends
    inclusive. The first exposure is chosen before this test, so a failing one is not replaced by a
    later era. Overlapping qualifying periods repeat the row, as the follow-up counts expect.
    """
    op = _periods(periods)
    index = F.col("cohort_start_date")
    return first.join(
        op,
        (F.col("subject_id") == F.col("op_person_id"))
        & (index >= F.date_add(F.col("op_start"), washout_days))
        & (index <= F.col("op_end")),
    ).select(*USER_COLUMNS)


def first_outcomes(cohort: DataFrame, cohort_id: int) -> DataFrame:
    """Earliest entry of each person into one cohort, over all time.

    Columns ``person_id, condition_concept_id, condition_start_date``. The aggregate combines
    map-side, so a person with many entries costs one row per map task in the shuffle.
    """
    return (
        cohort.where(F.col("cohort_definition_id") == F.lit(cohort_id))
        .groupBy("subject_id")
        .agg(F.min("cohort_start_date").alias("condition_start_date"))
        .select(
            F.col("subject_id").alias("person_id"),
            F.lit(cohort_id).cast("long").alias("condition_concept_id"),
            "condition_start_date",
        )
    )


def first_outcomes_all(cohort: DataFrame) -> DataFrame:
    """Earliest entry of each person into every cohort of the table, in one aggregate."""
    return cohort.groupBy("subject_id", "cohort_definition_id").agg(
        F.min("cohort_start_date").alias("condition_start_date")
    ).select(
        F.col("subject_id").alias("person_id"),
        F.col("cohort_definition_id").alias("condition_concept_id"),
        "condition_start_date",
    )


def periods_around_index(users: DataFrame, periods: DataFrame) -> DataFrame:
    """Each user row with every observation period that contains its index date, as ``op_start, op_end``."""
    index = F.col("cohort_start_date")
    return users.join(
        _periods(periods),
        (F.col("subject_id") == F.col("op_person_id"))
        & (index >= F.col("op_start"))
        & (index <= F.col("op_end")),
    )


def with_follow_up(users: DataFrame, periods: DataFrame) -> DataFrame:
    """Attach the end of every observation period containing the index date.

    One row per user row and containing period (start <= index <= end); overlapping periods
    multiply rows. Adds ``observation_period_end_date``.
    """
    return periods_around_index(users, periods).select(*USER_COLUMNS, F.col("op_end").alias("observation_period_end_date"))


def follow_new_users(first: DataFrame, periods: DataFrame, washout_days: int = 365) -> DataFrame:
    """New users with each observation period that contains their index date, from one join.

    The same rows as :func:`new_user_cohorts` followed by :func:`with_follow_up`, with ``copies`` in place
    of repeated rows. A period that lets the washout pass also contains the index date, so every row
    stands for as many as there are such periods of that first exposure.
    """
    held = periods_around_index(first, periods)
    passed = F.count_if(F.col("cohort_start_date") >= F.date_add(F.col("op_start"), washout_days))
    return (
        held.withColumn("copies", passed.over(Window.partitionBy("subject_id", "cohort_definition_id")))
        .where(F.col("copies") > 0)
        .select(*USER_COLUMNS, F.col("op_end").alias("observation_period_end_date"), "copies")
    )


def repeat_copies(followed: DataFrame) -> DataFrame:
    """The rows of :func:`follow_new_users`, each as often as its ``copies`` say."""
    each = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return followed.withColumn("copy", each).drop("copy", "copies")
