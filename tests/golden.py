"""A seven-person dataset whose results are worked out by hand in the tests.

All people, dates and names here are made up for the tests. The outcome cohort is id 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from epistrata.sources.cdm import SCHEMAS, Cdm, conform


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


CONCEPT = [(8507, "MALE"), (8532, "FEMALE"), (101, "Drug A"), (102, "Drug B"), (103, "Drug C")]

PERSON = [
    (1, 1970, 8507),
    (2, 1975, 8532),
    (3, 1980, 8532),
    (4, 1971, 8507),
    (5, 1950, 8532),
    (6, 2013, 8507),
    (7, 1960, 9999),
]

PERIODS = [
    (1, "2010-01-01", "2014-01-01"),
    (2, "2010-01-01", "2012-12-31"),
    (3, "2011-01-01", "2012-01-01"),
    (3, "2013-01-01", "2014-12-31"),
    (4, "2010-01-01", "2012-06-30"),
    (5, "2010-01-01", "2013-12-31"),
    (6, "2011-06-01", "2013-06-01"),
    (7, "2010-01-01", "2011-01-02"),
]

COHORT = [
    (1, 1, "2011-03-01"),
    (1, 1, "2011-09-01"),
    (1, 1, "2013-02-01"),
    (1, 2, "2011-06-01"),
    (1, 4, "2012-08-01"),
    (1, 5, "2013-05-01"),
    (1, 7, "2010-06-01"),
    (2, 3, "2011-05-01"),
]

ERAS = [
    (1, 101, "2011-01-01", "2011-04-11"),
    (1, 101, "2012-01-01", "2012-02-01"),
    (2, 101, "2011-06-01", "2011-07-01"),
    (3, 101, "2014-01-01", "2014-01-31"),
    (4, 101, "2012-06-01", "2012-09-01"),
    (5, 101, "2012-01-01", "2012-01-31"),
    (5, 102, "2010-12-31", "2011-01-30"),
    (5, 102, "2012-01-01", "2012-01-31"),
    (2, 102, "2012-01-01", "2012-02-01"),
    (3, 103, "2014-02-01", "2014-03-01"),
    (1, 104, "2012-01-01", "2012-02-01"),
    (1, 0, "2012-01-01", "2012-02-01"),
]


def golden_cdm(
    spark: SparkSession,
    extra_eras=(),
    extra_periods=(),
    extra_people=(),
    extra_cohort=(),
) -> Cdm:
    people = PERSON + list(extra_people)
    periods = PERIODS + list(extra_periods)
    eras = ERAS + list(extra_eras)
    entries = COHORT + list(extra_cohort)
    person = spark.createDataFrame(
        people, "person_id long, year_of_birth int, gender_concept_id long"
    )
    op = spark.createDataFrame(
        [(i + 1, p, d(s), d(e)) for i, (p, s, e) in enumerate(periods)],
        "observation_period_id long, person_id long, observation_period_start_date date, "
        "observation_period_end_date date",
    )
    era = spark.createDataFrame(
        [(i + 1, p, c, d(s), d(e)) for i, (p, c, s, e) in enumerate(eras)],
        "drug_era_id long, person_id long, drug_concept_id long, drug_era_start_date date, "
        "drug_era_end_date date",
    )
    cohort = spark.createDataFrame(
        [(c, s, d(x), d(x)) for c, s, x in entries],
        "cohort_definition_id long, subject_id long, cohort_start_date date, cohort_end_date date",
    )
    concept = spark.createDataFrame(CONCEPT, "concept_id long, concept_name string")
    source = spark.createDataFrame([("golden",)], "cdm_source_name string")
    return Cdm(
        person=conform(person, "person"),
        observation_period=conform(op, "observation_period"),
        drug_era=conform(era, "drug_era"),
        cohort=conform(cohort, "cohort"),
        concept=conform(concept, "concept"),
        cdm_source=conform(source, "cdm_source"),
    )


def write_cdm(cdm: Cdm, folder: str) -> str:
    """Save the tables as ``{folder}/{name}.parquet`` so the path-based jobs can read them."""
    for name in SCHEMAS:
        getattr(cdm, name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
