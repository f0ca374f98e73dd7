"""Batch entry points: each reads a folder of data-model tables and returns one result.

Every job takes the session and the folder holding ``{table}.parquet`` for the six tables, plus
keyword parameters with the study defaults below. Jobs that save files (CSV reports, reusable
tables, streaming state) write under ``output_dir``; when it is not given they use a folder under
the cluster's shared folder (``spark.checkpoint.dir``), derived from the input folder so that a
rerun on the same input finds its earlier files.

The jobs are thin: the work is in :mod:`epistrata.operators` and :mod:`epistrata.plans`.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from epistrata.operators import cohorts, exposure, overlap, periods, person_time, quality, strata
from epistrata.plans import (
    at_risk,
    characterize,
    drug_outcome,
    drug_profile,
    incidence,
    observed_expected,
    prevalence,
    self_controlled,
    survival,
)
from epistrata.session import new_work_dir, shared_dir, size_shuffle_partitions
from epistrata.sources.cdm import Cdm, load_parquet
from epistrata.sources.reports import (
    ReportFiles,
    read_csv_report,
    report_file_name,
    write_csv_report,
)
from epistrata.streaming import cohort_stream

# The outcome cohort the studies screen by default, and the default year bounds of bounded runs.
OUTCOME_COHORT = 1771
BOUNDED_YEARS = (2010, 2016)
WASHOUT_DAYS = 365
# The cohort table that a study hands over beside the data model's own.
STUDY_COHORTS = "study_cohort"


def _output_dir(spark: SparkSession, cdm_path: str, output_dir: str | None, kind: str) -> str:
    if output_dir:
        return output_dir.rstrip("/")
    digest = hashlib.sha1(cdm_path.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/epistrata/{kind}/{digest}"


def _input_version(spark: SparkSession, cdm_path: str, **parameters: object) -> str:
    """A digest of the input files' names, sizes and times and of the job's parameters."""
    files = ReportFiles(spark, cdm_path)
    found = files.fs.listFiles(files.path(cdm_path), True)
    seen = []
    while found.hasNext():
        status = found.next()
        seen.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha1(repr((sorted(seen), sorted(parameters.items()))).encode()).hexdigest()[:16]


def _cdm(spark: SparkSession, cdm_path: str, cohort_table: str = "cohort") -> Cdm:
    size_shuffle_partitions(spark, cdm_path)
    return load_parquet(spark, cdm_path, cohort_table)


# ----------------------------------------------------------------------------------------------
# Cohort entries and incidence strata


def select_cohort(
    spark: SparkSession,
    cdm_path: str,
    cohort_id: int = OUTCOME_COHORT,
    year_start: int | None = BOUNDED_YEARS[0],
    year_end: int | None = BOUNDED_YEARS[1],
    cohort_table: str = "cohort",
) -> DataFrame:
    """Entries of the cohort within the entry-year bounds, read from ``cohort_table``."""
    cdm = _cdm(spark, cdm_path, cohort_table)
    return cohorts.select_cohort(cdm.cohort, cohort_id, year_start, year_end)


def entry_strata(spark: SparkSession, cdm_path: str, cohort_id: int = OUTCOME_COHORT) -> DataFrame:
    """Each cohort entry with its index year, gender and age decile."""
    cdm = _cdm(spark, cdm_path)
    return strata.with_strata(
        cohorts.select_cohort(cdm.cohort, cohort_id), strata.person_strata(cdm.person, cdm.concept)
    )


def cases_by_stratum(spark: SparkSession, cdm_path: str, cohort_id: int = OUTCOME_COHORT) -> DataFrame:
    """Distinct people entering the cohort per entry year, gender and age decile."""
    cdm = _cdm(spark, cdm_path)
    return strata.cases_by_stratum(
        cohorts.select_cohort(cdm.cohort, cohort_id), strata.person_strata(cdm.person, cdm.concept)
    )


def reporting_years(spark: SparkSession, cdm_path: str) -> DataFrame:
    """Years in which some observation period starts."""
    return strata.reporting_years(_cdm(spark, cdm_path).observation_period)


def population_by_stratum(spark: SparkSession, cdm_path: str) -> DataFrame:
    """Distinct people observed per reporting year, gender and age decile."""
    cdm = _cdm(spark, cdm_path)
    years = strata.reporting_years(cdm.observation_period)
    return strata.population_by_stratum(
        cdm.observation_period, years, strata.person_strata(cdm.person, cdm.concept)
    )


def denominator_members(spark: SparkSession, cdm_path: str) -> DataFrame:
    """One row per person and reporting year observed, with gender and age decile."""
    cdm = _cdm(spark, cdm_path)
    years = strata.reporting_years(cdm.observation_period)
    return strata.denominator_members(
        cdm.observation_period, years, strata.person_strata(cdm.person, cdm.concept)
    )


def count_cases(spark: SparkSession, cdm_path: str, cohort_id: int = OUTCOME_COHORT) -> DataFrame:
    """Distinct people with any entry in the cohort."""
    cdm = _cdm(spark, cdm_path)
    return person_time.count_cases(cohorts.select_cohort(cdm.cohort, cohort_id))


def total_person_years(spark: SparkSession, cdm_path: str) -> DataFrame:
    """Whole years of observation, truncated per period, summed."""
    return person_time.total_person_years(_cdm(spark, cdm_path).observation_period)


def cdm_source_name(spark: SparkSession, cdm_path: str) -> DataFrame:
    """The data source name; fails unless ``cdm_source`` holds exactly one row."""
    return incidence.source_name_frame(_cdm(spark, cdm_path).cdm_source)


# ----------------------------------------------------------------------------------------------
# Incidence reports


def _saved(df: DataFrame, folder: str, cohort_id: int, name: str, kind: str, order=()) -> DataFrame:
    """Cut ``df``'s lineage into the shared folder, save it as a report, return the saved rows."""
    kept = df.checkpoint()
    write_csv_report(kept, folder, report_file_name(cohort_id, name, kind), order)
    return kept


def stratified_incidence(
    spark: SparkSession,
    cdm_path: str,
    cohort_id: int = OUTCOME_COHORT,
    year_start: int | None = None,
    year_end: int | None = None,
    output_dir: str | None = None,
    cohort_table: str = "cohort",
) -> DataFrame:
    """Stratified incidence, also saved as ``<id>_<source>_stratified.csv``."""
    cdm = _cdm(spark, cdm_path, cohort_table)
    shared_dir(spark)
    name = incidence.source_name(cdm.cdm_source)
    result = incidence.stratified_incidence(cdm, cohort_id, year_start, year_end)
    folder = _output_dir(spark, cdm_path, output_dir, "reports")
    return _saved(result, folder, cohort_id, name, "stratified", characterize.STRATIFIED_ORDER)


def stratified_incidence_bounded(
    spark: SparkSession,
    cdm_path: str,
    cohort_id: int = OUTCOME_COHORT,
    year_start: int = BOUNDED_YEARS[0],
    year_end: int = BOUNDED_YEARS[1],
    output_dir: str | None = None,
) -> DataFrame:
    """Stratified incidence with entry and reporting years bounded, saved as its report."""
    return stratified_incidence(spark, cdm_path, cohort_id, year_start, year_end, output_dir)


def overall_incidence(
    spark: SparkSession,
    cdm_path: str,
    cohort_id: int = OUTCOME_COHORT,
    year_start: int | None = None,
    year_end: int | None = None,
    output_dir: str | None = None,
    cohort_table: str = "cohort",
) -> DataFrame:
    """Overall incidence per 100,000 person-years, also saved as ``..._aggregated.csv``."""
    cdm = _cdm(spark, cdm_path, cohort_table)
    shared_dir(spark)
    name = incidence.source_name(cdm.cdm_source)
    result = incidence.overall_incidence(cdm, cohort_id, year_start, year_end)
    folder = _output_dir(spark, cdm_path, output_dir, "reports")
    return _saved(result, folder, cohort_id, name, "aggregated")


def overall_incidence_bounded(
    spark: SparkSession,
    cdm_path: str,
    cohort_id: int = OUTCOME_COHORT,
    year_start: int = BOUNDED_YEARS[0],
    year_end: int = BOUNDED_YEARS[1],
    output_dir: str | None = None,
) -> DataFrame:
    """Overall incidence with year bounds; straddling periods are dropped."""
    return overall_incidence(spark, cdm_path, cohort_id, year_start, year_end, output_dir)


def stratified_incidence_all_cohorts(spark: SparkSession, cdm_path: str) -> DataFrame:
    """Stratified incidence of every cohort of the table, sharing the denominators."""
    return incidence.stratified_incidence_all_cohorts(_cdm(spark, cdm_path))


def overall_incidence_all_cohorts(spark: SparkSession, cdm_path: str) -> DataFrame:
    """Overall incidence of every cohort of the table, sharing the person-time."""
    cdm = _cdm(spark, cdm_path)
    incidence.source_name(cdm.cdm_source)
    return incidence.overall_incidence_all_cohorts(cdm)


def stratified_incidence_all_cohorts_bounded(
    spark: SparkSession,
    cdm_path: str,
    year_start: int = BOUNDED_YEARS[0],
    year_end: int = BOUNDED_YEARS[1],
) -> DataFrame:
    """Stratified incidence of every cohort with entry and reporting years bounded."""
    return incidence.stratified_incidence_all_cohorts(
        _cdm(spark, cdm_path), None, year_start, year_end
    )


def overall_incidence_all_cohorts_bounded(
    spark: SparkSession,
    cdm_path: str,
    year_start: int = BOUNDED_YEARS[0],
    year_end: int = BOUNDED_YEARS[1],
) -> DataFrame:
    """Overall incidence of every cohort with year bounds; straddling periods are dropped."""
    cdm = _cdm(spark, cdm_path)
    incidence.source_name(cdm.cdm_source)
    return incidence.overall_incidence_all_cohorts(cdm, year_start, year_end)


def incidence_rates_at_risk(spark: SparkSession, cdm_path: str) -> DataFrame:
    """First-ever entries per 1,000 person-years at risk, for every cohort of the table."""
    return at_risk.incidence_rates_at_risk(_cdm(spark, cdm_path))


def approx_stratified_incidence(
    spark: SparkSession, cdm_path: str, cohort_id: int = OUTCOME_COHORT, rsd: float = 0.01
) -> DataFrame:
    """Stratified incidence with approximate distinct counts."""
    return incidence.approx_stratified_incidence(_cdm(spark, cdm_path), cohort_id, rsd)


def approx_overall_incidence(
    spark: SparkSession, cdm_path: str, cohort_id: int = OUTCOME_COHORT, rsd: float = 0.004
) -> DataFrame:
    """Overall incidence with an approximate count of distinct cases."""
    return incidence.approx_overall_incidence(_cdm(spark, cdm_path), cohort_id, rsd)


def incidence_series(spark: SparkSession, cdm_path: str, cohort_id: int = OUTCOME_COHORT) -> DataFrame:
    """Chart-ready series of the stratified incidence."""
    cdm = _cdm(spark, cdm_path)
    shared_dir(spark)
    return incidence.incidence_series(incidence.stratified_incidence(cdm, cohort_id).checkpoint())


# ----------------------------------------------------------------------------------------------
# New users and the drug-outcome screen


def first_exposures(spark: SparkSession, cdm_path: str) -> DataFrame:
    """Earliest era of each mapped drug per person, in cohort shape."""
    return cohorts.first_exposures(_cdm(spark, cdm_path).drug_era)


def new_user_cohorts(
    spark: SparkSession,
    cdm_path: str,
    washout_days: int = WASHOUT_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """New-user cohorts of every drug, saved as a Parquet table for reuse across outcomes.

    The table is hash-partitioned and sorted by person, the key every later join uses. Each run
    writes a table of its own, ``new_user_cohorts_washout_<days>/run=<id>``, so no earlier table
    is touched.
    """
    cdm = _cdm(spark, cdm_path)
    users = drug_outcome.new_users(cdm, washout_days)
    folder = _output_dir(spark, cdm_path, output_dir, "tables")
    path = f"{folder}/new_user_cohorts_washout_{washout_days}/run={uuid.uuid4().hex}"
    users.repartition("subject_id").sortWithinPartitions("subject_id").write.mode(
        "errorifexists"
    ).parquet(path)
    return spark.read.parquet(path)


def first_outcomes(
    spark: SparkSession,
    cdm_path: str,
    cohort_id: int = OUTCOME_COHORT,
    output_dir: str | None = None,
) -> DataFrame:
    """Earliest entry per person into the cohort, saved as a table keyed by person.

    Each run writes a table of its own, ``first_outcomes_<id>/run=<id>``.
    """
    cdm = _cdm(spark, cdm_path)
    folder = _output_dir(spark, cdm_path, output_dir, "tables")
    path = f"{folder}/first_outcomes_{cohort_id}/run={uuid.uuid4().hex}"
    cohorts.first_outcomes(cdm.cohort, cohort_id).repartition("person_id").sortWithinPartitions(
        "person_id"
    ).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def new_user_follow_up(spark: SparkSession, cdm_path: str, washout_days: int = WASHOUT_DAYS) -> DataFrame:
    """New users with the end of each observation period containing the index date."""
    return cohorts.repeat_copies(drug_outcome.follow_up(_cdm(spark, cdm_path), washout_days))


def exposure_time(spark: SparkSession, cdm_path: str, washout_days: int = WASHOUT_DAYS) -> DataFrame:
    """Per drug: user rows and uncensored PP and ITT person-years."""
    return exposure.exposure_time(drug_outcome.follow_up(_cdm(spark, cdm_path), washout_days))


def outcome_classification(
    spark: SparkSession, cdm_path: str, cohort_id: int = OUTCOME_COHORT
) -> DataFrame:
    """User rows of people with the outcome, flagged prior, PP case and ITT case."""
    cdm = _cdm(spark, cdm_path)
    return exposure.classify_outcomes(
        cohorts.repeat_copies(drug_outcome.follow_up(cdm)), cohorts.first_outcomes(cdm.cohort, cohort_id)
    )


def time_at_risk(spark: SparkSession, cdm_path: str, cohort_id: int = OUTCOME_COHORT) -> DataFrame:
    """Per drug: people at risk, cases and person-years, before names and rates."""
    cdm = _cdm(spark, cdm_path)
    return exposure.time_at_risk(
        drug_outcome.follow_up(cdm), cohorts.first_outcomes(cdm.cohort, cohort_id), cohort_id
    )


def drug_outcome_measures(
    spark: SparkSession, cdm_path: str, cohort_id: int = OUTCOME_COHORT
) -> DataFrame:
    """Per drug id, named or not: people at risk and the IP and IR measures."""
    measures = drug_outcome.drug_outcome_measures(_cdm(spark, cdm_path), cohort_id)
    return measures.select(
        "cohort_definition_id",
        "num_persons_pp_risk",
        "ip_pp_1000pp",
        "ir_pp_1000pp",
        "ip_itt_1000pp",
        "ir_itt_1000pp",
    )


def drug_outcome_summary(
    spark: SparkSession,
    cdm_path: str,
    cohort_id: int = OUTCOME_COHORT,
    washout_days: int = WASHOUT_DAYS,
    output_dir: str | None = None,
    cohort_table: str = "cohort",
) -> DataFrame:
    """The drug-outcome report, also saved as ``<id>_<source>_drug_outcome_summary.csv``."""
    cdm = _cdm(spark, cdm_path, cohort_table)
    shared_dir(spark)
    name = incidence.source_name(cdm.cdm_source)
    result = drug_outcome.drug_outcome_summary(cdm, cohort_id, washout_days)
    folder = _output_dir(spark, cdm_path, output_dir, "reports")
    return _saved(result, folder, cohort_id, name, "drug_outcome_summary", ["cohort_definition_id"])


def drug_outcome_summary_washout_180(
    spark: SparkSession, cdm_path: str, cohort_id: int = OUTCOME_COHORT
) -> DataFrame:
    """The drug-outcome summary with a 180-day washout."""
    summary = drug_outcome.drug_outcome_summary(_cdm(spark, cdm_path), cohort_id, 180)
    return summary.drop("condition_concept_id", "phenotype_cohort_definition_name")


def drug_outcome_screen(
    spark: SparkSession,
    cdm_path: str,
    washout_days: int = WASHOUT_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """The drug-outcome summary of every outcome cohort, one saved report per outcome."""
    cdm = _cdm(spark, cdm_path)
    shared_dir(spark)
    folder = _output_dir(spark, cdm_path, output_dir, "screen_reports")
    return characterize.screen_reports(cdm, folder, washout_days)


def drug_outcome_screen_washout_180(spark: SparkSession, cdm_path: str) -> DataFrame:
    """The drug-outcome summary of every outcome cohort with a 180-day washout."""
    return drug_outcome.drug_outcome_screen(_cdm(spark, cdm_path), 180)


def drug_outcome_observed_expected(
    spark: SparkSession, cdm_path: str, washout_days: int = WASHOUT_DAYS, cohort_table: str = STUDY_COHORTS
) -> DataFrame:
    """Per drug and outcome of ``cohort_table``: observed cases against those expected by gender and age."""
    cdm = _cdm(spark, cdm_path, cohort_table)
    shared_dir(spark)
    return observed_expected.drug_outcome_observed_expected(cdm, washout_days)


def drug_outcome_survival(spark: SparkSession, cdm_path: str, washout_days: int = WASHOUT_DAYS) -> DataFrame:
    """Per drug and outcome cohort: the share of new users free of the outcome as time passes."""
    return survival.drug_outcome_survival(_cdm(spark, cdm_path), washout_days)


def self_controlled_drug_screen(
    spark: SparkSession, cdm_path: str, washout_days: int = WASHOUT_DAYS, cohort_table: str = STUDY_COHORTS
) -> DataFrame:
    """Per drug and outcome of ``cohort_table``: rates of the outcome in the same people before and on the drug."""
    return self_controlled.self_controlled_drug_screen(_cdm(spark, cdm_path, cohort_table), washout_days)


def cohort_prevalence(spark: SparkSession, cdm_path: str, cohort_table: str = STUDY_COHORTS) -> DataFrame:
    """Share of observed people in each cohort of ``cohort_table`` per calendar year, gender and age decile."""
    return prevalence.cohort_prevalence(_cdm(spark, cdm_path, cohort_table))


def cohort_drug_profile(spark: SparkSession, cdm_path: str) -> DataFrame:
    """Drugs that the members of each cohort take in the year before and after their first entry."""
    return drug_profile.cohort_drug_profile(_cdm(spark, cdm_path))


def cohort_overlap(spark: SparkSession, cdm_path: str, cohort_table: str = STUDY_COHORTS) -> DataFrame:
    """People that the cohorts of ``cohort_table`` have in common, and the order they enter them in."""
    return overlap.cohort_overlap(_cdm(spark, cdm_path, cohort_table).cohort)


# ----------------------------------------------------------------------------------------------
# Batch characterisation and saved reports read back


def characterize_cohort(
    spark: SparkSession,
    cdm_path: str,
    cohort_id: int = OUTCOME_COHORT,
    output_dir: str | None = None,
    cohort_table: str = "cohort",
) -> DataFrame:
    """Save the three reports of the cohort; returns the manifest of files and row counts."""
    cdm = _cdm(spark, cdm_path, cohort_table)
    folder = _output_dir(spark, cdm_path, output_dir, "reports")
    return characterize.characterize_cohort(cdm, cohort_id, folder)


def characterize_cohort_catalog(
    spark: SparkSession,
    cdm_path: str,
    cohort_table: str,
    cohort_id: int = OUTCOME_COHORT,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the three reports of a cohort whose entries are in the catalog table ``cohort_table``.

    The other tables are read from the folder; one called ``cohort`` there plays no part. Returns the
    manifest with the ``cases`` of each report. Unless ``output_dir`` is given, each catalog table has a
    folder of its own.
    """
    cdm = _cdm(spark, cdm_path).with_cohort(spark.table(cohort_table))
    folder = _output_dir(spark, cdm_path, output_dir, f"catalog_reports/{cohort_table}")
    return characterize.characterize_cohort_with_cases(cdm, cohort_id, folder)


def characterize_all_cohorts(
    spark: SparkSession,
    cdm_path: str,
    output_dir: str | None = None,
    washout_days: int = WASHOUT_DAYS,
) -> DataFrame:
    """Save the three reports of every cohort, resuming a stopped run; returns the manifest.

    The reports go to a folder named by the input files' state and the washout, so a rerun skips
    finished cohorts only while both are unchanged.
    """
    cdm = _cdm(spark, cdm_path)
    version = _input_version(spark, cdm_path, washout_days=washout_days)
    folder = f"{_output_dir(spark, cdm_path, output_dir, 'all_cohort_reports')}/inputs={version}"
    return characterize.characterize_all_cohorts(cdm, folder, washout_days)


def _report_back(spark: SparkSession, cdm_path: str, kind: str, compute, output_dir, order=()):
    cdm = _cdm(spark, cdm_path)
    name = incidence.source_name(cdm.cdm_source)
    folder = _output_dir(spark, cdm_path, output_dir, "reports")
    result = compute(cdm)
    path = write_csv_report(result, folder, report_file_name(OUTCOME_COHORT, name, kind), order)
    upper = result.toDF(*[c.upper() for c in result.columns])
    return read_csv_report(spark, path, upper.schema)


def stratified_report_csv(spark: SparkSession, cdm_path: str, output_dir: str | None = None) -> DataFrame:
    """The saved stratified report of the default cohort, read back."""
    return _report_back(
        spark,
        cdm_path,
        "stratified",
        lambda cdm: incidence.stratified_incidence(cdm, OUTCOME_COHORT),
        output_dir,
        characterize.STRATIFIED_ORDER,
    )


def aggregated_report_csv(spark: SparkSession, cdm_path: str, output_dir: str | None = None) -> DataFrame:
    """The saved overall incidence report of the default cohort, read back."""
    return _report_back(
        spark,
        cdm_path,
        "aggregated",
        lambda cdm: incidence.overall_incidence(cdm, OUTCOME_COHORT),
        output_dir,
    )


def drug_outcome_report_csv(
    spark: SparkSession, cdm_path: str, output_dir: str | None = None
) -> DataFrame:
    """The saved drug-outcome report of the default cohort, read back."""
    return _report_back(
        spark,
        cdm_path,
        "drug_outcome_summary",
        lambda cdm: drug_outcome.drug_outcome_summary(cdm, OUTCOME_COHORT),
        output_dir,
        ["cohort_definition_id"],
    )


# ----------------------------------------------------------------------------------------------
# Input checks


def drugs_missing_from_concept(spark: SparkSession, cdm_path: str) -> DataFrame:
    """Mapped drug ids in ``drug_era`` with no concept row."""
    cdm = _cdm(spark, cdm_path)
    return quality.drugs_missing_from_concept(cdm.drug_era, cdm.concept)


def tied_first_eras(spark: SparkSession, cdm_path: str) -> DataFrame:
    """Person-drug pairs whose earliest eras tie on start but differ in end."""
    return quality.tied_first_eras(_cdm(spark, cdm_path).drug_era)


def new_user_attrition(spark: SparkSession, cdm_path: str, washout_days: int = WASHOUT_DAYS) -> DataFrame:
    """Per drug: first users, those passing the washout, and their follow-up rows."""
    cdm = _cdm(spark, cdm_path)
    return quality.new_user_attrition(cdm.drug_era, cdm.observation_period, washout_days)


def overlapping_periods(spark: SparkSession, cdm_path: str) -> DataFrame:
    """Pairs of a person's observation periods that overlap."""
    return quality.overlapping_periods(_cdm(spark, cdm_path).observation_period)


def repair_observation_periods(
    spark: SparkSession, cdm_path: str, output_dir: str | None = None
) -> DataFrame:
    """Disjoint observed spans of all people, saved as an ``observation_period`` table; returns it.

    Periods are cut at the release date of the data. Each run writes two tables into a folder of its
    own: ``observation_period.parquet``, which the analyses can read in place of the raw periods, and
    ``observation_period_set_aside.parquet``, the unusable rows with the reason for each.
    """
    cdm = _cdm(spark, cdm_path)
    released = incidence.release_date(cdm.cdm_source)
    run = f"{_output_dir(spark, cdm_path, output_dir, 'tables')}/repaired_periods/run={uuid.uuid4().hex}"
    periods.set_aside_periods(cdm.observation_period, released).write.parquet(
        f"{run}/observation_period_set_aside.parquet"
    )
    periods.repaired_periods(cdm.observation_period, released).write.parquet(f"{run}/observation_period.parquet")
    return spark.read.parquet(f"{run}/observation_period.parquet")


def validate_cdm_inputs(spark: SparkSession, cdm_path: str) -> DataFrame:
    """Rows breaking each assumption of the analyses, per table and check."""
    cdm = _cdm(spark, cdm_path)
    return quality.validate_cdm_inputs(
        cdm.person, cdm.observation_period, cdm.drug_era, cdm.cohort, cdm.concept
    )


# ----------------------------------------------------------------------------------------------
# Streaming


def streaming_cases_by_stratum(
    spark: SparkSession,
    cdm_path: str,
    cohort_id: int = OUTCOME_COHORT,
    table_path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream the cohort table into a stratum count table; returns the table after the stream.

    Without ``table_path``/``checkpoint`` a fresh pair of folders is used, so the stream starts
    from the beginning of the input.
    """
    cdm = _cdm(spark, cdm_path)
    run = new_work_dir(spark, "streams")
    table_path = table_path or f"{run}/cases_by_stratum"
    checkpoint = checkpoint or f"{run}/checkpoint"
    entries = cohort_stream.read_table_stream(spark, cdm_path, "cohort")
    counts = cohort_stream.cases_by_stratum_stream(
        entries, strata.person_strata(cdm.person, cdm.concept), cohort_id
    )
    cohort_stream.start_complete_table(counts, table_path, checkpoint).awaitTermination()
    return cohort_stream.read_current_table(
        spark, table_path, "index_year int, gender string, age_decile int, person_count long"
    ).select(*strata.STRATUM, "person_count")


def streaming_first_outcomes(
    spark: SparkSession,
    cdm_path: str,
    cohort_id: int = OUTCOME_COHORT,
    table_path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream the cohort table into a first-outcome table keyed by person; returns the table."""
    run = new_work_dir(spark, "streams")
    table_path = table_path or f"{run}/first_outcomes"
    checkpoint = checkpoint or f"{run}/checkpoint"
    entries = cohort_stream.read_table_stream(spark, cdm_path, "cohort")
    updates = cohort_stream.first_outcomes_stream(entries, cohort_id)
    cohort_stream.start_upsert_table(updates, table_path, "person_id", checkpoint).awaitTermination()
    return cohort_stream.read_current_table(
        spark,
        table_path,
        "person_id long, condition_concept_id long, condition_start_date date",
    ).select("person_id", "condition_concept_id", "condition_start_date")

