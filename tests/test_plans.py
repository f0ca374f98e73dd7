"""Physical plans and invariants: the analyses stay on the JVM, push their filters and prune columns,
and their results do not depend on partitioning or on repeated cohort rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from epistrata.functions.sizing import broadcast_if_small, is_small
from epistrata.operators import strata
from epistrata.plans import drug_outcome, incidence
from epistrata.sources.cdm import load_parquet
from test_bruteforce import make_cdm, random_tables

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def analyses(cdm):
    return {
        "stratified_incidence": incidence.stratified_incidence(cdm, 1771),
        "stratified_incidence_bounded": incidence.stratified_incidence(cdm, 1771, 2010, 2016),
        "stratified_incidence_all_cohorts": incidence.stratified_incidence_all_cohorts(cdm),
        "overall_incidence": incidence.overall_incidence(cdm, 1771),
        "overall_incidence_bounded": incidence.overall_incidence(cdm, 1771, 2010, 2016),
        "overall_incidence_all_cohorts": incidence.overall_incidence_all_cohorts(cdm),
        "approx_stratified_incidence": incidence.approx_stratified_incidence(cdm, 1771),
        "incidence_series": incidence.incidence_series(incidence.stratified_incidence(cdm, 1771)),
        "drug_outcome_summary": drug_outcome.drug_outcome_summary(cdm, 1771),
        "drug_outcome_screen": drug_outcome.drug_outcome_screen(cdm),
    }


@pytest.fixture(scope="module")
def small_cdm(spark, data_dir):
    return load_parquet(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "stratified_incidence",
        "stratified_incidence_bounded",
        "stratified_incidence_all_cohorts",
        "overall_incidence",
        "overall_incidence_bounded",
        "overall_incidence_all_cohorts",
        "approx_stratified_incidence",
        "incidence_series",
        "drug_outcome_summary",
        "drug_outcome_screen",
    ],
)
def test_plan_has_no_python_or_cartesian_step(small_cdm, name):
    text = plan_text(analyses(small_cdm)[name])
    for word in FORBIDDEN:
        assert word not in text, f"{name} plans {word}"


def test_cohort_filters_reach_the_scan(small_cdm):
    text = plan_text(incidence.stratified_incidence(small_cdm, 1771, 2010, 2016))
    cohort_scans = [line for line in text.splitlines() if "PushedFilters" in line and "cohort_definition_id" in line]
    assert cohort_scans, text
    assert any("EqualTo(cohort_definition_id,1771)" in line for line in cohort_scans)
    assert any("cohort_start_date" in line for line in cohort_scans)


def test_person_scan_reads_only_needed_columns(small_cdm):
    text = plan_text(incidence.stratified_incidence(small_cdm, 1771))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "year_of_birth" in line]
    assert schemas, text
    for line in schemas:
        assert "person_source_value" not in line and "race_concept_id" not in line


def test_drug_screen_scans_each_table_once_per_role(small_cdm):
    text = plan_text(drug_outcome.drug_outcome_summary(small_cdm, 1771))
    assert "Window" in text or "WindowGroupLimit" in text
    scans = set(re.findall(r"Scan parquet\s*\((\d+)\)", text))
    assert 0 < len(scans) <= 6, scans


def test_broadcast_only_under_the_size_bound(spark):
    df = spark.range(100)
    assert is_small(df, 100) and not is_small(df, 99)
    assert "broadcast" in plan_text(broadcast_if_small(df, 100).join(spark.range(10), "id")).lower()
    big = plan_text(broadcast_if_small(df, 99).hint("no_broadcast_hash").join(spark.range(10), "id"))
    assert "BroadcastNestedLoopJoin" not in big


def _collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("seed", [5, 6])
def test_results_ignore_partitioning(spark, seed):
    t = random_tables(seed, people=50)
    one, many = make_cdm(spark, t, partitions=1), make_cdm(spark, t, partitions=7)
    for name in ["stratified_incidence", "overall_incidence", "drug_outcome_summary", "drug_outcome_screen"]:
        assert _collect_sorted(_by_outcome(one, name)) == _collect_sorted(_by_outcome(many, name)), name


def _by_outcome(cdm, name):
    return {
        "stratified_incidence": lambda: incidence.stratified_incidence(cdm, 1),
        "overall_incidence": lambda: incidence.overall_incidence(cdm, 1),
        "drug_outcome_summary": lambda: drug_outcome.drug_outcome_summary(cdm, 1),
        "drug_outcome_screen": lambda: drug_outcome.drug_outcome_screen(cdm),
    }[name]()


@pytest.mark.parametrize("seed", [5, 6])
def test_repeated_cohort_rows_change_nothing(spark, seed):
    t = random_tables(seed, people=50)
    doubled = dict(t, cohort=t["cohort"] + t["cohort"])
    plain, twice = make_cdm(spark, t), make_cdm(spark, doubled)
    for name in ["stratified_incidence", "overall_incidence", "drug_outcome_summary", "drug_outcome_screen"]:
        assert _collect_sorted(_by_outcome(plain, name)) == _collect_sorted(_by_outcome(twice, name)), name


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_cases_never_exceed_people_at_risk(spark, seed):
    cdm = make_cdm(spark, random_tables(seed, people=60))
    for r in drug_outcome.drug_outcome_screen(cdm).collect():
        assert 0 <= r.num_persons_post_pp <= r.num_persons_pp_risk
        assert 0 <= r.num_persons_post_itt <= r.num_persons_pp_risk


def population(cdm):
    people = strata.person_strata(cdm.person, cdm.concept)
    return strata.population_by_stratum(cdm.observation_period, strata.reporting_years(cdm.observation_period), people)


def members(cdm):
    people = strata.person_strata(cdm.person, cdm.concept)
    return strata.denominator_members(cdm.observation_period, strata.reporting_years(cdm.observation_period), people)


PERSON_YEARS = {
    "population_by_stratum": population,
    "stratified_incidence_all_cohorts": incidence.stratified_incidence_all_cohorts,
    "denominator_members": members,
    "incidence_series": lambda cdm: incidence.incidence_series(incidence.stratified_incidence(cdm, 1771)),
    "stratified_incidence": lambda cdm: incidence.stratified_incidence(cdm, 1771),
}


def assert_no_aggregate_by_person_and_year(df):
    keys = re.findall(r"^Keys \[\d+\]: \[(.*)\]", plan_text(df), re.M)
    assert keys
    assert not [k for k in keys if "person_id#" in k and "index_year#" in k]


@pytest.mark.parametrize("name", PERSON_YEARS)
def test_no_aggregate_holds_people_by_year(small_cdm, name):
    assert_no_aggregate_by_person_and_year(PERSON_YEARS[name](small_cdm))


def test_people_listed_repeatedly_count_once_per_stratum(spark):
    # People made up for the test: repeated as they are, or with another birth year or gender.
    listed = [
        (1, "F", 1980), (1, "F", 1980), (1, "F", 1983), (1, "F", 1991), (1, "F", None), (1, "F", None),
        (2, "M", 2003), (2, "M", 2019), (2, "F", 2003), (2, None, 2003), (2, None, 2003), (3, "M", 1950),
    ]
    spans = [(1, 2001, 2004), (1, 2003, 2012), (1, 2003, 2003), (1, 2015, 9999), (2, 2004, 2016), (2, 2004, 2016)]
    people = spark.createDataFrame(listed, "person_id long, gender string, year_of_birth int")
    periods = spark.createDataFrame(spans, "person_id long, y0 int, y1 int").selectExpr(
        "person_id", "make_date(y0, 5, 1) observation_period_start_date", "make_date(y1, 6, 1) observation_period_end_date"
    )
    years = spark.createDataFrame([(y,) for y in range(2002, 2021, 2)], "index_year int")
    want = {
        (p, y, gender, None if born is None else int((y - born) / 10))
        for p, y0, y1 in spans for y in range(2002, 2021, 2) if y0 <= y <= y1
        for q, gender, born in listed if p == q
    }
    got = [tuple(r) for r in strata.denominator_members(periods, years, people).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_fused_stratum_counts_equal_the_separate_counts(spark, data_dir, scale):
    cdm = load_parquet(spark, f"{data_dir}/{scale}")
    person = strata.person_strata(cdm.person, cdm.concept)
    years = strata.reporting_years(cdm.observation_period)
    entries = cdm.cohort.where("cohort_definition_id = 1771")
    fused = strata.stratum_counts(cdm.observation_period, years, entries, person)
    population = strata.population_by_stratum(cdm.observation_period, years, person)
    cases = strata.cases_by_stratum(entries, person)
    separate = population.join(cases, strata.STRATUM, "left").select(*strata.STRATUM, "total_count", "person_count")
    assert _collect_sorted(fused) == _collect_sorted(separate)
