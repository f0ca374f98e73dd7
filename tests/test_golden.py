"""Hand-checked results on the seven-person dataset of ``golden.py``."""

import math

import pytest

from epistrata.plans import drug_outcome, incidence
from golden import golden_cdm

U1 = [
    (2010, "FEMALE", 3, None, 1, None),
    (2010, "FEMALE", 6, None, 1, None),
    (2010, "MALE", 3, None, 1, None),
    (2010, "MALE", 4, None, 1, None),
    (2011, "FEMALE", 3, 1, 2, 0.5),
    (2011, "FEMALE", 6, None, 1, None),
    (2011, "MALE", 0, None, 1, None),
    (2011, "MALE", 4, 1, 2, 0.5),
    (2013, "FEMALE", 3, None, 1, None),
    (2013, "FEMALE", 6, 1, 1, 1.0),
    (2013, "MALE", 0, None, 1, None),
    (2013, "MALE", 4, 1, 1, 1.0),
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stratified_incidence_unbounded(spark):
    assert rows(incidence.stratified_incidence(golden_cdm(spark), 1)) == U1


def test_stratified_incidence_bounded_keeps_only_2011(spark):
    result = rows(incidence.stratified_incidence(golden_cdm(spark), 1, 2011, 2012))
    assert result == [r for r in U1 if r[0] == 2011]


@pytest.mark.parametrize(
    "bounds, expected",
    [
        ((None, None), 5 / 15 * 100000),
        ((2011, 2013), 4 / 2 * 100000),
        ((2011, 2012), None),
        ((2020, None), None),
    ],
)
def test_overall_incidence(spark, bounds, expected):
    (row,) = incidence.overall_incidence(golden_cdm(spark), 1, *bounds).collect()
    assert row.cdm_source_name == "golden"
    if expected is None:
        assert row.incidence_per_100k_years is None
    else:
        assert math.isclose(row.incidence_per_100k_years, expected, rel_tol=1e-12)


def summary_by_drug(df):
    return {r.cohort_definition_id: r for r in df.collect()}


def test_drug_outcome_summary(spark):
    got = summary_by_drug(drug_outcome.drug_outcome_summary(golden_cdm(spark), 1))
    assert set(got) == {101, 102}
    a = got[101]
    assert a.drug_cohort_definition_name == "Drug A"
    assert (a.condition_concept_id, a.phenotype_cohort_definition_name) == (1, 1)
    assert (a.num_persons_pp_risk, a.num_persons_post_pp, a.num_persons_post_itt) == (4, 2, 2)
    assert math.isclose(a.pt_pp, 180 / 365.25)
    assert math.isclose(a.pt_itt, 938 / 365.25)
    assert math.isclose(a.ip_pp_1000pp, 500.0)
    assert math.isclose(a.ir_pp_1000pp, 1000 * 2 / (180 / 365.25))
    assert math.isclose(a.ip_itt_1000pp, 500.0)
    assert math.isclose(a.ir_itt_1000pp, 1000 * 2 / (938 / 365.25))
    b = got[102]
    assert (b.num_persons_pp_risk, b.num_persons_post_pp, b.num_persons_post_itt) == (0, 0, 0)
    assert (b.pt_pp, b.pt_itt, b.ip_pp_1000pp, b.ir_pp_1000pp) == (0.0, 0.0, 0.0, 0.0)


def test_tied_first_era_picks_earliest_end(spark):
    cdm = golden_cdm(spark, extra_eras=[(1, 101, "2011-01-01", "2011-02-01")])
    a = summary_by_drug(drug_outcome.drug_outcome_summary(cdm, 1))[101]
    assert a.num_persons_post_pp == 1
    assert math.isclose(a.pt_pp * 365.25, 152)
    assert math.isclose(a.pt_itt * 365.25, 938)


def test_overlapping_period_multiplies_user_rows(spark):
    cdm = golden_cdm(spark, extra_periods=[(3, "2012-06-01", "2014-06-30")])
    a = summary_by_drug(drug_outcome.drug_outcome_summary(cdm, 1))[101]
    assert a.num_persons_pp_risk == 7
    assert math.isclose(a.pt_pp * 365.25, 270)
    assert math.isclose(a.pt_itt * 365.25, 1662)


def test_unobserved_case_still_counts(spark):
    cdm = golden_cdm(spark, extra_people=[(8, 1972, 8507)], extra_cohort=[(1, 8, "2013-03-01")])
    result = {(r[0], r[1], r[2]): r for r in rows(incidence.stratified_incidence(cdm, 1))}
    assert result[(2013, "MALE", 4)][3:] == (2, 1, 2.0)


def test_screen_agrees_with_single_outcome_summary(spark):
    cdm = golden_cdm(spark, extra_periods=[(3, "2012-06-01", "2014-06-30")])
    single = summary_by_drug(drug_outcome.drug_outcome_summary(cdm, 1))
    screen = [r for r in drug_outcome.drug_outcome_screen(cdm).collect() if r.condition_concept_id == 1]
    assert {r.cohort_definition_id for r in screen} == set(single)
    for r in screen:
        s = single[r.cohort_definition_id]
        for c in ("num_persons_pp_risk", "num_persons_post_pp", "num_persons_post_itt"):
            assert r[c] == s[c]
        for c in ("pt_pp", "pt_itt", "ip_pp_1000pp", "ir_pp_1000pp", "ip_itt_1000pp", "ir_itt_1000pp"):
            assert math.isclose(r[c], s[c], abs_tol=1e-12)


def test_incidence_series(spark):
    series = rows(incidence.incidence_series(incidence.stratified_incidence(golden_cdm(spark), 1)))
    assert len(series) == 12
    panels = {r[1]: r[0] for r in series}
    assert panels == {0: 1, 3: 2, 4: 3, 6: 4}
    assert {(r[5], r[6]) for r in series} == {(2010, 2013)}
    by_key = {(r[3], r[2], r[1]): r[4] for r in series}
    for y, g, dec, _, _, inc in U1:
        assert by_key[(y, g, dec)] == (None if inc is None else inc * 1000)


@pytest.mark.parametrize("bounds", [(None, None), (2011, 2012), (2011, 2013), (2020, None)])
def test_all_cohort_reports_equal_the_single_cohort_ones(spark, bounds):
    cdm = golden_cdm(spark)
    every = rows(incidence.stratified_incidence_all_cohorts(cdm, None, *bounds))
    overall = {r.cohort_definition_id: r for r in incidence.overall_incidence_all_cohorts(cdm, *bounds).collect()}
    assert sorted(overall) == [1, 2]
    for cohort_id in (1, 2):
        single = rows(incidence.stratified_incidence(cdm, cohort_id, *bounds))
        assert [r[1:] for r in every if r[0] == cohort_id] == single
        (one,) = incidence.overall_incidence(cdm, cohort_id, *bounds).collect()
        assert overall[cohort_id].incidence_per_100k_years == one.incidence_per_100k_years
