"""Sources and sinks: CSV reports, the batch characterisation, streams across restarts, JDBC reads,
and the approximate incidence against the exact one."""

from __future__ import annotations

import csv
import datetime as dt
import os
import uuid

import pytest

from epistrata import jobs, load_catalog
from epistrata.operators import strata
from epistrata.operators.cohorts import first_outcomes
from epistrata.plans import incidence
from epistrata.sources.cdm import load_parquet
from epistrata.streaming import cohort_stream
from golden import golden_cdm, write_cdm


def read_rows(path: str) -> list[list[str]]:
    with open(path.removeprefix("file:"), newline="", encoding="utf-8") as f:
        return list(csv.reader(f))


def test_characterize_cohort_reports_match_the_analyses(spark, scratch):
    folder = write_cdm(golden_cdm(spark), f"{scratch}/cdm")
    manifest = {r.report_kind: r for r in jobs.characterize_cohort(spark, folder, 1, f"{scratch}/out").collect()}
    cdm = golden_cdm(spark)
    assert manifest["stratified"].row_count == incidence.stratified_incidence(cdm, 1).count()
    assert manifest["aggregated"].row_count == 1
    aggregated = read_rows(f"{scratch}/out/{manifest['aggregated'].file_name}")
    assert aggregated[0] == ["CDM_SOURCE_NAME", "INCIDENCE_PER_100K_YEARS"]
    assert aggregated[1][0] == "golden"


def _cohort_rows(spark, rows):
    return spark.createDataFrame(
        [(c, s, dt.date.fromisoformat(d), dt.date.fromisoformat(d)) for c, s, d in rows],
        "cohort_definition_id long, subject_id long, cohort_start_date date, cohort_end_date date",
    )


def test_streams_pick_up_new_rows_after_a_restart(spark, scratch):
    cdm = golden_cdm(spark)
    base = f"{scratch}/stream"
    # Two arrivals of made-up cohort rows; the second repeats a row and moves person 2 earlier.
    first = [(1, 1, "2011-03-01"), (1, 2, "2011-06-01"), (1, 4, "2012-08-01"), (2, 3, "2011-05-01")]
    second = [(1, 1, "2011-03-01"), (1, 2, "2010-02-01"), (1, 5, "2013-05-01")]
    person_strata = strata.person_strata(cdm.person, cdm.concept)
    for batch, rows in enumerate([first, second]):
        _cohort_rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{base}/cohort.parquet")
        counts = cohort_stream.cases_by_stratum_stream(
            cohort_stream.read_table_stream(spark, base, "cohort"), person_strata, 1
        )
        cohort_stream.start_complete_table(counts, f"{base}/counts", f"{base}/ck_counts").awaitTermination()
        firsts = cohort_stream.first_outcomes_stream(cohort_stream.read_table_stream(spark, base, "cohort"), 1)
        cohort_stream.start_upsert_table(firsts, f"{base}/firsts", "person_id", f"{base}/ck_firsts").awaitTermination()
    everything = _cohort_rows(spark, first + second)
    want_counts = strata.cases_by_stratum(everything.where("cohort_definition_id = 1"), person_strata)
    got_counts = cohort_stream.read_current_table(
        spark, f"{base}/counts", "index_year int, gender string, age_decile int, person_count long"
    ).select("index_year", "gender", "age_decile", "person_count")
    assert sorted(map(tuple, got_counts.collect())) == sorted(map(tuple, want_counts.collect()))
    got_firsts = cohort_stream.read_current_table(
        spark, f"{base}/firsts", "person_id long, condition_concept_id long, condition_start_date date"
    ).select("person_id", "condition_concept_id", "condition_start_date")
    want_firsts = first_outcomes(everything, 1)
    assert sorted(map(tuple, got_firsts.collect())) == sorted(map(tuple, want_firsts.collect()))


def _upsert_firsts(spark, base, checkpoint, rows):
    _cohort_rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{base}/cohort.parquet")
    firsts = cohort_stream.first_outcomes_stream(cohort_stream.read_table_stream(spark, base, "cohort"), 1)
    cohort_stream.start_upsert_table(firsts, f"{base}/firsts", "person_id", f"{base}/{checkpoint}").awaitTermination()
    table = cohort_stream.read_current_table(
        spark, f"{base}/firsts", "person_id long, condition_concept_id long, condition_start_date date"
    )
    return {r.person_id: str(r.condition_start_date) for r in table.collect()}


def test_stream_with_a_new_checkpoint_rebuilds_its_table(spark, scratch):
    # Made-up entries; the second run has a checkpoint of its own and must not skip any of them.
    first = _upsert_firsts(spark, scratch, "first", [(1, p, "2011-03-01") for p in range(200)])
    assert len(first) == 200
    again = _upsert_firsts(spark, scratch, "second", [(1, p, "2010-03-01") for p in range(100, 300)])
    assert again == {p: "2011-03-01" if p < 100 else "2010-03-01" for p in range(300)}


def test_upsert_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    _upsert_firsts(spark, scratch, "ck", [(1, p, "2011-03-01") for p in range(1000)])
    before = cohort_stream.current_parts(spark, f"{scratch}/firsts")
    found = _upsert_firsts(spark, scratch, "ck", [(1, 5, "2009-01-01"), (1, 6, "2012-01-01"), (1, 2000, "2012-01-01")])
    after = cohort_stream.current_parts(spark, f"{scratch}/firsts")
    assert len(found) == 1001 and (found[5], found[6], found[2000]) == ("2009-01-01", "2011-03-01", "2012-01-01")
    assert len(before) == cohort_stream.BUCKETS and 1 <= sum(before[b] != after[b] for b in before) <= 3


def test_approximate_incidence_stays_within_five_percent(spark, data_dir):
    cdm = load_parquet(spark, f"{data_dir}/sf0.01")
    exact = {tuple(r[:3]): r for r in incidence.stratified_incidence(cdm, 1771).collect()}
    approx = {tuple(r[:3]): r for r in incidence.approx_stratified_incidence(cdm, 1771).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert (a.person_count is None) == (e.person_count is None), key
        assert abs(a.total_count - e.total_count) <= 0.05 * e.total_count, key
        if e.person_count is not None:
            assert abs(a.person_count - e.person_count) <= 0.05 * e.person_count, key
    (e_row,) = incidence.overall_incidence(cdm, 1771).collect()
    (a_row,) = incidence.approx_overall_incidence(cdm, 1771).collect()
    assert a_row.incidence_per_100k_years == pytest.approx(e_row.incidence_per_100k_years, rel=0.05)


def test_catalog_tables_and_a_renamed_cohort_table(spark, scratch):
    cdm = golden_cdm(spark)
    for name in ("person", "observation_period", "drug_era", "concept", "cdm_source"):
        getattr(cdm, name).createOrReplaceGlobalTempView(name)
    cdm.cohort.createOrReplaceGlobalTempView("study_cohorts")
    catalog = load_catalog(spark, "global_temp", cohort_table="study_cohorts")
    assert sorted(map(tuple, incidence.stratified_incidence(catalog, 1).collect()), key=str) == sorted(
        map(tuple, incidence.stratified_incidence(cdm, 1).collect()), key=str
    )
    folder = write_cdm(cdm, f"{scratch}/cdm")
    cdm.cohort.write.parquet(f"{folder}/study_cohorts.parquet")
    renamed = jobs.select_cohort(spark, folder, 1, None, None, cohort_table="study_cohorts")
    assert renamed.count() == cdm.cohort.where("cohort_definition_id = 1").count()
