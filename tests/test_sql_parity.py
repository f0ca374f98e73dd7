"""Every job with SQL beside it agrees with DuckDB running that SQL over the same tables.

The SQL is written independently in the plainest form (window ranking, joins to every period,
correlated counts), so it checks the Spark plans, which are shaped for scale instead.
"""

from pathlib import Path

import pytest

from epistrata import jobs
from sqlcheck import diff, duck

LIB = Path(__file__).resolve().parent.parent / "epistrata"
SQL = {p.stem: p for folder in ("plans/sql", "operators/sql") for p in (LIB / folder).glob("*.sql")}
WRITES_FILES = {
    "stratified_incidence",
    "stratified_incidence_bounded",
    "overall_incidence",
    "overall_incidence_bounded",
    "drug_outcome_summary",
    "drug_outcome_screen",
    "characterize_cohort",
    "characterize_all_cohorts",
    "stratified_report_csv",
    "aggregated_report_csv",
    "drug_outcome_report_csv",
    "new_user_cohorts",
    "first_outcomes",
    "repair_observation_periods",
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, scratch, scale, name):
    folder = f"{data_dir}/{scale}"
    job = getattr(jobs, name)
    kwargs = {"output_dir": scratch} if name in WRITES_FILES else {}
    got = job(spark, folder, **kwargs).toPandas()
    want = duck(folder).execute(SQL[name].read_text(encoding="utf-8")).df()
    problem = diff(got, want)
    assert problem is None, problem


@pytest.mark.parametrize("name", ["streaming_cases_by_stratum", "streaming_first_outcomes"])
def test_stream_ends_in_batch_result(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    batch = {"streaming_cases_by_stratum": "cases_by_stratum", "streaming_first_outcomes": "first_outcomes"}[name]
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duck(folder).execute(SQL[batch].read_text(encoding="utf-8")).df()
    problem = diff(got, want)
    assert problem is None, problem
