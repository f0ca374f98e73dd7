"""Jobs in sessions without settings, reruns after a change, and names that are hard to write."""

import os
import shutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from epistrata import jobs
from epistrata.plans.incidence import cohort_ids
from epistrata.sources.cdm import conform

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_jobs_run_in_a_new_local_session(data_dir, scratch):
    code = (
        "import sys; from epistrata import jobs; from epistrata.session import build_session\n"
        "spark = build_session('local[2]', spark__sql__shuffle__partitions='2')\n"
        "jobs.stratified_incidence(spark, sys.argv[1]).collect()\n"
        "print('rows', jobs.drug_outcome_screen(spark, sys.argv[1], output_dir=sys.argv[2]).count())\n"
    )
    done = subprocess.run(
        [sys.executable, "-c", code, f"{data_dir}/sf0.001", f"{scratch}/reports"],
        cwd=ROOT, capture_output=True, text=True, timeout=300, env=os.environ | {"PYTHONPATH": ROOT},
    )
    assert "rows" in done.stdout, done.stderr[-2000:]
    assert any(n.endswith("_drug_outcome_summary.csv") for n in os.listdir(f"{scratch}/reports"))


def test_all_cohort_reports_follow_changed_input(spark, data_dir, scratch):
    folder, reports = f"{scratch}/cdm", f"{scratch}/reports"
    shutil.copytree(f"{data_dir}/sf0.001", folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    first = jobs.characterize_all_cohorts(spark, folder, reports).collect()
    assert sorted(jobs.characterize_all_cohorts(spark, folder, reports).collect()) == sorted(first)
    assert len(os.listdir(reports)) == 1
    more = spark.read.parquet(f"{folder}/cohort.parquet").withColumn("cohort_definition_id", F.lit(5).cast("long"))
    changed = f"{scratch}/more"
    shutil.copytree(folder, changed, ignore=shutil.ignore_patterns("cohort.parquet"), copy_function=shutil.copyfile)
    more.write.parquet(f"{changed}/cohort.parquet")
    assert {r.cohort_definition_id for r in jobs.characterize_all_cohorts(spark, changed, reports).collect()} == {5}
    assert len(os.listdir(reports)) == 2


def test_many_cohort_definitions(spark):
    cohort = spark.range(10_001).withColumnRenamed("id", "cohort_definition_id")
    assert len(cohort_ids(cohort)) == 10_001


def test_upper_case_columns(spark):
    table = spark.createDataFrame([("Clinic",)], "CDM_SOURCE_NAME string")
    assert conform(table, "cdm_source").first().cdm_source_name == "Clinic"
