"""Repaired periods and cohort studies against plain loops over days, on seeded random tables.

All tables are made up for the tests (see ``test_bruteforce.random_tables``).
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from epistrata import jobs
from epistrata.operators.overlap import cohort_overlap
from epistrata.operators.periods import repaired_periods, set_aside_periods
from epistrata.plans.at_risk import incidence_rates_at_risk
from epistrata.plans.drug_profile import cohort_drug_profile
from epistrata.plans.observed_expected import drug_outcome_observed_expected
from epistrata.plans.prevalence import cohort_prevalence
from epistrata.plans.self_controlled import self_controlled_drug_screen
from epistrata.plans.survival import drug_outcome_survival
from epistrata.sources.cdm import conform
from sqlcheck import same
from test_bruteforce import DRUGS, GENDERS, decile, make_cdm, random_tables

SEEDS = [11, 12, 13]
DAY = dt.timedelta(days=1)


def days(first, last):
    return {first + k * DAY for k in range((last - first).days + 1)}


def first_entries(t):
    found = defaultdict(dict)
    for cohort, person, start in t["cohort"]:
        found[cohort][person] = min(start, found[cohort].get(person, start))
    return found


def assert_same(got, want):
    """Both sides map a key to a tuple of measures."""
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert len(values) == len(got[key]) and all(map(same, got[key], values)), (key, got[key], values)


def keyed(df, n_keys):
    return {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in df.collect()}


@pytest.mark.parametrize("seed", SEEDS)
def test_repaired_periods_hold_each_observed_day_once(spark, seed):
    t, last_day = random_tables(seed), dt.date(2015, 6, 30)
    periods = make_cdm(spark, t).observation_period
    observed, usable = defaultdict(set), defaultdict(list)
    for k, (person, start, end) in enumerate(t["periods"]):
        if end is not None and start <= end and start <= last_day:
            observed[person] |= days(start, min(end, last_day))
            usable[person].append((start, k + 1))
    got = defaultdict(list)
    fixed = repaired_periods(periods, last_day)
    for r in fixed.orderBy("observation_period_start_date").collect():
        held = [i for start, i in usable[r.person_id] if r.observation_period_start_date <= start <= r.observation_period_end_date]
        assert (r.source_periods, r.observation_period_id) == (len(held), min(held))
        got[r.person_id].append((r.observation_period_start_date, r.observation_period_end_date))
    assert {p: set().union(*(days(*s) for s in spans)) for p, spans in got.items()} == observed
    assert all((b[0] - a[1]).days > 1 for spans in got.values() for a, b in zip(spans, spans[1:], strict=False))
    again = repaired_periods(conform(fixed, "observation_period"), last_day)
    columns = [c for c in fixed.columns if c != "source_periods"]
    assert sorted(again.select(columns).collect()) == sorted(fixed.select(columns).collect())
    assert set_aside_periods(periods, last_day).count() == len(t["periods"]) - sum(map(len, usable.values()))


def test_repair_saves_both_tables(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    fixed = jobs.repair_observation_periods(spark, folder, scratch)
    run = f"{scratch}/repaired_periods/{os.listdir(f'{scratch}/repaired_periods')[0]}"
    aside = spark.read.parquet(f"{run}/observation_period_set_aside.parquet")
    raw = spark.read.parquet(f"{folder}/observation_period.parquet")
    assert aside.where("reason is null").count() == 0 and aside.count() > 0
    assert fixed.agg(F.sum("source_periods")).first()[0] + aside.count() == raw.count()
    assert conform(spark.read.parquet(f"{run}/observation_period.parquet"), "observation_period").count() == fixed.count()


@pytest.mark.parametrize("seed", SEEDS)
def test_rates_at_risk_match_loop(spark, seed):
    t = random_tables(seed)
    people = {p: (GENDERS[g], yob) for p, yob, g in t["person"] if g in GENDERS}
    years = {start.year for _, start, _ in t["periods"]}
    observed = defaultdict(set)
    for person, start, end in t["periods"]:
        if end is not None and person in people:
            observed[person] |= {d for d in days(start, end) if d.year in years}
    want = defaultdict(lambda: [0, 0, 0])
    for cohort, firsts in first_entries(t).items():
        for person, seen in observed.items():
            entry = firsts.get(person, dt.date.max)
            gender, yob = people[person]
            for year in {d.year for d in seen if d <= entry}:
                row = want[(cohort, year, gender, decile(year, yob))]
                row[0] += 1
                row[1] += entry in seen and entry.year == year
                row[2] += sum(d.year == year and d <= entry for d in seen)
    want = {k: (n, c, d / 365.25, 1000 * c / (d / 365.25)) for k, (n, c, d) in want.items()}
    assert_same(keyed(incidence_rates_at_risk(make_cdm(spark, t)), 4), want)


@pytest.mark.parametrize("seed", SEEDS)
def test_drug_profile_matches_loop(spark, seed):
    t = random_tables(seed)
    want = {}
    for cohort, firsts in first_entries(t).items():
        members = {
            person: entry
            for person, entry in firsts.items()
            if any(p == person and end and start + 365 * DAY <= entry <= end for p, start, end in t["periods"])
        }
        taken = defaultdict(lambda: (set(), set()))
        for person, drug, start, end in t["eras"]:
            if person in members and drug and drug > 0:
                covered = days(start, max(start, end or start))
                for k, first in enumerate((members[person] - 365 * DAY, members[person])):
                    if covered & days(first, first + 364 * DAY):
                        taken[drug][k].add(person)
        for drug, (before, after) in taken.items():
            n = len(members)
            want[(cohort, drug)] = (DRUGS.get(drug), n, len(before), len(after), len(before) / n, len(after) / n)
    assert_same(keyed(cohort_drug_profile(make_cdm(spark, t)), 2), want)


@pytest.mark.parametrize("seed", SEEDS)
def test_observed_and_expected_match_loop(spark, seed):
    t = random_tables(seed, people=80)
    people = {p: (GENDERS.get(g), yob) for p, yob, g in t["person"]}
    firsts = {}
    for person, drug, start, end in t["eras"]:
        if drug and drug > 0:
            firsts[(person, drug)] = min(firsts.get((person, drug), (dt.date.max, dt.date.max)), (start, end or dt.date.max))
    want = {}
    for outcome, onsets in first_entries(t).items():
        rows, strata = [], defaultdict(lambda: [0, 0])
        for (person, drug), (index, end) in firsts.items():
            held = [s for p, s, e in t["periods"] if p == person and e and s <= index <= e]
            copies = len(held) * sum(s + 365 * DAY <= index for s in held)
            onset = onsets.get(person, dt.date.max)
            if not copies or onset <= index:
                continue
            gender, yob = people.get(person, (None, None))
            dated = end != dt.date.max
            case = dated and onset <= end
            time = (onset - index).days if case else max(0, (end - index).days) if dated else 0
            stratum = gender, decile(index.year, yob)
            rows.append((drug, stratum, copies * case, copies * time))
            strata[stratum][0] += copies * case
            strata[stratum][1] += copies * time
        for drug in {r[0] for r in rows}:
            own = [r for r in rows if r[0] == drug]
            expected = sum(time * strata[s][0] / strata[s][1] for _, s, _, time in own if strata[s][1])
            observed = sum(r[2] for r in own)
            want[(drug, outcome)] = (observed, expected, observed / expected if expected else None)
    found = keyed(drug_outcome_observed_expected(make_cdm(spark, t)), 2)
    assert_same(found, want)
    for outcome in {o for _, o in found}:
        assert same(*(sum(v[k] for (_, o), v in found.items() if o == outcome) + 0.0 for k in (0, 1)))


def first_eras(t):
    """(person, drug) -> first day and last day of the first era, the last possible day for one without an end."""
    found = {}
    for person, drug, start, end in t["eras"]:
        if drug and drug > 0:
            found[(person, drug)] = min(found.get((person, drug), (dt.date.max, dt.date.max)), (start, end or dt.date.max))
    return found


@pytest.mark.parametrize("seed", SEEDS)
def test_survival_matches_loop(spark, seed):
    t, want = random_tables(seed, people=80), {}
    for outcome, onsets in first_entries(t).items():
        times = defaultdict(list)
        for (person, drug), (index, _) in first_eras(t).items():
            held = [(s, e) for p, s, e in t["periods"] if p == person and e and s <= index <= e]
            onset = onsets.get(person, dt.date.max)
            if any(s + 365 * DAY <= index for s, _ in held) and onset > index:
                last = max(e for _, e in held)
                times[drug].append(((min(onset, last) - index).days, onset <= last))
        for drug, users in times.items():
            free = 1.0
            for day in sorted({n for n, case in users if case}):
                at_risk, cases = sum(n >= day for n, _ in users), users.count((day, True))
                free *= 1 - cases / at_risk
                want[(drug, outcome, day)] = (at_risk, cases, free)
    assert want
    assert_same(keyed(drug_outcome_survival(make_cdm(spark, t)), 3), want)


@pytest.mark.parametrize("seed", SEEDS)
def test_self_controlled_screen_matches_loop(spark, seed):
    t, want = random_tables(seed, people=600), {}
    windows = defaultdict(list)
    for (person, drug), (index, era_end) in first_eras(t).items():
        if era_end == dt.date.max:
            continue
        lengths = [
            min((index - s).days, (e - index).days, (era_end - index).days)
            for p, s, e in t["periods"] if p == person and e and s + 365 * DAY <= index <= e
        ]
        if max(lengths, default=0) > 0:
            n = max(lengths)
            windows[drug].append((person, days(index - n * DAY, index - DAY), days(index + DAY, index + n * DAY)))
    for outcome, onsets in first_entries(t).items():
        for drug, users in windows.items():
            found = []
            for k in (1, 2):
                found.append(sum(onsets.get(u[0]) in u[k] for u in users))
                found.append(sum(d <= onsets.get(u[0], dt.date.max) for u in users for d in u[k]) / 365.25)
            before, years_before, after, years_after = found
            if before + after:
                ratio = (after / years_after) / (before / years_before) if years_after and before else None
                want[(drug, outcome)] = (len(users), *found, ratio)
    assert want
    assert_same(keyed(self_controlled_drug_screen(make_cdm(spark, t)), 2), want)


@pytest.mark.parametrize("seed", SEEDS)
def test_prevalence_matches_loop(spark, seed):
    t = random_tables(seed)
    people = {p: (GENDERS[g], yob) for p, yob, g in t["person"] if g in GENDERS}
    years = {start.year for _, start, _ in t["periods"]}
    observed = {
        (p, y) for p, s, e in t["periods"] if e and p in people for y in range(s.year, e.year + 1) if y in years
    }
    # Made-up stays: some without an end, some ending before they start, some lasting for years.
    stays = [(c, p, x, [None, x - 40 * DAY, x + 900 * DAY, x][k % 4]) for k, (c, p, x) in enumerate(t["cohort"])]
    want = defaultdict(lambda: [0, 0])
    for cohort in {c for c, *_ in stays}:
        inside = {(p, y) for c, p, s, e in stays if c == cohort for y in range(s.year, max(s, e or s).year + 1)}
        for p, y in observed:
            row = want[(cohort, y, people[p][0], decile(y, people[p][1]))]
            row[0] += (p, y) in inside
            row[1] += 1
    want = {k: (n or None, total, n / total if n else None) for k, (n, total) in want.items()}
    entries = spark.createDataFrame(
        stays, "cohort_definition_id long, subject_id long, cohort_start_date date, cohort_end_date date")
    assert_same(keyed(cohort_prevalence(make_cdm(spark, t).with_cohort(entries)), 4), want)


@pytest.mark.parametrize("seed", SEEDS)
def test_cohort_overlap_matches_loop(spark, seed):
    t = random_tables(seed)
    t["cohort"] += [(c + 2, s, x + c * DAY) for c, s, x in t["cohort"][::3]]
    firsts, want = first_entries(t), {}
    for a, b in combinations(sorted(firsts), 2):
        both = firsts[a].keys() & firsts[b].keys()
        if both:
            order = [(firsts[a][p] > firsts[b][p]) - (firsts[a][p] < firsts[b][p]) for p in both]
            sizes = len(firsts[a]), len(firsts[b])
            want[(a, b)] = (*sizes, len(both), *map(order.count, (-1, 0, 1)), len(both) / (sum(sizes) - len(both)))
    assert_same(keyed(cohort_overlap(make_cdm(spark, t).cohort), 2), want)


def test_catalog_cohort_table_takes_the_place_of_cohort(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    spark.read.parquet(f"{folder}/study_cohort.parquet").createOrReplaceTempView("entries_of_a_study")
    found = {r.report_kind: r for r in jobs.characterize_cohort_catalog(spark, folder, "entries_of_a_study", output_dir=scratch).collect()}
    stratified = jobs.stratified_incidence(spark, folder, output_dir=f"{scratch}/files", cohort_table="study_cohort")
    summary = jobs.drug_outcome_summary(spark, folder, output_dir=f"{scratch}/files", cohort_table="study_cohort")
    people = spark.table("entries_of_a_study").where("cohort_definition_id = 1771").select("subject_id").distinct().count()
    assert (found["stratified"].row_count, found["stratified"].cases) == (stratified.count(), stratified.agg(F.sum("person_count")).first()[0])
    assert (found["aggregated"].row_count, found["aggregated"].cases) == (1, people)
    assert found["drug_outcome_summary"].row_count == summary.count()
    assert found["drug_outcome_summary"].cases == (summary.agg(F.sum("num_persons_post_itt")).first()[0] or 0)
    assert sorted(n for n in os.listdir(scratch) if n[0] != ".") == sorted(["files", *(r.file_name for r in found.values())])
