"""Seeded random tables checked against plain Python loops that follow the definitions literally.

The tables are made up for the tests and include the awkward rows real data has: overlapping and
open-ended periods, periods ending before they start, eras tied on start date, eras without an end,
unmapped drugs, repeated cohort rows, subjects missing from ``person``, unknown genders, missing
birth years and people born after the year they are observed in.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from epistrata.operators import quality
from epistrata.plans import drug_outcome, incidence
from epistrata.sources.cdm import Cdm, conform

GENDERS = {8507: "MALE", 8532: "FEMALE"}
DRUGS = {101: "Drug A", 102: "Drug B", 103: "Drug C", 105: "Drug E"}
DRUG_IDS = [101, 102, 103, 104, 105, 0, -3, None]
DAYS_PER_YEAR = 365.25


def _day(rng: random.Random, first: int = 2004, last: int = 2020) -> dt.date:
    return dt.date(first, 1, 1) + dt.timedelta(days=rng.randrange((last - first + 1) * 365))


def random_tables(seed: int, people: int = 40) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    person, periods, eras, cohort = [], [], [], []
    for pid in range(1, people + 1):
        yob = None if rng.random() < 0.1 else rng.randrange(1930, 2016)
        gender = rng.choice([8507, 8532, 8507, 8532, 9999, None])
        person.append((pid, yob, gender))
        for _ in range(rng.randrange(0, 4)):
            start = _day(rng)
            end = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.randrange(-60, 3000))
            periods.append((pid, start, end))
        starts = [_day(rng, 2005, 2019) for _ in range(rng.randrange(0, 5))]
        for _ in range(rng.randrange(0, 7)):
            start = rng.choice(starts) if starts and rng.random() < 0.4 else _day(rng, 2005, 2019)
            end = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.randrange(0, 400))
            eras.append((pid, rng.choice(DRUG_IDS), start, end))
    subjects = list(range(1, people + 1)) + [people + 1, people + 2]
    for _ in range(people * 2):
        row = (rng.choice([1, 1, 2]), rng.choice(subjects), _day(rng, 2005, 2021))
        cohort.append(row)
        if rng.random() < 0.15:
            cohort.append(row)
    return {"person": person, "periods": periods, "eras": eras, "cohort": cohort}


def make_cdm(spark, t: dict[str, list[tuple]], partitions: int = 3) -> Cdm:
    person = spark.createDataFrame(t["person"], "person_id long, year_of_birth int, gender_concept_id long")
    op = spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(t["periods"])],
        "observation_period_id long, person_id long, observation_period_start_date date, "
        "observation_period_end_date date",
    )
    era = spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(t["eras"])],
        "drug_era_id long, person_id long, drug_concept_id long, drug_era_start_date date, "
        "drug_era_end_date date",
    )
    cohort = spark.createDataFrame(
        [(c, s, x, x) for c, s, x in t["cohort"]],
        "cohort_definition_id long, subject_id long, cohort_start_date date, cohort_end_date date",
    )
    concept = spark.createDataFrame(
        list(GENDERS.items()) + list(DRUGS.items()), "concept_id long, concept_name string"
    )
    source = spark.createDataFrame([("random source",)], "cdm_source_name string")
    return Cdm(
        person=conform(person.repartition(partitions), "person"),
        observation_period=conform(op.repartition(partitions), "observation_period"),
        drug_era=conform(era.repartition(partitions), "drug_era"),
        cohort=conform(cohort.repartition(partitions), "cohort"),
        concept=conform(concept, "concept"),
        cdm_source=conform(source, "cdm_source"),
    )


# ------------------------------------------------------------------------------------------------
# Plain-Python versions of the analyses


def decile(year: int, yob: int | None) -> int | None:
    if yob is None:
        return None
    return int((year - yob) / 10)


def stratified_by_loop(t, outcome: int) -> list[tuple]:
    strata = {
        pid: (GENDERS[g], yob) for pid, yob, g in t["person"] if g is not None and g in GENDERS
    }
    years = {s.year for _, s, _ in t["periods"]}
    population = defaultdict(set)
    for pid, start, end in t["periods"]:
        if end is None or pid not in strata:
            continue
        gender, yob = strata[pid]
        for year in range(start.year, end.year + 1):
            if year in years:
                population[(year, gender, decile(year, yob))].add(pid)
    cases = defaultdict(set)
    for cid, sid, start in t["cohort"]:
        if cid == outcome and sid in strata:
            gender, yob = strata[sid]
            cases[(start.year, gender, decile(start.year, yob))].add(sid)
    out = []
    for key, members in population.items():
        matched = cases.get(key) if key[2] is not None else None
        count = len(matched) if matched else None
        out.append((*key, count, len(members), count / len(members) if count else None))
    return sorted(out, key=stratum_order)


def stratum_order(row: tuple) -> tuple:
    return (row[0], row[1], -1 if row[2] is None else row[2])


def overall_by_loop(t, outcome: int, lo: int | None, hi: int | None) -> float | None:
    cases = {
        sid
        for cid, sid, start in t["cohort"]
        if cid == outcome and (lo is None or start.year >= lo) and (hi is None or start.year <= hi)
    }
    years = [
        int((end - start).days / DAYS_PER_YEAR)
        for _, start, end in t["periods"]
        if end is not None
        and (lo is None or start.year >= lo)
        and (hi is None or end.year <= hi)
    ]
    if not years or sum(years) == 0:
        return None
    return len(cases) / sum(years) * 100000


def summary_by_loop(t, outcome: int, washout: int = 365) -> dict[int, tuple]:
    first = {}
    for pid, drug, start, end in t["eras"]:
        if drug is None or drug <= 0:
            continue
        rank = (start, end is None, end or dt.date.min)
        if (pid, drug) not in first or rank < first[(pid, drug)][0]:
            first[(pid, drug)] = (rank, start, end)
    onset = {}
    for cid, sid, start in t["cohort"]:
        if cid == outcome and (sid not in onset or start < onset[sid]):
            onset[sid] = start
    periods = defaultdict(list)
    for pid, start, end in t["periods"]:
        periods[pid].append((start, end))
    per_drug = defaultdict(lambda: {"risk": 0, "pp": 0, "itt": 0, "pp_days": None, "itt_days": None, "onsets": 0})
    for (pid, drug), (_, index, era_end) in first.items():
        washed = [
            p for p in periods[pid] if p[1] is not None and p[0] + dt.timedelta(days=washout) <= index <= p[1]
        ]
        containing = [p for p in periods[pid] if p[1] is not None and p[0] <= index <= p[1]]
        for _ in washed:
            for _, period_end in containing:
                acc = per_drug[drug]
                o = onset.get(pid)
                acc["onsets"] += o is not None
                prior = o is not None and o <= index
                acc["risk"] += not prior
                for horizon, stop in (("pp", era_end), ("itt", period_end)):
                    case = o is not None and stop is not None and index < o <= stop
                    acc[horizon] += case
                    if prior:
                        days = 0
                    elif case:
                        days = (o - index).days
                    elif stop is not None:
                        days = (stop - index).days
                    else:
                        continue
                    acc[f"{horizon}_days"] = (acc[f"{horizon}_days"] or 0) + days
    out = {}
    for drug, acc in per_drug.items():
        if acc["onsets"] == 0 or drug not in DRUGS:
            continue
        people = acc["risk"] if acc["risk"] > 0 else 1
        pt = {h: None if acc[f"{h}_days"] is None else acc[f"{h}_days"] / DAYS_PER_YEAR for h in ("pp", "itt")}
        years = {h: pt[h] if pt[h] is not None and pt[h] > 0 else 0.001 for h in pt}
        out[drug] = (
            DRUGS[drug],
            acc["risk"],
            acc["pp"],
            pt["pp"],
            1000 * acc["pp"] / people,
            1000 * acc["pp"] / years["pp"],
            acc["itt"],
            pt["itt"],
            1000 * acc["itt"] / people,
            1000 * acc["itt"] / years["itt"],
        )
    return out


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows_close(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(close(x, y) for x, y in zip(g, w)), (g, w)


SEEDS = [1, 2, 3]


@pytest.mark.parametrize("seed", SEEDS)
def test_stratified_incidence_matches_loop(spark, seed):
    t = random_tables(seed)
    got = [tuple(r) for r in incidence.stratified_incidence(make_cdm(spark, t), 1).collect()]
    want = stratified_by_loop(t, 1)
    assert_rows_close(sorted(got, key=stratum_order), want)


@pytest.mark.parametrize("seed", SEEDS)
@pytest.mark.parametrize("bounds", [(None, None), (2008, 2016), (2012, 2012)])
def test_overall_incidence_matches_loop(spark, seed, bounds):
    t = random_tables(seed)
    (row,) = incidence.overall_incidence(make_cdm(spark, t), 1, *bounds).collect()
    assert row.cdm_source_name == "random source"
    assert close(row.incidence_per_100k_years, overall_by_loop(t, 1, *bounds))


@pytest.mark.parametrize("seed", SEEDS)
@pytest.mark.parametrize("washout", [365, 0])
def test_drug_outcome_summary_matches_loop(spark, seed, washout):
    t = random_tables(seed, people=60)
    got = drug_outcome.drug_outcome_summary(make_cdm(spark, t), 1, washout).collect()
    want = summary_by_loop(t, 1, washout)
    assert sorted(r.cohort_definition_id for r in got) == sorted(want)
    for r in got:
        assert r.condition_concept_id == 1 and r.phenotype_cohort_definition_name == 1
        values = (
            r.drug_cohort_definition_name,
            r.num_persons_pp_risk,
            r.num_persons_post_pp,
            r.pt_pp,
            r.ip_pp_1000pp,
            r.ir_pp_1000pp,
            r.num_persons_post_itt,
            r.pt_itt,
            r.ip_itt_1000pp,
            r.ir_itt_1000pp,
        )
        assert all(close(a, b) for a, b in zip(values, want[r.cohort_definition_id])), (
            r.cohort_definition_id,
            values,
            want[r.cohort_definition_id],
        )


@pytest.mark.parametrize("seed", SEEDS)
def test_screen_matches_loop_for_every_outcome(spark, seed):
    t = random_tables(seed, people=60)
    got = drug_outcome.drug_outcome_screen(make_cdm(spark, t)).collect()
    for outcome in (1, 2):
        want = summary_by_loop(t, outcome)
        rows = {r.cohort_definition_id: r for r in got if r.condition_concept_id == outcome}
        assert sorted(rows) == sorted(want)
        for drug, r in rows.items():
            values = (
                r.drug_cohort_definition_name,
                r.num_persons_pp_risk,
                r.num_persons_post_pp,
                r.pt_pp,
                r.ip_pp_1000pp,
                r.ir_pp_1000pp,
                r.num_persons_post_itt,
                r.pt_itt,
                r.ip_itt_1000pp,
                r.ir_itt_1000pp,
            )
            assert all(close(a, b) for a, b in zip(values, want[drug])), (drug, values, want[drug])


@pytest.mark.parametrize("seed", SEEDS)
def test_overlapping_periods_match_loop(spark, seed):
    t = random_tables(seed, people=60)
    # Extra made-up periods for one person: identical spans, a shared last day and a nested span.
    extra = [
        (1, dt.date(2010, 1, 1), dt.date(2010, 12, 31)),
        (1, dt.date(2010, 1, 1), dt.date(2010, 12, 31)),
        (1, dt.date(2010, 12, 31), dt.date(2011, 3, 1)),
        (1, dt.date(2010, 5, 1), dt.date(2010, 5, 2)),
    ]
    t = dict(t, periods=t["periods"] + extra)
    cdm = make_cdm(spark, t)
    valid = [
        (i + 1, pid, s, e) for i, (pid, s, e) in enumerate(t["periods"]) if e is not None and s <= e
    ]
    want = sorted(
        (a[1], a[0], b[0], (min(a[3], b[3]) - max(a[2], b[2])).days + 1)
        for a in valid
        for b in valid
        if a[1] == b[1] and a[0] < b[0] and a[2] <= b[3] and b[2] <= a[3]
    )
    got = sorted(tuple(r) for r in quality.overlapping_periods(cdm.observation_period).collect())
    assert got == want
    ids = sorted({p for _, a, b, _ in want for p in (a, b)})
    rows = quality.overlapping_period_rows(cdm.observation_period).collect()
    assert sorted(r.observation_period_id for r in rows) == ids
