"""Periodic runs against a search of every period, on made-up texts."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from epistrata.llm.periodic_runs import find_runs, periodic_runs, run_digests


def expected(words, least_words, least_periods):
    """Every maximal stretch that repeats with some period, under its smallest one."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        same = [k >= period and words[k] == words[k - period] for k in range(len(words))] + [False]
        start = None
        for k, s in enumerate(same):
            if s and start is None:
                start = k - period
            elif not s and start is not None:
                if k - start >= max(least_words, least_periods * period):
                    found.setdefault((start, k - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(rng):
    words = rng.choices("abcde"[: rng.randint(1, 5)], k=rng.randint(0, 50))
    if rng.random() < 0.6 and words:
        tail = words[rng.randrange(len(words)) :]
        words += tail[: rng.randint(1, 9)] * rng.randint(1, 9)
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(1)
    for _ in range(1500):
        words = made_up(rng)
        numbers = np.array([ord(w) for w in words], np.int64)
        for least in ((6, 4), (1, 2), (10, 3)):
            assert find_runs(numbers, *least) == expected(words, *least)


def test_long_texts():
    assert find_runs(np.zeros(50_000, np.int64), 6, 4) == [(0, 50_000, 1)]
    assert find_runs(np.tile(np.arange(3000), 9), 6, 4) == [(0, 27_000, 3000)]
    assert find_runs(np.arange(50_000), 6, 4) == []


def test_operator_on_odd_rows(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "b " * 4000, "x y x y\tx y\n" * 5, *(rng.choice(" \n\t").join(made_up(rng)) for _ in range(80))]
    rows = [(t, k // 2 or None, [9]) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, runs array<int>")
    got, want = [], []
    for r in periodic_runs(docs).collect():
        got.append((r.doc_id or 0, [tuple(x) for x in r.runs], r.text))
    for text, doc, _ in rows:
        # Only ASCII white space parts words.
        words = [w.decode() for w in (text or "").encode().split()]
        runs = expected(words, 6, 4)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((doc or 0, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(got) == sorted(want)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests_name_the_run_with_most_periods(spark):
    text = "p q p q p q p q p r s s s s s s s s t u v t u v t u v t u v t u v t"
    r = run_digests(periodic_runs(spark.createDataFrame([(1, text), (2, "p")], "doc_id long, text string"))).orderBy("doc_id").collect()
    runs = expected(text.split(), 6, 4)
    best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0]))
    assert tuple(r[0])[1:6] == (len(runs), *best, 1000 * best[1] // best[2])
    assert r[0].runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
    assert tuple(r[1])[1:] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"p").hexdigest())
