"""Periodic stretches of words in a text, found through its suffixes.

Two suffixes that begin alike for ``l`` words, ``d`` words apart, show that ``l + d`` words repeat with
period ``d``. The suffixes of a text are sorted and joined up like a spanning tree (Kruskal), neighbours
with the longest common beginning first. Every class keeps its positions in order. When two classes
meet, only positions that become neighbours in the joint order are compared: the first position of
a periodic stretch and the one a period later always meet this way, because any position between them
with an equal beginning would make the period shorter.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text whose suffixes are sorted together; a longer text is sorted alone.
GROUP_BYTES = 1 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


def _suffix_neighbours(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(a, b, shared)``: neighbours in the order of all suffixes that share ``least`` words or more.

    Prefix doubling: suffixes ordered by 1, 2, 4... words; a suffix that stands alone keeps its place.
    """
    words = np.append(words, words.max(initial=0) + 1)
    alive = np.argsort(words, kind="stable")
    place = np.zeros(len(words), np.int64)
    second, width, places, repeated = words[alive], 0, [], alive[:0]
    while len(alive):
        first, at = place[alive], np.arange(len(alive))
        old = np.append(True, first[1:] != first[:-1])
        new = old | np.append(True, second[1:] != second[:-1])
        place = place.copy()
        place[alive] = first + np.maximum.accumulate(at * new) - np.maximum.accumulate(at * old)
        places.append(place)
        width = max(1, 2 * width)
        alive = alive[~(new & np.append(new[1:], True))]
        if width <= least:
            repeated = alive
        second = place[alive + width]
        order = np.lexsort((second, place[alive]))
        alive, second = alive[order], second[order]
    repeated = repeated[np.argsort(place[repeated])]
    a, b = repeated[:-1], repeated[1:]
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(len(places))):
        shared += (places[k][a + shared] == places[k][b + shared]) * (1 << k)
    enough = shared >= least
    return a[enough], b[enough], shared[enough]


def _joined(small: list[int], large: list[int]) -> Iterator[tuple[int, int]]:
    """Puts the ordered ``small`` into the ordered ``large``; the pairs that become neighbours."""
    slots = [bisect(large, p) for p in small]
    for k, p in enumerate(small):
        slot = slots[k]
        if slot and (not k or slots[k - 1] < slot):
            yield large[slot - 1], p
        if slot < len(large) and (k + 1 == len(small) or slots[k + 1] > slot):
            yield p, large[slot]
    if len(small) < 32:
        for slot, p in zip(reversed(slots), reversed(small), strict=True):
            large.insert(slot, p)
    else:
        large += small
        large.sort()


def find_runs(words: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """Sorted ``(start, length, period)`` of the maximal periodic stretches of ``words``, given as numbers.

    A stretch has ``least_words`` words and ``least_periods`` (2 or more) of its smallest period, at least.
    """
    least = min(max(least_words - q, (least_periods - 1) * q) for q in range(1, max(2, least_words)))
    a, b, shared = _suffix_neighbours(words, least)
    down = np.argsort(-shared, kind="stable")
    classes: dict[int, list[int]] = {}
    starts: dict[tuple[int, int], int] = {}
    for x, y, common in zip(a[down].tolist(), b[down].tolist(), shared[down].tolist(), strict=True):
        small, large = sorted((classes.get(x) or [x], classes.get(y) or [y]), key=len)
        for p, q in _joined(small, large):
            if (q - p) * (least_periods - 1) <= common:
                run = q + common, q - p
                starts[run] = min(p, starts.get(run, p))
        classes.update(dict.fromkeys(small, large))
        if len(large) == len(small) + 1:
            classes[x] = classes[y] = large
    return sorted((start, end - start, period) for (end, period), start in starts.items() if end - start >= least_words)


def _runs_of_texts(texts: list[list[bytes]], least_words: int, least_periods: int) -> list[list[tuple[int, int, int]]]:
    """The runs of several texts, each given as its words."""
    ends = np.cumsum([0, *map(len, texts)])
    numbers = defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, ends[-1])
    # Equal words of different texts get different numbers, so that nothing repeats across texts.
    words += np.repeat(np.arange(len(texts)), np.diff(ends)) * len(numbers)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(words, least_words, least_periods):
        k = int(np.searchsorted(ends, start, "right")) - 1
        found[k].append((start - int(ends[k]), length, period))
    return found


def _groups(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of bounded size."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(text.split())
        size += len(text)
    if group:
        yield group


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside of repetitions: of every run, the first period stays."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        if first > at:
            kept += words[at:first]
        at = max(at, end)
    return b" ".join(kept + words[at:] if runs else words)


def periodic_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """``(doc_id, runs, text)``: periodic stretches of every whole text, and the text without the repetitions.

    Words stand between ASCII white space and are numbered from 0. A run ``(start, length, period)`` is a
    stretch whose words equal those ``period`` words on, with no smaller period, which can't be extended
    on either side; it has at least ``least_words`` words and ``least_periods`` periods. Runs are in order of
    start, then period. The returned text has the words, joined by one space, that no run contains after
    its first period.

    One row is returned for each row of ``docs(doc_id, text)``; other columns are ignored. Null, empty and
    blank texts have no runs and an empty text. Rows that repeat an id, or have none, stand for themselves.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                rows = batch.slice(k, 1000)
                runs, texts = [], []
                for group in _groups([t or b"" for t in rows["text"].to_pylist()]):
                    found = _runs_of_texts(group, least_words, least_periods)
                    runs += found
                    texts += map(_collapsed, group, found)
                flat = np.array([r for of_text in runs for r in of_text], np.int64).reshape(-1, 3)
                spans = pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], ["start", "length", "period"])
                offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.ListArray.from_arrays(offsets, spans), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "text"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(find, f"doc_id long, runs {RUNS}, text string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per text of :func:`periodic_runs`: the number of runs, the one with most periods, and digests.

    Of runs with equally many periods the first counts. ``exponent_milli`` is its length over its period,
    in thousandths. The digests are SHA-256 of all runs, one ``start,length,period`` a line, and of the text.
    """
    most = F.expr("""
        aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), get(runs, 0), (best, r) ->
            if(r.length * best.period > best.length * r.period, r, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
