"""Repeated passages, benchmark passages and quality rules, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from epistrata.llm import decontaminate
from epistrata.llm.decontaminate import contaminated
from epistrata.llm.line_dedup import repeated_passages
from epistrata.llm.quality import quality_rules

rng = random.Random(5)


def line(n):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def test_passage_stays_in_first_document_only(spark):
    passage, own = [line(15) for _ in range(5)], [line(12) for _ in range(6)]
    rows = [
        (1, "\n".join([own[0], *passage, own[1]])), (2, "\n".join([own[2], own[3], *passage])), (3, "\n".join(passage)),
        (4, "\n".join([own[4], passage[0]])), (5, None), (6, ""), (None, "\n".join(passage)), (7, line(60)),
    ]
    docs = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id long, at int")
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert found[2].text == f"{own[2]}\n{own[3]}" and found[3].text == ""
    assert (found[2].removed_lines, found[2].removed_words) == (5, 75)
    assert all(found[d].text == t and found[d].removed_lines == 0 for d, t in rows if d not in (2, 3))
    assert found[1].at == 1 and repeated_passages(docs.limit(0)).count() == 0


def test_passage_beside_another_shared_line_is_found(spark):
    for _ in range(3):
        passage, above, below = [line(30), line(30)], line(5), line(5)
        rows = [(1, [line(9), *passage, line(9)]), (2, [above, *passage, below]), (3, [above, line(9)]), (4, [line(9), below])]
        docs = spark.createDataFrame([(d, "\n".join(t)) for d, t in rows], "doc_id long, text string")
        found = {r.doc_id: r.text for r in repeated_passages(docs).collect()}
        assert found == {d: "\n".join([above, below] if d == 2 else t) for d, t in rows}


def test_passages_around_an_inserted_line_are_found(spark):
    for _ in range(3):
        above, below, new = [line(30), line(30)], [line(60)], line(9)
        twice = line(70)
        rows = [(1, [*above, *below]), (2, [*above, new, *below]), (3, [twice, twice]), (4, [line(9), twice])]
        docs = spark.createDataFrame([(d, "\n".join(t)) for d, t in rows], "doc_id long, text string")
        found = {r.doc_id: r.text for r in repeated_passages(docs).collect()}
        assert found == {1: "\n".join(rows[0][1]), 2: new, 3: f"{twice}\n{twice}", 4: rows[3][1][0]}


def test_words_between_tabs_are_counted(spark):
    passage = [line(30).replace(" ", "\t"), line(30).replace(" ", " \t ")]
    docs = spark.createDataFrame([(d, "\n".join(passage)) for d in (1, 2)], "doc_id long, text string")
    assert {r.doc_id: r.removed_words for r in repeated_passages(docs).collect()} == {1: 0, 2: 60}


def without_repeats(rows, least_words):
    """Texts without the lines of stretches that an earlier text has, by comparing all stretches."""
    lines = {d: [(k, x) for k, x in enumerate((t or "").split("\n")) if x.split()] for d, t in rows}

    def stretches(d):
        own = [x for _, x in lines[d]]
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(x.split()) for x in own[a:b]) >= least_words:
                    yield a, b, tuple(own[a:b])

    left, seen = {}, set()
    for d, text in sorted(rows):
        found = list(stretches(d))
        gone = set()
        for a, b, stretch in found:
            if stretch in seen:
                gone |= set(range(lines[d][a][0], lines[d][b - 1][0] + 1))
        seen |= {s for _, _, s in found}
        left[d] = text if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
    return left


def test_removed_passages_equal_a_comparison_of_all_stretches(spark):
    own = random.Random(6)
    pool = [line(own.choice([1, 4, 9, 14, 30])) for _ in range(14)] + ["", " \t"]
    rows = [(d, "\n".join(own.choices(pool, k=own.randint(0, 6)) if own.random() < 0.5 else (pool * 2)[own.randrange(14) :][: own.randint(1, 12)])) for d in range(90)]
    rows += [(200, None), (201, "\n".join(pool * 3))]
    columns = "doc_id long, text string, gone int, lines int, removed_words string"
    docs = spark.createDataFrame([(*r, 5, 6, "") for r in rows], columns)
    found = repeated_passages(docs, 20).collect()
    assert {r.doc_id: r.text for r in found} == without_repeats(rows, 20)
    assert all((r.gone, r["lines"]) == (5, 6) for r in found)


def test_pieces_of_several_documents_are_no_passage(spark):
    a, b, c = line(20), line(20), line(20)
    rows = [(1, f"{a}\n{b}"), (2, f"{b}\n{c}"), (3, f"{a}\n{b}\n{c}"), (4, f"x\n\n{a}\n\n{b}\n{c}\n\ny")]
    found = {r.doc_id: r.text for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows[:3]) | {4: "x\n\n\ny"}


def test_lines_of_several_documents_are_no_passage(spark):
    a, b = line(30), line(30)
    docs = spark.createDataFrame([(1, f"{a}\n{line(9)}"), (2, f"{b}\n{line(9)}"), (3, f"{a}\n{b}")], "doc_id long, text string")
    assert all(r.removed_lines == 0 for r in repeated_passages(docs).collect())


def test_substituted_benchmark_passage_is_found(spark):
    item = line(30).split()
    changed = [("other" if k in (6, 17, 28) else w) for k, w in enumerate(item)]
    docs = [(1, line(40) + " " + " ".join(item).upper() + " " + line(9)), (2, line(20) + "\n" + " ".join(changed)), (3, line(300)),
            (4, " ".join(item[:8])), (5, None), (6, "")]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "short item")], "item_id long, text string")
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 9), (2, 9)]
    assert contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast_words", [decontaminate.BROADCAST_WORDS, 10])
def test_every_accepted_substitution_is_found(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr(decontaminate, "BROADCAST_WORDS", broadcast_words)
    items = {n: line(n).split() for n in (3, 12, 15, 20, 40)}
    changed = [(12, (k, j)) for k in range(12) for j in range(k)] + [(15, (3, 7, 11)), (15, (0, 5, 10)), (20, (4, 9, 14, 19)), (20, (2, 7, 8, 13)),
                                                                     (40, tuple(range(4, 40, 5))), (3, ())]
    refused = [(12, (1, 5, 9)), (3, (1,))]
    docs = [(d, " ".join([line(9), *("other" if k in places else w for k, w in enumerate(items[n])), line(9)]))
            for d, (n, places) in enumerate(changed + refused)]
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(d, n) for d, (n, _) in enumerate(changed)]


def test_quality_counts_equal_plain_counting(spark):
    texts = [None, "", " \n ", "a", "a b a b a b", "the cat\nthe cat\n\n# $ x", "x y z " * 40] + [
        " ".join(rng.choices("abcd", k=rng.randint(1, 80))) for _ in range(40)] + [("the " + line(9) + " of\n") * 1 + line(60) + " the and"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        twice = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), text
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_stop_words_are_asked_of_listed_languages_only(spark):
    # Made-up texts: words without repeats, with and without frequent words of English.
    plain = line(80)
    rows = [(1, plain, "en"), (2, plain, "ru"), (3, plain, None), (4, plain + " THE And", "en"), (5, plain + " the and", None), (6, "", "ru")]
    found = {r.doc_id: (r.kept, r.n_stop_words) for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found == {1: (False, 0), 2: (True, None), 3: (False, 0), 4: (True, 2), 5: (True, 2), 6: (False, None)}
