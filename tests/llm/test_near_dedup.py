import random
from itertools import combinations

from pyspark.sql import functions as F

from epistrata.llm import near_dedup
from epistrata.llm.graph import connected_components
from epistrata.llm.near_dedup import near_duplicates

# Made-up words and texts.
WORDS = [f"w{k}" for k in range(400)]


def expected(rows, words):
    """Components by comparing all pairs."""
    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {doc: shingles(text) for doc, text in rows}
    group = {doc: doc for doc in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return group


def test_components_equal_all_pairs(spark):
    rng, rows = random.Random(3), [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two")]
    for _ in range(12):
        text = rng.choices(WORDS, k=rng.choice([4, 30, 90, 300]))
        for _ in range(rng.choice([1, 2, 50])):
            copy = [rng.choice(WORDS) if rng.random() < 0.03 else w for w in text]
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame([(t, d, 9) for d, t in rows], "text string, doc_id long, component_id int")
    for words in (2, 5):
        found = {r.doc_id: r for r in near_duplicates(docs, words).collect()}
        want = expected(rows, words)
        assert {d: r.component_id for d, r in found.items()} == want
        assert all(r.kept == (d == r.component_id) for d, r in found.items())


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c")], "doc_id long, text string")
    assert near_duplicates(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [(0, 0, True), (7, 7, True), (7, 7, True)]


def test_components_of_chain_and_ring(spark):
    edges = [(k, k + 1) for k in range(40)] + [(50, 51), (51, 52), (52, 50), (60, 60), (50, 51)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {k: 0 for k in range(41)} | {50: 50, 51: 50, 52: 50}


def test_texts_of_few_common_words_stay_apart(spark):
    # Unrelated made-up texts over 300 words: every word pair stands in many of them.
    rng = random.Random(8)
    rows = [(d, " ".join(rng.choices(WORDS[:300], k=300))) for d in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sketches = near_dedup._sketches(docs.withColumn("text", F.col("text").cast("binary")), 2, near_dedup.SKETCH_SIZE)
    assert near_dedup._candidates(sketches, 0.8, near_dedup.SKETCH_SIZE).count() < 30
    assert near_duplicates(docs, 2).filter("not kept").count() == 0


def test_many_near_copies_form_one_group(spark):
    rng = random.Random(9)
    text = rng.choices(WORDS, k=200)
    rows = [(d, " ".join(w if k != d % 200 else f"x{d}" for k, w in enumerate(text))) for d in range(1500)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert found.select("component_id").distinct().count() == 1
