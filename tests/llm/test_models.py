import math
import random

from pyspark.sql import functions as F

from epistrata.llm.lm_score import Lattice, score_documents
from epistrata.llm.toxicity import fit, fit_labelled, score_texts, word_features

# Made-up texts: harmless words, and insults that mark a text as toxic.
PLAIN = "river stone cloud paper window garden letter music".split()


def test_classifier_on_held_out_texts_and_missing_values(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(PLAIN, k=12) + ["dimwit"] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:300]] + [(900, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_texts(docs, fit_labelled(docs, labels)).collect()}
    assert all((scores[k] >= 0.5) == bool(y) for k, _, y in rows[300:])
    assert scores[900] == scores[901] < 0.5
    assert all(r.score < 0.5 for r in score_texts(docs, fit_labelled(docs, labels.limit(0))).collect())


def test_swapped_terms_pull_their_weights_together():
    rng = random.Random(4)
    texts = [({w.encode() for w in rng.sample(PLAIN, 4)} | ({b"refugees"} if k % 2 else {b"men"}), k % 2) for k in range(200)]

    def gap(fairness):
        weights, _ = fit(texts, fairness)
        return abs(weights[word_features(b"refugees")].sum() - weights[word_features(b"men")].sum())

    assert gap(20.0) < gap(0.0) / 2


def test_lattice_sums_all_segmentations():
    lattice = Lattice({"▁": math.log(0.1), "▁a": math.log(0.2), "a": math.log(0.3), "b": math.log(0.1), "ab": math.log(0.05)})
    by_hand = 0.1 * 0.3 * 0.1 + 0.1 * 0.05 + 0.2 * 0.1
    assert math.isclose(math.exp(lattice.log_probabilities(["ab"])[0]), by_hand)


def test_lattice_against_every_segmentation_one_by_one():
    pieces = {"▁": 0.1, "▁a": 0.2, "a": 0.1, "b": 0.1, "ab": 0.05, "ba": 0.1, "aba": 0.04, "▁▁": 0.01}
    weights = {p: math.log(x) for p, x in pieces.items()} | {f"<{b}>": math.log(0.001) for b in range(256)}

    def ways(text):
        """Every list of pieces that spells the text; a character without a piece is spelled in bytes."""
        if not text:
            yield []
        for end in range(1, len(text) + 1):
            piece = text[:end]
            first = [piece] if piece in pieces else [f"<{b}>" for b in piece.encode()] if end == 1 else None
            if first:
                yield from (first + rest for rest in ways(text[end:]))

    words = ["ab", "", "abababa", "é", "aéb", "b" * 9, "▁", "a\0", "ab"]
    lattice, uses = Lattice(weights), {}
    for word, found in zip(words, lattice.log_probabilities(words), strict=True):
        chances = [(way, math.exp(sum(weights[p] for p in way))) for way in ways("▁" + word)]
        total = sum(p for _, p in chances)
        assert math.isclose(math.exp(found), total)
        for way, p in chances:
            for piece in way:
                uses[piece] = uses.get(piece, 0) + p / total
    expected = dict(zip(lattice.names, lattice.expected_uses(words), strict=True))
    assert all(math.isclose(n, uses.get(piece, 0), abs_tol=1e-12) for piece, n in expected.items())


def test_scores_of_odd_texts(spark):
    import os

    rows = [(1, "The river the RIVER"), (2, None), (3, ""), (4, "unseen 日本 words"), (None, "river")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") == 4, path).collect()}
    # Trained on 4 texts with 5 words: the 2, river 3.
    assert found[1].train_tokens == 9 and (found[1].n_tokens, found[1].n_known) == (5, 5) and found[4].n_known == 1
    assert math.isclose(found[1].base_score, 2 * math.log10(3 / 13) + 2 * math.log10(4 / 13) + math.log10(5 / 13))
    assert found[4].score < found[1].score < found[2].score == found[3].score < 0
    assert score_documents(docs.limit(0), F.lit(False), path).count() == 0
