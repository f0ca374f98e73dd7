"""Token counts against the tokenizer's own, on made-up texts."""

import os
import random

import pytest

from epistrata.llm.token_counts import TokenCounter, count_tokens, load_tokenizer, whole_tokens

PIECES = ["a", " ", "  ", "\n", "\t", "\xa0", "\x85", "½", "'s", "it's", "'", "'RE", " 12", "é", "_x", "!?", "<|endoftext|>", "日本", "привет ", "\x1f", "…", "the", " of", "zqxj"]


def config(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_tokenizers(name):
    rng, text = random.Random(2), config(name)
    counter, tokenizer = TokenCounter((text, whole_tokens(text))), load_tokenizer(text)
    for _ in range(3000):
        made_up = "".join(rng.choices(PIECES, k=rng.randint(0, 12)))
        assert counter.count(made_up) == len(tokenizer.encode(made_up, add_special_tokens=False).ids), made_up


def test_whole_tokens_are_proven():
    text = config("byte_bpe_50k.json")
    whole, tokenizer = whole_tokens(text), load_tokenizer(text)
    assert " the" in whole and "<|endoftext|>" not in whole
    assert all(len(tokenizer.encode(w, add_special_tokens=False).ids) == 1 for w in whole[::50])


def test_operator_on_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "é", "the " * 50_000, "x" * 70_000, "a<|endoftext|>b"]
    rows = [(t, k // 2 or None, "") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, n_tokens string")
    tokenizer = load_tokenizer(config("byte_bpe_50k.json"))
    want = [(d or 0, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for t, d, _ in rows]
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()) == sorted(want)
    assert count_tokens(docs.limit(0), path).count() == 0
