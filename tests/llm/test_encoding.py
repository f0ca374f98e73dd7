import os
import random

import tiktoken
from tokenizers import Tokenizer

from epistrata.llm import byte_bpe, token_files

# Made-up pieces of text that are easy to split wrongly.
PIECES = ["a", " ", "  ", "\n", "\t", "\xa0", "½", "'s", "it's", " 12", "é", "_x", "!?", "<|endoftext|>", "日本", "\x1f", "…", "the", " of"]


def texts():
    rng = random.Random(2)
    some = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(200)]
    return [None, "", "x" * 70_000, " " * 40_000 + "end", "".join(rng.choices(PIECES, k=60_000)), *some]


def test_chunked_encoding_equals_whole_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = list(enumerate(texts()))
    with open(path, "rb") as f:
        vocabulary = byte_bpe.Vocabulary(f.read())
    assert isinstance(vocabulary.encoding, tiktoken.Encoding)
    encoded = byte_bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {d: vocabulary.encoding.encode_ordinary(t or "") for d, t in rows}
    assert {r.doc_id: bytes(r.data).decode() for r in byte_bpe.decode_ids(encoded, path).collect()} == {d: t or "" for d, t in rows}


def test_files_hold_the_tokenizers_ids_in_order(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [(d * 3, t) for d, t in enumerate(texts()) if len(t or "") < 1000]
    token_files.write_token_files(spark.createDataFrame(rows[::-1], "doc_id long, text string"), f"{scratch}/ids", path)
    files = token_files.read_token_files(spark, f"{scratch}/ids")
    want = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t in rows}
    assert {r.doc_id: r.ids for r in files.collect()} == want
    start = 0
    for r in sorted(token_files.token_file_index(files).collect()):
        assert (r.start, r.n_tokens) == (start, len(want[r.doc_id]))
        start += r.n_tokens
    assert token_files.read_token_files(spark, f"{scratch}/ids", [15]).count() == 1
