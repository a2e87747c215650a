"""Exact byte-pair encoding, compared with the tokenizers library on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.merges import BacktrackingEncoder, Vocabulary, decode_ids, encode_texts

ALPHABETS = ["ab", "aeiou rst", "abcdefghijklmnopqrstuvwxyz ", "éüß a\n\t ", "0123 '", "日本語 あ a", "\x1c\x85\xa0  a.", "՘ab 1"]


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def some_text(rng: random.Random) -> str:
    return "".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.randint(0, 40))) + "".join(
        rng.choice(ALPHABETS[rng.randrange(3)]) for _ in range(rng.randint(0, 60)))


def test_ids_equal_the_library_for_random_texts(path, library):
    rng, encoder = random.Random(1), BacktrackingEncoder(Vocabulary(path), held=500)
    for i in range(3000):
        text = some_text(rng) + ("<|endoftext|>" + some_text(rng) if i % 20 == 0 else "")
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert encoder.vocabulary.text(np.array(ids, np.int64)) == library.decode(ids, skip_special_tokens=False)


def test_unbroken_text_of_several_megabytes(path, library):
    text = "ab" * 500_000 + "x" * 1_000_000 + " word" * 300_000
    encoder = BacktrackingEncoder(Vocabulary(path))
    ids = encoder.encode(text)
    assert encoder.vocabulary.text(ids.astype(np.int64)) == text
    assert encoder.encode(text[:20_000]).tolist() == library.encode(text[:20_000], add_special_tokens=False).ids


def test_any_ids_decode_as_the_library_does(path, library):
    rng, vocabulary = random.Random(2), Vocabulary(path)
    for _ in range(300):  # cuts through characters leave bytes that are no UTF-8
        ids = [rng.randrange(50_257) for _ in range(rng.randint(0, 12))]
        assert vocabulary.text(np.array(ids, np.int64)) == library.decode(ids, skip_special_tokens=False)


def test_tables_keep_every_row(spark, library):
    rows = [(1, "One text, twice.", 5), (1, "One text, twice.", 5), (2, None, 5), (3, "", 5), (None, " no id ", None), (4, "\0 é", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")  # a clashing name
    got = decode_ids(encode_texts(docs)).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert decode_ids(encode_texts(docs.limit(0))).collect() == []
    odd = spark.createDataFrame([(1, None), (2, [-5, None, 99_999_999, 64])], "doc_id long, ids array<int>")
    assert [r["text"] for r in decode_ids(odd).orderBy("doc_id").collect()] == ["", library.decode([64])]
