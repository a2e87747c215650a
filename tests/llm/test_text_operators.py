"""Operators over texts, compared with plain versions on small rows that include odd ones."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tessera.llm.decontamination import find_benchmark
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import exact_spans, find_personal_data, fit_span_model, mask_text
from tessera.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string, member long, n long"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a shared passage, nulls, empty texts and repeated rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [word() for _ in range(120)]
    passage = " ".join(word() for _ in range(150))
    texts = [" ".join(base[:i] + [word()] + base[i + 1:]) for i in (3, 40, 80)] + [" ".join(base)] * 2
    texts += [" ".join(word() for _ in range(60)) + " " + passage + " " + word() for _ in range(3)]
    texts += [None, "", " \n\t", "Aa", "aA", "one two", "x" * 5000, "ab " * 900, "ΟΔΟΣ ß İ é"]
    out = [(i, t, 1, 2) for i, t in enumerate(texts)]
    return out + [out[0], (None, "no id", None, None)]


def test_repeated_strings_are_removed_to_the_byte(spark, rows):
    size = 60
    raw = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen: dict[bytes, int] = {}
    for _, b in raw:
        for s in range(len(b) - size + 1):
            seen[b[s:s + size]] = seen.get(b[s:s + size], 0) + 1
    want = []
    for i, b in raw:
        gone = bytearray(len(b))
        for s in range(len(b) - size + 1):
            if seen[b[s:s + size]] > 1:
                gone[s:s + size] = b"\1" * size
        want.append((i, len(b), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(b, gone) if not g)))
    got = [(*r[:4], bytes(r[4])) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA), size).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_repeats_behind_a_common_anchor(spark, rows, monkeypatch):
    monkeypatch.setattr("tessera.llm.repeated_text.GROUP", 20)  # so that single anchors are cut
    test_repeated_strings_are_removed_to_the_byte(spark, rows)


def test_repeats_in_a_text_without_an_id(spark):
    # Made-up texts that share a passage between different words.
    rng = random.Random(5)
    some = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = some(300)
    texts = [some(200) + "1" + passage + "2" + some(150), some(120) + "3" + passage + "4" + some(220)]
    got = remove_repeats(spark.createDataFrame([(None, texts[0], 0, 0), (1, texts[1], 0, 0)], SCHEMA), 60).collect()
    assert {bytes(r["kept"]).decode() for r in got} == {t.replace(passage, "") for t in texts}


def test_benchmark_windows(spark):
    docs = [(1, "x A b C d e f g h i j k y", 0, 0), (2, "a b c d e f g h i", 0, 0), (3, "so Short, item! and more", 0, 0),
            (4, None, 0, 0), (5, "", 0, 0), (5, "a-b-c-d-e-f-g-h-i-j", 0, 0)]
    items = [("long", "a b c d e f g h i j k"), ("short", "short item"), ("none", None), ("copy", "short item"), (None, "and more")]
    found = find_benchmark(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in found) == [
        (1, 13, 11, ("long",)), (2, 9, 0, ()), (3, 5, 4, ("copy", "short")), (4, 0, 0, ()), (5, 0, 0, ()), (5, 10, 10, ("long",))]
    empty = find_benchmark(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([], "item_id string, text string"))
    assert not any(r["contaminated"] for r in empty.collect())


def test_packing_keeps_every_token_once(spark, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), size=64).collect()
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows]
    assert sum(r["length"] for r in got) == sum(want)
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["length"] == 64 or r["piece"] == 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(want) // 64) + 1


def test_exact_spans_and_masks():
    # Made-up addresses and numbers.
    text = "a@b@c.example, 10.0.0.1 or 300.1.1.1; 4111 1111 1111 1111 and +1 (555) 010-9999."
    spans = exact_spans(text)
    assert [(text[a:b], kind) for a, b, kind in spans] == [
        ("b@c.example", "email"), ("10.0.0.1", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone")]
    assert mask_text(text, spans) == "a@[EMAIL], [IP] or 300.1.1.1; [CARD] and [PHONE]."


def test_loose_spans_need_votes(spark):
    # Made-up numbers: announced phone numbers, and part numbers of the same form.
    docs = [(i, f"phone: 555-010-{1000 + i}", 0, 0) for i in range(60)] + [(100 + i, f"part no 12/345 {6000 + i}", 0, 0) for i in range(60)]
    docs = spark.createDataFrame(docs + [(500, None, 0, 0), (501, "", 0, 0)], SCHEMA)
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(docs, fit_span_model(docs)).collect()}
    assert found[3] == "phone:7:19" and found[103] == "" and found[500] == "" and found[501] == ""
