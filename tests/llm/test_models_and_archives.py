"""Learned operators on held-out rows, embeddings against brute force, archives as a round trip."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tessera.llm.archives import read_archives, write_archives
from tessera.llm.attention import AttentionModel, id_classes
from tessera.llm.embedding_join import Links, Tree, link_embeddings, plant
from tessera.llm.language import codewords, fit_languages, identify_languages
from tessera.llm.scoring import code_rows, count_words, score_texts, training_windows
from tessera.llm.successors import Successors, count_pairs, id_counts, neighbour_sketches
from tessera.llm.toxicity import ToxicityModel, features, fit_toxicity, score_toxicity, word_code
from tessera.session import fresh_path


def test_embeddings_with_missing_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0]), (None, [2.0, 0.0]), (7, [0.0, 1.0]), (7, [0.0, 1.0]), (None, None)]
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, 1, None, True), (None, 1, None, True), (7, 1, 7, True), (7, 1, 7, True), (None, 0, None, True)]))


@pytest.mark.parametrize("dimensions, spread", [(64, 0.02), (8, 0.05), (3, 0.3)])
def test_trees_of_embeddings_meet_in_few_comparisons(monkeypatch, dimensions, spread):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((2500, dimensions))
    points[1000:1500] = points[:500] + spread * rng.standard_normal((500, dimensions))
    points[1500:] = points[0] + spread * rng.standard_normal((1000, dimensions))
    points = rng.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))
    calls, exact = [], Links.exact
    monkeypatch.setattr(Links, "exact", lambda self, a, b: calls.append(len(a)) or exact(self, a, b))
    trees = []
    for side in (points[:1250], points[1250:]):
        order, levels = plant(side, np.arange(len(side)))
        trees.append(Tree(side[order], levels))
    for left, right in (trees, (trees[0], trees[0])):
        calls.clear()
        links = Links(left, right, (np.ones(1250, int), np.ones(1250, int)), 0.95)
        links.traverse(np.arange(1250), np.arange(1250))
        linked = left.points @ right.points.T >= 0.95
        if left is right:
            np.fill_diagonal(linked, False)
        assert links.counts[0].tolist() == linked.sum(axis=1).tolist()
        assert len(calls) < 100  # not one for every two nodes


def test_archives_round_trip(spark):
    # Made-up pages, one longer than a segment and with text that looks like a record.
    html = ["<p>é</p>" * 900, "same", "same", None, "", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n", "x" * 700]
    pages = spark.createDataFrame([(i, "http://a.example/ b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = fresh_path(spark, "archive-test")
    write_archives(pages, path, block_size=512, chunk_size=100)
    got = {r["page_id"]: r for r in read_archives(spark, path).collect()}
    assert len(got) == len(html)
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {1: 2, 3: 4}
    assert all(bytes(r["payload"]) == (html[i] or "").encode() for i, r in got.items() if r["record_type"] == "response")


def test_neutral_group_names_are_not_held_against_a_text():
    # Made-up labels: one group's name mostly stands in toxic texts.
    rng = random.Random(1)
    sets, labels = [], []
    for _ in range(600):
        toxic = rng.random() < 0.3
        names = ["immigrants"] if rng.random() < (0.7 if toxic else 0.1) else ["women"] if rng.random() < 0.3 else []
        insult = ["idiot"] if toxic and rng.random() < 0.9 else []
        sets.append(np.unique(np.array([word_code(w) for w in names + insult + [f"w{rng.randint(0, 50)}"]], np.uint32)))
        labels.append(int(toxic))
    weight = {}
    for fairness in (0.0, 10.0):
        model = ToxicityModel(fairness=fairness).fit(sets, np.array(labels))
        values = dict(zip(model.codes.tolist(), model.weights))
        weight[fairness] = values[word_code("immigrants")] - values[word_code("women")]
        assert values[word_code("idiot")] > 2
    assert abs(weight[10.0]) < 0.3 * abs(weight[0.0])


def test_neutral_mentions_of_two_groups_score_alike():
    # Made-up texts: insults that mostly name one group, and neutral ones, with the features of real texts.
    rng = np.random.default_rng(1)
    filler = "people town river bread walk music paper garden winter story".split()
    texts, labels = [], []
    for i in range(1200):
        toxic = i % 4 == 0
        name = "immigrants" if rng.random() < (0.6 if toxic else 0.1) else "women" if rng.random() < 0.3 else ""
        texts.append(" ".join([*rng.choice(filler, 6), *(["idiot", "scum"][i % 8 // 4:][:1] if toxic else []), name]))
        labels.append(int(toxic))

    def blocks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [t.encode() for t in texts]
        return np.cumsum([0, *map(len, raw)]), np.frombuffer(b"".join(raw), np.uint8)

    codes, bounds = features(*blocks(texts))
    sets = [np.unique(codes[a:b]) for a, b in zip(bounds, bounds[1:])]
    gap = {}
    for fairness in (0.0, 10.0):
        model = ToxicityModel(fairness=fairness).fit(sets, np.array(labels))
        one, other, insult = model.score(*blocks(["many immigrants live here", "many women live here", "you idiot women"]))
        gap[fairness] = abs(one - other)
        assert insult > 0.5
    assert gap[10.0] < 0.02 and gap[10.0] < gap[0.0] / 3


def test_toxicity_of_held_out_and_odd_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("toxicity", F.lit("clash"))
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).join(labels, "doc_id")
    means = {r["toxic"]: r["m"] for r in scored.groupBy("toxic").agg(F.avg("toxicity").alias("m")).collect()}
    assert means[1] > means[0] + 0.2
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    none = fit_toxicity(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(0 <= r["toxicity"] <= 1 for r in score_toxicity(odd, none).collect())


def test_only_telling_words_of_labelled_texts_reach_the_driver(spark, monkeypatch):
    # Made-up texts and labels.
    rng = np.random.default_rng(3)
    texts = [" ".join([*(f"{w}word" for w in rng.integers(100, 130, 12)), *["idiot", "women"][i % 3:][:1]]) for i in range(300)]
    labels = [int(i % 3 == 0) for i in range(300)]
    seen = []
    fit = ToxicityModel.fit
    monkeypatch.setattr(ToxicityModel, "fit", lambda self, sets, labels: seen.extend(sets) or fit(self, sets, labels))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int"), folds=1, held_out=1)
    assert len(seen) == 300 and max(map(len, seen)) <= 3
    whole = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        whole.append(np.unique(features(np.array([0, len(data)]), data)[0]))
    same = fit(ToxicityModel(), whole, np.array(labels))
    assert word_code("idiot") in model.codes and np.array_equal(model.codes, same.codes)
    assert np.allclose(model.weights, same.weights, atol=1e-3) and math.isclose(model.bias, same.bias, abs_tol=1e-3)


@pytest.mark.parametrize("classes", [2, 4, 5, 12])
def test_codewords_differ(classes):
    code = codewords(classes)
    least = min((code[i] != code[j]).sum() for i in range(classes) for j in range(i))
    assert least >= max(1, code.shape[1] // 4)


def test_languages_of_held_out_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs.where("doc_id % 3 != 1"))).join(docs, "doc_id").where("doc_id % 3 = 1")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !", "en")], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in identify_languages(odd, fit_languages(odd)).collect()} == {"und"}


def test_shares_of_successors_sum_to_one(spark):
    end, classes = 9, np.array([0, 0, 1, 1, 2, 2, 2, 1, 0, 3], np.int32)
    texts = [np.array(t, np.uint16) for t in ([1, 2, 3, 1, 2, 4], [], [1, 2], [5, 5, 5], [1, 3, 1, 2])]
    pairs = count_pairs(spark.createDataFrame([(t.tobytes(),) for t in texts], "ids binary"), end)
    follows = Counter(p for t in texts for p in zip([end, *t.tolist()], [*t.tolist(), end]))
    assert {(r["before"], r["id"]): r["n"] for r in pairs.collect()} == follows
    successors = Successors(pairs, id_counts(pairs, 10), classes)
    assert np.allclose(np.exp(successors.after).sum(axis=1), 1, atol=1e-5)
    ids = np.arange(10)
    for before in ids:
        within = np.exp(successors.log_within(np.full(10, before), ids))
        assert np.allclose(np.bincount(classes, within), 1, atol=1e-5)


def test_all_parts_of_all_texts_teach_the_model(spark):
    # Made-up ids; each text's end has ids that stand nowhere else.
    texts = [np.append(np.arange(20_000) % 50, np.full(2_000, 100 + i)).astype(np.uint16) for i in range(8)]
    encoded = spark.createDataFrame([(i, t.tobytes()) for i, t in enumerate(texts)], "key long, ids binary")
    pairs = count_pairs(encoded.select("ids"), 50_256)
    counts = id_counts(pairs, 50_257)
    classes = id_classes(neighbour_sketches(pairs, counts), counts)
    assert (classes[100:108] != classes[200]).all()
    for n in (4, 8):
        batch = pa.RecordBatch.from_pydict({"key": pa.array(range(n), pa.int64()), "ids": [t.tobytes() for t in texts[:n]]})
        found = [row for _, rows in training_windows(iter([batch])) for row in rows]
        assert {100 + i for i in range(n)} <= set(np.concatenate(found).tolist())
        assert len(found) == n * 1376


def test_the_model_learns_from_every_window_once():
    model, seen = AttentionModel(np.zeros(10, np.int32), np.zeros((10, 4), np.float32), 9), []
    model._gradients = lambda inputs, targets: seen.append(inputs) or {}
    model.fit(np.arange(700)[:, None], np.zeros((700, 1)), steps=3)
    assert set(np.concatenate(seen)[:700].ravel().tolist()) == set(range(700))


def test_scores_beat_word_counts_on_ordered_texts(spark):
    # Made-up sentences whose words follow a cycle, so the words before tell the next one.
    names = "red green blue black white brown grey pink".split()
    texts = [" ".join(names[(i + j) % 8] for j in range(20)) for i in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = score_texts(rows, F.col("doc_id") < 250).where("doc_id >= 250").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1] / 3


def test_scores_use_rare_pairs_too(spark, monkeypatch):
    # Made-up texts, one of them twice; where a pair's count is looked up must not change any score.
    rng = random.Random(2)
    texts = [" ".join(rng.choice("red green blue black white brown".split()) for _ in range(12)) for _ in range(80)]
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    found = []
    for share in (1e-7, 0.01):
        monkeypatch.setattr("tessera.llm.successors.FREQUENT", share)
        found.append([r["score"] for r in score_texts(rows, F.col("doc_id") < 60).orderBy("doc_id").collect()])
    assert np.allclose(found[0], found[1], atol=1e-3)


def test_rare_words_are_looked_up_in_proportion_to_the_texts(spark):
    words = [np.array(w, np.uint64) for w in ([5, 2**63 + 1, 5], [], [7], [5])]
    for copies in (1, 5):
        rows = spark.createDataFrame([(i, w.tobytes()) for i, w in enumerate(words * copies)], "row long, rare binary")
        found = sorted(tuple(r) for r in code_rows(rows, "rare", np.uint64).collect())
        assert found[:2] == [(0, 1 - 2**63, 1), (0, 5, 2)] and len(found) == 4 * copies


def test_base_scores_use_rare_words_too(spark, monkeypatch):
    # Made-up texts, one of them twice; where a word's count is looked up must not change any score.
    texts = ["red red green", "green blue", "red new words", None, "red green blue blue"]
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    assert sorted(r["n"] for r in count_words(rows.select("text")).collect()) == [1, 1, 3, 4, 6]
    found = []
    for share in (1e-6, 0.4):
        monkeypatch.setattr("tessera.llm.scoring.FREQUENT", share)
        found.append(sorted(tuple(r)[:5] for r in score_texts(rows, F.col("doc_id") != 2).collect()))
    assert np.allclose(found[0], found[1])


def test_gradients_follow_the_loss():
    rng = np.random.default_rng(3)
    model = AttentionModel(np.arange(10) % 4, rng.standard_normal((10, 4)).astype(np.float32), 9)
    inputs, targets = rng.integers(0, 10, (150, 32)), rng.integers(-1, 4, (150, 16))

    def loss() -> float:
        total = 0.0
        for i in range(0, 150, 50):
            logits, flat = model.forward(inputs[i:i + 50])[-1].astype(float), targets[i:i + 50].reshape(-1)
            each = np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(len(flat)), flat]
            total += each[flat >= 0].sum()
        return total / (targets >= 0).sum()

    grads = model._gradients(inputs, targets)
    for name, value in model.p.items():
        at, before = np.unravel_index(np.abs(grads[name]).argmax(), value.shape), value.copy()
        value[at] = before[at] + 0.01
        up = loss()
        value[at] = before[at] - 0.01
        assert (up - loss()) / 0.02 == pytest.approx(grads[name][at], rel=0.02), name
        value[at] = before[at]


def test_scores_without_training_rows(spark):
    rows = spark.createDataFrame([(1, "a text"), (2, None), (2, None)], "doc_id long, text string")
    got = sorted(tuple(r)[:5] for r in score_texts(rows, F.lit(False)).collect())
    assert got == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert score_texts(rows.limit(0), F.lit(True)).collect() == []


def test_scores(spark):
    # Made-up texts in which one order of words is usual.
    texts = ["the cat sat on the mat"] * 60 + ["a dog ran to the door"] * 60 + [None, "", "mat the on sat cat the"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, key string")
    got = {r["doc_id"]: r for r in score_texts(rows, F.col("doc_id") < 120).collect()}
    counts = Counter(w for t in [*texts[:120], texts[0]] for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        words = [*(text or "").split(), None]
        assert got[i]["n_tokens"] == len(words) and got[i]["train_tokens"] == n
        assert math.isclose(got[i]["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
    assert got[0]["score"] > got[122]["score"]
