"""Word pairs, answered searches and shortest trips against plain computations."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tessera.operators.graph import fewest_steps
from tessera.operators.text import rows_with_all_words
from tessera.plans import prose, routes, search
from tests.tables import lines, make_tables


def test_collocations_of_adjacent_words(spark):
    texts = ["We the people, we  the people", "the people. We", "of the of the", "", "We\tthe"]
    folder = make_tables(spark, {"prose_lines": lines("a", *texts) + lines("b", texts[0])})
    pairs = Counter()
    for text in [*texts, texts[0]]:
        for phrase in re.split(r"[\t,.]", text.lower()):
            words = phrase.split()
            pairs.update(zip(words, words[1:]))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    want = {(a, b): (n, pytest.approx(n * pairs.total() / first[a] / second[b])) for (a, b), n in pairs.items() if n >= 2}
    got = {(r["first"], r["second"]): (r["n"], r["lift"]) for r in prose.speech_collocations(spark, folder).collect()}
    assert got == want and ("the", "of") not in got


def test_searches_answered_by_lines(spark):
    prose_lines = lines("a", "The union of states", "union, union!", "") + lines("b", "the states", "the states")
    queries = ["the States", "states  the", "union", "union union", "moon", "the moon", " ", None, "union"]
    folder = make_tables(spark, {"prose_lines": prose_lines, "search_log": [("u", "240101000000", q) for q in queries]})
    got = {tuple(r) for r in search.searches_answered_by_speeches(spark, folder).collect()}
    assert got == {("the states", 1, 3, 2), ("states the", 1, 3, 2), ("union", 2, 2, 1), ("union union", 1, 2, 1),
                   ("moon", 1, 0, 0), ("the moon", 1, 0, 0)}


def test_rows_are_not_gathered_to_meet_word_sets(spark):
    rows = spark.createDataFrame([("a", "the union of states"), ("b", "the moon")], "file string, value string")
    sets = spark.createDataFrame([(["the", "union"],), (["the"],), (["moon", "union"],)], "words array<string>")
    found = rows_with_all_words(rows, "file", "value", sets)
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert "SortMergeJoin" in joins[0]
    assert {(*r["words"], r["n_rows"], r["n_documents"]) for r in found.collect()} == {("the", "union", 1, 1), ("the", 2, 2)}


def test_rows_travel_to_word_sets_as_text(spark):
    rows = spark.createDataFrame([("a", "the b|Union,c"), ("a", None), (None, "c|on"), (None, "c|on"), ("b", "|,")], "file string, value string")
    sets = spark.createDataFrame([(["the b", "union"],), (["on"],), (["c"],), (["c", "on"],), (["b"],), (["c", None],), ([],)], "words array<string>")
    found = rows_with_all_words(rows, "file", "value", sets, delimiters="|,")
    plan = found._jdf.queryExecution().sparkPlan()
    while plan.nodeName() != "SortMergeJoin":
        plan = plan.children().head()
    assert "array" not in plan.left().schema().simpleString()
    assert {(*r["words"], r["n_rows"], r["n_documents"]) for r in found.collect()} == {("the b", "union", 1, 1), ("on", 2, 1), ("c", 3, 2), ("c", "on", 2, 1)}


def test_fewest_legs_equal_a_plain_search(spark, odd):
    legs = {}
    for a, b in routes.route_edges(spark, odd).collect():
        a, b = (re.sub("[a-z]", lambda m: m[0].upper(), (x or "").strip(" ")) for x in (a, b))
        if a and b:
            legs.setdefault(a, set()).add(b)
    want = set()
    for start in legs:
        seen, front, n = {start}, {start}, 0
        while front := {b for a in front for b in legs.get(a, ())} - seen:
            n += 1
            seen |= front
            want |= {(start, b, n) for b in front}
    assert {tuple(r) for r in routes.route_fewest_legs(spark, odd).collect()} == want


def test_long_chains_and_no_edges(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(3, 3), (None, 1)], "a long, b long")
    assert {tuple(r) for r in fewest_steps(chain, "a", "b").collect()} == {(i, j, j - i) for i in range(10) for j in range(i + 1, 10)}
    assert fewest_steps(chain.where("a < 0"), "a", "b").count() == 0
