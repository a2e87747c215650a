"""Pairs that occur together, next steps, cohorts and term weights against plain computations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tessera.operators.cooccurrence import shared_pairs
from tessera.operators.sequences import next_steps
from tessera.plans import citations, ledger, patent_citations, prose
from tessera.session import TASK_ROWS, TASK_SIZES, bounded_tasks
from tests.tables import lines, make_tables


@pytest.mark.parametrize("block", [3, 256])
def test_shared_pairs_with_long_lists_cut(spark, block):
    rng = random.Random(1)
    groups = {g: set(rng.sample(range(60), rng.choice([1, 2, 5, 40]))) for g in range(40)}
    groups[99] = set(range(60))  # one group holds every item
    edges = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g long, item long")
    n = Counter(i for items in groups.values() for i in items)
    shared = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    want = {(a, b, c, n[a], n[b]) for (a, b), c in shared.items() if c >= 2}
    got = shared_pairs(edges, "g", "item", 2, block).select("item_a", "item_b", "n_shared", "n_a", "n_b")
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


@pytest.mark.parametrize("slice_seconds", [10, 50, 100_000])
def test_next_steps_do_not_depend_on_slices(spark, slice_seconds):
    rng = random.Random(2)
    rows = [(rng.choice("AAAAB"), rng.randrange(600), rng.choice("xyz")) for _ in range(400)]
    by_user = defaultdict(list)
    for user, t, what in sorted(set(rows)):
        by_user[user].append((t, what))
    want = Counter((u, a[1], b[1]) for u, seen in by_user.items() for a, b in zip(seen, seen[1:]) if b[0] - a[0] < 10)
    steps = next_steps(spark.createDataFrame(rows, "user string, t long, what string"), "user", "t", "what", 10, slice_seconds)
    assert Counter(map(tuple, steps.collect())) == want


def test_next_steps_share_one_shuffle(spark):
    rows = spark.createDataFrame([("A", 1, "x")], "user string, t long, what string")
    assert next_steps(rows, "user", "t", "what", 10)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_term_weights(spark):
    texts = {"a": ["The fox, the FOX’s den", ""], "b": ["the end."], "c": ["  ", "..."], "copy": ["the end."]}
    folder = make_tables(spark, {"prose_lines": [row for name, values in texts.items() for row in lines(name, *values)]})
    got = {(r["file"], r["word"]): (r["n"], r["n_files"], r["weight"]) for r in prose.speech_term_weights(spark, folder).collect()}
    assert set(got) == {("a", "the"), ("a", "fox"), ("a", "fox’s"), ("a", "den"), ("b", "the"), ("b", "end"), ("copy", "the"), ("copy", "end")}
    assert got["a", "the"] == (2, 3, pytest.approx(2 * math.log(4 / 3)))  # the file without words counts as a file
    assert got["b", "end"] == got["copy", "end"] == (1, 2, pytest.approx(math.log(2)))


def test_word_in_every_file_weighs_nothing(spark):
    folder = make_tables(spark, {"prose_lines": lines("a", "one two") + lines("b", "one")})
    assert {r["word"]: r["weight"] for r in prose.speech_term_weights(spark, folder).where("file = 'a'").collect()}["one"] == 0


def test_cohorts_start_whole(spark, sf01):
    found = ledger.purchase_cohort_retention(spark, sf01)
    first = found.where("months_since = 0")
    accounts = ledger.purchases(spark, sf01).where("order_date is not null").select("account_id").distinct().count()
    assert first.where("retention <> 1").count() == 0
    assert first.agg(F.sum("n_accounts")).first()[0] == accounts
    assert found.select("cohort_month").distinct().count() == first.count()


def test_measures_of_a_small_graph(spark):
    grants = [(1, 1980, None, 10), (2, 1985, 1983, 10), (3, 1990, 1988, 20), (4, 1995, 1990, None)]
    records = spark.createDataFrame(grants, "patent long, gyear int, appyear int, nclass int")
    cited = [(4, 1), (4, 2), (4, 2), (4, 3), (4, 900), (3, 1), (2, 1), (2, None)]
    found = patent_citations.citation_measures(spark.createDataFrame(cited, "citing long, cited long"), records)
    got = {r["patent"]: tuple(r)[1:] for r in found.collect()}
    assert got[4] == pytest.approx((0.8, 1 - (9 + 1) / 16, None, 1995 - (1980 + 2 * 1985 + 1990) / 4, None))
    assert got[1] == pytest.approx((None, None, 0.5, None, None))  # its own application year is unknown
    assert got[2] == pytest.approx((1, 0, None, 5, 7))  # cited by a grant without a class


def test_tasks_grow_in_number_not_in_size(spark):
    names = ["spark.sql.shuffle.partitions", *TASK_SIZES]
    before = [spark.conf.get(name) for name in names]
    with bounded_tasks(spark, 40 * TASK_ROWS):
        assert spark.conf.get(names[0]) == "40"
        with bounded_tasks(spark, 1):
            assert spark.conf.get(names[0]) == "40"
    assert [spark.conf.get(name) for name in names] == before


def test_citation_jobs_plan_their_tasks_by_rows(spark, monkeypatch):
    monkeypatch.setattr("tessera.session.TASK_ROWS", 5)
    planned = []
    write = DataFrameWriter.parquet

    def noted(self, *args, **options):
        planned.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    folder = make_tables(spark, {"citations": [(i, j) for i in range(10, 25) for j in range(1, 5)], "patent_lines": lines("a")})
    planned.clear()
    for job in (citations.co_cited_patents, citations.citation_components, patent_citations.patent_citation_measures,
                patent_citations.citation_half_life_by_grant_year):
        job(spark, folder)
        assert planned and min(planned) >= 12, job
        planned.clear()
