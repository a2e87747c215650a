"""Sampling and approximate jobs checked against exact answers and their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter

from tessera.operators.records import keyed_sample
from tessera.plans import citations, patents, search, urls


def test_sample_size_within_bound_and_repeatable(spark, sf01, duck01):
    n = duck01.execute("SELECT count(*) FROM citations").fetchone()[0]
    first = citations.citation_sample(spark, sf01, pct=10, seed=7).collect()
    again = citations.citation_sample(spark, sf01, pct=10, seed=7).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    p = 0.1
    assert abs(len(first) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 5
    source = Counter(map(tuple, duck01.execute("SELECT citing, cited FROM citations").fetchall()))
    for row, c in Counter(tuple(r) for r in first).items():
        assert c <= source[row]
    assert citations.citation_sample(spark, sf01, pct=0, seed=7).count() == 0
    assert citations.citation_sample(spark, sf01, pct=100, seed=7).count() == n


def test_keyed_sample_ignores_partitioning(spark, sf01):
    edges = spark.read.parquet(f"{sf01}/citations.parquet")
    a = sorted(map(tuple, keyed_sample(edges, "citing", 10, 42).collect()), key=str)
    b = sorted(map(tuple, keyed_sample(edges.repartition(13, "cited"), "citing", 10, 42).collect()), key=str)
    assert a == b
    kept = {r[0] for r in a}
    assert all((row[0] in kept) for row in map(tuple, edges.collect()) if row[0] in kept)


def test_distinct_users_per_day_within_five_percent(spark, sf01, duck01):
    exact = dict(duck01.execute("""
        SELECT CAST(ts AS DATE), count(DISTINCT "user") FROM (
          SELECT "user", CASE WHEN regexp_full_match(time, '[0-9]{12}') THEN try_strptime('20' || time, '%Y%m%d%H%M%S') END ts
          FROM search_log) WHERE ts IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["day"]: r["n_users_approx"] for r in search.distinct_users_per_day_approx(spark, sf01).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(0.05 * n, 1)


def test_claims_quantiles_within_rank_error(spark, sf01, duck01):
    values: dict[str, list[int]] = {}
    for country, claims in duck01.execute(
            "WITH " + patents.RECORDS_CTE + " SELECT country, claims FROM records "
            "WHERE country IS NOT NULL AND claims IS NOT NULL").fetchall():
        values.setdefault(country, []).append(claims)
    got = {r["country"]: r for r in patents.claims_quantiles_approx(spark, sf01).collect()}
    assert set(got) == set(values)
    for country, vs in values.items():
        n = len(vs)
        assert got[country]["n_claims"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            v = got[country][name]
            assert v in vs
            assert sum(1 for x in vs if x < v) <= q * n + 0.01 * n + 1
            assert sum(1 for x in vs if x <= v) >= q * n - 0.01 * n - 1


def test_heavy_hitters_within_bounds(spark, sf01, duck01):
    exact = dict(duck01.execute(urls.VALIDATED_URL_HITS_SQL).fetchall())
    v = sum(exact.values())
    got = {r["url"]: r["n_approx"] for r in urls.heavy_hitter_urls_approx(spark, sf01).collect()}
    for url, n in exact.items():
        if n >= 0.01 * v:
            assert url in got
        if n < 0.005 * v:
            assert url not in got
    for url, n in got.items():
        assert abs(n - exact[url]) <= 0.001 * v


def test_top_terms_within_bounds(spark, sf01):
    exact = {r["term"]: r["n"] for r in search.search_terms_count(spark, sf01).collect()}
    total = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = {r["term"]: r["n_approx"] for r in search.search_terms_top_approx(spark, sf01).collect()}
    assert len(got) <= 20
    for term, n in got.items():
        assert abs(n - exact[term]) <= 0.001 * total
        assert exact[term] >= twentieth - 0.002 * total
    for term, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert term in got
