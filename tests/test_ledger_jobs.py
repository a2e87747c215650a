"""Ledger joins and Bloom filters on small hand-made ledger files."""

from __future__ import annotations

import hashlib

import pytest

from tessera.operators import bloom
from tessera.operators.joins import inner_join, join_sources
from tessera.plans import ledger
from tests.tables import lines, make_tables

# Made-up ledger rows for the test.
ACCOUNTS = lines("ledger/accounts-000.csv", "1,Ann,555,014,2231", " 2,Bob,", "3,Cy,555-1", "4,Dee,555-2", ",nobody,0")
PURCHASES = lines("ledger/purchases-000-0.csv", "3,SA,1.00,01-Jan-2025", "1,SB,2.50,02-feb-2025",
                  "2,SC,3,03-Mar-2025", "3,SD,1,234.00,04-Apr-2025", "9,SE,5.00,2025-05-05", "", "9,SE,6.00,05-May-2025")
ADDRESSES = lines("ledger/addresses-000.csv", "3,1 Road,Town,PC1", "7,2 Road,Town,PC2")
REFUNDS = lines("ledger/refunds-000.csv", "SA,R1,0.50,01-Feb-2025", "SX,R2,1.00,01-Feb-2025")


@pytest.fixture(scope="module")
def ledger_dir(spark):
    return make_tables(spark, {"record_lines": ACCOUNTS + PURCHASES + ADDRESSES + REFUNDS})


def test_join_keeps_payloads_whole(spark, ledger_dir):
    got = sorted(tuple(r) for r in ledger.ledger_join(spark, ledger_dir).collect())
    assert got == [("1", "Ann,555,014,2231", "SB,2.50,02-feb-2025"), ("2", "Bob,", "SC,3,03-Mar-2025"),
                   ("3", "Cy,555-1", "SA,1.00,01-Jan-2025"), ("3", "Cy,555-1", "SD,1,234.00,04-Apr-2025")]
    assert sorted(tuple(r) for r in ledger.bloom_filtered_ledger_join(spark, ledger_dir).collect()) == got


def test_multi_source_keeps_keys_in_two_sources(spark, ledger_dir):
    got = ledger.ledger_join_multi_source(spark, ledger_dir).collect()
    keys = sorted({r["account_id"] for r in got})
    assert keys == ["1", "2", "3"]
    three = [r for r in got if r["account_id"] == "3"]
    assert len(three) == 2 and all(r["address_payload"] == "1 Road,Town,PC1" for r in three)
    assert all(r["address_payload"] is None for r in got if r["account_id"] == "1")


def test_two_source_join_equals_inner_join(spark):
    a = spark.createDataFrame([("k1", "a1"), ("k1", "a2"), ("k2", "a3")], "key STRING, a STRING")
    b = spark.createDataFrame([("k1", "b1"), ("k3", "b2")], "key STRING, b STRING")
    two = sorted(tuple(r) for r in join_sources({"a": a, "b": b}, "key").collect())
    assert two == sorted(tuple(r) for r in inner_join(a, b, "key").collect())


def test_purchases_typed_and_deduplicated(spark, ledger_dir):
    got = {r["order_id"]: r for r in ledger.purchases_load(spark, ledger_dir).collect()}
    assert sorted(got) == ["SA", "SB", "SC", "SE"]
    assert str(got["SB"]["order_date"]) == "2025-02-02" and str(got["SB"]["price"]) == "2.50"
    assert str(got["SE"]["price"]) == "6.00"
    totals = {r["account_id"]: (r["n_orders"], str(r["total_price"]))
              for r in ledger.account_purchase_totals(spark, ledger_dir).collect()}
    assert totals == {1: (1, "2.50"), 2: (1, "3.00"), 3: (1, "1.00")}
    assert [tuple(r) for r in ledger.purchases_without_account(spark, ledger_dir).collect()] == [("SE", 9)]
    assert [tuple(r) for r in ledger.refunds_without_order(spark, ledger_dir).collect()] == [("R2", "SX")]
    refunds = {r["account_id"]: str(r["refund_total"]) for r in ledger.refund_totals_by_account(spark, ledger_dir).collect()}
    assert refunds == {1: "0.00", 2: "0.00", 3: "0.50", 9: "0.00"}


def _positions(key: str, m: int, k: int) -> list[int]:
    return [int(hashlib.md5(f"{i}:{key}".encode()).hexdigest()[:15], 16) % m for i in range(k)]


def test_filter_words_match_independent_hashing(spark):
    keys = spark.createDataFrame([("1",), ("2",), ("2",), (None,)], "key STRING")
    f = bloom.bloom_build(keys, "key", m=4096, k=6)
    expected: dict[int, int] = {}
    for key in ("1", "2"):
        for p in _positions(key, 4096, 6):
            expected[p // 32] = expected.get(p // 32, 0) | (1 << (p % 32))
    assert {r["word"]: r["bits"] for r in f.words.collect()} == expected


def test_probe_has_no_false_negatives_and_union_is_filter_of_union(spark):
    members = spark.createDataFrame([(str(i),) for i in range(0, 400, 3)], "key STRING")
    other = spark.createDataFrame([(str(i),) for i in range(1, 400, 7)], "key STRING")
    f1, f2 = bloom.bloom_build(members, "key", 2048, 6), bloom.bloom_build(other, "key", 2048, 6)
    probe = spark.createDataFrame([(str(i),) for i in range(400)], "key STRING")
    passed = {r["key"] for r in bloom.bloom_probe(probe, "key", f1).collect()}
    assert {str(i) for i in range(0, 400, 3)} <= passed
    union = bloom.bloom_union(f1, f2).words.collect()
    both = bloom.bloom_build(members.unionByName(other), "key", 2048, 6).words.collect()
    assert sorted(map(tuple, union)) == sorted(map(tuple, both))
    assert sorted(map(tuple, bloom.bloom_union(f1, f1).words.collect())) == sorted(map(tuple, f1.words.collect()))
    empty = bloom.bloom_build(members.limit(0), "key", 2048, 6)
    assert bloom.bloom_probe(probe, "key", empty).count() == 0


def test_merge_refuses_different_parameters(spark):
    keys = spark.createDataFrame([("1",)], "key STRING")
    with pytest.raises(ValueError):
        bloom.bloom_union(bloom.bloom_build(keys, "key", 2048, 6), bloom.bloom_build(keys, "key", 4096, 6))


def test_saved_filter_round_trips(spark, tmp_path):
    keys = spark.createDataFrame([("a",), ("b",)], "key STRING")
    f = bloom.bloom_build(keys, "key", 1024, 3)
    bloom.bloom_save(f, str(tmp_path / "f"))
    g = bloom.bloom_load(spark, str(tmp_path / "f"))
    assert (g.m, g.k) == (1024, 3)
    assert sorted(map(tuple, g.words.collect())) == sorted(map(tuple, f.words.collect()))


def test_loaded_filter_knows_its_size(spark, tmp_path):
    keys = spark.createDataFrame([(str(i),) for i in range(50)], "key STRING")
    f = bloom.bloom_build(keys, "key", 4096, 6)
    bloom.bloom_save(f, str(tmp_path / "f"))
    g = bloom.bloom_load(spark, str(tmp_path / "f"))
    assert g.n_words == f.words.count()
