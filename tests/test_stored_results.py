"""What jobs leave behind: versions that readers see, written order, results of empty inputs and odd separators."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators.joins import join_sources
from tessera.plans import citations, events, patents, routes
from tessera.plans.catalog import jobs
from tessera.sources.snapshots import latest_snapshot, publish
from tessera.sources.tables import SCHEMAS
from tessera.sources.text import read_delimited
from tests.tables import lines, make_tables, written_files

# Jobs that always return a fixed set of rows, such as counts per class.
FIXED_ROWS = {"claims_max", "claims_field_audit", "event_time_audit", "url_log_audit"}


@pytest.fixture(scope="module")
def empty(spark):
    return make_tables(spark, {name: [] for name in SCHEMAS})


@pytest.mark.parametrize("name", sorted(jobs()))
def test_empty_tables_give_no_rows(spark, empty, name):
    rows = jobs()[name](spark, empty).collect()
    assert bool(rows) == (name in FIXED_ROWS)


def test_a_stopped_run_changes_nothing(spark, tmp_path):
    root = f"{tmp_path}/table"
    first = publish(spark, root, lambda path: spark.range(3).write.parquet(f"{path}/part"))

    def stops(path: str) -> None:
        spark.range(5).write.parquet(f"{path}/part")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        publish(spark, root, stops)
    assert latest_snapshot(spark, root) == first
    second = publish(spark, root, lambda path: spark.range(7).write.parquet(path))
    assert latest_snapshot(spark, root) == second and spark.read.parquet(second).count() == 7


def test_a_rerun_replaces_the_edges(spark):
    folder = make_tables(spark, {"citations": [(2, 1), (2, 1), (3, None)]})
    assert citations.citation_edges_load(spark, folder).count() == 1
    path = f"{folder}/citations.parquet"
    spark.createDataFrame([(5, 4)], SCHEMAS["citations"]).write.mode("append").parquet(path)
    files = [written_files(citations.citation_edges_load(spark, folder)) for _ in range(2)]
    places = {f.rsplit("/v=", 1)[0] for found in files for f in found}
    assert len(places) == 1 and files[0] != files[1]


def test_events_of_new_files_start_a_new_table(spark):
    folder = make_tables(spark, {"event_rows": [(1, 10)]})
    assert events.events_upsert(spark, folder).collect() == [(1, 10)]
    spark.createDataFrame([(2, 5)], SCHEMAS["event_rows"]).write.mode("overwrite").parquet(f"{folder}/event_rows.parquet")
    assert events.events_upsert(spark, folder).collect() == [(2, 5)]


def test_route_files_are_in_order(spark):
    # Made-up stop codes.
    rows = [(f"{chr(65 + i * 5 % 26)}{chr(65 + i * 7 % 26)}X", f"{i % 37:03d}") for i in range(4000)]
    folder = make_tables(spark, {"route_edges": rows})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = written_files(routes.route_edges_sorted(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(files) > 3
    assert [p for f in files for p in pq.read_table(f).column("position").to_pylist()] == list(range(1, 4001))


def test_hot_keys_are_cut_without_losing_a_combination(spark):
    rng = random.Random(3)
    tables = {"a": [(rng.choice(["hot", "k1", "k2", "k3"]), i) for i in range(12)],
              "b": [("hot" if i % 3 else f"k{i % 7}", i) for i in range(60)], "c": [("hot", 1), ("k1", 2), ("k1", 3), ("alone", 4)]}
    frames = {n: spark.createDataFrame(rows, f"key string, {n} int") for n, rows in tables.items()}
    whole, cut = (Counter(map(tuple, join_sources(frames, "key", split=n).collect())) for n in (100_000, 4))
    by_key = {n: {k: [v for key, v in rows if key == k] for k in {k for k, _ in rows}} for n, rows in tables.items()}
    want = Counter()
    for key in {k for found in by_key.values() for k in found}:
        held = [by_key[n].get(key) for n in "abc"]
        if sum(h is not None for h in held) >= 2:
            want.update((key, a, b, c) for a in held[0] or [None] for b in held[1] or [None] for c in held[2] or [None])
    assert whole == cut == want


def test_country_field_with_a_tab(spark):
    fields = [["1", "1990", "", "", '"A\tB"', "", "", "", "4"], ["2", "1990", "", "", '"A\tB"', "", "", "", "6"]]
    folder = make_tables(spark, {"patent_lines": lines("g", *(",".join(f) for f in fields))})
    assert patents.average_claims_by_country(spark, folder).collect() == [('"A\tB"', 5.0)]


def test_carriage_return_inside_a_field(spark, tmp_path):
    (tmp_path / "rows.tsv").write_bytes(b"a\rb\tc\nd\te\r\n")
    got = read_delimited(spark, str(tmp_path / "rows.tsv"), ["x", "y"]).orderBy(F.col("x")).collect()
    assert [tuple(r) for r in got] == [("a\rb", "c"), ("d", "e\r")]
