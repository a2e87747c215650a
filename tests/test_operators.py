"""Small operators and readers on hand-made rows and files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph, records, stats
from tessera.sources import sinks, text


def test_select_fields_keeps_empty_and_absent(spark):
    df = spark.createDataFrame([("a,,",), ("x",)], "value STRING")
    got = [tuple(r) for r in records.select_fields(df, {"f2": 2, "f3": 3}, keep=[]).collect()]
    assert got == [("", None, 3), (None, None, 1)]


def test_digit_and_presence_filters(spark):
    df = spark.createDataFrame([("7",), ("-7",), ('"7"',), ("",), (None,), ("7\n",)], "c STRING")
    assert [r["c"] for r in records.keep_digits(df, "c").collect()] == ["7"]
    assert sorted(r["c"] for r in records.keep_present(df, "c").collect()) == ["-7", "7", "7\n"]


def test_audit_field_counts_and_passes_valid(spark):
    df = spark.createDataFrame([("7",), ("-7",), ('"7"',), ("",), (None,)], "c STRING")
    valid, obs = records.audit_field(df, "c")
    assert sorted(r["c"] for r in valid.collect()) == ["-7", "7"]
    assert obs.get == {"MISSING": 2, "QUOTED": 1, "VALID": 2}


def test_upper_columns_and_sort_and_preview(spark):
    df = spark.createDataFrame([("b", "x"), ("a", None), ("c", "ß")], "k STRING, v STRING")
    assert sorted(tuple(r) for r in records.upper_columns(df, ["v"]).collect()) == [("a", None), ("b", "X"), ("c", "SS")]
    parts = records.sort_by_key(df, "k", 2).rdd.glom().collect()
    for part in parts:
        keys = [r["k"] for r in part]
        assert keys == sorted(keys)
    assert [r["k"] for r in records.preview(df, 2, ["k"]).collect()] == ["a", "b"]
    assert records.preview(df, 2).count() == 2


def test_edge_operators(spark):
    edges = spark.createDataFrame([("B", "a"), ("A", None), ("A", "b"), ("A", "B")], "src STRING, dst STRING")
    assert [tuple(r) for r in graph.sort_edges(edges, "src", "dst").collect()] == [
        ("A", None), ("A", "B"), ("A", "b"), ("B", "a")]
    assert sorted((tuple(r) for r in graph.reverse_edges(edges, "src", "dst").collect()), key=str) == sorted(
        [("a", "B"), (None, "A"), ("b", "A"), ("B", "A")], key=str)


def test_mergeable_means_ignore_how_rows_are_split(spark):
    df = spark.createDataFrame([("k", 1.0), ("k", 2.0), ("j", 5.0), ("k", 6.0)], "key STRING, v DOUBLE")
    whole = {r["key"]: r["mean"] for r in stats.average_by(df, "key", "v").collect()}
    parts = [stats.partial_averages(df.where(F.col("v") < 3), "key", "v"),
             stats.partial_averages(df.where(F.col("v") >= 3), "key", "v")]
    merged = {r["key"]: r["mean"] for r in stats.merge_averages(*parts).collect()}
    assert merged == whole == {"k": 3.0, "j": 5.0}


def test_key_value_and_delimited_readers(spark, tmp_path):
    (tmp_path / "kv.txt").write_text("k,a,b\nk\n")
    got = sorted((r["key"], r["value"]) for r in text.read_key_value(spark, str(tmp_path / "kv.txt"), ",").collect())
    assert got == [("k", ""), ("k", "a,b")]
    (tmp_path / "log.tsv").write_text('U1\t260301000000\t"quoted" q\nU2\t260301000001\n')
    rows = text.read_delimited(spark, str(tmp_path / "log.tsv"), ["user", "time", "query"]).collect()
    assert [tuple(r) for r in rows] == [("U1", "260301000000", '"quoted" q'), ("U2", "260301000001", None)]


def test_key_value_writer_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, None), ("b", 2, "z")], "k STRING, n INT, extra STRING")
    sinks.write_key_value(df, str(tmp_path / "out"), ["k", "n", "extra"], num_files=2, sort_by=["k"])
    back = sorted(r["value"] for r in sinks.read_back_lines(spark, str(tmp_path / "out")).collect())
    assert back == ["a\t1\t", "b\t2\tz"]


def test_tagged_reader_and_url_log_reader(spark, tmp_path):
    (tmp_path / "ledger").mkdir()
    (tmp_path / "ledger" / "accounts-000.csv").write_text("1,Ann,555,014\n")
    tagged = text.read_tagged(spark, str(tmp_path / "ledger")).collect()
    assert [(r["source"], r["key"], r["payload"]) for r in tagged] == [("accounts", "1", "Ann,555,014")]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access-000.log").write_text("00:00:01\thttp://a.example/\n00:00:02\twww.b.example\n")
    ok = text.read_url_log(spark, str(tmp_path / "logs"), "drop", str(tmp_path / "q")).collect()
    assert [(r["time"], r["url"]) for r in ok] == [("00:00:01", "http://a.example/")]
    assert [r["reason"] for r in spark.read.parquet(str(tmp_path / "q")).collect()] == ["no_scheme"]
    with pytest.raises(Exception):
        text.read_url_log(spark, str(tmp_path / "logs"), "fail").collect()


def test_frequency_summary_matches_pandas(spark):
    import random

    import numpy as np
    rng = random.Random(3)
    # One key holds most rows, as a hot key would.
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randrange(5)}", str(rng.randrange(40))) for _ in range(3000)]
    got = {r["key"]: r for r in stats.value_histogram(spark.createDataFrame(rows, "key STRING, v STRING"), "key", "v").collect()}
    by_key: dict[str, dict[str, int]] = {}
    for k, v in rows:
        by_key.setdefault(k, {}).setdefault(v, 0)
        by_key[k][v] += 1
    for k, counts in by_key.items():
        freqs = sorted(counts.values())
        r = got[k]
        assert (r["n_values"], r["min_freq"], r["max_freq"]) == (len(freqs), freqs[0], freqs[-1])
        assert r["median_freq"] == freqs[len(freqs) // 2]
        assert r["mean_freq"] == pytest.approx(np.mean(freqs))
        assert r["stddev_freq"] == pytest.approx(np.std(freqs), rel=1e-9, abs=1e-9)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    from tessera.operators import text as text_ops
    edges = spark.read.parquet(f"{sf01}/citations.parquet")
    prose_lines = spark.read.parquet(f"{sf01}/prose_lines.parquet")
    spread_edges = edges.repartition(13, "cited")
    spread_prose = prose_lines.repartition(5)
    cases = [
        (graph.in_degree(edges, "cited"), graph.in_degree(spread_edges, "cited")),
        (stats.distinct_count_by(edges, "cited", "citing"), stats.distinct_count_by(spread_edges, "cited", "citing")),
        (stats.value_histogram(edges.where(F.col("cited").isNotNull()), "cited", "citing"),
         stats.value_histogram(spread_edges.where(F.col("cited").isNotNull()), "cited", "citing")),
        (text_ops.phrase_count(prose_lines, "value"), text_ops.phrase_count(spread_prose, "value")),
        (records.keyed_sample(edges, "citing", 10, 42), records.keyed_sample(spread_edges, "citing", 10, 42)),
    ]
    for a, b in cases:
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_delimited_text_tells_empty_fields_from_absent_ones(spark, tmp_path):
    (tmp_path / "log.txt").write_text('a||"c\nd\n\n|e|f|g\n', encoding="utf-8")
    rows = text.read_delimited(spark, str(tmp_path / "log.txt"), ["x", "y", "z"], sep="|").collect()
    assert sorted(map(tuple, rows)) == [("", "e", "f"), ("a", "", '"c'), ("d", None, None)]
