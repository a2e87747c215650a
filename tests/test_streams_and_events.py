"""Streaming jobs across restarts, event audits and upserts, access-log policies."""

from __future__ import annotations

import tempfile

import pytest

from tessera.plans import events, urls
from tessera.sources.tables import SCHEMAS, read_stream_table
from tessera.streaming import jobs
from tests.tables import lines, make_tables


def _land(spark, folder: str, name: str, rows: list[tuple], part: str) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{part}")


def _stream(spark, folder: str, name: str):
    return read_stream_table(spark, folder + "/*", name, max_files_per_trigger=1)


def test_citation_counts_survive_restart(spark):
    run = tempfile.mkdtemp(prefix="tessera-stream-")
    landing = f"{run}/landing"
    _land(spark, landing, "citations", [(1, 9), (2, 9), (3, None)], "a")
    first = jobs.citation_counts_stream(_stream(spark, landing, "citations"), f"{run}/sink", f"{run}/ckpt")
    assert {r["cited"]: r["n_citations"] for r in first.collect()} == {9: 2}
    _land(spark, landing, "citations", [(1, 9), (4, 8)], "b")
    again = jobs.citation_counts_stream(_stream(spark, landing, "citations"), f"{run}/sink", f"{run}/ckpt")
    assert {r["cited"]: r["n_citations"] for r in again.collect()} == {9: 3, 8: 1}
    # A third run with nothing new leaves the result unchanged.
    third = jobs.citation_counts_stream(_stream(spark, landing, "citations"), f"{run}/sink", f"{run}/ckpt")
    assert {r["cited"]: r["n_citations"] for r in third.collect()} == {9: 3, 8: 1}


def test_event_dedup_stream_keeps_largest_time(spark):
    run = tempfile.mkdtemp(prefix="tessera-stream-")
    landing = f"{run}/landing"
    _land(spark, landing, "event_rows", [(1, 100), (2, None), (1, 50)], "a")
    _land(spark, landing, "event_rows", [(1, 300), (2, None), (3, 7)], "b")
    got = jobs.events_dedup_stream(_stream(spark, landing, "event_rows"), f"{run}/sink", f"{run}/ckpt").collect()
    assert sorted(map(tuple, got)) == [(1, 300), (2, None), (3, 7)]


def test_event_is_emitted_again_only_when_its_time_rises(spark):
    run = tempfile.mkdtemp(prefix="tessera-stream-")
    landing, sink = f"{run}/landing", f"{run}/sink"
    batches = [[(1, 10), (2, None), (3, 7)], [(1, 5), (1, 10), (2, None), (4, 1)], [(1, 11), (2, 3), (3, 6)]]
    emitted = [[(1, 10), (2, None), (3, 7)], [(4, 1)], [(1, 11), (2, 3)]]
    seen = 0
    for i, rows in enumerate(batches):  # each run starts again from the saved progress
        _land(spark, landing, "event_rows", rows, str(i))
        result = jobs.events_dedup_stream(_stream(spark, landing, "event_rows"), sink, f"{run}/ckpt")
        out = jobs._sink_or_empty(spark, sink, "event_id BIGINT, time BIGINT").collect()
        new = [tuple(r)[:2] for r in out if r["batch_id"] >= seen]
        seen = 1 + max(r["batch_id"] for r in out)
        assert sorted(new) == emitted[i]
        assert result.count() == result.select("event_id").distinct().count()
    assert sorted(map(tuple, result.collect())) == [(1, 11), (2, 3), (3, 7), (4, 1)]


def test_hourly_user_counts_take_late_rows(spark):
    run = tempfile.mkdtemp(prefix="tessera-stream-")
    landing = f"{run}/landing"
    _land(spark, landing, "search_log", [("A", "260310120000", "q"), ("A", "260310130000", "q")], "a")
    _land(spark, landing, "search_log", [("A", "260301120500", "q"), ("A", "260310121500", "q"), ("B", None, "q")], "b")
    got = jobs.searches_per_user_hour_stream(_stream(spark, landing, "search_log"), f"{run}/sink", f"{run}/ckpt")
    rows = sorted((r["user"], r["window_start"].strftime("%d %H"), r["n"]) for r in got.collect())
    assert rows == [("A", "01 12", 1), ("A", "10 12", 2), ("A", "10 13", 1)]


def test_url_stream_quarantines_and_counts(spark):
    run = tempfile.mkdtemp(prefix="tessera-stream-")
    landing = f"{run}/landing"
    _land(spark, landing, "url_log", lines("w/a.log", "00:00:01\thttp://a.example/x", "00:00:02\tftp://a.example"), "a")
    _land(spark, landing, "url_log", lines("w/b.log", "00:00:03\thttp://a.example/x  ", "no tab"), "b")
    got = jobs.url_hits_stream(_stream(spark, landing, "url_log"), f"{run}/sink", f"{run}/ckpt", f"{run}/q")
    assert [tuple(r) for r in got.collect()] == [("http://a.example/x", 2)]
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{run}/q").collect())
    assert reasons == ["bad_scheme", "no_tab"]


def test_url_hits_keep_no_copy_of_a_batch(spark, monkeypatch):
    lines = [("w/a.log", 1, "00:00:01\thttp://a.example/x"), ("w/a.log", 2, "no tab")]
    run, kept = tempfile.mkdtemp(prefix="tessera-stream-"), []
    _land(spark, f"{run}/landing", "url_log", lines, "a")
    stream = _stream(spark, f"{run}/landing", "url_log")
    persist = type(stream).persist
    monkeypatch.setattr(type(stream), "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    assert jobs.url_hits_stream(stream, f"{run}/sink", f"{run}/ckpt", f"{run}/q").count() == 1
    assert not kept


def test_event_time_audit_classes(spark):
    rows = [(1, 1_772_000_000_000), (2, None), (3, 1_771_000_000_000), (4, 1_772_000_000), (5, 1_773_000_000_000),
            (5, 1_773_000_000_000), (6, 1_772_500_000_000)]
    folder = make_tables(spark, {"event_rows": rows})
    got = {r["class"]: r["n_rows"] for r in events.event_time_audit(spark, folder).collect()}
    assert got == {"null_time": 1, "seconds_unit": 1, "late": 2, "ok": 3}


def test_upsert_is_idempotent(spark):
    folder = make_tables(spark, {"event_rows": [(1, 5), (1, None), (2, None), (3, 10), (3, 10)]})
    first = sorted(map(tuple, events.events_upsert(spark, folder).collect()))
    second = sorted(map(tuple, events.events_upsert(spark, folder).collect()))
    assert first == second == [(1, 5), (2, None), (3, 10)]


def test_fail_policy_stops_on_invalid_line(spark):
    folder = make_tables(spark, {"url_log": lines("w/a.log", "00:00:01\thttp://a.example/", "00:00:02\thtp://bad")})
    with pytest.raises(Exception):
        urls.validated_url_hits(spark, folder, policy="fail").collect()
    ok = urls.validated_url_hits(spark, folder, policy="drop").collect()
    assert [tuple(r) for r in ok] == [("http://a.example/", 1)]


def test_access_log_audit_classes(spark):
    raw = ["no tab here", "7:05:03\thttp://a.example/", "24:00:00\thttp://a.example/", "00:00:00\t   ",
           "00:00:00\thttp://a b.example/", "00:00:00\ta.example/x", "00:00:00\thtp://a.example/",
           "00:00:00\thttp:///a", "00:00:00\tHTTPS://A.EXAMPLE:8080/x?y#z", "00:00:00\thttp://a.example/ü"]
    folder = make_tables(spark, {"url_log": lines("w/a.log", *raw)})
    got = {r["class"]: r["n_lines"] for r in urls.url_log_audit(spark, folder).collect()}
    assert got == {"no_tab": 1, "bad_time": 2, "empty_url": 1, "white_space": 1, "no_scheme": 1,
                   "bad_scheme": 1, "no_host": 1, "valid": 2}
    hosts = {r["host"]: r["n"] for r in urls.url_hits_by_host(spark, folder).collect()}
    # Hosts count every line with a valid URL, whatever its time field.
    assert hosts == {"a.example": 4}
