"""Token, phrase and search-term jobs on small hand-made inputs."""

from __future__ import annotations

from tessera.plans import prose, search
from tests.tables import lines, make_tables


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_phrases_keep_spaces_and_threshold_on_total(spark):
    folder = make_tables(spark, {"prose_lines": lines("speeches/a.txt", "Red fox, red fox, red fox.")})
    assert as_dict(prose.phrase_count(spark, folder), "token", "n") == {" red fox": 2}


def test_phrase_once_in_each_of_two_files_counts_two(spark):
    rows = lines("speeches/a.txt", "Blue moon.") + lines("speeches/b.txt", "blue MOON!")
    folder = make_tables(spark, {"prose_lines": rows})
    assert as_dict(prose.phrase_count(spark, folder), "token", "n") == {"blue moon": 2}


def test_phrase_delimiters_exclude_typographic_apostrophe(spark):
    folder = make_tables(spark, {"prose_lines": lines("s/a.txt", "it’s x'y", "it’s x'y")})
    assert as_dict(prose.phrase_count(spark, folder), "token", "n") == {"it’s x": 2, "y": 2}


def test_word_count_keeps_case_punctuation_and_odd_characters(spark):
    rows = lines("s/a.txt", "Hello, hello\tWORLD\r", "", "   ", "a b ß 🙂 hello")
    folder = make_tables(spark, {"prose_lines": rows})
    got = as_dict(prose.word_count(spark, folder, num_files=2), "token", "n")
    assert got == {"Hello,": 1, "hello": 2, "WORLD": 1, "a b": 1, "ß": 1, "🙂": 1}


def test_word_count_files_are_sorted_and_counted(spark):
    from tests.tables import written_files
    rows = lines("s/a.txt", "b a c a d e f g")
    folder = make_tables(spark, {"prose_lines": rows})
    files = written_files(prose.word_count(spark, folder, num_files=3))
    assert 1 <= len(files) <= 3
    for f in files:
        tokens = [line.split("\t")[0] for line in open(f, encoding="utf-8").read().splitlines()]
        assert tokens == sorted(tokens)


def test_user_mapped_tokens_positions_and_blank_lines(spark):
    folder = make_tables(spark, {"prose_lines": lines("s/a.txt", "one two  three", "", "\t")})
    got = sorted(tuple(r) for r in prose.user_mapped_tokens(spark, folder).collect())
    assert got == [("s/a.txt", 1, 0, "one"), ("s/a.txt", 1, 1, "two"), ("s/a.txt", 1, 2, "three")]


def test_search_terms_ignore_case_and_spacing(spark):
    rows = [("U1", "260301000000", "Hello  World"), ("U2", "260301000001", " hello world "),
            ("U1", "260301000002", "HELLO"), ("U3", None, None), ("U3", "260301000003", "")]
    folder = make_tables(spark, {"search_log": rows})
    assert as_dict(search.search_terms_count(spark, folder), "term", "n") == {"hello": 3, "world": 2}
    assert as_dict(search.users_per_search_term(spark, folder), "term", "n_users") == {"hello": 2, "world": 2}


def test_search_terms_use_full_unicode_lower_case(spark):
    rows = [("U1", None, "İSTANBUL ΟΔΟΣ"), ("U2", None, "i̇stanbul οδος")]
    folder = make_tables(spark, {"search_log": rows})
    got = as_dict(search.search_terms_count(spark, folder), "term", "n")
    assert got == {"i̇stanbul": 2, "οδος": 2}
    for term in got:
        assert term == term.lower()


def test_upper_case_queries_full_mapping_and_nulls(spark):
    # Made-up queries for the test.
    rows = [("U1", "1", "straße"), ("U2", "2", None), ("U3", "3", "ıi İ 🙂"), ("U3", "3", "ıi İ 🙂")]
    folder = make_tables(spark, {"search_log": rows})
    got = sorted(search.upper_case_queries(spark, folder).collect(), key=lambda r: r["user"])
    assert [r["query_upper"] for r in got] == ["STRASSE", None, "II İ 🙂", "II İ 🙂"]
    for r in got:
        if r["query_upper"] is not None:
            assert r["query_upper"].upper() == r["query_upper"]


def test_search_time_parsing_rejects_invalid_values(spark):
    rows = [("A", "260301120000", "q"), ("A", "260230120000", "q"), ("A", "26030112000", "q"),
            ("A", "260301126000", "q"), ("A", None, "q"), ("A", "260301120000", "q")]
    folder = make_tables(spark, {"search_log": rows})
    got = search.search_log_load(spark, folder).collect()
    assert len(got) == 5
    assert sum(1 for r in got if r["ts"] is not None) == 1
    hours = search.searches_per_hour(spark, folder).collect()
    assert [(r["n_searches"], r["n_users"]) for r in hours] == [(2, 1)]


def test_compaction_writes_exact_file_count_and_keeps_lines(spark):
    from tests.tables import written_files
    raw = ["first\r", "  spaced  ", "", "tab\tinside", "last without newline"]
    rows = lines("s/a.txt", *raw[:3]) + lines("s/b.txt", *raw[3:]) + lines("s/c.txt", *raw[:2])
    folder = make_tables(spark, {"prose_lines": rows})
    for n in (1, 3):
        out = prose.compact_prose_files(spark, folder, num_files=n)
        assert sorted(r["value"] for r in out.collect()) == sorted(raw + raw[:2])
        assert len(written_files(out)) == n


def test_compacting_text_files_keeps_lines_apart(spark, tmp_path):
    from tessera.sources.sinks import compact_files
    from tessera.sources.text import read_lines
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("one\ntwo")
    (tmp_path / "in" / "b.txt").write_text("three\n")
    compact_files(spark, str(tmp_path / "in"), str(tmp_path / "out"), num_files=1)
    got = sorted(r["value"] for r in read_lines(spark, str(tmp_path / "out")).collect())
    assert got == ["one", "three", "two"]


def test_search_log_from_tab_separated_text(spark, tmp_path):
    # Made-up search-log lines for the test.
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "part-0.tsv").write_text(
        "AAAA\t260301120000\tHello  World\nAAAA\t260301120000\tHello  World\nBBBB\t260301120001\nCCCC\tbad\t\"x\"\n")
    got = search.search_log_from_text(spark, str(tmp_path / "log"), str(tmp_path / "typed")).collect()
    rows = sorted((r["user"], r["ts"] is not None, r["query"]) for r in got)
    assert rows == [("AAAA", True, "Hello  World"), ("BBBB", True, None), ("CCCC", False, '"x"')]


def test_hours_and_days_ignore_the_session_time_zone(spark):
    rows = [("A", "260301233000", "q"), ("B", "260302000500", "q")]
    folder = make_tables(spark, {"search_log": rows})
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        days = {str(r["day"]): r["n_users_approx"] for r in search.distinct_users_per_day_approx(spark, folder).collect()}
        hours = sorted(r["hour_start"] for r in search.searches_per_hour(spark, folder).collect())
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert days == {"2026-03-01": 1, "2026-03-02": 1}
        import datetime
        assert [h.astimezone(datetime.timezone.utc).strftime("%d %H:%M") for h in hours] == ["01 23:00", "02 00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_sessions_end_after_half_an_hour_and_pass_midnight(spark):
    times = {"A": ["260310100000", "260310102959", "260310105958", "260310112958", "260310112958"],
             "B": ["260310234500", "260311001459"], "C": [None, "261310100000"], None: ["260310100000"]}
    rows = [(user, time, None) for user, own in times.items() for time in reversed(own)]
    folder = make_tables(spark, {"search_log": rows})
    assert as_dict(search.search_sessions_per_user(spark, folder), "user", "n_sessions") == {"A": 2, "B": 1, None: 1}
