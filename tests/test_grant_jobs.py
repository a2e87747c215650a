"""Grant-line jobs on small hand-made lines, including malformed ones."""

from __future__ import annotations

import os

import pytest

from tessera.operators import stats
from tessera.plans import patents
from tests.tables import lines, make_tables, written_files

HEADER = ('"PATENT","GYEAR","GDATE","APPYEAR","COUNTRY","POSTATE","ASSIGNEE","ASSCODE","CLAIMS","NCLASS",'
          '"CAT","SUBCAT","CMADE","CREceive","RATIOCIT","GENERAL","ORIGINAL","FWDAPLAG","BCKGTLAG",'
          '"SELFCTUB","SELFCTLB","SECDUPBD","SECDLWBD"')


def grant(patent, country='"AD"', claims="7", gyear="1990", cat="1", tail=",,,,,,,"):
    return f"{patent},{gyear},10957,1988,{country},\"\",12,2,{claims},100,{cat},11,5,3,0.5,{tail}"


def test_claims_classes_and_filters(spark):
    rows = lines("grants/000-00.csv", HEADER, grant(1, claims="7"), grant(2, claims="-7"), grant(3, claims='"7"'),
                 grant(4, claims=""), grant(5, claims=" 9"), "6,1990,1,1")
    folder = make_tables(spark, {"patent_lines": rows})
    audit = {r["class"]: r["n_lines"] for r in patents.claims_field_audit(spark, folder).collect()}
    assert audit == {"MISSING": 2, "QUOTED": 1, "VALID": 3}
    assert patents.claims_max(spark, folder).first()["max_claims"] == 7
    means = {r["country"]: r["mean_claims"] for r in patents.average_claims_by_country(spark, folder).collect()}
    assert means == {'"AD"': pytest.approx((7 - 7 + 9) / 3)}
    script = {r["country"]: r["mean_claims"] for r in patents.average_claims_by_country_script(spark, folder).collect()}
    assert script == {"AD": 7.0}


def test_claims_max_is_zero_without_digit_values(spark):
    folder = make_tables(spark, {"patent_lines": lines("g/1.csv", grant(1, claims="-5"), grant(2, claims="1.5"),
                                                       grant(3, claims=""))})
    assert patents.claims_max(spark, folder).first()["max_claims"] == 0


def test_script_mean_keeps_empty_key_as_group(spark):
    rows = lines("g/1.csv", grant(1, country='""', claims="2"), grant(2, country='"AA"', claims="4"))
    folder = make_tables(spark, {"patent_lines": rows})
    got = {r["country"]: r["mean_claims"] for r in patents.average_claims_by_country_script(spark, folder).collect()}
    assert got == {"": 2.0, "AA": 4.0}
    user = {r["country"]: r["mean_claims"] for r in patents.user_reduced_claim_averages(spark, folder).collect()}
    assert user == got


def test_partials_merge_to_the_same_means(spark):
    rows = lines("g/1.csv", grant(1, claims="3"), grant(2, claims="5")) + lines("g/2.csv", grant(3, claims="10"))
    folder = make_tables(spark, {"patent_lines": rows})
    got = patents.average_claims_by_country_partials(spark, folder).collect()
    assert [(r["claims_sum"], r["n_lines"], r["mean_claims"]) for r in got] == [(18.0, 3, 6.0)]




def test_frequency_summary_median_is_upper_middle(spark):
    df = spark.createDataFrame([("k", v) for v, n in [("a", 1), ("b", 2), ("c", 3), ("d", 10)] for _ in range(n)],
                               "key STRING, value STRING")
    r = stats.value_histogram(df, "key", "value").first()
    assert (r["n_values"], r["min_freq"], r["median_freq"], r["max_freq"], r["mean_freq"]) == (4, 1, 3, 10, 4.0)
    assert r["stddev_freq"] == pytest.approx(3.535534, abs=1e-6)


def test_records_deduplicate_by_latest_line_and_quarantine(spark):
    rows = (lines("grants/000-00.csv", HEADER, grant(10, claims="1"), "x1,2", grant("ab", claims="3"))
            + lines("grants/000-resent.csv", grant(10, claims="9")))
    folder = make_tables(spark, {"patent_lines": rows})
    loaded = patents.patent_records_load(spark, folder)
    rec = loaded.collect()
    assert [(r["patent"], r["claims"], r["country"]) for r in rec] == [(10, 9, "AD")]
    base = os.path.dirname(os.path.dirname(written_files(loaded)[0]))
    q = spark.read.parquet(base + "/quarantine").collect()
    assert sorted(r["reason"] for r in q) == ["bad_patent_number", "wrong_field_count"]


def test_country_folders_keep_codes_and_lines(spark):
    raw = [grant(1, country='"01"'), grant(2, country="AD"), grant(3, country='""') + "\r", "4,1990", grant(5, country='"AD"')]
    folder = make_tables(spark, {"patent_lines": lines("g/1.csv", HEADER, *raw)})
    routed = patents.patents_by_country_folders(spark, folder)
    got = routed.collect()
    assert sorted(r["value"] for r in got) == sorted(raw)
    codes = {r["value"]: r["country_code"] for r in got}
    assert codes[raw[0]] == "01" and codes[raw[1]] == "AD" and codes[raw[4]] == "AD"
    assert codes[raw[2]] is None and codes[raw[3]] is None
    dirs = sorted({os.path.basename(os.path.dirname(f)) for f in written_files(routed)})
    assert "country=01" in dirs and "country=AD" in dirs


def test_named_outputs_write_both_views(spark):
    raw = [grant(1), "2,1991"]
    folder = make_tables(spark, {"patent_lines": lines("g/1.csv", HEADER, *raw)})
    named = patents.patent_named_outputs(spark, folder)
    got = sorted((r["output"], r["line"]) for r in named.collect())
    assert got == [("chrono", "1,1990,10957"), ("chrono", "2,1991,"), ("geo", '1,"AD",""'), ("geo", "2,,")]
    assert {os.path.basename(os.path.dirname(f)) for f in written_files(named)} == {"output=chrono", "output=geo"}


def test_citation_half_life(spark):
    from tessera.plans import patent_citations
    grants = [grant(1, gyear="1980"), grant(2, gyear="1981"), grant(3, gyear="1981"), grant(4, gyear="1985"),
              grant(5, gyear="1982"), grant(6, gyear="1992")]
    # Patent 1 (1980) is cited with lags 1, 1 and 5; patent 5 (1982) with lags 3 and 10.
    edges = [(2, 1), (3, 1), (4, 1), (4, 5), (6, 5), (9, 1)]
    folder = make_tables(spark, {"patent_lines": lines("g/1.csv", *grants), "citations": edges})
    got = {r["gyear"]: tuple(r)[1:] for r in patent_citations.citation_half_life_by_grant_year(spark, folder).collect()}
    assert got == {1980: (1, 1, 1.0), 1982: (1, 3, 3.0)}
