"""Column expressions against plain-Python definitions on generated text."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import fields, text, urls

# Generated text mixes ASCII punctuation and white space with non-ASCII letters and an emoji.
ALPHABET = st.sampled_from(list("ab AZ09,.:;?!'’\"\t\r\n\f\x0b-_/[]ßİΣ🙂") + ["http://", "://"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=30)
ASCII_WS = " \t\n\x0b\f\r"


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, s STRING")


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_tokens_match_python(spark, values):
    got = {r["i"]: list(r["t"]) for r in _frame(spark, values).select("i", text.tokens("s").alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == re.findall(r"[^ \t\n\r\f]+", v)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_literal_fields_match_python_split(spark, values):
    rows = _frame(spark, values).select("i", fields.split_fields("s").alias("f"),
                                        fields.field(fields.split_fields("s"), 2).alias("f2")).collect()
    for r in rows:
        v = values[r["i"]]
        assert list(r["f"]) == v.split(",")
        assert r["f2"] == (v.split(",")[2] if len(v.split(",")) > 2 else None)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_digit_decimal_quote_and_trim_rules(spark, values):
    df = _frame(spark, values).select(
        "i", fields.is_ascii_digits("s").alias("d"), fields.is_decimal_number("s").alias("n"),
        fields.unquote_pair("s").alias("u"), fields.strip_white_space("s").alias("w"),
        fields.drop_first_last("s").alias("x"))
    for r in df.collect():
        v = values[r["i"]]
        assert r["d"] == bool(re.fullmatch(r"[0-9]+", v, flags=re.ASCII))
        assert r["n"] == bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v, flags=re.ASCII))
        assert r["u"] == (v[1:-1] if len(v) >= 2 and v[0] == '"' and v[-1] == '"' else v)
        assert r["w"] == v.strip(ASCII_WS)
        assert r["x"] == (v[1:-1] if len(v) >= 3 else "")


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**15), min_size=1, max_size=30), st.integers(0, 99))
def test_hash60_matches_md5(spark, keys, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k BIGINT").select("k", text.hash60(F.lit(str(seed)), "k").alias("h"))
    for r in df.collect():
        assert r["h"] == int(hashlib.md5(f"{seed}:{r['k']}".encode()).hexdigest()[:15], 16)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_url_validity_and_problem_agree(spark, values):
    df = _frame(spark, values).select("i", urls.is_valid_url("s").alias("ok"), urls.url_problem(F.col("s")).alias("p"))
    for r in df.collect():
        assert r["ok"] == (r["p"] is None)
