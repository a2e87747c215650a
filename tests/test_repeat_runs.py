"""Jobs run again over changed files, other splits and extra columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.graph import component_labels
from tessera.operators.records import positions
from tessera.operators.stats import value_histogram
from tessera.plans import citations, ledger, prose
from tests.tables import lines, make_tables


def test_bloom_jobs_see_added_accounts(spark):
    # Made-up accounts and purchases.
    folder = make_tables(spark, {"record_lines": lines("a/accounts-1", "1,Ann,555") + lines("a/purchases-1", "1,S1,2.00,01-Jan-2025")})
    assert ledger.bloom_filtered_ledger_join(spark, folder).count() == 1
    more = lines("a/accounts-2", "2,Bob,556") + lines("a/purchases-2", "2,S2,3.00,02-Jan-2025")
    path = f"{folder}/record_lines.parquet"
    spark.createDataFrame(more, spark.read.parquet(path).schema).write.mode("append").parquet(path)
    joined = ledger.bloom_filtered_ledger_join(spark, folder)
    assert sorted(joined.collect()) == sorted(ledger.ledger_join(spark, folder).collect()) and joined.count() == 2
    assert ledger.bloom_probe_purchases(spark, folder).count() == 2


def test_stored_filters_of_other_sizes_are_refused(spark):
    stored = spark.createDataFrame([(0, 1, 64, 2), (0, 2, 128, 2)], "word long, bits long, m int, k int")
    with pytest.raises(ValueError, match="different m or k"):
        ledger.merge_stored_filters(stored)


def test_positions_keep_rows_with_other_columns(spark):
    rows = spark.range(300_000, numPartitions=7).select((F.col("id") % 1000).alias("key"), F.sha1(F.col("id").cast("string")).alias("other"))
    placed = positions(rows, [F.col("key")])
    got = placed.agg(F.count(F.lit(1)), F.countDistinct("position"), F.min("position"), F.max("position"), F.countDistinct("other")).first()
    assert tuple(got) == (300_000, 300_000, 1, 300_000, 300_000)


def test_sample_ignores_how_a_scan_is_split(spark):
    folder = make_tables(spark, {"citations": [(i, i // 2) for i in range(20_000)]})
    first = sorted(map(tuple, citations.citation_sample(spark, folder).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        again = sorted(map(tuple, citations.citation_sample(spark, folder).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == again and 1700 < len(first) < 2300


def test_phrases_are_cut_before_case_is_folded(spark):
    folder = make_tables(spark, {"prose_lines": lines("p", "ΟΔΟΣ.ΝΕΑ", "ΟΔΟΣ", "ΟΔΟΣ'Α")})
    assert [tuple(r) for r in prose.phrase_count(spark, folder).collect()] == [("οδος", 3)]


def test_deviation_of_frequencies(spark):
    rows = [("k", v) for v, n in enumerate((5, 6, 9)) for _ in range(n)]
    found = value_histogram(spark.createDataFrame(rows, "key string, value int"), "key", "value").first()
    assert found["stddev_freq"] == pytest.approx((26 / 9) ** 0.5)


def test_unfinished_components_fail(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    with pytest.raises(RuntimeError, match="after 1 rounds"):
        component_labels(chain, "a", "b", max_iter=1)
