"""Physical plan shape: where shuffles, broadcasts and Python evaluation may and may not appear."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.fields import field
from tessera.operators.bloom import bloom_build, bloom_probe
from tessera.operators.custom import chain
from tessera.plans import citations, patents, search, urls


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan()
    return plan.toString().count("Exchange hashpartitioning") + plan.toString().count("Exchange SinglePartition")


def test_country_routing_needs_no_shuffle(spark, sf01):
    lines = patents.with_fields(patents.grant_lines(spark, sf01))
    coded = lines.select("value", F.coalesce(patents.unquote_pair(field("f", 4)), F.lit("")).alias("country"))
    assert "Exchange" not in plan_of(coded)


def test_named_outputs_are_one_narrow_scan(spark, sf01):
    lines = patents.with_fields(patents.grant_lines(spark, sf01))
    expanded = lines.select(F.inline(F.array(
        F.struct(F.lit("chrono").alias("output"), F.col("value")),
        F.struct(F.lit("geo").alias("output"), F.col("value")))))
    plan = plan_of(expanded)
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_bloom_probe_does_not_shuffle_the_probed_rows(spark, sf01):
    keys = spark.createDataFrame([(str(i),) for i in range(100)], "key STRING")
    f = bloom_build(keys, "key", 4096, 6)
    probed = bloom_probe(spark.read.parquet(f"{sf01}/record_lines.parquet").withColumn("key", F.col("file")), "key", f)
    plan = probed._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 6
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_chain_has_one_shuffle(spark, sf01):
    df = chain(citations.citations(spark, sf01),
               [lambda d: d.where(F.col("cited").isNotNull()), lambda d: d.select("cited", "citing")],
               lambda d: d.groupBy("cited").count(),
               [lambda d: d.withColumn("x", F.col("count") * 2), lambda d: d.where(F.col("x") > 0)])
    assert df._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert plan_of(citations.chained_citation_job(spark, sf01)).count("Exchange hashpartitioning") == 1


def test_filters_and_columns_reach_the_scan(spark, sf01):
    df = urls.url_log(spark, sf01).where(F.col("file") == "x").select("value")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file), EqualTo(file,x)]" in plan
    assert "ReadSchema: struct<file:string,value:string>" in plan


def test_builtin_jobs_stay_in_the_jvm(spark, sf01):
    for df in (citations.citation_histogram_frame(citations.citations(spark, sf01)),
               search.search_terms_count(spark, sf01), urls.url_hits_by_host(spark, sf01),
               patents.patent_records(spark, sf01)):
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan


def test_hot_cited_patent_is_aggregated_before_the_second_join(spark, sf01):
    from tessera.plans import patent_citations
    df = patent_citations.cross_country_citation_matrix(spark, sf01)
    lines = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    joins = [i for i, line in enumerate(lines) if "Join" in line]
    assert len(joins) >= 2
    # Between the outer join and the inner one the plan aggregates by (country, cited).
    assert any("HashAggregate" in line for line in lines[joins[0] + 1:joins[1]])


def test_positions_across_many_partitions(spark):
    from tessera.operators.records import positions
    df = spark.range(0, 50_000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("a"),
                                                        (F.col("id") % 13).alias("b"))
    placed = positions(df, [F.col("a"), F.col("b")]).toPandas()
    assert sorted(placed["position"]) == list(range(1, 50_001))
    ordered = placed.sort_values("position")
    keys = list(zip(ordered["a"], ordered["b"]))
    assert keys == sorted(keys)


def test_multi_source_join_uses_only_splittable_joins(spark, sf01):
    from tessera.plans import ledger
    plan = ledger.ledger_join_multi_source(spark, sf01)._jdf.queryExecution().sparkPlan().toString()
    assert "FullOuter" not in plan and "LeftOuter" not in plan


def test_sorted_routes_are_written_in_order(spark):
    import pyarrow.parquet as pq
    from tessera.plans import routes
    from tests.tables import make_tables, written_files
    # Made-up stop codes for the test, with odd spacing, case and nulls.
    rows = [(f"{chr(65 + i % 26)}{chr(65 + i * 7 % 26)}X", None if i % 11 == 0 else f"{i % 37:03d}") for i in range(3000)]
    rows += [(" AB", "x"), ("ab", ""), ("AB ", None)]
    folder = make_tables(spark, {"route_edges": rows})
    placed = routes.route_edges_sorted(spark, folder)
    got = placed.collect()
    assert sorted(r["position"] for r in got) == list(range(1, len(rows) + 1))
    files = written_files(placed)
    written = [p for f in files for p in pq.read_table(f).column("position").to_pylist()]
    assert written == list(range(1, len(rows) + 1))
    by_pos = sorted(got, key=lambda r: r["position"])
    keys = [(r["departure"], r["arrival"] is not None, r["arrival"] or "") for r in by_pos]
    assert keys == sorted(keys)


def test_jobs_read_only_the_columns_they_need(spark, sf01):
    from tessera.plans import citations, patents
    top = citations.top_cited_patents(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<cited:bigint>" in top
    per_country = patents.patents_per_country(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in per_country


def test_bloom_filter_is_broadcast_once_for_all_hashes(spark, sf01):
    from tessera.plans import ledger
    probed = ledger.bloom_probe_purchases(spark, sf01)
    probed.collect()
    plan = probed._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    assert plan.count("BroadcastQueryStage") == 6 and plan.count("ReusedExchange") == 5
