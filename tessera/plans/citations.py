"""Citation graph jobs over the ``citations`` edge table ``(citing, cited)``.

The table is the largest input and is skewed: one old patent is cited by about a tenth of all rows.
Every job here either aggregates with map-side partial aggregation (which absorbs the hot key) or
shuffles on the pair ``(citing, cited)``, never on ``cited`` alone with raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, records, stats
from tessera.operators.cooccurrence import shared_pairs
from tessera.operators.custom import chain
from tessera.plans.common import dataset_place, table, write_tsv_and_read
from tessera.session import bounded_tasks, run_path
from tessera.sources.snapshots import publish
from tessera.sources.sinks import read_back_lines, write_lines, write_table

CITED_COUNTS_SQL = """
SELECT cited, count(*) AS n_citations
FROM citations WHERE cited IS NOT NULL GROUP BY cited
"""

CITATION_HISTOGRAM_SQL = f"""
SELECT n_citations, count(*) AS n_patents
FROM ({CITED_COUNTS_SQL}) GROUP BY n_citations
"""

CITING_LISTS_SQL = """
SELECT cited, list_sort(list(citing)) AS citing_patents
FROM citations WHERE cited IS NOT NULL GROUP BY cited
"""

KEYED_SAMPLE_SQL = """
SELECT citing, cited FROM citations
WHERE ('0x' || substr(md5('42:' || CAST(citing AS VARCHAR)), 1, 15))::BIGINT % 100 < 10
"""

CLEAN_EDGES_SQL = """
SELECT citing, cited, count(*) AS n_rows FROM citations
WHERE cited IS NOT NULL AND cited <> citing GROUP BY citing, cited
"""

TOP_CITED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_citations DESC, cited) AS INTEGER) AS rank, cited, n_citations
FROM ({CITED_COUNTS_SQL}) ORDER BY n_citations DESC, cited LIMIT 100
"""

CITATION_ISSUES_SQL = """
SELECT citing, cited, issue FROM (
  SELECT citing, cited, CASE WHEN cited IS NULL THEN 'null_cited'
                             WHEN cited = citing THEN 'self_citation'
                             WHEN cited > citing THEN 'later_patent' END AS issue
  FROM citations) WHERE issue IS NOT NULL
"""

DISTINCT_CITING_SQL = """
SELECT cited, count(DISTINCT citing) AS n_citing_approx
FROM citations WHERE cited IS NOT NULL GROUP BY cited
"""

HOP_DISTANCE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT citing, cited FROM citations WHERE cited IS NOT NULL AND citing <> cited),
r(patent, depth) AS (
  SELECT citing, 1 FROM e WHERE cited = 3000100
  UNION
  SELECT e.citing, r.depth + 1 FROM e JOIN r ON e.cited = r.patent WHERE r.depth < 4)
SELECT patent, CAST(min(depth) AS INTEGER) AS depth FROM r WHERE patent <> 3000100 GROUP BY patent
"""

CO_CITED_SQL = """
WITH e AS (SELECT DISTINCT citing, cited FROM citations WHERE cited IS NOT NULL AND cited <> citing),
n AS (SELECT cited, count(*) AS n FROM e GROUP BY cited),
pairs AS (SELECT a.cited AS patent_a, b.cited AS patent_b, count(*) AS n_shared
          FROM e a JOIN e b ON a.citing = b.citing AND a.cited < b.cited GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT patent_a, patent_b, n_shared, n_shared / sqrt(CAST(x.n AS DOUBLE) * y.n) AS similarity
FROM pairs JOIN n x ON x.cited = patent_a JOIN n y ON y.cited = patent_b
"""

HOP_TARGET = 3000100
HOP_MAX_DEPTH = 4


def citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "citations")


def cited_counts(edges: DataFrame) -> DataFrame:
    """Citation rows per non-null cited patent, repeats counted."""
    return graph.in_degree(edges, "cited", "n_citations")


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations received per cited patent, written as ``patent<TAB>count`` lines."""
    counts = cited_counts(citations(spark, data_dir))
    return write_tsv_and_read(counts, "citation_counts", ["cited", "n_citations"], ["bigint", "bigint"])


def citation_histogram_frame(edges: DataFrame) -> DataFrame:
    """Raw citations to the count histogram in one lazy plan: two aggregations, no file between."""
    return graph.degree_histogram(cited_counts(edges), "n_citations", "n_patents")


def citation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cited patents received each number of citations, written sorted by count."""
    hist = citation_histogram_frame(citations(spark, data_dir))
    return write_tsv_and_read(hist, "citation_histogram", ["n_citations", "n_patents"], ["bigint", "bigint"],
                              num_files=1, sort_by=["n_citations"])


def citation_inversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted citation index: each cited patent with the sorted list of patents citing it,
    written as ``patent<TAB>citing,citing,...`` lines and read back."""
    inv = graph.invert_edges(citations(spark, data_dir), "citing", "cited", "citing_patents")
    path = run_path(spark, "citation_inversion")
    line = F.concat_ws("\t", F.col("cited").cast("string"), F.array_join(F.col("citing_patents").cast("array<string>"), ","))
    write_lines(inv, path, line)
    back = read_back_lines(spark, path)
    parts = F.split("value", "\t", 2)
    return back.select(F.get(parts, 0).cast("bigint").alias("cited"),
                       F.split(F.get(parts, 1), ",").cast("array<bigint>").alias("citing_patents"))


def citation_sample(spark: SparkSession, data_dir: str, pct: float = 10, seed: int = 42) -> DataFrame:
    """Each citation row kept independently with probability pct/100, repeatably for a seed."""
    return records.sample_file_rows(citations(spark, data_dir), pct, seed)


def keyed_citation_sample(spark: SparkSession, data_dir: str, pct: int = 10, seed: int = 42) -> DataFrame:
    """All citations of a citing patent kept or dropped together, by a hash of (seed, citing)."""
    return records.keyed_sample(citations(spark, data_dir), "citing", pct, seed)


def citation_issue(edges: DataFrame) -> DataFrame:
    c, g = F.col("cited"), F.col("citing")
    issue = (F.when(c.isNull(), F.lit("null_cited"))
             .when(c == g, F.lit("self_citation"))
             .when(c > g, F.lit("later_patent")))
    return edges.withColumn("issue", issue)


def suspicious_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation rows that are unusable or implausible, each with its first issue; a narrow filter."""
    return citation_issue(citations(spark, data_dir)).where(F.col("issue").isNotNull())


def clean_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted edges with their row counts, and rejected rows with a reason."""
    c, g = F.col("cited"), F.col("citing")
    reason = F.when(c.isNull(), F.lit("null_cited")).when(c == g, F.lit("self_citation"))
    tagged = edges.withColumn("reason", reason)
    accepted = (tagged.where(F.col("reason").isNull()).groupBy("citing", "cited")
                .agg(F.count(F.lit(1)).alias("n_rows")))
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def citation_edges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate citations into a de-duplicated edge table plus a quarantine of rejected rows. Both replace
    those of the run before, together; the edge table is returned."""
    accepted, rejected = clean_edges(citations(spark, data_dir))

    def write(path: str) -> None:
        write_table(rejected, f"{path}/quarantine")
        write_table(accepted, f"{path}/edges")

    return spark.read.parquet(publish(spark, dataset_place(spark, "citation_edges_load", data_dir), write) + "/edges")


def top_cited_patents(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most cited patents, ties broken by the smaller number."""
    counts = cited_counts(citations(spark, data_dir))
    ranked = stats.top_k(counts, k, [F.col("n_citations").desc(), F.col("cited").asc()])
    return ranked.select("rank", "cited", "n_citations")


def distinct_citing_per_cited_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct citing patents per cited patent.

    Most cited patents have a handful of citing patents, so a sketch per group would cost far more
    memory and shuffle than the distinct pairs themselves; the count is computed exactly through a
    distinct on (cited, citing), which also spreads the hot patent over many tasks. Exact counts
    are within any allowed error of an estimate."""
    edges = citations(spark, data_dir).where(F.col("cited").isNotNull())
    return stats.distinct_count_by(edges, "cited", "citing", "n_citing_approx")


def chained_citation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two map steps, a grouping step and two more map steps, as one job with one shuffle:
    drop unusable rows, invert each edge, count citing patents per cited patent, classify the
    count into a band, and format a report line."""
    def drop_unusable(df: DataFrame) -> DataFrame:
        return df.where(F.col("cited").isNotNull() & (F.col("cited") != F.col("citing")))

    def invert(df: DataFrame) -> DataFrame:
        return df.select(F.col("cited").alias("patent"), F.col("citing").alias("cited_by"))

    def count(df: DataFrame) -> DataFrame:
        return df.groupBy("patent").agg(F.count(F.lit(1)).alias("n_citations"))

    def band(df: DataFrame) -> DataFrame:
        n = F.col("n_citations")
        return df.withColumn("band", F.when(n == 1, "1").when(n < 10, "2-9").when(n < 100, "10-99").otherwise("100+"))

    def report(df: DataFrame) -> DataFrame:
        return df.withColumn("line", F.concat_ws("\t", F.col("patent").cast("string"),
                                                 F.col("n_citations").cast("string"), F.col("band")))

    return chain(citations(spark, data_dir), [drop_unusable, invert], count, [band, report])


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (d = 0.85) of every patent over the distinct citation edges."""
    ranks = graph.pagerank(citations(spark, data_dir), "citing", "cited", damping=0.85)
    return ranks.select(F.col("node").alias("patent"), "rank")


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected citation graph, labelled by their smallest patent."""
    cc = graph.connected_components(citations(spark, data_dir), "citing", "cited")
    return cc.select(F.col("node").alias("patent"), "component", F.col("size").alias("n_patents"))


def citation_hop_distance(spark: SparkSession, data_dir: str, target: int = HOP_TARGET,
                          max_depth: int = HOP_MAX_DEPTH) -> DataFrame:
    """Citation steps from each patent that reaches ``target`` within ``max_depth`` steps."""
    hops = graph.hop_distance(citations(spark, data_dir), "citing", "cited", target, max_depth)
    return hops.select(F.col("node").alias("patent"), F.col("depth").cast("int"))


def co_cited_patents(spark: SparkSession, data_dir: str, min_shared: int = 2) -> DataFrame:
    """Related patents: pairs that at least ``min_shared`` later patents cite together, with the cosine
    similarity of the two sets of citing patents."""
    rows = citations(spark, data_dir)
    with bounded_tasks(spark, rows.count()):
        pairs = shared_pairs(graph.simple_edges(rows, "citing", "cited"), "src", "dst", min_shared)
    similarity = F.col("n_shared") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select(F.col("item_a").alias("patent_a"), F.col("item_b").alias("patent_b"), "n_shared",
                        similarity.alias("similarity"))


# Jobs of this module that read the named tables: (spark, data_dir) -> DataFrame.
JOBS = (
    "chained_citation_job",
    "citation_components",
    "citation_counts",
    "citation_edges_load",
    "citation_histogram",
    "citation_hop_distance",
    "citation_inversion",
    "citation_pagerank",
    "citation_sample",
    "co_cited_patents",
    "distinct_citing_per_cited_approx",
    "keyed_citation_sample",
    "suspicious_citations",
    "top_cited_patents",
)
