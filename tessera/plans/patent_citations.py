"""Jobs joining the typed grant table with the citation edges.

Citations are far larger than the grant table and one cited patent holds about a tenth of them.
So citations are always aggregated before they meet the grant table: per patent for the count
profiles, and per (attribute of the citing grant, cited patent) for the two-ended flows, which
shrinks the hot patent to one row per attribute value before the join on ``cited``. Joins with the
grant table are left to the planner, which broadcasts it when its measured size is small enough and
otherwise shuffle-joins it, with AQE splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import stats
from tessera.plans.citations import citations
from tessera.plans.patents import RECORDS_CTE, patent_records
from tessera.session import bounded_tasks, run_path
from tessera.sources.sinks import stored, write_table

CITATION_MEASURES_SQL = "WITH " + RECORDS_CTE + """,
links AS (SELECT c.citing, c.cited, a.patent IS NOT NULL AND b.patent IS NOT NULL AS linked, a.nclass AS citing_class,
                 b.nclass AS cited_class, a.appyear AS citing_year, b.gyear AS cited_year
          FROM citations c LEFT JOIN records a ON c.citing = a.patent LEFT JOIN records b ON c.cited = b.patent
          WHERE c.cited IS NOT NULL),
made AS (SELECT citing AS patent, avg(CAST(linked AS INTEGER)) AS ratiocit, avg(CASE WHEN linked THEN cited_year END) AS year
         FROM links GROUP BY citing),
got AS (SELECT cited AS patent, avg(citing_year) AS year FROM links WHERE linked GROUP BY cited),
spread_made AS (SELECT patent, 1 - sum(n * n) / (sum(n) * sum(n)) AS v
  FROM (SELECT citing AS patent, CAST(count(*) AS DOUBLE) AS n FROM links WHERE linked AND cited_class IS NOT NULL
        GROUP BY citing, cited_class) GROUP BY patent),
spread_got AS (SELECT patent, 1 - sum(n * n) / (sum(n) * sum(n)) AS v
  FROM (SELECT cited AS patent, CAST(count(*) AS DOUBLE) AS n FROM links WHERE linked AND citing_class IS NOT NULL
        GROUP BY cited, citing_class) GROUP BY patent)
SELECT r.patent, made.ratiocit, spread_made.v AS original, spread_got.v AS general,
       r.gyear - made.year AS bckgtlag, got.year - r.appyear AS fwdaplag
FROM records r LEFT JOIN made ON made.patent = r.patent LEFT JOIN got ON got.patent = r.patent
LEFT JOIN spread_made ON spread_made.patent = r.patent LEFT JOIN spread_got ON spread_got.patent = r.patent
"""

RELATIVE_IMPACT_SQL = "WITH " + RECORDS_CTE + """,
got AS (SELECT cited, count(*) AS n FROM citations GROUP BY cited),
r AS (SELECT patent, gyear, cat, coalesce(n, 0) AS n_cited_by FROM records LEFT JOIN got ON cited = patent
      WHERE gyear IS NOT NULL AND cat IS NOT NULL)
SELECT patent, gyear, cat, n_cited_by, n_cited_by / nullif(avg(n_cited_by) OVER (PARTITION BY gyear, cat), 0) AS impact,
       (rank() OVER (PARTITION BY gyear, cat ORDER BY n_cited_by) - 1) / count(*) OVER (PARTITION BY gyear, cat) AS percentile
FROM r
"""

CITATION_LAG_SQL = "WITH " + RECORDS_CTE + """
SELECT CAST(a.gyear - b.gyear AS INTEGER) AS lag_years, count(*) AS n_citations
FROM citations c JOIN records a ON c.citing = a.patent JOIN records b ON c.cited = b.patent
WHERE a.gyear IS NOT NULL AND b.gyear IS NOT NULL GROUP BY 1
"""

CITED_AND_CITING_YEARS_SQL = "WITH " + RECORDS_CTE + """
SELECT b.gyear AS cited_year, a.gyear AS citing_year, count(*) AS n_citations
FROM citations c JOIN records a ON c.citing = a.patent JOIN records b ON c.cited = b.patent
WHERE a.gyear IS NOT NULL AND b.gyear IS NOT NULL GROUP BY 1, 2
"""

CITATIONS_BY_GRANT_YEAR_SQL = "WITH " + RECORDS_CTE + """,
cnt AS (SELECT cited, count(*) AS n FROM citations WHERE cited IS NOT NULL GROUP BY cited)
SELECT r.gyear, count(*) AS n_patents, CAST(coalesce(sum(cnt.n), 0) AS BIGINT) AS n_citations,
       coalesce(sum(cnt.n), 0) / count(*) AS mean_citations
FROM records r LEFT JOIN cnt ON cnt.cited = r.patent WHERE r.gyear IS NOT NULL GROUP BY r.gyear
"""

CITATIONS_MADE_VS_REPORTED_SQL = "WITH " + RECORDS_CTE + """,
cnt AS (SELECT citing, count(*) AS n FROM citations GROUP BY citing)
SELECT r.patent, CAST(r.cmade AS BIGINT) AS reported, coalesce(cnt.n, 0) AS actual
FROM records r LEFT JOIN cnt ON cnt.citing = r.patent
WHERE r.cmade IS NOT NULL AND r.cmade <> coalesce(cnt.n, 0)
"""

CITATIONS_RECEIVED_VS_REPORTED_SQL = "WITH " + RECORDS_CTE + """,
cnt AS (SELECT cited, count(*) AS n FROM citations WHERE cited IS NOT NULL GROUP BY cited)
SELECT r.patent, CAST(r.creceive AS BIGINT) AS reported, coalesce(cnt.n, 0) AS actual
FROM records r LEFT JOIN cnt ON cnt.cited = r.patent
WHERE r.creceive IS NOT NULL AND r.creceive <> coalesce(cnt.n, 0)
"""

CITATIONS_RECEIVED_BY_COUNTRY_SQL = "WITH " + RECORDS_CTE + """
SELECT r.country, count(*) AS n_citations FROM citations c JOIN records r ON c.cited = r.patent GROUP BY r.country
"""

CROSS_COUNTRY_SQL = "WITH " + RECORDS_CTE + """
SELECT a.country AS citing_country, b.country AS cited_country, count(*) AS n_citations
FROM citations c JOIN records a ON c.citing = a.patent JOIN records b ON c.cited = b.patent GROUP BY 1, 2
"""

CATEGORY_FLOWS_SQL = "WITH " + RECORDS_CTE + """
SELECT a.cat AS citing_cat, b.cat AS cited_cat, count(*) AS n_citations
FROM citations c JOIN records a ON c.citing = a.patent JOIN records b ON c.cited = b.patent
WHERE a.cat IS NOT NULL AND b.cat IS NOT NULL GROUP BY 1, 2
"""

DANGLING_SQL = "WITH " + RECORDS_CTE + """
SELECT cited, count(*) AS n_citations FROM citations
WHERE cited IS NOT NULL AND cited NOT IN (SELECT patent FROM records) GROUP BY cited
"""

PROFILE_SQL = "WITH " + RECORDS_CTE + """,
made AS (SELECT citing, count(*) AS n FROM citations GROUP BY citing),
got AS (SELECT cited, count(*) AS n FROM citations WHERE cited IS NOT NULL GROUP BY cited)
SELECT r.patent, r.country, r.gyear, coalesce(made.n, 0) AS n_cites, coalesce(got.n, 0) AS n_cited_by
FROM records r LEFT JOIN made ON made.citing = r.patent LEFT JOIN got ON got.cited = r.patent
"""

TOP_ASSIGNEES_SQL = "WITH " + RECORDS_CTE + """,
got AS (SELECT cited, count(*) AS n FROM citations WHERE cited IS NOT NULL GROUP BY cited),
per AS (SELECT r.assignee, count(*) AS n_patents, CAST(coalesce(sum(got.n), 0) AS BIGINT) AS n_citations
        FROM records r LEFT JOIN got ON got.cited = r.patent WHERE r.assignee IS NOT NULL GROUP BY r.assignee)
SELECT CAST(row_number() OVER (ORDER BY n_citations DESC, assignee) AS INTEGER) AS rank, assignee, n_patents, n_citations
FROM per WHERE n_citations >= 1 ORDER BY n_citations DESC, assignee LIMIT 100
"""

SELF_CITATION_SHARE_SQL = "WITH " + RECORDS_CTE + """
SELECT a.assignee, count(*) AS n_citations, count(*) FILTER (WHERE a.assignee = b.assignee) AS n_self,
       count(*) FILTER (WHERE a.assignee = b.assignee) / count(*) AS self_share
FROM citations c JOIN records a ON c.citing = a.patent JOIN records b ON c.cited = b.patent
WHERE a.assignee IS NOT NULL GROUP BY a.assignee
"""

CITATION_HALF_LIFE_SQL = "WITH " + RECORDS_CTE + """,
f AS (SELECT c.cited, b.gyear AS g, a.gyear - b.gyear AS lag, count(*) AS n
      FROM citations c JOIN records a ON c.citing = a.patent JOIN records b ON c.cited = b.patent
      WHERE a.gyear IS NOT NULL AND b.gyear IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT cited, g, lag, sum(n) OVER (PARTITION BY cited ORDER BY lag ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY cited) AS total FROM f),
h AS (SELECT cited, g, min(lag) AS half_life FROM w WHERE 2 * cum >= total GROUP BY 1, 2)
SELECT CAST(g AS INTEGER) AS gyear, count(*) AS n_patents,
       CAST(list_sort(list(half_life))[count(*) // 2 + 1] AS INTEGER) AS median_half_life,
       avg(half_life) AS mean_half_life
FROM h GROUP BY g
"""

COUNTRY_SELF_CITATION_SQL = "WITH " + RECORDS_CTE + """
SELECT a.country, count(*) AS n_citations, count(*) FILTER (WHERE a.country = b.country) AS n_same_country,
       count(*) FILTER (WHERE a.country = b.country) / count(*) AS same_country_share
FROM citations c JOIN records a ON c.citing = a.patent JOIN records b ON c.cited = b.patent
WHERE a.country IS NOT NULL GROUP BY a.country
"""


def citing_counts(edges: DataFrame) -> DataFrame:
    """Citation rows per citing patent, rows with null cited included: ``(patent, n)``."""
    return edges.groupBy(F.col("citing").alias("patent")).agg(F.count(F.lit(1)).alias("n"))


def cited_counts(edges: DataFrame) -> DataFrame:
    """Citation rows per non-null cited patent: ``(patent, n)``."""
    return (edges.where(F.col("cited").isNotNull())
            .groupBy(F.col("cited").alias("patent")).agg(F.count(F.lit(1)).alias("n")))


def flow_counts(edges: DataFrame, records: DataFrame, attr: str, drop_null: bool) -> DataFrame:
    """Citation rows per (citing grant's attribute, cited grant's attribute), counting only rows
    whose both ends have a grant record. Pre-aggregated per (citing attribute, cited) between the
    two joins, so the hot cited patent reaches the second join as one row per attribute value."""
    ra = records.select(F.col("patent").alias("citing"), F.col(attr).alias("a_attr"))
    rb = records.select(F.col("patent").alias("cited"), F.col(attr).alias("b_attr"))
    if drop_null:
        ra, rb = ra.where(F.col("a_attr").isNotNull()), rb.where(F.col("b_attr").isNotNull())
    first = (edges.where(F.col("cited").isNotNull()).join(ra, "citing")
             .groupBy("a_attr", "cited").agg(F.count(F.lit(1)).alias("n")))
    return first.join(rb, "cited").groupBy("a_attr", "b_attr").agg(F.sum("n").cast("bigint").alias("n_citations"))


def citation_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations per number of years between the cited and the citing grant."""
    flows = flow_counts(citations(spark, data_dir), patent_records(spark, data_dir), "gyear", drop_null=True)
    return (flows.groupBy((F.col("a_attr") - F.col("b_attr")).cast("int").alias("lag_years"))
            .agg(F.sum("n_citations").cast("bigint").alias("n_citations")))


def citations_by_cited_and_citing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations per grant year of the cited and of the citing patent, to study how citations age."""
    flows = flow_counts(citations(spark, data_dir), patent_records(spark, data_dir), "gyear", drop_null=True)
    return flows.select(F.col("b_attr").alias("cited_year"), F.col("a_attr").alias("citing_year"), "n_citations")


def cross_country_citation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations between the citing grant's country and the cited grant's country (null is a value)."""
    flows = flow_counts(citations(spark, data_dir), patent_records(spark, data_dir), "country", drop_null=False)
    return flows.select(F.col("a_attr").alias("citing_country"), F.col("b_attr").alias("cited_country"), "n_citations")


def category_citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations between technology categories of the citing and the cited grant."""
    flows = flow_counts(citations(spark, data_dir), patent_records(spark, data_dir), "cat", drop_null=True)
    return flows.select(F.col("a_attr").alias("citing_cat"), F.col("b_attr").alias("cited_cat"), "n_citations")


def citations_by_grant_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grant year: grants, citations they received and citations per grant."""
    rec = patent_records(spark, data_dir).where(F.col("gyear").isNotNull())
    got = cited_counts(citations(spark, data_dir))
    per = rec.join(got, "patent", "left")
    return (per.groupBy("gyear").agg(F.count(F.lit(1)).alias("n_patents"),
                                     F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_citations"))
            .withColumn("mean_citations", F.col("n_citations") / F.col("n_patents")))


def citations_made_vs_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants whose reported citations made differ from their citation rows."""
    rec = patent_records(spark, data_dir).where(F.col("cmade").isNotNull())
    made = citing_counts(citations(spark, data_dir))
    cmp = rec.join(made, "patent", "left").select(
        "patent", F.col("cmade").cast("bigint").alias("reported"), F.coalesce("n", F.lit(0)).alias("actual"))
    return cmp.where(F.col("reported") != F.col("actual"))


def citations_received_vs_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants whose reported citations received differ from the citation rows naming them."""
    rec = patent_records(spark, data_dir).where(F.col("creceive").isNotNull())
    got = cited_counts(citations(spark, data_dir))
    cmp = rec.join(got, "patent", "left").select(
        "patent", F.col("creceive").cast("bigint").alias("reported"), F.coalesce("n", F.lit(0)).alias("actual"))
    return cmp.where(F.col("reported") != F.col("actual"))


def citations_received_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations received by the grants of each country (null country is a group)."""
    got = cited_counts(citations(spark, data_dir))
    rec = patent_records(spark, data_dir).select("patent", "country")
    return rec.join(got, "patent").groupBy("country").agg(F.sum("n").cast("bigint").alias("n_citations"))


def dangling_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cited patent numbers without a grant record, with their citation counts."""
    got = cited_counts(citations(spark, data_dir))
    rec = patent_records(spark, data_dir).select("patent")
    return got.join(rec, "patent", "left_anti").select(F.col("patent").alias("cited"), F.col("n").alias("n_citations"))


def profile_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = citations(spark, data_dir)
    rec = patent_records(spark, data_dir).select("patent", "country", "gyear")
    made = citing_counts(edges).withColumnRenamed("n", "n_cites")
    got = cited_counts(edges).withColumnRenamed("n", "n_cited_by")
    return (rec.join(made, "patent", "left").join(got, "patent", "left")
            .select("patent", "country", "gyear", F.coalesce("n_cites", F.lit(0)).alias("n_cites"),
                    F.coalesce("n_cited_by", F.lit(0)).alias("n_cited_by")))


def patent_citation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per grant with the citations it makes and receives, written as a table."""
    path = run_path(spark, "patent_citation_profile")
    write_table(profile_frame(spark, data_dir), path)
    return spark.read.parquet(path)


def citation_measures(edges: DataFrame, grants: DataFrame) -> DataFrame:
    """The standard citation measures of every grant, from its citations made and received.

    ``ratiocit`` is the share of citations made that go to a grant with a record. ``original`` and ``general`` are
    1 minus the concentration of linked citations made and received over technology classes. ``bckgtlag`` and
    ``fwdaplag`` are the mean years back to cited and forward to citing grants. A measure without a citation to
    use is null.

    Citations are added up per grant and class of the other side. The most cited grant is joined with its own
    record as one row that way, and its concentration comes from a few hundred classes."""
    edges = edges.where(F.col("cited").isNotNull())

    def per_class(side: str, other: str, year: str, how: str) -> DataFrame:
        far = grants.select(F.col("patent").alias(other), F.lit(1).alias("linked"), "nclass", F.col(year).alias("year"))
        return edges.join(far, other, how).groupBy(F.col(side).alias("patent"), "nclass").agg(
            F.count(F.lit(1)).alias("n"), F.count("linked").alias("linked"), F.sum("year").alias("years"), F.count("year").alias("dated"))

    classed = F.when(F.col("nclass").isNotNull(), F.col("n"))
    mean_year = F.try_divide(F.sum("years"), F.sum("dated"))
    made = per_class("citing", "cited", "gyear", "left").groupBy("patent").agg(
        (F.sum("linked") / F.sum("n")).alias("ratiocit"), stats.diversity(classed).alias("original"), mean_year.alias("cited_year"))
    received = per_class("cited", "citing", "appyear", "inner").groupBy("patent").agg(
        stats.diversity(classed).alias("general"), mean_year.alias("citing_year"))
    return (grants.select("patent", "gyear", "appyear").join(made, "patent", "left").join(received, "patent", "left")
            .select("patent", "ratiocit", "original", "general", (F.col("gyear") - F.col("cited_year")).alias("bckgtlag"),
                    (F.col("citing_year") - F.col("appyear")).alias("fwdaplag")))


def patent_citation_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute originality, generality, citation lags and coverage of every grant, written as a table."""
    edges, path = citations(spark, data_dir), run_path(spark, "patent_citation_measures")
    with bounded_tasks(spark, edges.count()):
        grants = stored(patent_records(spark, data_dir).select("patent", "gyear", "appyear", "nclass"), "grants")
        write_table(citation_measures(edges, grants), path)
    return spark.read.parquet(path)


def relative_citation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each patent is cited compared with those of its grant year and technology category: its
    citations over their mean, and the share of them that is cited less. Both are worked out once for every
    number of citations in a cohort, so a cohort is ranked by a few rows however many patents it has."""
    cohort = ["gyear", "cat"]
    grants = patent_records(spark, data_dir).where("gyear is not null and cat is not null").select("patent", *cohort)
    counted = stored(grants.join(cited_counts(citations(spark, data_dir)), "patent", "left")
                     .select("patent", *cohort, F.coalesce("n", F.lit(0)).alias("n_cited_by")), "cited-grants")
    levels = counted.groupBy(*cohort, "n_cited_by").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*cohort)
    below = whole.orderBy("n_cited_by").rowsBetween(Window.unboundedPreceding, -1)
    size, total = F.sum("n").over(whole), F.sum(F.col("n") * F.col("n_cited_by")).over(whole)
    levels = levels.select(*cohort, "n_cited_by", F.when(total > 0, F.col("n_cited_by") * size / total).alias("impact"),
                           (F.coalesce(F.sum("n").over(below), F.lit(0)) / size).alias("percentile"))
    return counted.join(levels, [*cohort, "n_cited_by"]).select("patent", *cohort, "n_cited_by", "impact", "percentile")


def top_assignees_by_citations(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` assignees whose grants are cited most, ties by the smaller assignee."""
    rec = patent_records(spark, data_dir).where(F.col("assignee").isNotNull()).select("patent", "assignee")
    got = cited_counts(citations(spark, data_dir))
    per = (rec.join(got, "patent", "left").groupBy("assignee")
           .agg(F.count(F.lit(1)).alias("n_patents"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_citations"))
           .where(F.col("n_citations") >= 1))
    ranked = stats.top_k(per, k, [F.col("n_citations").desc(), F.col("assignee").asc()])
    return ranked.select("rank", "assignee", "n_patents", "n_citations")


def assignee_self_citation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assignee: citations its grants make to grants with a record, how many of those go to
    grants of the same assignee, and that share. Citations are aggregated per (citing assignee,
    cited) before the join on ``cited``, so the hot cited patent meets the grant table as one row
    per assignee."""
    edges = citations(spark, data_dir).where(F.col("cited").isNotNull())
    rec = patent_records(spark, data_dir)
    ra = rec.where(F.col("assignee").isNotNull()).select(F.col("patent").alias("citing"), F.col("assignee").alias("a"))
    rb = rec.select(F.col("patent").alias("cited"), F.col("assignee").alias("b"))
    first = edges.join(ra, "citing").groupBy("a", "cited").agg(F.count(F.lit(1)).alias("n"))
    both = first.join(rb, "cited")
    same = F.when(F.col("a") == F.col("b"), F.col("n")).otherwise(0)
    per = both.groupBy("a").agg(F.sum("n").cast("bigint").alias("n_citations"), F.sum(same).cast("bigint").alias("n_self"))
    return per.select(F.col("a").alias("assignee"), "n_citations", "n_self",
                      (F.col("n_self") / F.col("n_citations")).alias("self_share"))


def citation_half_life_by_grant_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grant year of the cited grants: how many grants were cited (by rows whose both ends have
    a grant year), and the median and mean of their citation half-lives. A grant's half-life is the
    smallest lag (citing minus cited grant year) by which it has received at least half of those
    citations. Lags take few distinct values, so per-patent running sums stay short even for the
    most cited patent, and the median per year is read from counts of half-lives."""
    edges = citations(spark, data_dir)
    with bounded_tasks(spark, edges.count()):
        counts = stored(half_lives(lag_counts(edges, patent_records(spark, data_dir))), "half-lives")
    running = Window.partitionBy("gyear").orderBy("half_life").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (counts.withColumn("cum", F.sum("m").over(running))
              .withColumn("n", F.sum("m").over(Window.partitionBy("gyear"))))
    return counts.groupBy("gyear").agg(
        F.first("n").cast("bigint").alias("n_patents"),
        F.min(F.when(F.col("cum") > F.floor(F.col("n") / 2), F.col("half_life"))).cast("int").alias("median_half_life"),
        (F.sum(F.col("half_life") * F.col("m")) / F.sum("m")).alias("mean_half_life"),
    ).select(F.col("gyear").cast("int"), "n_patents", "median_half_life", "mean_half_life")


def half_lives(flows: DataFrame) -> DataFrame:
    """``(gyear, half_life, m)``: how many cited patents of a grant year have each half-life."""
    per_patent = Window.partitionBy("cited").orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (flows.withColumn("cum", F.sum("n").over(per_patent))
              .withColumn("total", F.sum("n").over(Window.partitionBy("cited"))))
    half = (ranked.where(F.col("cum") * 2 >= F.col("total"))
            .groupBy("cited", "gyear").agg(F.min("lag").alias("half_life")))
    return half.groupBy("gyear", "half_life").agg(F.count(F.lit(1)).alias("m"))


def lag_counts(edges: DataFrame, records: DataFrame) -> DataFrame:
    """Citation rows per (cited patent, its grant year, lag in years), both ends with a grant year;
    aggregated per (citing year, cited) before the join on ``cited``."""
    ra = records.where(F.col("gyear").isNotNull()).select(F.col("patent").alias("citing"), F.col("gyear").alias("a"))
    rb = records.where(F.col("gyear").isNotNull()).select(F.col("patent").alias("cited"), F.col("gyear").alias("gyear"))
    first = (edges.where(F.col("cited").isNotNull()).join(ra, "citing")
             .groupBy("a", "cited").agg(F.count(F.lit(1)).alias("n")))
    return (first.join(rb, "cited").select("cited", "gyear", (F.col("a") - F.col("gyear")).alias("lag"), "n")
            .groupBy("cited", "gyear", "lag").agg(F.sum("n").alias("n")))


def country_self_citation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country of the citing grants (non-null): citations made to grants with a record, how many
    go to grants of the same country, and that share; read from the pre-aggregated country flows."""
    flows = flow_counts(citations(spark, data_dir), patent_records(spark, data_dir), "country", drop_null=False)
    same = F.when(F.col("a_attr") == F.col("b_attr"), F.col("n_citations")).otherwise(0)
    per = (flows.where(F.col("a_attr").isNotNull()).groupBy("a_attr")
           .agg(F.sum("n_citations").cast("bigint").alias("n_citations"), F.sum(same).cast("bigint").alias("n_same_country")))
    return per.select(F.col("a_attr").alias("country"), "n_citations", "n_same_country",
                      (F.col("n_same_country") / F.col("n_citations")).alias("same_country_share"))


# Jobs of this module that read the named tables: (spark, data_dir) -> DataFrame.
JOBS = (
    "relative_citation_impact",
    "country_self_citation_share",
    "citation_half_life_by_grant_year",
    "assignee_self_citation_share",
    "category_citation_flows",
    "citation_lag_distribution",
    "citations_by_cited_and_citing_year",
    "citations_by_grant_year",
    "citations_made_vs_reported",
    "citations_received_by_country",
    "citations_received_vs_reported",
    "cross_country_citation_matrix",
    "dangling_citations",
    "patent_citation_measures",
    "patent_citation_profile",
    "top_assignees_by_citations",
)
