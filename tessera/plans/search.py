"""Search-log jobs over ``search_log`` (user, time, query), fields as loaded from tab-separated text.

Times are ``yyMMddHHmmss`` in UTC. One automated user issues about 8% of rows and term frequencies
are heavy-tailed, so per-user and per-term counts rely on map-side partial aggregation, and distinct
counts are planned as two aggregations whose first is keyed by the (group, value) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import QUERY_DELIMITERS, WORD_DELIMITERS, tokens
from tessera.functions.times import hour_start, parse_compact_utc, utc_date
from tessera.operators import graph, stats
from tessera.operators.custom import map_column
from tessera.operators.sequences import next_steps
from tessera.operators.sketches import approx_distinct_by, misra_gries
from tessera.operators.text import rows_with_all_words, tokenize
from tessera.plans.common import table, write_tsv_and_read
from tessera.session import run_path
from tessera.sources.sinks import stored, write_table
from tessera.sources.text import read_delimited

_TS = ("CASE WHEN regexp_full_match(time, '[0-9]{12}') THEN "
       "try_strptime('20' || time, '%Y%m%d%H%M%S') END")

SEARCH_LOG_LOAD_SQL = f"""
SELECT "user", CAST({_TS} AS TIMESTAMP) AS ts, query FROM (SELECT DISTINCT "user", time, query FROM search_log)
"""

SEARCHES_PER_USER_SQL = 'SELECT "user", count(*) AS n FROM search_log GROUP BY "user"'

SEARCHES_PER_USER_HISTOGRAM_SQL = f"""
SELECT n AS n_searches, count(*) AS n_users FROM ({SEARCHES_PER_USER_SQL}) GROUP BY n
"""

SEARCHES_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_searches, count(DISTINCT "user") AS n_users
FROM (SELECT "user", {_TS} AS ts FROM search_log) WHERE ts IS NOT NULL GROUP BY 1
"""

SEARCH_SESSIONS_SQL = f"""
WITH rows AS (SELECT DISTINCT "user", {_TS} AS ts FROM search_log),
gaps AS (SELECT "user", ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts) AS gap FROM rows WHERE ts IS NOT NULL)
SELECT "user", count(*) FILTER (gap IS NULL OR gap >= INTERVAL 30 MINUTE) AS n_sessions FROM gaps GROUP BY "user"
"""

NEXT_QUERIES_SQL = f"""
WITH rows AS (SELECT DISTINCT "user", {_TS} AS ts,
                array_to_string(regexp_extract_all(lower(query), '[^ \\t\\n\\r\\f\\v]+'), ' ') AS text FROM search_log),
steps AS (SELECT "user", text AS query, ts, lead(text) OVER w AS next_query, lead(ts) OVER w AS next_ts
          FROM rows WHERE ts IS NOT NULL AND text <> '' WINDOW w AS (PARTITION BY "user" ORDER BY ts, text COLLATE "binary"))
SELECT query, next_query, count(*) AS n_steps, count(DISTINCT "user") AS n_users
FROM steps WHERE next_ts - ts < INTERVAL 30 MINUTE AND next_query <> query GROUP BY query, next_query
"""

SESSION_PAUSE_SECONDS = 30 * 60
SEARCH_PREVIEW_SIZE = 4


def search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "search_log")


def typed_searches(log: DataFrame) -> DataFrame:
    """Distinct rows of the log with the time parsed as a UTC timestamp (null when invalid)."""
    return log.dropDuplicates(["user", "time", "query"]).select("user", parse_compact_utc("time").alias("ts"), "query")


def search_log_from_text(spark: SparkSession, paths: str | list[str], out_path: str) -> DataFrame:
    """Load tab-separated search-log files (user, time, query; absent fields null, quotes kept),
    type and de-duplicate them, and write the typed table to ``out_path``."""
    log = read_delimited(spark, paths, ["user", "time", "query"], sep="\t")
    write_table(typed_searches(log), out_path)
    return spark.read.parquet(out_path)


def search_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated search table, written as parquet and read back."""
    path = run_path(spark, "search_log_load")
    write_table(typed_searches(search_log(spark, data_dir)), path)
    return spark.read.parquet(path)


def search_log_preview(spark: SparkSession, data_dir: str, size: int = SEARCH_PREVIEW_SIZE) -> DataFrame:
    """A few rows of the log, unchanged, printed for the user and returned."""
    shown = search_log(spark, data_dir).limit(size)
    shown.show(size, truncate=False)
    return shown


def searches_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per user, written as ``user<TAB>count`` lines sorted by user."""
    counts = stats.count_by(search_log(spark, data_dir), "user", "n")
    return write_tsv_and_read(counts, "searches_per_user", ["user", "n"], ["string", "bigint"], sort_by=["user"])


def searches_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users made each number of searches."""
    counts = stats.count_by(search_log(spark, data_dir), "user", "n_searches")
    return graph.degree_histogram(counts, "n_searches", "n_users")


def search_sessions_per_user(spark: SparkSession, data_dir: str, pause: int = SESSION_PAUSE_SECONDS) -> DataFrame:
    """Search sessions per user; a session ends when the user makes no search for ``pause`` seconds.

    Rows are first reduced to the earliest and latest time per user and stretch of ``pause`` seconds. No
    pause fits inside a stretch, so only its earliest search can start a session, and a very active user
    reaches the window as one row per stretch."""
    times = search_log(spark, data_dir).select("user", parse_compact_utc("time").cast("bigint").alias("t")).where("t is not null")
    stretches = (times.groupBy("user", F.floor(F.col("t") / pause).alias("stretch"))
                 .agg(F.min("t").alias("first"), F.max("t").alias("last")))
    before = F.lag("last").over(Window.partitionBy("user").orderBy("stretch"))
    starts = stretches.select("user", (before.isNull() | (F.col("first") - before >= pause)).alias("starts"))
    return starts.groupBy("user").agg(F.count_if("starts").alias("n_sessions"))


def next_search_queries(spark: SparkSession, data_dir: str, pause: int = SESSION_PAUSE_SECONDS) -> DataFrame:
    """What users search for next: how often one query directly follows another within ``pause`` seconds,
    and how many users did so. Queries are compared by their lower-cased terms; repeating a query is no step."""
    log = search_log(spark, data_dir).select(
        "user", parse_compact_utc("time").cast("bigint").alias("t"),
        F.array_join(tokens(F.lower("query"), QUERY_DELIMITERS), " ").alias("query"))
    steps = next_steps(log.where("t is not null and query != ''"), "user", "t", "query", pause).where("query != next_query")
    # First per user, so that neither a frequent step nor a very active user meets one task as single rows.
    per_user = steps.groupBy("query", "next_query", "user").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("query", "next_query").agg(F.sum("n").alias("n_steps"), F.count(F.lit(1)).alias("n_users"))


def searches_answered_by_speeches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each query is asked, and how many speech lines, in how many files, hold all its words.
    Queries are compared by their lower-cased words; those that no line answers stay, with zeros."""
    text = F.array_join(F.transform(tokens("query", WORD_DELIMITERS), F.lower), " ")
    asked = stored(search_log(spark, data_dir).select(text.alias("query")).where("query <> ''")
                   .groupBy("query").agg(F.count(F.lit(1)).alias("n_searches"))
                   .withColumn("words", F.array_sort(F.array_distinct(F.split("query", " ")))), "asked-queries")
    answers = rows_with_all_words(table(spark, data_dir, "prose_lines"), "file", "value", asked)
    return asked.join(answers, "words", "left").select(
        "query", "n_searches", F.coalesce("n_rows", F.lit(0)).alias("n_lines"), F.coalesce("n_documents", F.lit(0)).alias("n_files"))


def search_terms(log: DataFrame) -> DataFrame:
    """One row per term occurrence: lower-cased (full Unicode rules) runs of non-white-space."""
    lowered = log.select("user", F.lower(F.col("query")).alias("q"))
    return tokenize(lowered, "q", QUERY_DELIMITERS, out="term", keep=["user"])


def search_terms_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased search term."""
    return search_terms(search_log(spark, data_dir)).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def users_per_search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per lower-cased term."""
    return stats.distinct_count_by(search_terms(search_log(spark, data_dir)), "term", "user", "n_users")


def searches_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and distinct users per UTC hour."""
    rows = search_log(spark, data_dir).select("user", parse_compact_utc("time").alias("ts")).where(F.col("ts").isNotNull())
    hours = rows.select("user", hour_start("ts").alias("hour_start"))
    n = stats.count_by(hours, "hour_start", "n_searches")
    users = stats.distinct_count_by(hours, "hour_start", "user", "n_users")
    return n.join(users, "hour_start").select("hour_start", "n_searches", "n_users")


def distinct_users_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per UTC day: one HyperLogLog++ sketch per day (few, large groups),
    merged across tasks, with 1% relative standard error."""
    rows = search_log(spark, data_dir).select("user", parse_compact_utc("time").alias("ts")).where(F.col("ts").isNotNull())
    days = rows.select("user", utc_date("ts").alias("day"))
    return approx_distinct_by(days, "day", "user", rsd=0.01, out="n_users_approx")


TOP_TERMS = 20
TOP_TERMS_COUNTERS = 5000


def search_terms_top_approx(spark: SparkSession, data_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """Approximate ``k`` most frequent terms from Misra-Gries summaries with 5,000 counters per
    task: counts are low by at most 1/5001 of all term occurrences, and only the summaries shuffle."""
    summary = misra_gries(search_terms(search_log(spark, data_dir)).select("term"), "term", TOP_TERMS_COUNTERS)
    ranked = stats.top_k(summary, k, [F.col("n_approx").desc(), F.col("term").asc()])
    return ranked.select("rank", "term", "n_approx")


def upper_case_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query upper-cased by a scalar user function (declared string in, string out) that gives
    null on null input or failure; Python's ``str.upper`` applies the full Unicode mapping."""
    log = search_log(spark, data_dir)
    out = map_column(log, "query", str.upper, T.StringType(), out="query_upper")
    return out.select("user", "time", "query_upper")


# Jobs of this module that read the named tables: (spark, data_dir) -> DataFrame.
JOBS = (
    "next_search_queries",
    "searches_answered_by_speeches",
    "distinct_users_per_day_approx",
    "search_log_load",
    "search_log_preview",
    "search_sessions_per_user",
    "search_terms_count",
    "search_terms_top_approx",
    "searches_per_hour",
    "searches_per_user",
    "searches_per_user_histogram",
    "upper_case_queries",
    "users_per_search_term",
)
