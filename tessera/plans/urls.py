"""Access-log jobs over ``url_log``: lines ``HH:mm:ss<TAB>URL`` with many malformed variants.

A line is split at its first tab into key (the time) and value (the URL part). URLs are checked by
syntax only: after trimming they must be non-empty, free of white space, start with ``http://`` or
``https://`` in any case and have a non-empty host. One URL takes about a tenth of all lines; counts
combine map-side and the heavy-hitter job shuffles only bounded summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fields import strip_white_space
from tessera.functions.text import WHITESPACE_DELIMITERS
from tessera.functions.times import is_clock_time
from tessera.functions.urls import host_without_port, is_valid_url, url_problem
from tessera.operators import stats
from tessera.operators.sketches import misra_gries
from tessera.operators.text import tokenize
from tessera.plans.common import table
from tessera.session import run_path
from tessera.sources.sinks import write_table
from tessera.sources.text import split_key_value

# DuckDB forms: split at the first tab, trim, validate and classify.
_KV = """
kv AS (
  SELECT file, line_no, value AS line, strpos(value, chr(9)) > 0 AS has_tab,
         CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) ELSE value END AS key,
         CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) ELSE '' END AS val
  FROM url_log),
u AS (SELECT *, regexp_replace(val, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS url FROM kv),
c AS (
  SELECT *, CASE WHEN url = '' THEN 'empty_url'
                 WHEN regexp_matches(url, '[ \\t\\n\\x0B\\f\\r]') THEN 'white_space'
                 WHEN strpos(url, '://') = 0 THEN 'no_scheme'
                 WHEN lower(split_part(url, '://', 1)) NOT IN ('http', 'https') THEN 'bad_scheme'
                 WHEN regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*') = '' THEN 'no_host'
            END AS problem
  FROM u)
"""

URL_LOG_KEY_VALUE_SQL = f"WITH {_KV} SELECT file, line_no, key, val AS value FROM kv"

URL_HITS_SQL = f"""
WITH {_KV}
SELECT tok AS url, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(val, '[^ \\t\\n\\r\\f]+')) AS tok FROM kv) GROUP BY tok
"""

VALIDATED_URL_HITS_SQL = f"""
WITH {_KV}
SELECT url, count(*) AS n FROM c WHERE has_tab AND problem IS NULL GROUP BY url
"""

URL_HITS_BY_HOST_SQL = f"""
WITH {_KV}
SELECT lower(regexp_replace(regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*'), ':[0-9]*$', '')) AS host,
       count(*) AS n
FROM c WHERE has_tab AND problem IS NULL GROUP BY 1
"""

URL_HITS_PER_HOUR_SQL = f"""
WITH {_KV}
SELECT CAST(substr(key, 1, 2) AS INTEGER) AS hour, count(*) AS n_lines FROM kv
WHERE regexp_full_match(key, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') GROUP BY 1
"""

URL_LOG_AUDIT_SQL = f"""
WITH {_KV},
classed AS (
  SELECT CASE WHEN NOT has_tab THEN 'no_tab'
              WHEN NOT regexp_full_match(key, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
              WHEN problem IS NOT NULL THEN problem ELSE 'valid' END AS class FROM c),
classes AS (SELECT unnest(['no_tab', 'bad_time', 'empty_url', 'white_space', 'no_scheme', 'bad_scheme',
                           'no_host', 'valid']) AS class)
SELECT classes.class, count(classed.class) AS n_lines FROM classes LEFT JOIN classed ON classes.class = classed.class
GROUP BY classes.class
"""

URL_PROBLEMS_PER_HOUR_SQL = f"""
WITH {_KV}
SELECT CAST(substr(key, 1, 2) AS INTEGER) AS hour, coalesce(problem, 'valid') AS class, count(*) AS n_lines FROM c
WHERE has_tab AND regexp_full_match(key, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') GROUP BY 1, 2
"""

AUDIT_CLASSES = ["no_tab", "bad_time", "empty_url", "white_space", "no_scheme", "bad_scheme", "no_host", "valid"]
HEAVY_HITTER_COUNTERS = 2000


def url_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "url_log")


def key_value(lines: DataFrame) -> DataFrame:
    """Lines with ``has_tab``, ``key`` (text before the first tab) and ``val`` (text after it)."""
    return split_key_value(lines, "value", "\t", "key", "val").withColumn("has_tab", F.col("value").contains("\t"))


def checked_urls(lines: DataFrame) -> DataFrame:
    """Key/value lines with the trimmed ``url`` and the ``reason`` a line is not counted (null if valid)."""
    kv = key_value(lines).withColumn("url", strip_white_space("val"))
    reason = F.when(~F.col("has_tab"), F.lit("no_tab")).otherwise(url_problem(F.col("url")))
    return kv.withColumn("reason", reason)


def url_log_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access-log line split at its first tab, nothing trimmed."""
    return key_value(url_log(spark, data_dir)).select("file", "line_no", "key", F.col("val").alias("value"))


def url_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every white-space-separated token of the URL part, unvalidated."""
    kv = key_value(url_log(spark, data_dir))
    return tokenize(kv, "val", WHITESPACE_DELIMITERS, out="url").groupBy("url").agg(F.count(F.lit(1)).alias("n"))


def validated_hits(lines: DataFrame, quarantine_path: str | None = None, policy: str = "drop") -> DataFrame:
    """Hits per valid trimmed URL. Under ``drop`` the rejected lines are written with their reason to
    ``quarantine_path``; under ``fail`` the first invalid line stops the job with an error."""
    checked = checked_urls(lines)
    if policy == "fail":
        guarded = checked.withColumn("_guard", F.when(F.col("reason").isNotNull(), F.raise_error(
            F.concat(F.lit("invalid access-log line "), F.col("file"), F.lit(":"), F.col("line_no").cast("string"),
                     F.lit(" ("), F.col("reason"), F.lit(")")))))
        valid = guarded.where(F.col("_guard").isNull())
    elif policy == "drop":
        if quarantine_path:
            write_table(checked.where(F.col("reason").isNotNull()).select("file", "line_no", "value", "reason"),
                        quarantine_path)
        valid = checked.where(F.col("has_tab") & is_valid_url("url"))
    else:
        raise ValueError(f"unknown policy {policy!r}; use 'drop' or 'fail'")
    return valid.groupBy("url").agg(F.count(F.lit(1)).alias("n"))


def validated_url_hits(spark: SparkSession, data_dir: str, policy: str = "drop") -> DataFrame:
    """Hits per valid URL, invalid lines quarantined (drop policy) or failing the job (fail policy)."""
    return validated_hits(url_log(spark, data_dir), run_path(spark, "validated_url_hits") + "/quarantine", policy)


def url_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per problem class, every class present, from one global aggregate."""
    checked = checked_urls(url_log(spark, data_dir))
    cls = (F.when(~F.col("has_tab"), F.lit("no_tab"))
           .when(~is_clock_time("key"), F.lit("bad_time"))
           .otherwise(F.coalesce(url_problem(F.col("url")), F.lit("valid"))))
    return stats.class_counts(checked.select(cls.alias("class")), "class", AUDIT_CLASSES, "n_lines")


def url_hits_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per lower-cased host (port removed) over valid URLs."""
    valid = checked_urls(url_log(spark, data_dir)).where(F.col("reason").isNull())
    return stats.count_by(valid.select(host_without_port("url").alias("host")), "host", "n")


def url_hits_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per hour of the day over lines with a well-formed time."""
    kv = key_value(url_log(spark, data_dir)).where(is_clock_time("key"))
    return stats.count_by(kv.select(F.substring("key", 1, 2).cast("int").alias("hour")), "hour", "n_lines")


def heavy_hitter_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs taking at least about 1% of valid lines, with counts low by at most V / 2001 (V the
    valid lines) from Misra-Gries summaries of 2,000 counters per task; a URL is listed when its
    estimate reaches 0.75% of V, which keeps all above 1% and none below 0.5%. V is counted in
    the same pass as the summaries, so the log is read once."""
    valid = checked_urls(url_log(spark, data_dir)).where(F.col("reason").isNull()).select("url")
    summary = misra_gries(valid, "url", HEAVY_HITTER_COUNTERS, with_total=True).persist()
    total_row = summary.where(F.col("url").isNull()).first()
    total = total_row["n_approx"] if total_row else 0
    return summary.where(F.col("url").isNotNull() & (F.col("n_approx") >= F.lit(0.0075 * total))) \
        .select("url", "n_approx")

def url_problems_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log lines with a well-formed time, per hour of the day and URL class (a problem class
    or ``valid``), to show when broken links are requested."""
    checked = checked_urls(url_log(spark, data_dir)).where(F.col("has_tab") & is_clock_time("key"))
    cls = F.coalesce(url_problem(F.col("url")), F.lit("valid"))
    return stats.count_by(checked.select(F.substring("key", 1, 2).cast("int").alias("hour"), cls.alias("class")),
                          ["hour", "class"], "n_lines")


# Jobs of this module that read the named tables: (spark, data_dir) -> DataFrame.
JOBS = (
    "url_problems_per_hour",
    "heavy_hitter_urls_approx",
    "url_hits",
    "url_hits_by_host",
    "url_hits_per_hour",
    "url_log_audit",
    "url_log_key_value",
    "validated_url_hits",
)
