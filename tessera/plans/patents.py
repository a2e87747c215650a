"""Patent grant jobs over ``patent_lines``: raw comma-separated grant lines with 23 fields.

Lines are split literally at commas (quotes stay, empty pieces stay, absent fields are null) and the
header line, whose field 0 is ``"PATENT"`` in quotes, is skipped. Two families of jobs follow:
field-level jobs that work on the raw pieces exactly as written, and record-level jobs that use the
typed, de-duplicated grant table built by :func:`patent_records`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.fields import (decimal_to_double, digits_to_int, digits_to_long, drop_first_last, empty_as_null,
                                      field, is_ascii_digits, is_decimal_number, split_fields, strip_white_space,
                                      unquote_pair)
from tessera.operators import stats
from tessera.operators.custom import reduce_groups
from tessera.operators.records import field_class
from tessera.operators.sketches import approx_quantiles_by
from tessera.plans.common import dataset_place, table, write_tsv_and_read
from tessera.session import run_path
from tessera.sources.snapshots import publish
from tessera.sources.sinks import read_back_lines, write_named_outputs, write_partitioned, write_table

HEADER_FIELD0 = '"PATENT"'
N_FIELDS = 23

# Record columns in field order: name, zero-based field index, kind.
RECORD_FIELDS = [
    ("patent", 0, "long"), ("gyear", 1, "int"), ("gdate", 2, "date"), ("appyear", 3, "int"),
    ("country", 4, "text"), ("postate", 5, "text"), ("assignee", 6, "long"), ("asscode", 7, "int"),
    ("claims", 8, "int"), ("nclass", 9, "int"), ("cat", 10, "int"), ("subcat", 11, "int"),
    ("cmade", 12, "int"), ("creceive", 13, "int"), ("ratiocit", 14, "double"), ("general", 15, "double"),
    ("original", 16, "double"), ("fwdaplag", 17, "double"), ("bckgtlag", 18, "double"),
    ("selfctub", 19, "double"), ("selfctlb", 20, "double"), ("secdupbd", 21, "double"), ("secdlwbd", 22, "double"),
]

# DuckDB form of the record parsing, shared by the record-level oracle queries.
RECORDS_CTE = """
lines AS (
  SELECT file, line_no, value, string_split(value, ',') AS f FROM patent_lines
  WHERE coalesce(string_split(value, ',')[1], '') <> '"PATENT"'),
trimmed AS (
  SELECT file, line_no, len(f) AS n, list_transform(f, lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS t
  FROM lines),
valid AS (
  SELECT *, row_number() OVER (PARTITION BY CAST(t[1] AS BIGINT) ORDER BY file DESC, line_no DESC) AS rn
  FROM trimmed WHERE n = 23 AND regexp_full_match(t[1], '[0-9]+')),
records AS (
  SELECT CAST(t[1] AS BIGINT) AS patent,
    CASE WHEN regexp_full_match(t[2], '[0-9]+') THEN CAST(t[2] AS INTEGER) END AS gyear,
    CASE WHEN regexp_full_match(t[3], '[0-9]+') THEN DATE '1960-01-01' + CAST(t[3] AS INTEGER) END AS gdate,
    CASE WHEN regexp_full_match(t[4], '[0-9]+') THEN CAST(t[4] AS INTEGER) END AS appyear,
    nullif(CASE WHEN length(t[5]) >= 2 AND starts_with(t[5], '"') AND ends_with(t[5], '"')
           THEN substr(t[5], 2, length(t[5]) - 2) ELSE t[5] END, '') AS country,
    nullif(CASE WHEN length(t[6]) >= 2 AND starts_with(t[6], '"') AND ends_with(t[6], '"')
           THEN substr(t[6], 2, length(t[6]) - 2) ELSE t[6] END, '') AS postate,
    CASE WHEN regexp_full_match(t[7], '[0-9]+') THEN CAST(t[7] AS BIGINT) END AS assignee,
    CASE WHEN regexp_full_match(t[8], '[0-9]+') THEN CAST(t[8] AS INTEGER) END AS asscode,
    CASE WHEN regexp_full_match(t[9], '[0-9]+') THEN CAST(t[9] AS INTEGER) END AS claims,
    CASE WHEN regexp_full_match(t[10], '[0-9]+') THEN CAST(t[10] AS INTEGER) END AS nclass,
    CASE WHEN regexp_full_match(t[11], '[0-9]+') THEN CAST(t[11] AS INTEGER) END AS cat,
    CASE WHEN regexp_full_match(t[12], '[0-9]+') THEN CAST(t[12] AS INTEGER) END AS subcat,
    CASE WHEN regexp_full_match(t[13], '[0-9]+') THEN CAST(t[13] AS INTEGER) END AS cmade,
    CASE WHEN regexp_full_match(t[14], '[0-9]+') THEN CAST(t[14] AS INTEGER) END AS creceive,
    CASE WHEN regexp_full_match(t[15], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(t[15] AS DOUBLE) END AS ratiocit,
    CASE WHEN regexp_full_match(t[16], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(t[16] AS DOUBLE) END AS general,
    CASE WHEN regexp_full_match(t[17], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(t[17] AS DOUBLE) END AS original,
    CASE WHEN regexp_full_match(t[18], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(t[18] AS DOUBLE) END AS fwdaplag,
    CASE WHEN regexp_full_match(t[19], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(t[19] AS DOUBLE) END AS bckgtlag,
    CASE WHEN regexp_full_match(t[20], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(t[20] AS DOUBLE) END AS selfctub,
    CASE WHEN regexp_full_match(t[21], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(t[21] AS DOUBLE) END AS selfctlb,
    CASE WHEN regexp_full_match(t[22], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(t[22] AS DOUBLE) END AS secdupbd,
    CASE WHEN regexp_full_match(t[23], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(t[23] AS DOUBLE) END AS secdlwbd
  FROM valid WHERE rn = 1)
"""

PATENT_RECORDS_SQL = "WITH " + RECORDS_CTE + " SELECT * FROM records"

# DuckDB form of the raw field view: every non-header line with its pieces (1-based list).
FIELDS_CTE = """
lines AS (
  SELECT file, line_no, value, string_split(value, ',') AS f FROM patent_lines
  WHERE coalesce(string_split(value, ',')[1], '') <> '"PATENT"')
"""

_DECIMAL_RE = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'"
_TRIM_F9 = "regexp_replace(f[9], '^\\s+|\\s+$', '', 'g')"

AVERAGE_CLAIMS_SQL = f"""
WITH {FIELDS_CTE}
SELECT f[5] AS country, avg(CAST({_TRIM_F9} AS DOUBLE)) AS mean_claims FROM lines
WHERE f[9] IS NOT NULL AND f[9] <> '' AND NOT starts_with(f[9], '"') AND regexp_full_match({_TRIM_F9}, {_DECIMAL_RE})
GROUP BY f[5]
"""

AVERAGE_CLAIMS_PARTIALS_SQL = f"""
WITH {FIELDS_CTE}
SELECT f[5] AS country, sum(CAST({_TRIM_F9} AS DOUBLE)) AS claims_sum, count(*) AS n_lines,
       avg(CAST({_TRIM_F9} AS DOUBLE)) AS mean_claims FROM lines
WHERE f[9] IS NOT NULL AND f[9] <> '' AND NOT starts_with(f[9], '"') AND regexp_full_match({_TRIM_F9}, {_DECIMAL_RE})
GROUP BY f[5]
"""

CLAIMS_BY_CATEGORY_SQL = f"""
WITH {FIELDS_CTE}
SELECT f[11] AS cat, avg(CAST({_TRIM_F9} AS DOUBLE)) AS mean_claims FROM lines
WHERE f[9] IS NOT NULL AND f[9] <> '' AND NOT starts_with(f[9], '"') AND regexp_full_match({_TRIM_F9}, {_DECIMAL_RE})
GROUP BY f[11]
"""

AVERAGE_CLAIMS_DIGITS_SQL = f"""
WITH {FIELDS_CTE}
SELECT CASE WHEN length(f[5]) >= 3 THEN substr(f[5], 2, length(f[5]) - 2) ELSE '' END AS country,
       avg(CAST(f[9] AS DOUBLE)) AS mean_claims
FROM lines WHERE regexp_full_match(f[9], '[0-9]+') GROUP BY 1
"""

CLAIMS_MAX_SQL = f"""
WITH {FIELDS_CTE}
SELECT coalesce(max(CAST(f[9] AS BIGINT)), 0) AS max_claims FROM lines WHERE regexp_full_match(f[9], '[0-9]+')
"""

PATENTS_PER_COUNTRY_SQL = f"""
WITH {FIELDS_CTE}
SELECT f[5] AS country, count(*) AS n_patents FROM lines WHERE f[5] IS NOT NULL GROUP BY f[5]
"""

DISTINCT_ASSIGNEES_SQL = f"""
WITH {FIELDS_CTE}
SELECT f[5] AS country, count(DISTINCT f[7]) AS n_distinct FROM lines WHERE f[7] IS NOT NULL GROUP BY f[5]
"""

GRANT_YEAR_HISTOGRAM_SQL = f"""
WITH {FIELDS_CTE},
freq AS (SELECT f[5] AS country, f[2] AS v, count(*) AS c FROM lines
         WHERE f[5] IS NOT NULL AND f[2] IS NOT NULL GROUP BY 1, 2)
SELECT country, count(*) AS n_values, min(c) AS min_freq,
       list_sort(list(c))[count(*) // 2 + 1] AS median_freq, max(c) AS max_freq,
       avg(c) AS mean_freq, stddev_pop(c) AS stddev_freq
FROM freq GROUP BY country
"""

CLAIMS_AUDIT_SQL = f"""
WITH {FIELDS_CTE},
classed AS (SELECT CASE WHEN f[9] IS NULL OR f[9] = '' THEN 'MISSING'
                        WHEN starts_with(f[9], '"') THEN 'QUOTED' ELSE 'VALID' END AS class FROM lines),
classes AS (SELECT unnest(['MISSING', 'QUOTED', 'VALID']) AS class)
SELECT classes.class, count(classed.class) AS n_lines
FROM classes LEFT JOIN classed ON classes.class = classed.class GROUP BY classes.class
"""

PATENTS_PER_COUNTRY_YEAR_SQL = "WITH " + RECORDS_CTE + """
SELECT country, gyear, count(*) AS n_patents FROM records GROUP BY country, gyear
"""

GRANT_LAG_SQL = "WITH " + RECORDS_CTE + """
SELECT country, count(*) AS n_patents, avg(gyear - appyear) AS mean_lag
FROM records WHERE gyear IS NOT NULL AND appyear IS NOT NULL GROUP BY country
"""

_UNQUOTE_F5 = """CASE WHEN length(f[5]) >= 2 AND starts_with(f[5], '"') AND ends_with(f[5], '"')
                      THEN substr(f[5], 2, length(f[5]) - 2) ELSE f[5] END"""

COUNTRY_FOLDERS_SQL = f"""
WITH {FIELDS_CTE}
SELECT nullif(coalesce({_UNQUOTE_F5}, ''), '') AS country_code, value FROM lines
"""

NAMED_OUTPUTS_SQL = f"""
WITH {FIELDS_CTE}
SELECT 'chrono' AS output, concat_ws(',', coalesce(f[1], ''), coalesce(f[2], ''), coalesce(f[3], '')) AS line FROM lines
UNION ALL
SELECT 'geo' AS output, concat_ws(',', coalesce(f[1], ''), coalesce(f[5], ''), coalesce(f[6], '')) AS line FROM lines
"""

CLAIMS_BY_COUNTRY_CATEGORY_SQL = "WITH " + RECORDS_CTE + """
SELECT country, cat, count(*) AS n_patents, avg(claims) AS mean_claims
FROM records WHERE claims IS NOT NULL GROUP BY country, cat
"""


# ---------------------------------------------------------------------------------------------
# Raw fields


def grant_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "patent_lines")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the literal comma pieces ``f`` of each line and drop the header line."""
    f = split_fields("value", ",")
    return lines.withColumn("f", f).where(F.coalesce(field("f", 0), F.lit("")) != HEADER_FIELD0)


def f(i: int) -> Column:
    return field("f", i)


def claims_number(raw: Column) -> Column:
    """A claims field that is present, non-empty, unquoted and a decimal number after trimming."""
    trimmed = strip_white_space(raw)
    counted = raw.isNotNull() & (raw != "") & ~raw.startswith('"') & is_decimal_number(trimmed)
    return F.when(counted, trimmed.try_cast("double"))


# ---------------------------------------------------------------------------------------------
# Typed grant records


def parse_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed grant table (one row per patent) and the quarantine of invalid lines.

    A line is valid with exactly 23 fields and an all-digit patent number (after trimming). When a
    patent has several valid lines, the one with the greatest (file, line_no) wins: a ``max_by``
    aggregation keyed by the patent number, combined map-side, so copies never meet as raw rows."""
    fielded = with_fields(lines).withColumn("t", F.transform("f", lambda x: strip_white_space(x)))
    n = F.size("t")
    reason = (F.when(n != N_FIELDS, F.lit("wrong_field_count"))
              .when(~is_ascii_digits(F.get("t", 0)) | F.get("t", 0).try_cast("bigint").isNull(),
                    F.lit("bad_patent_number")))
    tagged = fielded.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull()).select("file", "line_no", "value", "reason")
    valid = tagged.where(F.col("reason").isNull()).withColumn("patent", F.get("t", 0).cast("bigint"))
    # One max_by of the trimmed fields per patent, ordered by (file, line_no); fields are typed after
    # the copies are resolved. Measured faster than typing first or one max_by per column, which
    # carries the ordering once per column.
    latest = valid.groupBy("patent").agg(F.max_by("t", F.struct("file", "line_no")).alias("t"))
    return latest.select(*[_typed_field(name, i, kind) for name, i, kind in RECORD_FIELDS]), quarantine


def _typed_field(name: str, i: int, kind: str) -> Column:
    raw = F.get("t", i)
    if name == "patent":
        return raw.cast("bigint").alias(name)
    if kind == "long":
        return digits_to_long(raw).alias(name)
    if kind == "int":
        return digits_to_int(raw).alias(name)
    if kind == "date":
        return F.when(is_ascii_digits(raw), F.date_add(F.lit("1960-01-01").cast("date"), raw.try_cast("int"))).alias(name)
    if kind == "text":
        return empty_as_null(unquote_pair(raw)).alias(name)
    return decimal_to_double(raw).alias(name)


def patent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed grant table, computed lazily from the grant lines."""
    return parse_records(grant_lines(spark, data_dir))[0]


def patent_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the grant lines into the typed grant table and a quarantine of invalid lines
    (file, line_no, value, reason). Both replace those of the run before, together; the grants are returned."""
    records, quarantine = parse_records(grant_lines(spark, data_dir))

    def write(path: str) -> None:
        write_table(quarantine, f"{path}/quarantine")
        write_table(records, f"{path}/grants")

    return spark.read.parquet(publish(spark, dataset_place(spark, "patent_records_load", data_dir), write) + "/grants")


# ---------------------------------------------------------------------------------------------
# Field-level jobs


def patents_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant lines per country field exactly as written (quotes kept)."""
    lines = with_fields(grant_lines(spark, data_dir)).where(f(4).isNotNull())
    return stats.count_by(lines.select(f(4).alias("country")), "country", "n_patents")


def distinct_assignees_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct assignee field values (empty included) per country field value."""
    lines = with_fields(grant_lines(spark, data_dir)).where(f(6).isNotNull())
    return stats.distinct_count_by(lines.select(f(4).alias("country"), f(6).alias("assignee")),
                                   "country", "assignee", "n_distinct")


def grant_year_histogram_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country field, summary statistics of the number of grant lines in each grant year."""
    lines = with_fields(grant_lines(spark, data_dir)).where(f(4).isNotNull() & f(1).isNotNull())
    hist = stats.value_histogram(lines.select(f(4).alias("country"), f(1).alias("gyear")), "country", "gyear")
    return hist.select("country", "n_values", "min_freq", "median_freq", "max_freq", "mean_freq", "stddev_freq")


def claims_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest all-digit claims field over all grant lines, or 0."""
    lines = with_fields(grant_lines(spark, data_dir)).where(is_ascii_digits(f(8)))
    return stats.max_of(lines, f(8).try_cast("bigint"), "max_claims")


def _claims_pairs(spark: SparkSession, data_dir: str, key_field: int, key_name: str) -> DataFrame:
    lines = with_fields(grant_lines(spark, data_dir))
    return lines.select(f(key_field).alias(key_name), claims_number(f(8)).alias("claims")) \
        .where(F.col("claims").isNotNull())


def average_claims_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean claims per country field (quotes kept), skipping missing, quoted and non-numeric claims;
    written as ``country<TAB>mean`` lines and read back."""
    means = stats.average_by(_claims_pairs(spark, data_dir, 4, "country"), "country", "claims", "mean_claims")
    return write_tsv_and_read(means, "average_claims_by_country", ["country", "mean_claims"], ["string", "double"],
                              free_key=True, line=F.concat_ws("\t", F.coalesce(F.col("country"), F.lit("")),
                                               F.col("mean_claims").cast("string")))


def claims_by_technology_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean claims per technology category field value (field 10 as written)."""
    return stats.average_by(_claims_pairs(spark, data_dir, 10, "cat"), "cat", "claims", "mean_claims")


def average_claims_by_country_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same means through stored partials: one ``(country, sum, n)`` partial per input file,
    written as a table partitioned by batch, then merged by adding partials per country."""
    lines = with_fields(grant_lines(spark, data_dir))
    pairs = lines.select(F.col("file").alias("batch"), f(4).alias("country"),
                         claims_number(f(8)).alias("claims")).where(F.col("claims").isNotNull())
    partials = (pairs.groupBy("batch", "country")
                .agg(F.sum("claims").alias("sum"), F.count(F.lit(1)).alias("n")))
    path = run_path(spark, "average_claims_by_country_partials") + "/partials"
    batch_id = F.regexp_replace(F.col("batch"), "[^A-Za-z0-9._-]", "_")
    partials = partials.withColumn("batch", batch_id)
    write_table(partials, path, partition_by=["batch"])
    stored = spark.read.schema(partials.schema).parquet(path)
    merged = stats.merge_averages(stored.select("country", "sum", "n"), key="country")
    return merged.select("country", F.col("sum").alias("claims_sum"), F.col("n").alias("n_lines"),
                         F.col("mean").alias("mean_claims"))


def _digit_claims_by_stripped_country(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = with_fields(grant_lines(spark, data_dir)).where(is_ascii_digits(f(8)))
    return lines.select(drop_first_last(F.coalesce(f(4), F.lit(""))).alias("country"),
                        f(8).try_cast("double").alias("claims"))


def average_claims_by_country_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all-digit claims per country with the field's first and last character dropped."""
    return stats.average_by(_digit_claims_by_stripped_country(spark, data_dir), "country", "claims", "mean_claims")


def user_reduced_claim_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The script means again, but grouped by user-written functions run on the workers: a
    combiner that turns a partition's values into (sum, n) partials and a reducer that adds
    partials and divides. The combiner may or may not run; the result is the same."""
    values = _digit_claims_by_stripped_country(spark, data_dir).select(
        "country", F.col("claims").alias("sum"), F.lit(1).cast("bigint").alias("n"))

    def combine(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"country": [key[0]], "sum": [float(pdf["sum"].sum())], "n": [int(pdf["n"].sum())]})

    def reduce(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"country": [key[0]], "mean_claims": [float(pdf["sum"].sum()) / float(pdf["n"].sum())]})

    schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("mean_claims", T.DoubleType())])
    return reduce_groups(values, ["country"], reduce, schema, combine=combine)


CLAIM_CLASSES = ["MISSING", "QUOTED", "VALID"]


def claims_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class every grant line by its claims field: MISSING, QUOTED or VALID.

    VALID lines are passed on, as (country field, claims field) pairs, to a table for averaging;
    the class counts are gathered as job counters by an ``Observation`` on that same write, so the
    lines are read once. Returns the three counter rows."""
    lines = with_fields(grant_lines(spark, data_dir)).withColumn("class", field_class(f(8)))
    obs = Observation("claims_field_audit")
    counted = lines.observe(obs, *[F.sum(F.when(F.col("class") == c, 1).otherwise(0)).alias(c) for c in CLAIM_CLASSES])
    valid = counted.where(F.col("class") == "VALID").select(f(4).alias("country"), f(8).alias("claims"))
    write_table(valid, run_path(spark, "claims_field_audit") + "/valid_pairs")
    counters = obs.get
    return spark.createDataFrame([(c, int(counters.get(c) or 0)) for c in CLAIM_CLASSES], "class STRING, n_lines BIGINT")


def patents_by_country_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every grant line unchanged into ``country=CODE`` folders (a map-only write), which replace those of
    the run before, then read them back as ``(country_code, value)``; the empty code reads back as null."""
    lines = with_fields(grant_lines(spark, data_dir))
    coded = lines.select("value", F.coalesce(unquote_pair(f(4)), F.lit("")).alias("country"))
    path = publish(spark, dataset_place(spark, "patents_by_country_folders", data_dir),
                   lambda version: write_partitioned(coded, version, "country"))
    back = read_back_lines(spark, path, ["country"])
    return back.select(F.col("country").alias("country_code"), "value")


def patent_named_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One read of the grant lines feeding two outputs, ``chrono`` (fields 0, 1, 2) and ``geo``
    (fields 0, 4, 5), written as text folders in a single job; returns ``(output, line)`` read back."""
    lines = with_fields(grant_lines(spark, data_dir))

    def joined(*idx: int) -> Column:
        return F.concat_ws(",", *[F.coalesce(f(i), F.lit("")) for i in idx])

    path = run_path(spark, "patent_named_outputs")
    write_named_outputs(lines, path, {"chrono": joined(0, 1, 2), "geo": joined(0, 4, 5)})
    back = read_back_lines(spark, path, ["output"])
    return back.select("output", F.col("value").alias("line"))


# ---------------------------------------------------------------------------------------------
# Record-level jobs


def patents_per_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patents per (country, grant year); nulls are groups of their own."""
    return stats.count_by(patent_records(spark, data_dir), ["country", "gyear"], "n_patents")


def grant_lag_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean years from application to grant per country."""
    rec = patent_records(spark, data_dir).where(F.col("gyear").isNotNull() & F.col("appyear").isNotNull())
    return rec.groupBy("country").agg(F.count(F.lit(1)).alias("n_patents"),
                                      F.avg(F.col("gyear") - F.col("appyear")).alias("mean_lag"))


def claims_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of claims per country (few, large groups: a
    quantile sketch per group, merged across tasks)."""
    rec = patent_records(spark, data_dir).where(F.col("country").isNotNull() & F.col("claims").isNotNull())
    q = approx_quantiles_by(rec, "country", "claims", [0.5, 0.9], ["p50", "p90"], accuracy=10_000)
    return q.select("country", F.col("n").alias("n_claims"), F.col("p50").cast("int"), F.col("p90").cast("int"))


def claims_by_country_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants with a claim count and their mean claims per (country, technology category) of the
    typed grant table; null country or category form groups of their own."""
    rec = patent_records(spark, data_dir).where(F.col("claims").isNotNull())
    return rec.groupBy("country", "cat").agg(F.count(F.lit(1)).alias("n_patents"), F.avg("claims").alias("mean_claims"))


# Jobs of this module that read the named tables: (spark, data_dir) -> DataFrame.
JOBS = (
    "claims_by_country_and_category",
    "average_claims_by_country",
    "average_claims_by_country_partials",
    "average_claims_by_country_script",
    "claims_by_technology_category",
    "claims_field_audit",
    "claims_max",
    "claims_quantiles_approx",
    "distinct_assignees_per_country",
    "grant_lag_by_country",
    "grant_year_histogram_per_country",
    "patent_named_outputs",
    "patent_records_load",
    "patents_by_country_folders",
    "patents_per_country",
    "patents_per_country_year",
    "user_reduced_claim_averages",
)
