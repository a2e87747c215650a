"""Ledger jobs over ``record_lines``: comma-separated accounts, purchases, addresses and refunds.

A line's source is its file name after the last ``/`` up to the first ``-``. For joins a line is
trimmed and split once: the key before the first comma and the payload after it, commas kept, so
a phone number written with commas stays whole. One account (a hot key) holds about a tenth of all
purchases; the equi-joins rely on AQE's skew-join split and, for the Bloom probe, on broadcasting the
size-bounded filter so the purchases are never regrouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.fields import (after_first, before_first, empty_as_null, field, is_ascii_digits, money, split_fields,
                                      strip_white_space)
from tessera.operators import stats
from tessera.operators.bloom import (BloomFilter, bloom_build, bloom_build_by, bloom_load, bloom_probe, bloom_save,
                                     merge_grouped)
from tessera.operators.joins import inner_join, join_sources
from tessera.plans.common import dataset_place, files_place, table
from tessera.session import run_path
from tessera.sources.snapshots import latest_snapshot, mark_complete, next_snapshot, publish
from tessera.sources.sinks import key_value_line, stored, write_lines, write_table
from tessera.sources.text import tag_lines

BLOOM_BITS = 100_000_000
BLOOM_HASHES = 6

_SOURCE = "split_part(regexp_replace(file, '^.*/', ''), '-', 1)"
_TRIMMED = "regexp_replace(value, '^\\s+|\\s+$', '', 'g')"

LEDGER_TAGGED_SQL = f"""
SELECT file, line_no, {_SOURCE} AS source, split_part(value, ',', 1) AS key,
       CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) ELSE '' END AS payload
FROM record_lines
"""

LEDGER_KEYED_CTE = f"""
keyed AS (
  SELECT file, line_no, value, {_SOURCE} AS source, t, split_part(t, ',', 1) AS key,
         CASE WHEN strpos(t, ',') > 0 THEN substr(t, strpos(t, ',') + 1) ELSE '' END AS payload
  FROM (SELECT *, {_TRIMMED} AS t FROM record_lines)
  WHERE split_part(t, ',', 1) <> '')
"""

LEDGER_JOIN_SQL = f"""
WITH {LEDGER_KEYED_CTE}
SELECT a.key AS account_id, a.payload AS account_payload, p.payload AS purchase_payload
FROM keyed a JOIN keyed p ON a.key = p.key WHERE a.source = 'accounts' AND p.source = 'purchases'
"""

LEDGER_MULTI_SQL = f"""
WITH {LEDGER_KEYED_CTE},
a AS (SELECT key, payload AS account_payload FROM keyed WHERE source = 'accounts'),
p AS (SELECT key, payload AS purchase_payload FROM keyed WHERE source = 'purchases'),
d AS (SELECT key, payload AS address_payload FROM keyed WHERE source = 'addresses'),
ka AS (SELECT DISTINCT key FROM a), kp AS (SELECT DISTINCT key FROM p), kd AS (SELECT DISTINCT key FROM d),
kept AS (SELECT key FROM (SELECT key FROM ka UNION ALL SELECT key FROM kp UNION ALL SELECT key FROM kd)
         GROUP BY key HAVING count(*) >= 2)
SELECT kept.key AS account_id, a.account_payload, p.purchase_payload, d.address_payload
FROM kept LEFT JOIN a ON a.key = kept.key LEFT JOIN p ON p.key = kept.key LEFT JOIN d ON d.key = kept.key
"""

PURCHASES_CTE = f"""
plines AS (
  SELECT file, line_no, t, string_split(t, ',') AS f
  FROM (SELECT *, {_TRIMMED} AS t FROM record_lines) WHERE {_SOURCE} = 'purchases'),
pvalid AS (
  SELECT *, row_number() OVER (PARTITION BY f[2] ORDER BY file DESC, line_no DESC) AS rn
  FROM plines WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND f[2] <> ''),
purchases AS (
  SELECT f[2] AS order_id, CAST(f[1] AS BIGINT) AS account_id,
         CASE WHEN regexp_full_match(f[3], '[0-9]+(\\.[0-9]{{0,2}})?') THEN CAST(f[3] AS DECIMAL(12,2)) END AS price,
         CAST(try_strptime(f[4], '%d-%b-%Y') AS DATE) AS order_date
  FROM pvalid WHERE rn = 1)
"""

PURCHASES_SQL = "WITH " + PURCHASES_CTE + " SELECT * FROM purchases"

ACCOUNT_KEYS_CTE = f"""
akeys AS (
  SELECT DISTINCT CAST(split_part(t, ',', 1) AS BIGINT) AS account_id
  FROM (SELECT *, {_TRIMMED} AS t FROM record_lines)
  WHERE {_SOURCE} = 'accounts' AND regexp_full_match(split_part(t, ',', 1), '[0-9]+'))
"""

REFUNDS_CTE = f"""
rlines AS (
  SELECT file, line_no, string_split(t, ',') AS f
  FROM (SELECT *, {_TRIMMED} AS t FROM record_lines) WHERE {_SOURCE} = 'refunds'),
rvalid AS (
  SELECT *, row_number() OVER (PARTITION BY f[2] ORDER BY file DESC, line_no DESC) AS rn
  FROM rlines WHERE len(f) = 4),
refunds AS (
  SELECT f[2] AS refund_id, f[1] AS order_id,
         CASE WHEN regexp_full_match(f[3], '[0-9]+(\\.[0-9]{{0,2}})?') THEN CAST(f[3] AS DECIMAL(12,2)) END AS amount,
         CAST(try_strptime(f[4], '%d-%b-%Y') AS DATE) AS refund_date
  FROM rvalid WHERE rn = 1)
"""

ACCOUNT_TOTALS_SQL = "WITH " + PURCHASES_CTE + "," + ACCOUNT_KEYS_CTE + """
SELECT p.account_id, count(*) AS n_orders, CAST(coalesce(sum(p.price), 0) AS DECIMAL(22,2)) AS total_price
FROM purchases p WHERE p.account_id IN (SELECT account_id FROM akeys) GROUP BY p.account_id
"""

PURCHASES_WITHOUT_ACCOUNT_SQL = "WITH " + PURCHASES_CTE + "," + ACCOUNT_KEYS_CTE + """
SELECT order_id, account_id FROM purchases WHERE account_id NOT IN (SELECT account_id FROM akeys)
"""

REFUND_TOTALS_SQL = "WITH " + PURCHASES_CTE + "," + REFUNDS_CTE + """,
pt AS (SELECT account_id, coalesce(sum(price), 0) AS purchase_total FROM purchases GROUP BY account_id),
rt AS (SELECT p.account_id, coalesce(sum(r.amount), 0) AS refund_total
       FROM refunds r JOIN purchases p ON r.order_id = p.order_id GROUP BY p.account_id)
SELECT pt.account_id, CAST(pt.purchase_total AS DECIMAL(22,2)) AS purchase_total,
       CAST(coalesce(rt.refund_total, 0) AS DECIMAL(22,2)) AS refund_total
FROM pt LEFT JOIN rt ON pt.account_id = rt.account_id
"""

ACCOUNT_STATEMENTS_SQL = "WITH " + PURCHASES_CTE + "," + REFUNDS_CTE + """,
entries AS (
  SELECT account_id, 'purchase' AS kind, order_id AS entry_id, order_date AS entry_date, price AS amount FROM purchases
  UNION ALL
  SELECT account_id, 'refund', refund_id, refund_date, -amount FROM refunds JOIN purchases USING (order_id))
SELECT *, CAST(sum(amount) OVER (PARTITION BY account_id ORDER BY entry_date NULLS FIRST, kind, entry_id) AS DECIMAL(22,2)) AS balance
FROM entries WHERE amount IS NOT NULL
"""

REFUNDS_WITHOUT_ORDER_SQL = "WITH " + PURCHASES_CTE + "," + REFUNDS_CTE + """
SELECT refund_id, order_id FROM refunds WHERE order_id NOT IN (SELECT order_id FROM purchases)
"""

MONTHLY_TOTALS_SQL = "WITH " + PURCHASES_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_orders,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS total_price
FROM purchases WHERE order_date IS NOT NULL GROUP BY 1
"""

PURCHASES_PER_ACCOUNT_HISTOGRAM_SQL = "WITH " + PURCHASES_CTE + """
SELECT n_orders, count(*) AS n_accounts FROM (SELECT account_id, count(*) AS n_orders FROM purchases GROUP BY account_id)
GROUP BY n_orders
"""

ACCOUNT_PROFILE_SQL = f"""
WITH {PURCHASES_CTE}, {REFUNDS_CTE},
digits AS (SELECT file, line_no, source, CAST(split_part(t, ',', 1) AS BIGINT) AS account_id,
                  CASE WHEN strpos(t, ',') > 0 THEN substr(t, strpos(t, ',') + 1) ELSE '' END AS payload
           FROM (SELECT file, line_no, {_SOURCE} AS source, {_TRIMMED} AS t FROM record_lines)
           WHERE regexp_full_match(split_part(t, ',', 1), '[0-9]+')),
a AS (SELECT account_id, payload AS p FROM digits WHERE source = 'accounts'
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY file DESC, line_no DESC) = 1),
d AS (SELECT account_id, string_split(payload, ',') AS f FROM digits WHERE source = 'addresses' AND len(string_split(payload, ',')) = 3
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY file DESC, line_no DESC) = 1),
o AS (SELECT account_id, count(*) AS n, coalesce(sum(price), 0) AS total, min(order_date) AS first, max(order_date) AS last
      FROM purchases GROUP BY account_id),
r AS (SELECT p.account_id, coalesce(sum(r.amount), 0) AS total FROM refunds r JOIN purchases p ON r.order_id = p.order_id GROUP BY 1)
SELECT a.account_id, nullif(trim(split_part(a.p, ',', 1)), '') AS name,
       nullif(trim(CASE WHEN strpos(a.p, ',') > 0 THEN substr(a.p, strpos(a.p, ',') + 1) ELSE '' END), '') AS phone,
       nullif(trim(d.f[1]), '') AS street, nullif(trim(d.f[2]), '') AS town, nullif(trim(d.f[3]), '') AS postcode,
       coalesce(o.n, 0) AS n_orders, CAST(coalesce(o.total, 0) AS DECIMAL(22,2)) AS purchase_total,
       CAST(coalesce(r.total, 0) AS DECIMAL(22,2)) AS refund_total, o.first AS first_order, o.last AS last_order
FROM a LEFT JOIN d USING (account_id) LEFT JOIN o USING (account_id) LEFT JOIN r USING (account_id)
"""

COHORT_RETENTION_SQL = "WITH " + PURCHASES_CTE + """,
seen AS (SELECT DISTINCT account_id, date_trunc('month', order_date) AS month FROM purchases WHERE order_date IS NOT NULL),
firsts AS (SELECT account_id, min(month) AS cohort FROM seen GROUP BY account_id),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS n_accounts, count(*) / any_value(size) AS retention
FROM seen JOIN firsts USING (account_id) JOIN sizes USING (cohort) GROUP BY 1, 2
"""

BLOOM_WORDS_SQL = f"""
WITH {LEDGER_KEYED_CTE},
keys AS (SELECT DISTINCT key FROM keyed WHERE source = 'accounts'),
pos AS (SELECT ('0x' || substr(md5(CAST(i AS VARCHAR) || ':' || key), 1, 15))::BIGINT % {BLOOM_BITS} AS p
        FROM keys, range({BLOOM_HASHES}) t(i))
SELECT p // 32 AS word, bit_or(CAST(1 AS BIGINT) << CAST(p % 32 AS INTEGER)) AS bits FROM pos GROUP BY 1
"""


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "record_lines")


def ledger_tagged_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line with its source tag, join key and payload, nothing trimmed."""
    return tag_lines(ledger_lines(spark, data_dir)).select("file", "line_no", "source", "key", "payload")


def keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed ledger lines with source, key and payload; lines with an empty key are skipped."""
    tagged = tag_lines(ledger_lines(spark, data_dir), trim=True)
    return tagged.where(F.col("key") != "")


def source_payloads(keyed: DataFrame, source: str, payload: str) -> DataFrame:
    return keyed.where(F.col("source") == source).select(F.col("key").alias("account_id"), F.col("payload").alias(payload))


def _write_join_lines(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """Write comma-separated lines of the join and return the same rows. Payloads hold commas too, so the
    rows are stored as a table first; the lines and the returned rows are both read from there."""
    kept = stored(df, name)
    write_lines(kept, run_path(df.sparkSession, name), key_value_line(cols, ","))
    return kept


def ledger_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account lines joined with purchase lines on the account id, payloads whole."""
    keyed = keyed_lines(spark, data_dir)
    joined = inner_join(source_payloads(keyed, "accounts", "account_payload"),
                        source_payloads(keyed, "purchases", "purchase_payload"), "account_id")
    cols = ["account_id", "account_payload", "purchase_payload"]
    return _write_join_lines(joined.select(*cols), "ledger_join", cols)


def ledger_join_multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, purchases and addresses joined on account id, keeping keys in at least two sources.
    The lines are parsed once."""
    keyed = stored(keyed_lines(spark, data_dir).where(F.col("source").isin("accounts", "purchases", "addresses"))
                   .select("source", "key", "payload"), "keyed-lines")
    joined = join_sources({
        "accounts": source_payloads(keyed, "accounts", "account_payload"),
        "purchases": source_payloads(keyed, "purchases", "purchase_payload"),
        "addresses": source_payloads(keyed, "addresses", "address_payload"),
    }, "account_id", min_sources=2)
    return joined.select("account_id", "account_payload", "purchase_payload", "address_payload")


# ---------------------------------------------------------------------------------------------
# Bloom filters over account ids


def account_filter(spark: SparkSession, data_dir: str) -> BloomFilter:
    keys = source_payloads(keyed_lines(spark, data_dir), "accounts", "p").select("account_id").distinct()
    return bloom_build(keys, "account_id", BLOOM_BITS, BLOOM_HASHES)


def bloom_filter_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account-id filter (m = 100,000,000 bits, k = 6) and store it, with its parameters,
    as a new version of the dataset's stored filter; later jobs load the newest version."""
    return save_account_filter(spark, data_dir).words


def bloom_filter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One filter per accounts file, built together in one job keyed by file and stored partitioned
    by file, then merged by OR per word. Merging refuses filters whose m or k differ."""
    accounts = keyed_lines(spark, data_dir).where(F.col("source") == "accounts")
    per_file = bloom_build_by(accounts, "key", "file", BLOOM_BITS, BLOOM_HASHES)
    path = run_path(spark, "bloom_filter_merge") + "/per_file"
    named = per_file.withColumn("file", F.regexp_replace("file", "[^A-Za-z0-9._-]", "_"))
    filters = named.withColumn("m", F.lit(BLOOM_BITS)).withColumn("k", F.lit(BLOOM_HASHES))
    write_table(filters, path, partition_by=["file"])
    return merge_stored_filters(spark.read.schema(filters.schema).parquet(path)).words


def merge_stored_filters(stored: DataFrame) -> BloomFilter:
    """Merge filters stored with their ``m`` and ``k``; filters that differ in these can't be merged."""
    kinds = stored.select("m", "k").distinct().limit(2).collect()
    if len(kinds) > 1:
        raise ValueError(f"can't merge filters of different m or k: {kinds}")
    m, k = kinds[0] if kinds else (BLOOM_BITS, BLOOM_HASHES)
    return merge_grouped(stored.drop("m", "k"), m, k)


def account_filter_path(spark: SparkSession, data_dir: str) -> str:
    """Where the versions of one ledger dataset's account filter are stored."""
    return files_place(spark, "bloom_filter_build", data_dir, ledger_lines(spark, data_dir))


def save_account_filter(spark: SparkSession, data_dir: str) -> BloomFilter:
    """Build the account filter and store it as the next version."""
    target = next_snapshot(spark, account_filter_path(spark, data_dir))
    bloom_save(account_filter(spark, data_dir), target)
    mark_complete(spark, target)
    return bloom_load(spark, target)


def stored_account_filter(spark: SparkSession, data_dir: str) -> BloomFilter:
    """Load the newest stored account filter of this dataset, building and storing one when absent."""
    latest = latest_snapshot(spark, account_filter_path(spark, data_dir))
    if latest is None:
        return save_account_filter(spark, data_dir)
    return bloom_load(spark, latest)


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_lines(spark, data_dir).where(F.col("source") == "purchases")


def bloom_probe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines whose account id passes the stored account filter, unchanged."""
    bloom = stored_account_filter(spark, data_dir)
    probed = bloom_probe(purchase_lines(spark, data_dir), "key", bloom)
    return probed.select("file", "line_no", "value")


def bloom_filtered_ledger_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger join with purchase lines pre-filtered by the account filter before the shuffle."""
    bloom = stored_account_filter(spark, data_dir)
    probed = bloom_probe(purchase_lines(spark, data_dir), "key", bloom)
    accounts = source_payloads(keyed_lines(spark, data_dir), "accounts", "account_payload")
    purchases = probed.select(F.col("key").alias("account_id"), F.col("payload").alias("purchase_payload"))
    return inner_join(accounts, purchases, "account_id").select("account_id", "account_payload", "purchase_payload")


# ---------------------------------------------------------------------------------------------
# Typed purchases and refunds


def _fields_of(lines: DataFrame) -> DataFrame:
    t = strip_white_space(F.col("value"))
    return lines.withColumn("f", split_fields(t, ","))


def day(text: F.Column) -> F.Column:
    """The date of a text such as 05-Mar-2024, null when unreadable."""
    return F.call_function("try_to_date", text, F.lit("dd-MMM-yyyy"))


def parse_purchases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed purchases, one per order id (greatest (file, line_no) wins), and quarantined lines."""
    lines = tag_lines(ledger_lines(spark, data_dir)).where(F.col("source") == "purchases")
    fl = _fields_of(lines)
    reason = (F.when(F.size("f") != 4, F.lit("wrong_field_count"))
              .when(~is_ascii_digits(field("f", 0)) | field("f", 0).try_cast("bigint").isNull(), F.lit("bad_account_id"))
              .when(field("f", 1) == "", F.lit("empty_order_id")))
    tagged = fl.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull()).select("file", "line_no", "value", "reason")
    valid = tagged.where(F.col("reason").isNull()).withColumn("order_id", field("f", 1))
    latest = valid.groupBy("order_id").agg(F.max_by("f", F.struct("file", "line_no")).alias("f"))
    purchases = latest.select(
        "order_id",
        field("f", 0).cast("bigint").alias("account_id"),
        money(field("f", 2)).alias("price"),
        day(field("f", 3)).alias("order_date"),
    )
    return purchases, quarantine


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_purchases(spark, data_dir)[0]


def purchases_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the dataset's typed purchases table and its quarantine of invalid purchase lines."""
    table_df, quarantine = parse_purchases(spark, data_dir)

    def write(path: str) -> None:
        write_table(quarantine, f"{path}/quarantine")
        write_table(table_df, f"{path}/purchases")

    return spark.read.parquet(publish(spark, dataset_place(spark, "purchases_load", data_dir), write) + "/purchases")


def account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct all-digit account keys of the accounts lines, as integers."""
    keyed = keyed_lines(spark, data_dir).where((F.col("source") == "accounts") & is_ascii_digits("key"))
    return keyed.select(F.col("key").try_cast("bigint").alias("account_id")).where(F.col("account_id").isNotNull()).distinct()


def refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds with four fields, one per refund id (greatest (file, line_no) wins)."""
    lines = tag_lines(ledger_lines(spark, data_dir)).where(F.col("source") == "refunds")
    fl = _fields_of(lines).where(F.size("f") == 4).withColumn("refund_id", field("f", 1))
    latest = fl.groupBy("refund_id").agg(F.max_by("f", F.struct("file", "line_no")).alias("f"))
    return latest.select("refund_id", field("f", 0).alias("order_id"), money(field("f", 2)).alias("amount"), day(field("f", 3)).alias("refund_date"))


def _total(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)")


def account_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and money spent per known account. Purchases are totalled before they meet the
    accounts, so an account with very many purchases arrives there as one row."""
    totals = (purchases(spark, data_dir).where(F.col("account_id").isNotNull()).groupBy("account_id")
              .agg(F.count(F.lit(1)).alias("n_orders"), _total("price").alias("total_price")))
    return totals.join(account_keys(spark, data_dir), "account_id", "left_semi")


def purchases_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases whose account id has no account line."""
    p = purchases(spark, data_dir).join(account_keys(spark, data_dir), "account_id", "left_anti")
    return p.select("order_id", "account_id")


def refund_totals_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: money spent on its orders and money refunded on them."""
    p = purchases(spark, data_dir)
    spent = p.groupBy("account_id").agg(_total("price").alias("purchase_total"))
    refunded = (refunds(spark, data_dir).join(p.select("order_id", "account_id"), "order_id")
                .groupBy("account_id").agg(_total("amount").alias("refund_total")))
    return (spent.join(refunded, "account_id", "left")
            .select("account_id", "purchase_total",
                    F.coalesce("refund_total", F.lit(0).cast("decimal(22,2)")).alias("refund_total")))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's purchases and refunds in order of date, with the balance after each.

    Each day of an account is totalled first. A balance is what the days before come to, plus the entries of its
    own day up to it. So an account with very many entries is spread over as many tasks as it has days."""
    bought = stored(purchases(spark, data_dir), "purchases")
    returned = refunds(spark, data_dir).join(bought.select("order_id", "account_id"), "order_id")
    entries = stored(
        bought.select("account_id", F.lit("purchase").alias("kind"), F.col("order_id").alias("entry_id"),
                      F.col("order_date").alias("entry_date"), F.col("price").alias("amount"))
        .unionByName(returned.select("account_id", F.lit("refund").alias("kind"), F.col("refund_id").alias("entry_id"),
                                     F.col("refund_date").alias("entry_date"), (-F.col("amount")).cast("decimal(12,2)").alias("amount")))
        .where("amount is not null")
        .withColumn("day", F.coalesce(F.unix_date("entry_date"), F.lit(-2**31))), "account-entries")  # unreadable dates first
    days = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (entries.groupBy("account_id", "day").agg(_total("amount").alias("total"))
              .select("account_id", "day", F.coalesce(F.sum("total").over(days), F.lit(0)).alias("before")))
    so_far = Window.partitionBy("account_id", "day").orderBy("kind", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    return (entries.withColumn("today", F.sum("amount").over(so_far)).join(before, ["account_id", "day"])
            .select("account_id", "kind", "entry_id", "entry_date", "amount",
                    (F.col("before") + F.col("today")).cast("decimal(22,2)").alias("balance")))


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per known account: its latest name, phone and address, with orders, spending and refunds; written
    as a table. Every side is reduced to one row per account before the sides meet."""
    keyed = keyed_lines(spark, data_dir).where(is_ascii_digits("key"))

    def latest(source: str, kept: F.Column) -> DataFrame:
        rows = keyed.where((F.col("source") == source) & kept).withColumn("account_id", F.col("key").try_cast("bigint"))
        return (rows.where("account_id is not null").groupBy("account_id")
                .agg(F.max_by("payload", F.struct("file", "line_no")).alias("payload")))

    def text(column: F.Column, name: str) -> F.Column:
        return empty_as_null(strip_white_space(column)).alias(name)

    parts = split_fields("payload", ",")
    accounts = latest("accounts", F.lit(True)).select(
        "account_id", text(before_first("payload", ","), "name"), text(after_first("payload", ","), "phone"))
    addresses = latest("addresses", F.size(parts) == 3).select(
        "account_id", *(text(field(parts, i), name) for i, name in enumerate(("street", "town", "postcode"))))
    bought = stored(purchases(spark, data_dir), "purchases")
    orders = bought.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_orders"), _total("price").alias("purchase_total"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    refunded = (refunds(spark, data_dir).join(bought.select("order_id", "account_id"), "order_id")
                .groupBy("account_id").agg(_total("amount").alias("refund_total")))
    profile = accounts
    for side in (addresses, orders, refunded):
        profile = profile.join(side, "account_id", "left")
    none = F.lit(0).cast("decimal(22,2)")
    path = run_path(spark, "account_profile")
    write_table(profile.select(
        "account_id", "name", "phone", "street", "town", "postcode", F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        F.coalesce("purchase_total", none).alias("purchase_total"), F.coalesce("refund_total", none).alias("refund_total"),
        "first_order", "last_order"), path)
    return spark.read.parquet(path)


def refunds_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds whose order id is no known purchase."""
    orders = purchases(spark, data_dir).select("order_id")
    return refunds(spark, data_dir).join(orders, "order_id", "left_anti").select("refund_id", "order_id")


def monthly_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per calendar month of the order date."""
    p = purchases(spark, data_dir).where(F.col("order_date").isNotNull())
    return (p.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), _total("price").alias("total_price")))


def purchases_per_account_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts made each number of purchases (typed purchases, one per order), which
    shows the long tail and any automated account at its far end."""
    per_account = purchases(spark, data_dir).groupBy("account_id").agg(F.count(F.lit(1)).alias("n_orders"))
    return per_account.groupBy("n_orders").agg(F.count(F.lit(1)).alias("n_accounts"))


def purchase_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For accounts grouped by the month of their first purchase, how many buy again in each later month."""
    bought = purchases(spark, data_dir).where(F.col("order_date").isNotNull())
    months = bought.select("account_id", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month"))
    found = stats.retention(months, "account_id", "month")
    return found.select(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
                        F.col("since").cast("int").alias("months_since"), F.col("n").alias("n_accounts"),
                        F.col("share").alias("retention"))


# Jobs of this module that read the named tables: (spark, data_dir) -> DataFrame.
JOBS = (
    "account_statements",
    "account_profile",
    "purchases_per_account_histogram",
    "account_purchase_totals",
    "bloom_filter_build",
    "bloom_filter_merge",
    "bloom_filtered_ledger_join",
    "bloom_probe_purchases",
    "ledger_join",
    "ledger_join_multi_source",
    "ledger_tagged_read",
    "monthly_purchase_totals",
    "purchase_cohort_retention",
    "purchases_load",
    "purchases_without_account",
    "refund_totals_by_account",
    "refunds_without_order",
)
