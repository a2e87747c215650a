"""Event-table jobs over ``event_rows`` (event_id, time): upserts, hourly counts and time audits.

Rows are repeated by retried inserts, some times are in seconds instead of milliseconds and some
arrive late. Events are merged per id with the largest non-null time, which is idempotent, so the
merge can be rerun or restarted freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.times import SECONDS_CUTOFF, epoch_to_timestamp, hour_start
from tessera.operators import stats
from tessera.plans.common import files_place, table
from tessera.sources.snapshots import merge_snapshot

EVENT_SCHEMA = "event_id BIGINT, time BIGINT"

EVENTS_UPSERT_SQL = "SELECT event_id, max(time) AS time FROM event_rows GROUP BY event_id"

EVENTS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', make_timestamp(CASE WHEN time < {SECONDS_CUTOFF} THEN time * 1000000
                                              ELSE time * 1000 END)) AS hour_start,
       count(*) AS n_events
FROM ({EVENTS_UPSERT_SQL}) WHERE time IS NOT NULL GROUP BY 1
"""

EVENT_TIME_AUDIT_SQL = f"""
WITH per_id AS (SELECT event_id, max(CASE WHEN time >= {SECONDS_CUTOFF} THEN time END) AS m
                FROM event_rows GROUP BY event_id),
prefix AS (SELECT event_id, max(m) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
           FROM per_id),
classed AS (
  SELECT CASE WHEN r.time IS NULL THEN 'null_time'
              WHEN r.time < {SECONDS_CUTOFF} THEN 'seconds_unit'
              WHEN prefix.p IS NOT NULL AND r.time < prefix.p THEN 'late'
              ELSE 'ok' END AS class
  FROM event_rows r JOIN prefix ON r.event_id = prefix.event_id),
classes AS (SELECT unnest(['null_time', 'seconds_unit', 'late', 'ok']) AS class)
SELECT classes.class, count(classed.class) AS n_rows FROM classes LEFT JOIN classed ON classes.class = classed.class
GROUP BY classes.class
"""

AUDIT_CLASSES = ["null_time", "seconds_unit", "late", "ok"]
# Event ids per bucket of the running-maximum computation; bounds the rows of one window partition.
ID_BUCKET = 1 << 20


def event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "event_rows")


def merge_events(rows: DataFrame) -> DataFrame:
    """One row per event id with the largest non-null time (null when all are null)."""
    return rows.groupBy("event_id").agg(F.max("time").alias("time"))


def events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event rows into the keyed events table (a snapshot table under the job's output
    path) and return the table; merging the same rows again leaves its content unchanged. Other files under
    the same name start a table of their own."""
    rows = event_rows(spark, data_dir)
    return merge_snapshot(spark, files_place(spark, "events_upsert", data_dir, rows), rows, EVENT_SCHEMA, merge_events)


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per UTC hour; times below 1e11 are read as seconds, others as milliseconds."""
    events = merge_events(event_rows(spark, data_dir)).where(F.col("time").isNotNull())
    hours = events.select(hour_start(epoch_to_timestamp("time")).alias("hour_start"))
    return stats.count_by(hours, "hour_start", "n_events")


def prior_max(per_id: DataFrame, value: str, out: str) -> DataFrame:
    """For each id, the largest ``value`` among rows with a smaller id, computed without one global
    window: ids are cut into fixed buckets, a window inside each bucket gives the running maximum,
    and a small window over per-bucket maxima (one row per bucket) carries it across buckets."""
    bucketed = per_id.withColumn("_bucket", F.floor(F.col("event_id") / ID_BUCKET))
    inside = Window.partitionBy("_bucket").orderBy("event_id").rangeBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("_inside", F.max(value).over(inside))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.withColumn("_before", F.max("_bmax").over(before)).select("_bucket", "_before")
    # The carried table has one row per bucket; the planner broadcasts it when its measured size allows.
    return (bucketed.join(carried, "_bucket")
            .withColumn(out, F.greatest("_inside", "_before"))
            .drop("_bucket", "_inside", "_before"))


def event_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class every row: null_time, seconds_unit, late (below the largest good time of any smaller
    event id) or ok; one row per class, zero included. Rows are first reduced to one per id, so a
    heavily repeated id does not load one task, and the classes are counted in one aggregate."""
    rows = event_rows(spark, data_dir)
    good = F.when(F.col("time").isNotNull() & (F.col("time") >= SECONDS_CUTOFF), F.col("time"))
    per_id = rows.groupBy("event_id").agg(F.max(good).alias("m"))
    prior = prior_max(per_id, "m", "prior").select("event_id", "prior")
    t = F.col("time")
    cls = (F.when(t.isNull(), F.lit("null_time"))
           .when(t < SECONDS_CUTOFF, F.lit("seconds_unit"))
           .when(F.col("prior").isNotNull() & (t < F.col("prior")), F.lit("late"))
           .otherwise(F.lit("ok")))
    classed = rows.join(prior, "event_id").select(cls.alias("class"))
    return stats.class_counts(classed, "class", AUDIT_CLASSES, "n_rows")


# Jobs of this module that read the named tables: (spark, data_dir) -> DataFrame.
JOBS = (
    "event_time_audit",
    "events_per_hour",
    "events_upsert",
)
