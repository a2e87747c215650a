"""Structured Streaming jobs: running counts and de-duplication over streams of table rows.

Every job reads a stream, keeps its progress in a checkpoint folder and writes each micro-batch's
output with ``foreachBatch`` into ``<sink>/batch_id=<n>/attempt=<id>``. A batch replayed after a
failure is skipped when an attempt of it has already completed, and readers take exactly one
completed attempt per batch, so output is exactly-once and nothing is ever overwritten or deleted.
A restart from the checkpoint continues where the last committed batch ended, neither losing nor
recounting rows. The current result is a small batch query over the sink (:func:`latest_by_key`
or :func:`summed_by_key`).

Stateful jobs (counts, de-duplication) keep one state row per key in Spark's state store and emit
only the keys a batch changed (update mode). They use no watermark, because late rows must still
count however late they are; state therefore grows with the number of keys, as the result does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import parse_compact_utc
from tessera.plans.urls import checked_urls


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _completed_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """For each batch folder under ``root``, the first completed attempt (one with ``_SUCCESS``),
    found with a single glob over the markers."""
    jvm, p, fs = _fs(spark, root)
    found: dict[str, str] = {}
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch_id=*/attempt=*/_SUCCESS")
    markers = fs.globStatus(pattern) or []
    for attempt in sorted(m.getPath().getParent().toString() for m in markers):
        batch = attempt.rstrip("/").rsplit("/", 2)[-2]
        found.setdefault(batch, attempt)
    return found


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless a completed attempt of that batch already exists."""
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/batch_id={batch_id:012d}"
    jvm, p, fs = _fs(spark, folder)
    if fs.exists(p):
        for attempt in fs.listStatus(p):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                return
    df.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, sink, batch_id)
    return write


def run_available(updates: DataFrame, sink: str, checkpoint: str, output_mode: str = "update",
                  writer=None) -> None:
    """Process everything available in the source, then stop (``availableNow``)."""
    query = (updates.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(writer or _batch_writer(sink))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _sink_or_empty(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The completed batches of a sink, one attempt each, with their ``batch_id``, in one scan."""
    attempts = _completed_attempts(spark, sink)
    if not attempts:
        return spark.createDataFrame([], schema + ", batch_id BIGINT")
    full = schema + ", batch_id BIGINT, attempt STRING"
    out = spark.read.schema(full).option("basePath", sink).parquet(*sorted(attempts.values()))
    return out.drop("attempt")


def latest_by_key(spark: SparkSession, sink: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """Current result of an update-mode job: for each key, its values from the latest batch."""
    out = _sink_or_empty(spark, sink, schema)
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return out.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def summed_by_key(spark: SparkSession, sink: str, keys: list[str], value: str, schema: str) -> DataFrame:
    """Current result of a job writing per-batch partial counts: the partials added per key."""
    out = _sink_or_empty(spark, sink, schema)
    return out.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def citation_counts_stream(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Running citations per cited patent over a stream of citation rows."""
    counts = (stream.where(F.col("cited").isNotNull())
              .groupBy("cited").agg(F.count(F.lit(1)).alias("n_citations")))
    run_available(counts, sink, checkpoint)
    return latest_by_key(stream.sparkSession, sink, ["cited"], ["n_citations"], "cited BIGINT, n_citations BIGINT")


def events_dedup_stream(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """One row per event id over a stream of event rows, with the largest non-null time seen.

    An id is emitted when it is new and again only when its time rises. The state keeps, beside the largest
    time, the start of the batch that first brought it; rows whose largest time came with an earlier batch are
    dropped. A batch that is replayed after a stop has the same start, so it emits the same rows."""
    batch = F.unix_millis(F.current_timestamp())
    timed = stream.select("event_id", "time", (-batch).alias("since"))
    merged = timed.groupBy("event_id").agg(F.max(F.struct("time", "since")).alias("latest"))
    risen = merged.where(F.col("latest.since") == -batch).select("event_id", "latest.time")
    run_available(risen, sink, checkpoint)
    return latest_by_key(stream.sparkSession, sink, ["event_id"], ["time"], "event_id BIGINT, time BIGINT")


def searches_per_user_hour_stream(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Rows per user and UTC hour over a stream of search-log rows; late rows update their hour."""
    rows = stream.select("user", parse_compact_utc("time").alias("ts")).where(F.col("ts").isNotNull())
    counts = (rows.groupBy("user", F.window("ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n"))
              .select("user", F.col("w.start").alias("window_start"), "n"))
    run_available(counts, sink, checkpoint)
    return latest_by_key(stream.sparkSession, sink, ["user", "window_start"], ["n"],
                         "user STRING, window_start TIMESTAMP, n BIGINT")


def url_hits_stream(stream: DataFrame, sink: str, checkpoint: str, quarantine: str) -> DataFrame:
    """Hits per valid URL over a stream of access-log lines. Each batch writes its invalid lines
    (with reason) to the quarantine and its partial counts to the sink, both keyed by batch id. The lines are
    checked for each of the two: that takes less than keeping a copy of the whole batch and reading it back."""
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = checked_urls(batch)
        write_batch_once(checked.where(F.col("reason").isNotNull()).select("file", "line_no", "value", "reason"),
                         quarantine, batch_id)
        write_batch_once(checked.where(F.col("reason").isNull()).groupBy("url").agg(F.count(F.lit(1)).alias("n")),
                         sink, batch_id)

    run_available(stream, sink, checkpoint, output_mode="append", writer=write)
    return summed_by_key(stream.sparkSession, sink, ["url"], "n", "url STRING, n BIGINT")


SEARCHES_PER_USER_HOUR_SQL = """
SELECT "user", date_trunc('hour', ts) AS window_start, count(*) AS n
FROM (SELECT "user", CASE WHEN regexp_full_match(time, '[0-9]{12}') THEN try_strptime('20' || time, '%Y%m%d%H%M%S') END AS ts
      FROM search_log) WHERE ts IS NOT NULL GROUP BY 1, 2
"""
