"""A keyed table kept as numbered parquet snapshots, for idempotent merges without a table format.

Each merge reads the newest complete snapshot, combines it with the new rows by key and writes the
next snapshot; Spark's ``_SUCCESS`` marker tells complete snapshots from ones cut short by a stop.
The merge function must be idempotent (merging the same rows again changes nothing), so reruns and
restarts leave the content unchanged. Readers always see one complete snapshot. Nothing is ever
deleted or overwritten: every merge writes a new version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """Version numbers under ``root`` with whether each is complete (has a ``_SUCCESS`` marker)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found.append((int(name[2:]), bool(fs.exists(marker))))
    return found


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete snapshot under ``root``, or None."""
    complete = [v for v, done in _versions(spark, root) if done]
    if not complete:
        return None
    return f"{root.rstrip('/')}/v={max(complete):08d}"


def next_snapshot(spark: SparkSession, root: str) -> str:
    """Path of a new, unused version under ``root``; versions cut short by a stop are skipped."""
    numbers = [v for v, _ in _versions(spark, root)]
    return f"{root.rstrip('/')}/v={(max(numbers) + 1 if numbers else 1):08d}"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a version written in several parts as complete, with an empty ``_SUCCESS`` file."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Replace what stands at ``root``: ``write(path)`` fills a new version, which becomes the current one when
    it returns. Until then, and for good if the run stops, ``latest_snapshot`` finds the version before."""
    target = next_snapshot(spark, root)
    write(target)
    if latest_snapshot(spark, root) != target:  # a version of one part has been marked by Spark's own writer
        mark_complete(spark, target)
    return target


def read_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    latest = latest_snapshot(spark, root)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)


def merge_snapshot(spark: SparkSession, root: str, updates: DataFrame, schema: str,
                   merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write ``merge(current ∪ updates)`` as the next snapshot and return it."""
    current = read_snapshot(spark, root, schema)
    merged = merge(current.unionByName(updates.select(*current.columns)))
    target = next_snapshot(spark, root)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target)
