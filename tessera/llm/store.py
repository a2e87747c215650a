"""Shared helpers of the training-data operators: intermediate tables and input columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_path


#: Rows that a Python worker is handed at once while a table is written. Texts may be long.
BATCH = 1_000


def keep(df: DataFrame, name: str, rows: int = BATCH) -> DataFrame:
    """Write a table into the session's shared work folder and read it back. This cuts the plan's
    lineage at files every executor can read, so a lost executor never costs the steps before.
    Python workers are handed at most ``rows`` rows at once."""
    spark, setting = df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    path, before = fresh_path(spark, name), spark.conf.get(setting)
    spark.conf.set(setting, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_fold(column: str, folds: int, fold: int):
    """True for rows whose crc32 of the id, written as text, leaves the given remainder."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold


def sieve(keys: DataFrame, key: str, buckets: int = 1 << 20) -> Callable[[DataFrame, bool], DataFrame]:
    """A filter of fixed size for rows that may match ``keys`` on an integer column.

    ``apply(df, True)`` keeps the rows whose key may be among them, so that a join need not move the
    others; ``apply(df, False)`` keeps exactly the rest. The more keys, the fewer rows it spares."""
    found = keys.select(F.pmod(F.col(key), F.lit(buckets)).cast("int").alias("b")).distinct().toArrow().column(0).to_numpy()
    flags = np.zeros(buckets, bool)
    flags[found] = True
    shared = keys.sparkSession.sparkContext.broadcast(np.packbits(flags))

    def apply(df: DataFrame, among: bool) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            flags = np.unpackbits(shared.value).astype(bool)
            for batch in batches:
                yield batch.filter(pa.array(flags[batch.column(key).to_numpy() % buckets] == among))

        return df.mapInArrow(pick, df.schema)

    return apply


def split_near(df: DataFrame, code: Column, keys: DataFrame, key: str, buckets: int = 1 << 22) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``code`` may be among the integers ``keys[key]``, and those where it is not.

    A join then moves only the first part, while the others' texts stay where they are. What is
    broadcast are the keys' hash buckets, so at most ``buckets`` integers; the more keys there are, the
    more rows the first part gets."""
    found = F.broadcast(keys.select(F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket")).distinct())
    near = F.pmod(F.xxhash64(code), F.lit(buckets)) == found["_bucket"]
    return df.join(found, near, "left_semi"), df.join(found, near, "left_anti")
