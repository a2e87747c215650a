"""Build small named tables for a test: each list of rows is written as ``<dir>/<name>.parquet``."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from tessera.sources.tables import SCHEMAS


def make_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="tessera-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def lines(file: str, *values: str) -> list[tuple]:
    return [(file, i + 1, v) for i, v in enumerate(values)]


def written_files(df) -> list[str]:
    """Local paths of the files a job's returned frame reads, i.e. the files the job wrote."""
    from urllib.parse import unquote, urlparse
    return sorted(unquote(urlparse(f).path) for f in df.inputFiles())
