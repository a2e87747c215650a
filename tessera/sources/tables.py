"""Named input tables, read from ``<data_dir>/<name>.parquet`` with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # Patent citation edges as delivered.
    "citations": T.StructType([T.StructField("citing", T.LongType()), T.StructField("cited", T.LongType())]),
    # Text lines exactly as landed in files, with their file path and 1-based line number.
    "patent_lines": _LINES,
    "prose_lines": _LINES,
    "url_log": _LINES,
    "record_lines": _LINES,
    # Search log fields as split from tab-separated text, untyped.
    "search_log": T.StructType([
        T.StructField("user", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("query", T.StringType()),
    ]),
    # Relational events table: id and epoch time.
    "event_rows": T.StructType([T.StructField("event_id", T.LongType()), T.StructField("time", T.LongType())]),
    "route_edges": T.StructType([T.StructField("departure", T.StringType()), T.StructField("arrival", T.StringType())]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table; known tables get their declared schema, so types never drift."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of a named table as a stream, with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
