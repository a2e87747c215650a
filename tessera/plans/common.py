"""Shared pieces of the table-bound jobs: reading inputs and writing then re-reading text outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_path, run_path
from tessera.sources.sinks import key_value_line, read_back_lines, write_lines
from tessera.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _short(name: str) -> str:
    return hashlib.sha1(name.encode()).hexdigest()[:16]


def dataset_place(spark: SparkSession, job: str, data_dir: str) -> str:
    """The fixed place of a job's result for one dataset; each run puts a new version there."""
    return job_path(spark, job, _short(data_dir.rstrip("/")))


def files_place(spark: SparkSession, job: str, data_dir: str, rows: DataFrame) -> str:
    """The place of what a job keeps about one state of a dataset's files. It follows their names, sizes and
    times, so nothing kept of earlier files is ever taken for the present ones."""
    files = rows.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return job_path(spark, job, _short(f"{data_dir.rstrip('/')} {state[0]} {state[1]}"))


def write_tsv_and_read(df: DataFrame, name: str, cols: list[str], types: list[str], sep: str = "\t",
                       num_files: int | None = None, sort_by: list[str] | None = None,
                       line: Column | None = None, free_key: bool = False) -> DataFrame:
    """Write ``df`` as separated text lines under the job's output path, then return the lines read
    back and parsed into typed columns, so the result is computed once and shows what was written.
    With ``free_key`` the first column may hold the separator: the others are counted from the end."""
    spark = df.sparkSession
    path = run_path(spark, name)
    write_lines(df, path, line if line is not None else key_value_line(cols, sep), num_files=num_files, sort_by=sort_by)
    back = read_back_lines(spark, path)
    parts = F.split(F.col("value"), sep, len(cols))
    if free_key:
        pieces, rest = F.split("value", sep), len(cols) - 1
        key = F.array_join(F.slice(pieces, 1, F.size(pieces) - rest), sep)
        parts = F.concat(F.array(key), F.slice(pieces, -rest, rest))
    return back.select(*[F.get(parts, i).cast(t).alias(c) for i, (c, t) in enumerate(zip(cols, types))])
