"""Writers: key/value text, per-value folders, several named outputs from one scan, compaction, tables.

Every writer takes a save ``mode`` and defaults to ``errorifexists``: an existing path is never
replaced unless the caller asks for ``overwrite``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import fresh_path


def _as_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def key_value_line(cols: list[str | Column], sep: str = "\t") -> Column:
    """Join columns into one text line; nulls become empty text so fields never shift."""
    return F.concat_ws(sep, *[_as_text(c) for c in cols])


def write_lines(df: DataFrame, path: str, line: Column, num_files: int | None = None,
                sort_by: list[str] | None = None, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write one text line per row.

    With ``sort_by`` the rows are range-partitioned on those columns and sorted within each file,
    so every file is sorted and the files are in order (file i holds smaller keys than file i+1);
    ``num_files`` fixes the number of files, otherwise Spark sizes the partitions. Without
    ``sort_by``, ``num_files`` spreads rows round-robin over that many files."""
    out = df
    if sort_by:
        if num_files is not None:
            out = out.repartitionByRange(num_files, *sort_by).sortWithinPartitions(*sort_by)
        else:
            out = out.orderBy(*sort_by)
    elif num_files is not None:
        out = out.repartition(num_files)
    cols = [line.alias("value")] + [F.col(c) for c in (partition_by or [])]
    writer = out.select(*cols).write.mode(mode).option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_key_value(df: DataFrame, path: str, cols: list[str], sep: str = "\t", num_files: int | None = None,
                    sort_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``key<sep>value...`` lines (or just the value when there is no key column)."""
    write_lines(df, path, key_value_line(cols, sep), num_files=num_files, sort_by=sort_by, mode=mode)


def read_back_lines(spark: SparkSession, path: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Read text lines written by these writers, with partition folders as string columns. A write of no
    rows leaves no such folders and reads back as no rows."""
    fields = [T.StructField("value", T.StringType())]
    fields += [T.StructField(c, T.StringType()) for c in (partition_cols or [])]
    if partition_cols and not set(partition_cols) <= set(spark.read.text(path).columns):
        return spark.createDataFrame([], T.StructType(fields))
    return spark.read.schema(T.StructType(fields)).option("lineSep", "\n").text(path)


def write_partitioned(df: DataFrame, path: str, by: str, value_col: str = "value", mode: str = "errorifexists") -> None:
    """Route each line, unchanged, to the folder ``<by>=<value>``; a narrow, shuffle-free write."""
    df.select(F.col(value_col).alias("value"), F.col(by)).write.mode(mode) \
        .option("lineSep", "\n").partitionBy(by).text(path)


def write_named_outputs(df: DataFrame, path: str, outputs: dict[str, Column], name_col: str = "output",
                        mode: str = "errorifexists") -> None:
    """Write several projections of one input in a single scan: each row is expanded into one line
    per named output and the lines land in ``<path>/<name_col>=<name>/``."""
    names = list(outputs)
    branches = F.array(*[F.struct(F.lit(n).alias(name_col), outputs[n].cast("string").alias("value")) for n in names])
    expanded = df.select(F.inline(branches))
    expanded.select("value", name_col).write.mode(mode).option("lineSep", "\n") \
        .partitionBy(name_col).text(path)


def compact_files(spark: SparkSession, src: str | list[str], dst: str, num_files: int = 1,
                  mode: str = "errorifexists") -> None:
    """Rewrite the lines of many small files into ``num_files`` files, fewer if there are too few lines to fill them.

    Reading stays parallel; rows are spread round-robin over the writers. Missing or corrupt files
    fail the job rather than being skipped."""
    compact_lines(spark.read.option("lineSep", "\n").text(src), dst, num_files, mode=mode)


def compact_lines(lines: DataFrame, dst: str, num_files: int = 1, value_col: str = "value",
                  mode: str = "errorifexists") -> None:
    """Write a line table into ``num_files`` text files; a writer that gets no line writes no file."""
    spark = lines.sparkSession
    previous = {k: spark.conf.get(k) for k in ("spark.sql.files.ignoreCorruptFiles", "spark.sql.files.ignoreMissingFiles")}
    try:
        for k in previous:
            spark.conf.set(k, "false")
        # A shuffle to exactly num_files partitions; AQE must not coalesce it, so it is a plain repartition
        # with an explicit count, which AQE leaves alone.
        out = lines.select(F.col(value_col).alias("value")).repartition(num_files)
        out.write.mode(mode).option("lineSep", "\n").text(dst)
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table into the shared work folder and read it back, so that it is computed
    once however often it is read, and a lost executor costs none of the steps before."""
    path = fresh_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
