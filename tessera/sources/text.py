"""Readers for line-oriented text: plain lines, key/value lines, delimited fields and tagged ledgers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fields import after_first, before_first


def read_lines(spark: SparkSession, paths: str | list[str], line_sep: str = "\n") -> DataFrame:
    """One row per line of a file or of every file in a folder: ``(file, value)``.

    The line separator is fixed to ``\\n`` so a trailing carriage return stays part of the line.
    """
    df = spark.read.option("lineSep", line_sep).text(paths)
    return df.select(F.col("_metadata.file_path").alias("file"), "value")


def split_key_value(df: DataFrame, col: str = "value", sep: str = "\t",
                    key: str = "key", value: str = "value") -> DataFrame:
    """Split a line at the first separator; without one the line is the key and the value is empty."""
    line = F.col(col)
    return df.withColumns({key: before_first(line, sep), value: after_first(line, sep)})


def read_key_value(spark: SparkSession, paths: str | list[str], sep: str = "\t") -> DataFrame:
    """Key/value text files: ``(file, key, value)``."""
    return split_key_value(read_lines(spark, paths), "value", sep).select("file", "key", "value")


def read_delimited(spark: SparkSession, path: str | list[str], columns: list[str], sep: str = "\t") -> DataFrame:
    """Load delimited text into named, untyped fields. Quotes are data, absent fields are null, present
    but empty ones are empty strings; fields beyond ``columns`` and empty lines are left out. Only a line
    feed ends a row: a carriage return is data."""
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != "")
    fields = lines.select(F.split("value", re.escape(sep), -1).alias("fields"))
    return fields.select(*(F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)))


def source_tag(file_col: str = "file") -> F.Column:
    """The tag of a file: its name after the last ``/`` up to the first ``-``."""
    name = F.element_at(F.split(F.col(file_col), "/"), -1)
    return F.substring_index(name, "-", 1)


def tag_lines(lines: DataFrame, file_col: str = "file", value_col: str = "value", sep: str = ",",
              trim: bool = False) -> DataFrame:
    """Tag ledger lines by source file and split them into join key and payload (commas kept)."""
    text = F.col(value_col)
    if trim:
        from tessera.functions.fields import strip_white_space
        text = strip_white_space(text)
    return lines.withColumns({
        "source": source_tag(file_col),
        "key": before_first(text, sep),
        "payload": after_first(text, sep),
    })


def read_tagged(spark: SparkSession, paths: str | list[str], sep: str = ",", trim: bool = False) -> DataFrame:
    """Ledger-style text files tagged by source file name: ``(file, value, source, key, payload)``."""
    return tag_lines(read_lines(spark, paths), "file", "value", sep, trim)


def read_url_log(spark: SparkSession, paths: str | list[str], on_error: str = "drop",
                 quarantine_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Access-log files of ``time<TAB>URL`` lines as ``(file, time, url)`` rows with valid URLs.

    Under ``drop`` invalid lines are left out (and written with their reason to ``quarantine_path``
    when given); under ``fail`` the first invalid line stops the job."""
    from tessera.functions.fields import strip_white_space
    from tessera.functions.urls import url_problem

    lines = split_key_value(read_lines(spark, paths), "value", "\t", "time", "rest")
    checked = lines.withColumn("url", strip_white_space("rest")).withColumn(
        "reason", F.when(~F.col("value").contains("\t"), F.lit("no_tab")).otherwise(url_problem(F.col("url"))))
    if on_error == "fail":
        checked = checked.withColumn("_guard", F.when(F.col("reason").isNotNull(), F.raise_error(
            F.concat(F.lit("invalid access-log line in "), F.col("file"), F.lit(": "), F.col("reason")))))
        return checked.where(F.col("_guard").isNull()).select("file", "time", "url")
    if on_error != "drop":
        raise ValueError(f"unknown policy {on_error!r}; use 'drop' or 'fail'")
    if quarantine_path:
        checked.where(F.col("reason").isNotNull()).select("file", "value", "reason") \
            .write.mode(mode).parquet(quarantine_path)
    return checked.where(F.col("reason").isNull()).select("file", "time", "url")
