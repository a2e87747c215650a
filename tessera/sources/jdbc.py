"""Relational tables through Spark's JDBC source and sink; the caller supplies the connection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of an integer column. Spark's ranges
    are half-open and the first and last are unbounded, so no row is lost or read twice and rows
    with a null column value land in the first range."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               staging_table: str | None = None) -> None:
    """Append rows to a table. Each task writes its partition in one transaction, so a failed task
    leaves nothing behind; a task retried after its commit could append twice, so callers who need
    exactly-once appends should write to ``staging_table`` and move the rows in one statement."""
    target = staging_table or table
    df.write.mode("append").jdbc(url, target, properties=properties or {})
