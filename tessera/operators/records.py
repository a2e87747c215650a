"""Record operators: positional fields, row filters, sampling, field audits, case mapping, ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.fields import field, is_ascii_digits, split_fields
from tessera.functions.text import hash60
from tessera.session import fresh_path


def select_fields(df: DataFrame, fields: dict[str, int], col: str = "value", sep: str = ",",
                  keep: list[str] | None = None) -> DataFrame:
    """Split a line literally at ``sep`` (empty pieces and quotes kept) and pick fields by position;
    an absent field is null. Adds ``n_fields``."""
    parts = split_fields(col, sep)
    cols = [F.col(c) for c in (keep if keep is not None else df.columns)]
    picked = [field(parts, i).alias(name) for name, i in fields.items()]
    return df.select(*cols, *picked, F.size(parts).alias("n_fields"))


def keep_digits(df: DataFrame, col: str) -> DataFrame:
    """Rows whose field is one or more ASCII digits; rejects empties, signs, decimals and headers."""
    return df.where(is_ascii_digits(col))


def keep_present(df: DataFrame, col: str) -> DataFrame:
    """Rows whose field is non-empty and does not start with a double quote."""
    c = F.col(col)
    return df.where(c.isNotNull() & (F.length(c) > 0) & ~c.startswith('"'))


def sample_percent(df: DataFrame, pct: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability pct/100, repeatably per seed."""
    if pct <= 0:
        return df.limit(0)
    if pct >= 100:
        return df
    return df.sample(withReplacement=False, fraction=pct / 100.0, seed=seed)


def sample_file_rows(df: DataFrame, pct: float, seed: int) -> DataFrame:
    """Each row of a parquet table kept with probability pct/100 by a hash of the seed, its file and its
    place there. The same files give the same rows however a scan is split. A narrow filter."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1_000_000)) < pct * 10_000)


def keyed_sample(df: DataFrame, key: str, pct: int, seed: int) -> DataFrame:
    """Keep the rows whose ``hash60(seed, key) mod 100`` is below ``pct``: all rows of a key stay or
    go together and the choice does not depend on partitioning. A narrow filter."""
    return df.where((hash60(F.lit(str(seed)), F.col(key)) % 100) < pct)


def field_class(c: str | Column) -> Column:
    """MISSING when absent or empty, QUOTED when it starts with a double quote, else VALID."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.when(col.isNull() | (col == ""), F.lit("MISSING"))
            .when(col.startswith('"'), F.lit("QUOTED"))
            .otherwise(F.lit("VALID")))


def upper_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Upper-case string columns with Spark's full Unicode mapping (ß becomes SS); null stays null."""
    return df.withColumns({c: F.upper(F.col(c)) for c in cols})


def sort_by_key(df: DataFrame, key: str | list[str], num_partitions: int = 1) -> DataFrame:
    """Hash-spread rows over ``num_partitions`` and sort each partition by the key (one sorted file each)."""
    keys = [key] if isinstance(key, str) else key
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in an order when one is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def positions(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Global 1-based positions in a total order without moving all rows to one task.

    A range-partitioned sort gives ordered partitions; each partition's rows are numbered locally
    and offset by the sizes of the partitions before it (a tiny per-partition count). The sorted rows
    are stored once and both the sizes and the rows are read from there: a second sort could part
    equal or sampled keys elsewhere."""
    path = fresh_path(df.sparkSession, "positions")
    (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
     .withColumn("_local", F.monotonically_increasing_id()).write.parquet(path))
    with_pid = df.sparkSession.read.parquet(path)
    sizes = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: a bounded table, safe to broadcast.
    joined = with_pid.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("bigint")) \
        .drop("_pid", "_local", "_first", "_offset")


def audit_field(df: DataFrame, col: str | Column, name: str = "field_audit"):
    """Class every row by a field (MISSING, QUOTED or VALID) and pass the VALID rows on.

    Returns ``(valid_rows, observation)``: the observation holds the count of each class as job
    counters and is filled when an action runs over ``valid_rows``."""
    from pyspark.sql import Observation
    obs = Observation(name)
    classed = df.withColumn("_class", field_class(col))
    counted = classed.observe(obs, *[F.sum(F.when(F.col("_class") == c, 1).otherwise(0)).alias(c)
                                     for c in ("MISSING", "QUOTED", "VALID")])
    return counted.where(F.col("_class") == "VALID").drop("_class"), obs
