"""Grouped statistics: counts, distinct counts, frequency summaries, maxima and mergeable means."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str | list[str], out: str = "n") -> DataFrame:
    """Rows per value of the key; the empty text and null are groups like any other."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def distinct_count_by(df: DataFrame, key: str, value: str, out: str = "n_distinct") -> DataFrame:
    """Exact number of distinct non-null values per key. Planned as two aggregations, the first on
    (key, value), so a key holding a third of the rows is still spread over many tasks."""
    pairs = df.where(F.col(value).isNotNull()).select(key, value).distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def value_histogram(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, count each value, then summarise those frequencies: number of distinct values,
    min, median (the element at zero-based index n/2 of the ascending frequencies), max, mean and
    population standard deviation.

    The summary is built from the frequencies of frequencies: a key with N rows has at most about
    sqrt(2N) distinct frequency values, so even a key holding most of the rows yields a short list.
    Sums over that list give the count, mean and deviation exactly, and a running sum over it finds
    the median without gathering every frequency of a key in one place."""
    freqs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("freq"))
    fof = freqs.groupBy(key, "freq").agg(F.count(F.lit(1)).alias("m"))
    running = Window.partitionBy(key).orderBy("freq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fof = fof.withColumn("cum", F.sum("m").over(running)).withColumn("n_values", F.sum("m").over(Window.partitionBy(key)))
    f, m = F.col("freq").cast("double"), F.col("m").cast("double")
    # Distances from the mean keep the digits that a difference of large squares would lose.
    fof = fof.withColumn("_mean", F.sum(f * m).over(Window.partitionBy(key)) / F.col("n_values"))
    summary = fof.groupBy(key).agg(
        F.first("n_values").alias("n_values"),
        F.min("freq").alias("min_freq"),
        F.min(F.when(F.col("cum") > F.floor(F.col("n_values") / 2), F.col("freq"))).alias("median_freq"),
        F.max("freq").alias("max_freq"),
        (F.sum(f * m) / F.sum(m)).alias("mean_freq"),
        (F.sum(m * (f - F.col("_mean")) * (f - F.col("_mean"))) / F.sum(m)).alias("variance"),
    )
    return summary.select(key, F.col("n_values").cast("bigint").alias("n_values"), "min_freq",
                          F.col("median_freq").cast("bigint").alias("median_freq"), "max_freq", "mean_freq",
                          F.sqrt("variance").alias("stddev_freq"))


def max_of(df: DataFrame, col: str | Column, out: str = "max") -> DataFrame:
    """Largest value of a numeric column, 0 when there is none; a single partial-aggregated row."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(out))


def average_by(df: DataFrame, key: str, value: str, out: str = "mean") -> DataFrame:
    """Mean of a numeric column per key over rows with a value; keys without one are absent."""
    return df.where(F.col(value).isNotNull()).groupBy(key).agg(F.avg(value).alias(out))


def partial_averages(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mergeable partials ``(key, sum, n)`` for a mean; store them per batch and merge later."""
    return (df.where(F.col(value).isNotNull()).groupBy(key)
            .agg(F.sum(F.col(value).cast("double")).alias("sum"), F.count(F.lit(1)).alias("n")))


def merge_averages(*partials: DataFrame, key: str = "key") -> DataFrame:
    """Add partials per key and divide: ``(key, sum, n, mean)``. Order and grouping of partials do not matter."""
    union = reduce(lambda a, b: a.unionByName(b), partials)
    return (union.groupBy(key).agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
            .withColumn("mean", F.col("sum") / F.col("n")))


def diversity(n: str | Column) -> Column:
    """1 minus the sum of squared shares of the weights ``n`` of a group's classes: 0 if all weight is in one
    class, near 1 if it is spread evenly over many. Null without any weight. An aggregate over one row per class."""
    n = (F.col(n) if isinstance(n, str) else n).cast("double")
    return 1 - F.try_divide(F.sum(n * n), F.sum(n) * F.sum(n))


def retention(events: DataFrame, who: str, period: str) -> DataFrame:
    """``(cohort, since, n, share)``: of those first seen in a period, how many are seen again later.

    ``period`` numbers the periods without gaps; ``since`` counts them from the cohort's own, which has share 1.
    Events are reduced to one row per person and period first, so a very active one is no burden."""
    seen = events.select(F.col(who).alias("who"), F.col(period).alias("period")).distinct()
    seen = seen.withColumn("cohort", F.min("period").over(Window.partitionBy("who")))
    counts = seen.groupBy("cohort", (F.col("period") - F.col("cohort")).alias("since")).agg(F.count(F.lit(1)).alias("n"))
    size = F.max("n").over(Window.partitionBy("cohort"))  # nobody is seen before their first period
    return counts.select("cohort", "since", "n", (F.col("n") / size).alias("share"))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered from 1. Spark plans ``orderBy().limit()`` as a
    per-partition top-k followed by a merge of k rows per partition, so no full sort happens."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(_window(order)).cast("int"))


def _window(order: list[Column]):
    return Window.orderBy(*order)


def class_counts(df: DataFrame, class_col: str | Column, classes: list[str], out: str = "n") -> DataFrame:
    """One row per listed class with its row count, zero included, from a single global aggregate."""
    c = F.col(class_col) if isinstance(class_col, str) else class_col
    agg = df.agg(*[F.sum(F.when(c == name, 1).otherwise(0)).cast("bigint").alias(f"c{i}")
                   for i, name in enumerate(classes)])
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(classes))
    return agg.selectExpr(f"stack({len(classes)}, {pairs}) as (class, {out})").select(
        F.col("class"), F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out))
