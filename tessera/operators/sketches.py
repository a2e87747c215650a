"""Approximate aggregates: distinct counts, quantiles and heavy hitters with bounded shuffles.

Heavy hitters use mergeable Misra-Gries summaries: each task keeps at most ``k`` counters, which
under-count any item by at most ``n_task / (k + 1)``; adding the summaries of all tasks per item
under-counts by at most ``n / (k + 1)`` overall. Only ``k`` rows per task are shuffled, however many
distinct items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.01, out: str = "n_distinct_approx") -> DataFrame:
    """HyperLogLog++ estimate of distinct values per key; right for few, large groups."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(out))


def approx_quantiles_by(df: DataFrame, key: str, value: str, quantiles: list[float], names: list[str],
                        accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile estimates per key, rank error about ``1 / accuracy``, plus the exact count."""
    q = F.percentile_approx(value, quantiles, accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _reduce_summary(summary: pd.Series, k: int) -> pd.Series:
    if len(summary) <= k:
        return summary
    cut = summary.nlargest(k + 1).iloc[-1]
    kept = summary[summary > cut] - cut
    return kept


def misra_gries(df: DataFrame, item: str, k: int, out: str = "n_approx", with_total: bool = False) -> DataFrame:
    """Approximate count of every frequent item: ``(item, n_approx)`` with ``n_approx`` at most the
    true count and at least the true count minus ``rows / (k + 1)``; rare items may be missing.

    With ``with_total`` the result also holds one row with a null item whose count is the exact
    number of non-null items seen, gathered in the same pass over the input."""
    item_type = df.schema[item].dataType
    schema = T.StructType([T.StructField(item, item_type), T.StructField(out, T.LongType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            counts = batch[item].dropna().value_counts()
            if counts.empty:
                continue
            seen += int(counts.sum())
            summary = _reduce_summary(summary.add(counts, fill_value=0).astype("int64"), k)
        items = summary.index.to_list()
        values = summary.to_numpy(dtype="int64").tolist()
        if with_total:
            items.append(None)
            values.append(seen)
        if items:
            yield pd.DataFrame({item: pd.Series(items, dtype=object), out: pd.Series(values, dtype="int64")})

    partial = df.select(item).where(F.col(item).isNotNull()).mapInPandas(summarise, schema)
    return partial.groupBy(item).agg(F.sum(out).cast("bigint").alias(out))
