"""Joins of source-tagged records: a two-source equi-join and a join keeping keys seen in several sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def inner_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Equi-join on a key, duplicates multiplying; the key is emitted once. Spark picks broadcast
    or sort-merge from runtime sizes, and AQE splits a skewed key's partition across tasks."""
    return left.join(right, key, "inner")


def join_sources(sources: dict[str, DataFrame], key: str, min_sources: int = 2, split: int = 10_000) -> DataFrame:
    """Keep keys found in at least ``min_sources`` of the sources.

    ``sources`` maps a name to a frame of ``(key, payload columns...)``. For a kept key every
    combination of one row from each source holding the key is returned, and a source without the
    key contributes nulls. Output columns: the key, then each source's other columns in order.

    A small aggregation records, per key, which sources hold it (a bitmask) and how often. A key with more
    than ``split`` rows in a source is cut into slices of about that size: the rows of its largest source are
    dealt out over the slices, those of the others stand in every slice. All sources then meet in one grouping
    by key and slice, where each combination is made once, and a hot key is shared by many tasks. A row's slice
    follows from its place in its source, so a source must give its rows in the same order when read again."""
    names = list(sources)
    bit = {n: 1 << i for i, n in enumerate(names)}
    kinds = {n: T.StructType([f for f in df.schema.fields if f.name != key]) for n, df in sources.items()}
    rows = reduce(lambda a, b: a.unionByName(b), [
        df.select(key, F.lit(bit[n]).alias("_source"), *[
            (F.struct(*kinds[m].names) if m == n else F.lit(None).cast(kinds[m])).alias(f"_{m}") for m in names])
        for n, df in sources.items()])
    counts = rows.groupBy(key, "_source").agg(F.count(F.lit(1)).alias("_n"))
    keys = counts.groupBy(key).agg(F.bit_or("_source").alias("_mask"), F.max_by("_source", F.struct("_n", "_source")).alias("_largest"),
                                   F.ceil(F.max("_n") / split).cast("int").alias("_slices"))
    placed = rows.withColumn("_row", F.monotonically_increasing_id()).join(keys.where(F.bit_count("_mask") >= min_sources), key)
    own = F.array(F.pmod(F.xxhash64("_row"), F.col("_slices")).cast("int"))
    slices = F.when(F.col("_largest") == F.col("_source"), own).otherwise(F.sequence(F.lit(0), F.col("_slices") - 1))
    met = (placed.withColumn("_slice", F.explode(slices)).groupBy(key, "_slice", "_mask")
           .agg(*[F.collect_list(f"_{n}").alias(f"_{n}") for n in names]))
    for n in names:  # the largest source may have dealt no row to a slice
        met = met.where((F.col("_mask").bitwiseAND(bit[n]) == 0) | (F.size(f"_{n}") > 0))
    for n in names:
        met = met.withColumn(f"_{n}", F.explode_outer(f"_{n}"))
    return met.select(key, *[F.col(f"_{n}.{c}") for n in names for c in kinds[n].names])
