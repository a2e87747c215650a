"""Pairs of items that occur together in many groups, such as patents cited by the same later patents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import bounded_tasks
from tessera.sources.sinks import stored


def shared_pairs(edges: DataFrame, group: str, item: str, min_shared: int = 2, block: int = 256) -> DataFrame:
    """``(item_a, item_b, n_shared, n_a, n_b)`` for items that share at least ``min_shared`` groups.

    ``edges`` holds distinct, non-null ``(group, item)`` pairs; ``n_a`` and ``n_b`` are the groups of each item, and
    ``item_a`` is the smaller one. Items in fewer groups than ``min_shared`` are dropped before any pair is made.

    A group's items become a list, and a list longer than about ``block`` items is cut by a hash into parts of
    that size. Parts meet themselves and each other as separate rows, so the pairs of one long list are made by
    many tasks. The number of groups of an item travels with it, which saves joins with the far larger pairs.
    The pairs are counted ahead, and the tasks that add them up are planned for that number."""
    spark = edges.sparkSession
    edges = stored(edges, "group-items")
    with bounded_tasks(spark, edges.count()):
        lists = stored(_item_lists(edges, group, item, min_shared, block), "item-lists")
        sizes = lists.groupBy("g").agg(F.sum(F.size("items")).alias("n"))
        n_pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    with bounded_tasks(spark, int(n_pairs)):
        return stored(_count_pairs(lists).where(F.col("n_shared") >= min_shared), "shared-pairs")


def _item_lists(edges: DataFrame, group: str, item: str, min_shared: int, block: int) -> DataFrame:
    """``(g, part, parts, items)``: every group's items with their numbers of groups, long lists cut into parts."""
    degrees = edges.groupBy(item).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    members = stored(edges.join(degrees, item).select(F.col(group).alias("g"), F.col(item).alias("item"), "n"), "members")
    long = (members.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts")).where("parts > 1"))
    dealt = members.join(long, "g", "left").select(
        "g", "item", "n", F.coalesce("parts", F.lit(1)).alias("parts"),
        F.coalesce(F.pmod(F.xxhash64("item"), F.col("parts")), F.lit(0)).cast("int").alias("part"))
    return dealt.groupBy("g", "part", "parts").agg(F.collect_list(F.struct("item", "n")).alias("items"))


def _count_pairs(lists: DataFrame) -> DataFrame:
    """How many lists hold each pair of items, ``(item_a, item_b, n_shared, n_a, n_b)``."""
    def pairs(left_right: DataFrame) -> DataFrame:
        left = left_right.select(F.explode("left").alias("x"), "right")
        return left.select("x", F.explode("right").alias("y"))

    # Lists are far smaller than their pairs, so they are spread over as many tasks as the pairs need.
    tasks = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    within = pairs(lists.repartition(tasks).select(F.col("items").alias("left"), F.col("items").alias("right"))).where("x.item < y.item")
    cut = lists.where("parts > 1")
    first = cut.where("part + 1 < parts").select("g", F.explode(F.expr("sequence(part + 1, parts - 1)")).alias("part"),
                                                F.col("items").alias("left"))
    across = pairs(first.join(cut.select("g", "part", F.col("items").alias("right")), ["g", "part"]).select("left", "right"))
    ordered = across.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
    together = within.unionByName(ordered).select(
        F.col("x.item").alias("item_a"), F.col("y.item").alias("item_b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b"))
    return together.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("n_shared"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"))
