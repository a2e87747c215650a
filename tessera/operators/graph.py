"""Graph operators over edge tables ``(src, dst)``: inversion, degrees, ordering and iterative analyses.

Iterative jobs (PageRank, components, hop distance) cut their lineage every round by writing the
round's state as a table in the session's shared checkpoint folder, so a lost executor only costs
one round and the plan of each round stays small.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.session import bounded_tasks, checkpoint_dir


def reverse_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Swap the two ends of every edge, keeping the column names."""
    return edges.select(F.col(dst).alias(src), F.col(src).alias(dst))


def invert_edges(edges: DataFrame, src: str, dst: str, out: str = "sources") -> DataFrame:
    """For each destination, the sorted list of every source pointing at it, duplicates kept.

    ``collect_list`` aggregates partially on the map side, so a heavily cited node arrives at its
    reducer as one partial list per map task rather than as single rows."""
    return (edges.where(F.col(dst).isNotNull())
            .groupBy(dst).agg(F.sort_array(F.collect_list(src)).alias(out)))


def in_degree(edges: DataFrame, dst: str, out: str = "degree") -> DataFrame:
    """Incoming edges per destination, duplicates counted; nodes never pointed at are absent."""
    return edges.where(F.col(dst).isNotNull()).groupBy(dst).agg(F.count(F.lit(1)).alias(out))


def degree_histogram(degrees: DataFrame, degree: str = "degree", out: str = "n_nodes") -> DataFrame:
    """How many nodes have each degree."""
    return degrees.groupBy(degree).agg(F.count(F.lit(1)).alias(out))


def sort_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Global order by source, then destination, as strings by code point; null destinations first."""
    return edges.orderBy(F.col(src).asc_nulls_first(), F.col(dst).asc_nulls_first())


def simple_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct ``(src, dst)`` pairs without null ends or self loops: the graph's edge set."""
    return (edges.where(F.col(dst).isNotNull() & F.col(src).isNotNull() & (F.col(src) != F.col(dst)))
            .select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct())


def graph_nodes(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct non-null values among both ends: the graph's node set, column ``node``."""
    return (edges.select(F.col(src).alias("node"))
            .unionByName(edges.select(F.col(dst).alias("node")))
            .where(F.col("node").isNotNull()).distinct())


class _Rounds:
    """Keeps an iterative job's state between rounds as parquet tables in the shared checkpoint
    folder: each round is written once and read back, which cuts the plan's lineage (so planning
    stays constant-time) and survives lost executors. Round folders made by this run are removed
    once a later round has replaced them."""

    def __init__(self, spark, keep_last: int = 2):
        self.spark = spark
        self.keep_last = keep_last
        self.base = checkpoint_dir(spark).rstrip("/") + "/tessera-rounds/" + uuid.uuid4().hex
        self.round = 0
        self.paths: list[str] = []
        self.names: list[str] = []

    def keep(self, df: DataFrame, metric=None):
        """Write one round; with ``metric`` (a named aggregate column) also return its value,
        gathered by an ``Observation`` during the same write instead of a second job."""
        self.round += 1
        path = f"{self.base}/{self.round:05d}"
        obs = None
        if metric is not None:
            obs = Observation(f"round{self.round}")
            df = df.observe(obs, metric.alias("m"))
        df.write.mode("errorifexists").parquet(path)
        self.paths.append(path)
        # Keep the last rounds: the current one and those it was computed from.
        while len(self.paths) > self.keep_last:
            self._delete(self.paths.pop(0))
        out = self.spark.read.parquet(path)
        if obs is not None:
            return out, obs.get["m"]
        return out

    def table(self, df: DataFrame) -> DataFrame:
        """Write a table every round reads (such as the edge set) once, and read it back."""
        path = f"{self.base}/input-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def bucketed(self, df: DataFrame, key: str) -> DataFrame:
        """Write a table every round joins on ``key`` in buckets of that key, so that a join moves only the
        other side. :meth:`forget` takes the table's name out of the catalog again."""
        name = f"tessera_rounds_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
         .option("path", f"{self.base}/{name}").format("parquet").saveAsTable(name))
        self.names.append(name)
        return self.spark.table(name)

    def forget(self) -> None:
        """Drop this run's catalog entries. Their files stay with the other tables of the run."""
        while self.names:
            self.spark.sql(f"DROP TABLE {self.names.pop()}")

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def pagerank(edges: DataFrame, src: str, dst: str, damping: float = 0.85, tol: float = 1e-6,
             max_iter: int = 200, steps_per_round: int = 2) -> DataFrame:
    """PageRank over the distinct non-loop edges, with dangling mass spread evenly over all nodes.

    The ranks solve r = (1-d)/N + d (M r + D(r)/N). Because they sum to one, r is the normalised
    solution of the simpler system x = 1 + d M x, which has no global dangling term; x is found by
    Jacobi iteration (one join and one aggregation per step) until the largest relative change of a
    step is below ``tol``, and then divided by its sum. Starting from x = 1 the iterates grow
    monotonically towards the solution. ``steps_per_round`` steps are planned together and
    written as one round, which spreads the fixed cost of a job over several steps.
    Returns ``(node, rank)``."""
    e = simple_edges(edges, src, dst)
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("out_deg"))
    rounds = _Rounds(edges.sparkSession)
    weighted = rounds.bucketed(e.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("out_deg")).alias("w")), "src")
    nodes = rounds.table(graph_nodes(edges, src, dst))
    x = rounds.keep(nodes.select("node", F.lit(1.0).alias("x")))

    def step(cur: DataFrame, last: bool) -> DataFrame:
        # Contributions along edges and a zero entry for every node meet in one aggregation, so a
        # step is one join and one map-side combined aggregation. Each step reads the previous one
        # once, which keeps a round of several planned steps linear in size; the last step of a
        # round also carries the previous value for the change test.
        contrib = (weighted.join(cur.select(F.col("node").alias("src"), "x"), "src")
                   .select(F.col("dst").alias("node"), (F.col("x") * F.col("w")).alias("s"),
                           F.lit(None).cast("double").alias("prev")))
        if last:
            base = cur.select("node", F.lit(0.0).alias("s"), F.col("x").alias("prev"))
        else:
            base = nodes.select("node", F.lit(0.0).alias("s"), F.lit(None).cast("double").alias("prev"))
        summed = contrib.unionByName(base).groupBy("node").agg(F.sum("s").alias("s"), F.max("prev").alias("prev"))
        return summed.select("node", (F.lit(1.0) + F.lit(damping) * F.col("s")).alias("x"), "prev")

    done = 0
    while done < max_iter:
        cur = x
        for _ in range(steps_per_round - 1):
            cur = step(cur, last=False).select("node", "x")
        new_x, change = rounds.keep(step(cur, last=True), F.max(F.abs(F.col("x") - F.col("prev")) / F.col("x")))
        done += steps_per_round
        x = new_x.select("node", "x")
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still changed after {max_iter} steps")
    rounds.forget()
    total = x.agg(F.sum("x").alias("t")).first()["t"]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def component_labels(edges: DataFrame, src: str, dst: str, max_iter: int = 500) -> DataFrame:
    """``(node, component)`` for every node with an edge to another: the smallest node it is joined to.

    Min-label propagation over the undirected edge set, with a pointer-jumping step each round
    (a node adopts the label of its label), so long chains shrink geometrically. The neighbour step
    is stored before the jump: the jump then joins two plain tables, and Spark can split the label
    that most nodes share in the end. Rounds stop when no label changes; if that takes more than
    ``max_iter`` rounds, the job fails rather than return unfinished labels."""
    rounds = _Rounds(edges.sparkSession, keep_last=3)
    e = simple_edges(edges, src, dst)
    both = rounds.bucketed(e.unionByName(reverse_edges(e, "src", "dst")).distinct(), "src")
    # Start from the smallest of each node and its neighbours.
    labels = rounds.keep(both.groupBy("src").agg(F.min("dst").alias("m"))
                         .select(F.col("src").alias("node"), F.least("src", "m").alias("label")))
    for _ in range(max_iter):
        # Neighbour step: the smallest label among a node's neighbours.
        msgs = (both.join(labels.withColumnRenamed("node", "src"), "src")
                .groupBy("dst").agg(F.min("label").alias("m")).withColumnRenamed("dst", "node"))
        stepped = rounds.keep(labels.join(msgs, "node").select("node", F.least("label", "m").alias("label"), F.col("label").alias("old")))
        # Pointer jump: take the label of the current label, which is itself a node.
        jumped = (stepped.alias("a").join(stepped.alias("b"), F.col("a.label") == F.col("b.node"))
                  .select(F.col("a.node").alias("node"), F.col("b.label").alias("label"), F.col("a.old").alias("old")))
        jumped, changed = rounds.keep(jumped, F.sum(F.when(F.col("label") != F.col("old"), 1).otherwise(0)))
        labels = jumped.select("node", F.col("label"))
        if not changed:
            rounds.forget()
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"labels still changed after {max_iter} rounds")


def connected_components(edges: DataFrame, src: str, dst: str, max_iter: int = 500) -> DataFrame:
    """Weakly connected components: ``(node, component, size)`` where component is the smallest node.
    Nodes whose only edges are self loops are components of their own."""
    rounds = _Rounds(edges.sparkSession)
    # The labels travel along both directions of an edge.
    with bounded_tasks(edges.sparkSession, 2 * edges.count()):
        labels = (graph_nodes(edges, src, dst).join(component_labels(edges, src, dst, max_iter), "node", "left")
                  .select("node", F.coalesce("component", "node").alias("component")))
        labels = rounds.table(labels)
        # The sizes are stored first, so that the join meets two plain tables and a huge component is split.
        sizes = rounds.table(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
        return rounds.table(labels.join(sizes, "component").select("node", "component", "size"))


def hop_distance(edges: DataFrame, src: str, dst: str, target, max_depth: int) -> DataFrame:
    """Shortest number of edge steps from each node to ``target`` following edge direction,
    for depths 1..max_depth: breadth-first search backwards from the target. ``(node, depth)``."""
    spark = edges.sparkSession
    rounds = _Rounds(spark, keep_last=max_depth * 2 + 2)
    e = rounds.table(simple_edges(edges, src, dst))
    frontier = spark.range(1).select(F.lit(target).cast("bigint").alias("node"))
    visited = frontier
    found = []
    for depth in range(1, max_depth + 1):
        step = (e.join(frontier.withColumnRenamed("node", "dst"), "dst", "left_semi")
                .select(F.col("src").alias("node")).distinct()
                .join(visited, "node", "left_anti"))
        step = rounds.keep(step)
        found.append(step.select("node", F.lit(depth).alias("depth")))
        visited = rounds.keep(visited.unionByName(step))
        frontier = step
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def fewest_steps(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(src, dst, steps)``: the length of the shortest path between every ordered pair of different nodes that has
    one, however long. Each round extends the paths found last by one edge and keeps only pairs not seen before."""
    spark = edges.sparkSession
    rounds = _Rounds(spark)
    e = rounds.table(simple_edges(edges, src, dst))
    path = f"{rounds.base}/paths"
    node = e.schema["src"].dataType.simpleString()
    found = e
    for steps in itertools.count(1):
        found.write.mode("errorifexists").parquet(f"{path}/steps={steps}")
        last = spark.read.schema(f"src {node}, dst {node}").parquet(f"{path}/steps={steps}")
        seen = spark.read.schema(f"src {node}, dst {node}, steps int").parquet(path)
        if last.isEmpty():
            return seen
        found = (last.withColumnRenamed("dst", "via").join(e.withColumnRenamed("src", "via"), "via")
                 .where("src <> dst").select("src", "dst").distinct().join(seen, ["src", "dst"], "left_anti"))
