"""All pairs of embeddings within a cosine threshold, by dual traversal of cover trees.

Equal vectors are collapsed into one member first. Members are dealt into blocks of bounded size. Each block
becomes a cover tree once: nested levels of centres with halving radii, each node with the true distance to its
farthest member. Every two trees then meet in one task. Nodes are dropped together when their centres are farther
apart than both radii and the threshold allow, and what remains is compared exactly, many members at a time.
Links are counted, and only as many leave a task as keep its groups joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import keep, table
from tessera.operators.graph import component_labels

#: Members of a block, about.
BLOCK = 8192
#: Radii of the tree's levels. On the unit sphere two vectors are at most 2 apart.
RADII = (1.0, 0.5, 0.25)
#: Members that are compared at a time. Nodes of no more members are not parted further.
PART = 256


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def cover(points: np.ndarray, rows: np.ndarray, radius: float) -> list[np.ndarray]:
    """Part ``rows`` among centres that are more than ``radius`` apart: a list per centre, itself first."""
    within = 1 - radius ** 2 / 2
    centres = np.zeros(0, int)
    owner = np.zeros(len(rows), int)
    for start in range(0, len(rows), PART):
        part = rows[start:start + PART]
        nearest = np.full(len(part), -np.inf)
        if len(centres):
            cosines = points[part] @ points[centres].T
            owner[start:start + PART] = cosines.argmax(axis=1)
            nearest = cosines.max(axis=1)
        among = points[part] @ points[part].T
        for i in np.flatnonzero(nearest < within):
            if nearest[i] < within:
                owner[start:start + PART][among[i] > nearest] = len(centres)
                nearest = np.maximum(nearest, among[i])
                centres = np.append(centres, part[i])
    order = np.argsort(owner, kind="stable")
    parts = np.split(rows[order], np.flatnonzero(np.diff(owner[order])) + 1)
    return [np.concatenate([[c], p[p != c]]) for c, p in zip(centres, parts)]


def plant(points: np.ndarray, rows: np.ndarray, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` in the order of their cover tree, and the first level at which each is a centre. A node's members
    stand together, its centre first."""
    if level == len(RADII) or level and len(rows) <= PART:
        return rows, np.full(len(rows), len(RADII))
    order, levels = zip(*(plant(points, part, level + 1) for part in cover(points, rows, RADII[level])))
    for below in levels:
        below[0] = level
    return np.concatenate(order), np.concatenate(levels)


class Tree:
    """Points in the order of :func:`plant`, with the radius of every node at the place of its centre."""

    def __init__(self, points: np.ndarray, levels: np.ndarray):
        self.points, self.levels = points, levels
        self.rough = points.astype(np.float32)
        self.radius = []
        for level in range(len(RADII)):
            starts = np.flatnonzero(levels <= level)
            centre = np.repeat(starts, np.diff(starts, append=len(points)))
            apart = np.linalg.norm(points - points[centre], axis=1)
            self.radius.append(np.zeros(len(points)))
            self.radius[level][starts] = np.maximum.reduceat(apart, starts)

    def nodes(self, rows: np.ndarray, level: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Of whole nodes' ``rows``: those alone in their node of this level, and the other nodes' members."""
        starts = np.flatnonzero(self.levels[rows] <= level)
        sizes = np.diff(starts, append=len(rows))
        return rows[starts[sizes == 1]], [rows[s:s + n] for s, n in zip(starts[sizes > 1], sizes[sizes > 1])]


def _runs(nodes: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Neighbouring nodes together, up to about ``PART`` members."""
    run: list[np.ndarray] = []
    for node in nodes:
        if run and sum(map(len, run)) + len(node) > PART:
            yield run
            run = []
        run.append(node)
    if run:
        yield run


class Links:
    """Counts of linked members on both sides, and the groups that links join."""

    def __init__(self, left: Tree, right: Tree, copies: tuple[np.ndarray, np.ndarray], cosine: float):
        self.left, self.right, self.copies, self.cosine = left, right, copies, cosine
        self.near = float(np.sqrt(2 - 2 * cosine)) + 1e-6
        # Rounding to single precision moves the cosine of unit vectors by less than this.
        self.rough = cosine - (left.points.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self.counts = (np.zeros(len(left.points), int), np.zeros(len(right.points), int))
        self.edges: list[tuple[int, int]] = []

    def exact(self, a: np.ndarray, b: np.ndarray) -> None:
        """Compare all of ``a`` with all of ``b``, a bounded part of ``a`` at a time: in single precision first,
        then in double precision those that may have a link."""
        others = self.right.rough[b].T
        for start in range(0, len(a), PART):
            part = a[start:start + PART]
            maybe = self.left.rough[part] @ others >= self.rough
            if not maybe.any():
                continue
            rows, columns = part[maybe.any(axis=1)], b[maybe.any(axis=0)]
            linked = self.left.points[rows] @ self.right.points[columns].T >= self.cosine
            if self.left is self.right:
                linked &= rows[:, None] != columns[None]
            if linked.any():
                self.counts[0][rows] += linked @ self.copies[1][columns]
                self.counts[1][columns] += self.copies[0][rows] @ linked
                self._join(rows, columns, linked)

    def _join(self, a: np.ndarray, b: np.ndarray, linked: np.ndarray) -> None:
        """Keep links enough to join the same rows and columns: from a row to its new columns, from
        these to their new rows, and so on."""
        new_row, new_column = linked.any(axis=1), linked.any(axis=0)
        for i in np.flatnonzero(new_row):
            if not new_row[i]:
                continue
            new_row[i] = False
            front = np.array([i])
            while len(front):
                columns = np.flatnonzero(linked[front].any(axis=0) & new_column)
                new_column[columns] = False
                self.edges += [(a[i], b[j]) for j in columns]
                front = np.flatnonzero(linked[:, columns].any(axis=1) & new_row) if len(columns) else columns
                new_row[front] = False
                # A row is tied to the group by the first column of its own, which the group holds.
                self.edges += [(a[r], b[c]) for r, c in zip(front, linked[front].argmax(axis=1))]

    def traverse(self, a: np.ndarray, b: np.ndarray, level: int = 0) -> None:
        """Compare the members ``a`` of whole nodes on the left with ``b`` on the right, node by node."""
        if level == len(RADII) or min(len(a), len(b)) <= PART:
            return self.exact(a, b)
        (alone_a, nodes_a), (alone_b, nodes_b) = self.left.nodes(a, level), self.right.nodes(b, level)
        self.exact(alone_a, alone_b)
        for run, close in self._close(self.left, nodes_a, self.right, b, level):
            self.traverse(run, close, level + 1)
        for run, close in self._close(self.right, nodes_b, self.left, alone_a, level):
            self.traverse(close, run, level + 1)

    def _close(self, tree: Tree, nodes: list[np.ndarray], other: Tree, rows: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The members of neighbouring ``nodes``, with those of the other tree's ``rows`` whose nodes may link to them."""
        starts = np.flatnonzero(other.levels[rows] <= level)
        sizes = np.diff(starts, append=len(rows))
        centres = rows[starts]
        for run in _runs(nodes):
            own = np.array([node[0] for node in run])
            reach = tree.radius[level][own][:, None] + other.radius[level][centres] + self.near
            close = (_distance(tree.points[own], other.points[centres]) <= reach).any(axis=0)
            if close.any():
                yield np.concatenate(run), rows[np.repeat(close, sizes)]


def _units(vectors: np.ndarray) -> np.ndarray:
    """The same directions at length one, in double precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _points(group: pa.Table, kind: str) -> np.ndarray:
    return _units(np.frombuffer(b"".join(group.column("vector").to_pylist()), kind).reshape(group.num_rows, -1))


def _every(tree: Tree) -> np.ndarray:
    return np.arange(len(tree.points))


def _plant(cosine: float, kind: str):
    """Puts a block in the order of its tree and links its members with each other."""
    def grow(group: pa.Table) -> pa.Table:
        points = _points(group, kind)
        order, levels = plant(points.astype(np.float32), np.arange(len(points)))
        group, tree = group.take(pa.array(order)), Tree(points[order], levels)
        ids, copies = group.column("member").to_numpy(), group.column("n").to_numpy()
        links = Links(tree, tree, (copies, copies), cosine)
        links.traverse(_every(tree), _every(tree))
        edges = np.array(sorted(links.edges), int).reshape(-1, 2)
        joined = pa.ListArray.from_arrays(np.searchsorted(edges[:, 0], np.arange(len(ids) + 1)).astype(np.int32), ids[edges[:, 1]])
        return (group.append_column("place", pa.array(_every(tree))).append_column("level", pa.array(levels))
                .append_column("links", pa.array(links.counts[0])).append_column("joined", joined))

    return grow


def _meet(cosine: float, kind: str):
    """Links the members of two blocks."""
    def meet(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("block", "ascending"), ("place", "ascending")])
        second = int(np.searchsorted(group.column("block").to_numpy(), key[2].as_py()))
        points, levels = _points(group, kind), group.column("level").to_numpy()
        ids, copies = group.column("member").to_numpy(), group.column("n").to_numpy()
        if second in (0, len(ids)):  # vectors of this length are in one of the blocks only
            return pa.table({"src": ids[:0], "dst": ids[:0], "links": ids[:0]})
        left, right = (Tree(points[side], levels[side]) for side in (slice(second), slice(second, None)))
        links = Links(left, right, (copies[:second], copies[second:]), cosine)
        links.traverse(_every(left), _every(right))
        edges = np.array(links.edges, int).reshape(-1, 2)
        counts = np.concatenate(links.counts)
        linked = np.flatnonzero(counts)
        return pa.table({"src": np.concatenate([ids[edges[:, 0]], ids[linked]]),
                         "dst": np.concatenate([ids[second + edges[:, 1]], ids[linked]]),
                         "links": np.concatenate([np.zeros(len(edges), np.int64), counts[linked]])})

    return meet


def _usable(kind: str):
    """Vectors as bytes of their own type, with the unit vectors by which equal ones are found. Both are null where
    a vector has no direction. Those of one length are scaled together."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            sizes = column.value_lengths().fill_null(0).to_numpy()
            found = np.full((2, len(sizes)), None, object)
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                v = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, size)
                directed = np.isfinite(v).all(axis=1) & v.any(axis=1)
                v = v[directed]
                found[:, rows[directed]] = [[x.tobytes() for x in v], [x.tobytes() for x in _units(v)]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.binary()) for x in found)], ["vec_id", "vector", "unit"])

    return usable


def link_embeddings(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``vectors(vec_id, embedding)``.

    Two rows link when the cosine of their vectors, in double precision, is at least ``cosine``.
    component_id is the smallest vec_id that links reach, and the row with that id is kept. Vectors that
    are null, empty or zero, or hold a null or a non-finite number, link with nothing, nor do vectors of
    different lengths. Equal vectors link like others; other columns are ignored."""
    kind = "f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "f8"
    rows = vectors.select("vec_id", "embedding").mapInArrow(_usable(kind), "vec_id long, vector binary, unit binary")
    rows = keep(rows.select("vec_id", "vector", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")).alias("member")), "coded-vectors")
    blocks = max(1, -(-rows.agg(F.count_distinct("member")).first()[0] // BLOCK))
    members = (rows.where(F.col("member").isNotNull()).groupBy("member").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("n"))
               .select(F.octet_length("vector").alias("size"), F.pmod(F.xxhash64("member"), F.lit(blocks)).cast("int").alias("block"), "member", "n", "vector"))
    trees = keep(members.groupBy("size", "block").applyInArrow(
        _plant(cosine, kind), "size int, block int, member long, n long, vector binary, place long, level long, links long, joined array<long>"), "vector-trees")
    others = F.filter(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda k: k != F.col("block"))
    meetings = F.transform(others, lambda k: F.struct(F.least(k, F.col("block")).alias("i"), F.greatest(k, F.col("block")).alias("j")))
    found = keep(trees.select("size", "block", "place", "level", "member", "n", "vector", F.inline(meetings))
                 .groupBy("size", "i", "j").applyInArrow(_meet(cosine, kind), "src long, dst long, links long"), "vector-links")
    counts = (trees.select("member", (F.col("links") + F.col("n") - 1).alias("links")).unionByName(found.select(F.col("src").alias("member"), "links"))
              .groupBy("member").agg(F.sum("links").alias("n_links")))
    edges = trees.select(F.col("member").alias("src"), F.explode("joined").alias("dst")).unionByName(found.select("src", "dst"))
    joined = component_labels(edges, "src", "dst").withColumnRenamed("node", "member")
    groups = keep(counts.join(joined, "member", "left").select("member", "n_links", F.coalesce("component", "member").alias("group")), "vector-groups")
    placed = keep(rows.where(F.col("member").isNotNull()).select("vec_id", "member").join(groups, "member").drop("member"), "placed-vectors")
    smallest = keep(placed.groupBy("group").agg(F.min("vec_id").alias("component_id")), "vector-group-ids")
    return (placed.join(smallest, "group").select("vec_id", "n_links", "component_id")
            .unionByName(rows.where(F.col("member").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return link_embeddings(table(spark, data_dir, "embeddings"))
