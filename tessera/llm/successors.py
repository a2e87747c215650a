"""Which subword ids follow which in a corpus: counts over all its texts, and shares of classes and ids."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pairs of at least this share of all pairs, so at most 1 / FREQUENT, are shared with every task. Texts are joined
#: with the counts of all others, so this decides where a pair is looked up, never whether.
FREQUENT = 1 / 10_000_000
#: Ids counted at a time.
BLOCK = 1_000_000


def count_pairs(texts: DataFrame, end: int) -> DataFrame:
    """``(before, id, n)`` over a column of texts as 16-bit ids, with ``end`` before and after each text."""
    border = np.uint16(end).tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.frombuffer(border.join([b"", *batch.column(0).to_pylist(), b""]), np.uint16)
            for i in range(0, len(ids) - 1, BLOCK):
                found = ids[i:i + BLOCK + 1].astype(np.int64)
                found, times = np.unique(found[:-1] << 16 | found[1:], return_counts=True)
                pairs, where = np.unique(np.concatenate([pairs, found]), return_inverse=True)
                n = np.bincount(where, np.concatenate([n, times]), minlength=len(pairs)).astype(np.int64)
            if len(pairs) > 4_000_000:
                yield _rows(pairs, n)
                pairs, n = pairs[:0], n[:0]
        yield _rows(pairs, n)

    def _rows(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs >> 16, pa.int32()), pa.array(pairs & 0xFFFF, pa.int32()), pa.array(n)], ["before", "id", "n"])

    return texts.mapInArrow(count, "before int, id int, n long").groupBy("before", "id").agg(F.sum("n").alias("n"))


def id_counts(pairs: DataFrame, vocabulary: int) -> np.ndarray:
    found = pairs.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(vocabulary, np.int64)
    out[found["id"].to_numpy()] = found["n"].to_numpy()
    return out


def pair_code(before: str, after: str) -> Column:
    return F.shiftleft(F.col(before).cast("long"), 16).bitwiseOR(F.col(after).cast("long"))


def neighbour_sketches(pairs: DataFrame, counts: np.ndarray, size: int = 96, seed: int = 0) -> np.ndarray:
    """A row per id that sums random vectors of its neighbours over the whole corpus: those of the ids
    before it in the first half, of those after it in the second."""
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal((len(counts), size // 2)).astype(np.float32) / np.sqrt(np.maximum(counts, 1))[:, None].astype(np.float32)
    shared = pairs.sparkSession.sparkContext.broadcast(vectors)

    def add(group: pa.Table) -> pa.Table:
        # In a fixed order, so that the same corpus gives the same sums.
        group = group.sort_by([("one", "ascending"), ("other", "ascending")])
        one, other, n = (group.column(c).to_numpy() for c in ("one", "other", "n"))
        first = np.flatnonzero(np.append(True, np.diff(one) != 0))
        ends = [*first[1:], len(one)]
        sums = [(n[a:b].astype(np.float32) @ shared.value[other[a:b]]).tobytes() for a, b in zip(first, ends)]
        return pa.table({"one": one[first], "sums": pa.array(sums, pa.binary())})

    parts = 1 + pairs.count() // 250_000
    points = np.zeros((len(counts), size), np.float32)
    for k, (one, other) in enumerate((("id", "before"), ("before", "id"))):
        found = (pairs.select(F.col(one).alias("one"), F.col(other).alias("other"), "n", F.pmod(F.xxhash64(one), F.lit(parts)).alias("part"))
                 .groupBy("part").applyInArrow(add, "one int, sums binary").toArrow())
        sums = np.frombuffer(b"".join(found["sums"].to_pylist()), np.float32).reshape(-1, size // 2)
        points[found["one"].to_numpy(), k * (size // 2):(k + 1) * (size // 2)] = sums
    return points


class Successors:
    """Shares of what follows an id: of each class of ids, and of each id within its class.

    Both mix the counts after that id with those of the whole corpus. All arrays are bounded by the
    vocabulary, the number of classes and the number of frequent pairs; ``gains`` has what the other
    pairs add."""

    def __init__(self, pairs: DataFrame, counts: np.ndarray, classes: np.ndarray):
        used, classes = np.unique(classes, return_inverse=True)
        vocabulary, size = len(classes), len(used)
        overall = np.bincount(classes, counts + 0.5, minlength=size)
        self.classes = classes
        self.alone = ((counts + 0.5) / overall[classes]).astype(np.float32)
        # One row per id of the vocabulary, so the join can be sent to every task.
        names = pairs.sparkSession.createDataFrame(pa.table({"id": np.arange(vocabulary, dtype=np.int32), "class": classes.astype(np.int32)}))
        found = (pairs.join(F.broadcast(names), "id").groupBy("before", "class")
                 .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).toArrow())
        place = found["before"].to_numpy().astype(np.int64) * size + found["class"].to_numpy()
        order = np.argsort(place)
        self.overall = overall
        self.place, self.n, self.kinds = place[order].astype(np.int32), found["n"].to_numpy()[order], found["kinds"].to_numpy()[order].astype(np.int32)
        self._spread()

        self.least = counts.sum() * FREQUENT
        found = pairs.where(F.col("n") >= float(self.least)).select(pair_code("before", "id").alias("pair"), "n").toArrow()
        codes = found["pair"].to_numpy()
        order = np.argsort(codes)
        self.codes = codes[order].astype(np.uint32)
        self.share = self.share_of(codes, found["n"].to_numpy())[order]

    def _spread(self) -> None:
        """Fill the arrays with a row per id and a column per class."""
        shape = len(self.classes), len(self.overall)
        seen = np.zeros(shape, np.float32)
        seen.reshape(-1)[self.place] = self.n
        self.after = np.log((seen + (3 * self.overall / self.overall.sum()).astype(np.float32)) / (seen.sum(axis=1, keepdims=True) + 3))
        # Every pair gives up half a count, which goes to all ids of the class by their counts in the corpus.
        self.rest = np.ones(shape, np.float32)
        self.rest.reshape(-1)[self.place] = (1 + self.kinds / 2) / (self.n + 1)

    def packed(self) -> bytes:
        """This object with its class, so that tasks can unpack it where the package is not installed."""
        return cloudpickle.dumps(self)

    def __getstate__(self) -> dict:
        # Most ids are followed by few classes, so the full arrays are filled again where they are used.
        return {k: v for k, v in self.__dict__.items() if k not in ("after", "rest")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._spread()

    def share_of(self, codes: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The shares of counted pairs within their classes, from their codes and counts."""
        place = (codes >> 16) * len(self.overall) + self.classes[codes & 0xFFFF]
        return ((n - 0.5) / (self.n[np.searchsorted(self.place, place.astype(np.int32))] + 1)).astype(np.float32)

    def log_within(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The natural log probability of each id after the one before it, given its class. Where the
        two aren't a frequent pair, their gain is still to be added."""
        return self.look_up(before, ids)[0]

    def look_up(self, before: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``log_within``, which pairs aren't frequent, and the codes of these."""
        share = self.rest[before, self.classes[ids]] * self.alone[ids]
        codes = before.astype(np.uint32) << np.uint32(16) | ids.astype(np.uint32)
        if not len(self.codes):
            return np.log(share), np.ones(len(codes), bool), codes
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return np.log(share + np.where(known, self.share[at], 0)), ~known, codes[~known]

    def gains(self, pairs: DataFrame, shared: Broadcast[bytes]) -> DataFrame:
        """``(pair, gain)``: what the count of each pair that isn't frequent adds to ``log_within``.
        ``shared`` is this object as ``packed`` gives it, sent to every task."""

        def gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            successors = pickle.loads(shared.value)
            for batch in batches:
                codes, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                before, ids = codes >> 16, codes & 0xFFFF
                rest = successors.rest[before, successors.classes[ids]] * successors.alone[ids]
                more = np.log1p(successors.share_of(codes, n) / rest).astype(float)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(more)], ["pair", "gain"])

        return (pairs.where(F.col("n") < float(self.least)).select(pair_code("before", "id").alias("pair"), "n")
                .mapInArrow(gain, "pair long, gain double"))
