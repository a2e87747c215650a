"""Removal of long strings that occur more than once in a corpus, to the byte.

A string of the given length counts as repeated if it also starts anywhere else, in the same text or in
another. Texts are compared where their content says so: each string's smallest fragment hash is its
anchor, and equal strings have equal anchors. Neighbouring strings with one anchor form a stretch.
Stretches that occur twice as a whole are repeated throughout. Only where an anchor recurs in different
stretches are the suffixes behind it compared one by one: their hashed prefixes are sorted, so that equal
strings meet, wherever in the corpus they come from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.codes import Prefix, mix, utf8_blocks
from tessera.llm.store import keep, sieve, table

#: Bytes of the fragments whose hashes choose the anchors.
FRAGMENT = 128

#: Strings that one task compares at a time, about.
GROUP = 250_000


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from minima towards both ends of fixed blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: row, first start in the row, number of starts, the
    anchor's hash and the whole stretch's hash."""
    fragment = min(FRAGMENT, length)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = Prefix(data)
    at = np.arange(len(data) - fragment + 1)
    codes = sums.of(at, at + fragment)
    # The upper bits of a hash decide, then the place: among equal fragments the first one is the anchor.
    bits = np.uint64(max(1, len(data)).bit_length())
    anchors = _sliding_minimum(codes >> bits << bits | at.astype(np.uint64), length - fragment + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    start = np.arange(len(anchors))
    row = np.searchsorted(offsets, start, "right") - 1
    inside = start + length <= offsets[row + 1]
    start, row, anchors = start[inside], row[inside], anchors[inside].astype(np.int64)
    if not len(start):
        return row, start, start, codes[:0], codes[:0]
    first = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(row) != 0)))
    count = np.diff(np.append(first, len(start)))
    begin = start[first]
    return row[first], begin - offsets[row[first]], count, codes[anchors[first]], sums.of(begin, begin + count - 1 + length)


def _runs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching intervals joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return list(zip(starts[new].tolist(), reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)].tolist()))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` per row of ``docs(doc_id, text)``: ``kept`` is the
    text's UTF-8 bytes without those covered by a repeated string of ``length`` bytes.

    Null texts count as empty. Texts shorter than ``length`` lose nothing; copies of a longer text lose
    everything. Repeated rows are copies; an empty table gives no rows; other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(text.cast("binary")))
    docs = docs.select("doc_id", digest.alias("digest"), F.xxhash64(digest).alias("text_code"), text.alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [pa.RecordBatch.from_pydict({"n_bytes": pa.array([], pa.int64()), "marks": pa.array([], pa.binary())})]
            for _, offsets, data in utf8_blocks(batch.column("text"), 1 << 19):  # some 100 bytes are held for each
                row, *columns = stretches(offsets, data, length)
                marks = np.stack([c.astype(np.int64) for c in columns], axis=1)
                cuts = np.searchsorted(row, np.arange(len(offsets)))
                parts.append(pa.RecordBatch.from_pydict({
                    "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                    "marks": pa.array([marks[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())}))
            whole = pa.Table.from_batches(parts).combine_chunks()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), *(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in whole.columns)],
                                             ["doc_id", "digest", "n_bytes", "marks"])

    marked = docs.mapInArrow(mark, "doc_id long, digest binary, n_bytes long, marks binary")
    copies = keep(marked.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"),
                                               F.first("n_bytes").alias("n_bytes"), F.first("marks").alias("marks")), "distinct-texts")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("marks").to_pylist()
            marks = np.frombuffer(b"".join(raw), np.int64).reshape(-1, 4)
            row = pa.array(np.repeat(np.arange(len(raw)), [len(r) // 32 for r in raw]))
            yield pa.RecordBatch.from_arrays([batch.column("digest").take(row), *(pa.array(c) for c in marks.T.copy())],
                                             ["digest", "first", "count", "anchor", "stretch"])

    places = copies.select("digest", "marks").mapInArrow(unpack, "digest binary, first long, count long, anchor long, stretch long")
    classes = places.groupBy("anchor", "stretch").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("digest", "first", "count")).alias("one"))
    anchors = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("places"),
                                            F.min("n").alias("least")).where("places > 1")
    classes = keep(classes.join(anchors, "anchor").select("anchor", "stretch", "n", "one", ((F.col("kinds") > 1) & (F.col("least") == 1)).alias("open")), "shared-anchors")
    whole = (places.join(classes.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"])
             .select("digest", "first", (F.col("first") + F.col("count") - 1 + length).alias("end")))

    # One stretch of each kind shows its strings to the others; single ones look for theirs. Equal strings have
    # equal anchors, so strings meet by anchor, and a text is in few groups. A very common anchor is cut by code.
    still_open = classes.where("open")
    sizes = still_open.groupBy("anchor").agg(F.ceil(F.sum("one.count") / GROUP).alias("slices"))
    wanted = (still_open.join(sizes, "anchor").select("one.*", (F.col("n") == 1).alias("single"), "anchor", "slices")
              .groupBy("digest").agg(F.collect_list(F.struct("first", "count", "single", "anchor", "slices")).alias("looks")))
    wanted = keep(wanted.join(copies.select("digest", "doc_id"), "digest").withColumn("text_code", F.xxhash64("digest")), "open-stretches")
    total = wanted.agg(F.sum(F.aggregate("looks", F.lit(0).cast("long"), lambda s, x: s + x["count"]))).first()[0] or 0
    parts = max(1, -(-total // GROUP))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            held = 0
            for text, looks, code in zip(batch.column("text"), batch.column("looks").to_pylist(), batch.column("text_code").to_pylist()):
                sums = Prefix(np.frombuffer(text.as_py().encode(), np.uint8))
                n = np.array([x["count"] for x in looks])
                at = np.repeat(np.array([x["first"] for x in looks]) - np.cumsum(n) + n, n) + np.arange(n.sum())
                codes = sums.of(at, at + length)
                anchor, slices = (np.repeat(np.array([x[name] for x in looks], np.int64).view(np.uint64), n) for name in ("anchor", "slices"))
                part = mix(anchor + (codes >> np.uint64(8)) % slices) % np.uint64(parts)
                found.append((part, codes, np.full(len(at), code, np.int64), at.astype(np.int32), np.repeat([x["single"] for x in looks], n)))
                held += len(at)
                if held > 500_000:
                    yield _deal(found)
                    found, held = [], 0
            if held:
                yield _deal(found)

    def _deal(found: list[tuple]) -> pa.RecordBatch:
        part, codes, texts, starts, singles = map(np.concatenate, zip(*found))
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        full = np.flatnonzero(np.diff(cuts))
        columns = [pa.array(full, pa.int64())]
        for values in (codes, texts, starts, singles):
            values = values[order]
            columns.append(pa.array([values[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary()))
        return pa.RecordBatch.from_arrays(columns, ["part", "codes", "texts", "starts", "singles"])

    def meet(group: pa.Table) -> pa.Table:
        codes, texts, starts, singles = (np.frombuffer(b"".join(group.column(name).to_pylist()), kind) for name, kind in
                                         (("codes", np.uint64), ("texts", np.int64), ("starts", np.int32), ("singles", bool)))
        order = np.argsort(codes, kind="stable")
        same = np.diff(codes[order]) == 0
        found = order[np.append(same, False) | np.append(False, same)]
        found = found[singles[found]]
        found = found[np.lexsort((starts[found], texts[found]))]
        if not len(found):
            return pa.table({"text_code": np.zeros(0, np.int64), "starts": pa.array([], pa.binary())})
        cuts = np.flatnonzero(np.append(True, np.diff(texts[found]) != 0))
        return pa.table({"text_code": texts[found][cuts],
                         "starts": pa.array([s.tobytes() for s in np.split(starts[found], cuts[1:])], pa.binary())})

    # Rows without an id have their texts compared too.
    own = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.digest") == F.col("b.digest"))
    single = (sieve(wanted, "text_code")(docs, True).alias("a").join(wanted.alias("b"), own).select("a.text", "b.looks", "b.text_code")
              .mapInArrow(strings, "part long, codes binary, texts binary, starts binary, singles binary")
              .groupBy("part").applyInArrow(meet, "text_code long, starts binary"))
    single = (single.groupBy("text_code").agg(F.collect_list("starts").alias("starts"))
              .join(wanted.select("text_code", "digest"), "text_code").select("digest", "starts"))
    known = whole.groupBy("digest").agg(F.collect_list(F.struct("first", "end")).alias("whole"))
    found = keep(known.join(single, "digest", "full"), "repeated-strings")
    ready = keep(copies.select("digest", "copies").join(found, "digest", "left")
                 .where(F.col("whole").isNotNull() | F.col("starts").isNotNull() | (F.col("copies") > 1))
                 .withColumn("text_code", F.xxhash64("digest")), "texts-with-repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, copies, whole, starts in zip(batch.column("text"), *(batch.column(c).to_pylist() for c in ("copies", "whole", "starts"))):
                raw = text.as_py().encode()
                spans = []
                if (copies or 0) > 1 and len(raw) >= length:
                    spans = [(0, len(raw))]
                elif whole or starts:
                    begin = np.frombuffer(b"".join(starts or []), np.int32).astype(np.int64)
                    a = np.concatenate([begin, np.array([x["first"] for x in whole or []], np.int64)])
                    b = np.concatenate([begin + length, np.array([x["end"] for x in whole or []], np.int64)])
                    spans = _runs(a, b)
                ends = [0, *(x for span in spans for x in span), len(raw)]
                rows.append((len(raw), sum(b - a for a, b in spans), len(spans), b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Only texts that may have lost something are moved to where their spans are.
    sift = sieve(ready, "text_code")
    moved = sift(docs, True).join(ready.drop("text_code"), "digest", "left").select("doc_id", "text", "copies", "whole", "starts")
    still = sift(docs, False).select("doc_id", "text", *(F.lit(None).cast(ready.schema[c].dataType).alias(c) for c in ("copies", "whole", "starts")))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return moved.mapInArrow(cut, schema).unionByName(still.mapInArrow(cut, schema))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without strings of 400 bytes that occur twice, with a digest of what is left."""
    found = remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
