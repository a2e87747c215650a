"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut so that only the first piece is shorter. Pieces are dealt at
random into groups of bounded size. Each group is packed best fit first and then improved by local
search: single documents move, or one document changes places with one or two others, whenever that
raises the sum of squared fills, which fills some sequences up and empties others. The emptiest
sequence of every group goes on to the next round, where these leftovers are packed together.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.codes import utf8_blocks
from tessera.llm.store import keep, table
from tessera.llm.tokens import SubwordEncoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, size: int, end_id: int, tokenizer_dir: str) -> DataFrame:
    """Tokenize whole texts, add the end id and cut: one row per piece with the checksum of its ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(tokenizer_dir)
        for batch in batches:
            for row, offsets, data in utf8_blocks(batch.column(1)):
                ids, bounds = encoder.encode(offsets, data)
                out = {name: [] for name in ("row", "piece", "start", "length", "ids_crc32")}
                for i in range(len(offsets) - 1):
                    raw = np.append(ids[bounds[i]:bounds[i + 1]], end_id).astype("<u4").tobytes()
                    n = len(raw) // 4
                    ends = range(n % size or size, n + 1, size) if n > size else [n]
                    start = 0
                    for piece, end in enumerate(ends):
                        for name, value in zip(out, (row + i, piece, start, end - start, zlib.crc32(raw[4 * start:4 * end]))):
                            out[name].append(value)
                        start = end
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(out.pop("row"), pa.int64())).cast(pa.int64()),
                     pa.array(out.pop("piece"), pa.int32()), *(pa.array(v, pa.int64()) for v in out.values())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Put each item, longest first, into the fullest bin that still holds it."""
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]  # by room left
    rooms = 0  # bit r is set if some bin has room r
    bins: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[item]
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            where = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            where, room = len(bins), size
            bins.append([])
        bins[where].append(item)
        if room > n:
            open_bins[room - n].append(where)
            rooms |= 1 << (room - n)
    return bins


def _exchange(full: list[int], thin: list[int], room: int, lengths: list[int]) -> tuple[list[int], list[int]] | None:
    """The exchange that fills ``full`` up most: items to take from ``thin`` and to give back."""
    best, found = 0, None
    singles = [([y], lengths[y]) for y in full]
    pairs = [([y, z], lengths[y] + lengths[z]) for i, y in enumerate(full) for z in full[:i]]
    for i, x in enumerate(thin):
        for give, n in [([], 0), *singles, *pairs]:
            if best < lengths[x] - n <= room:
                best, found = lengths[x] - n, ([x], give)
        for w in thin[:i]:
            for give, n in singles:
                if best < lengths[x] + lengths[w] - n <= room:
                    best, found = lengths[x] + lengths[w] - n, ([x, w], give)
    return found


def improve(bins: list[list[int]], lengths: list[int], size: int, tries: int = 20_000) -> list[list[int]]:
    """Exchange items between underfull bins while that raises the sum of squared fills, and drop
    bins that become empty. Ends at the fewest bins the total length allows, when no exchange helps,
    or after ``tries`` pairs of bins."""
    fewest = -(-sum(lengths) // size)
    fill = [sum(lengths[i] for i in b) for b in bins]
    live = len(bins)
    while live > fewest and tries > 0:
        under = sorted((i for i in range(len(bins)) if 0 < fill[i] < size), key=lambda i: fill[i])
        changed = False
        for k, thin in enumerate(under):
            for full in reversed(under[k + 1:]):
                if tries <= 0 or not bins[thin]:
                    break
                tries -= 1
                if 0 < fill[thin] <= fill[full] < size and (found := _exchange(bins[full], bins[thin], size - fill[full], lengths)):
                    take, give = found
                    bins[full] = [i for i in bins[full] if i not in give] + take
                    bins[thin] = [i for i in bins[thin] if i not in take] + give
                    moved = sum(lengths[i] for i in take) - sum(lengths[i] for i in give)
                    fill[full] += moved
                    fill[thin] -= moved
                    changed = True
            if changed and not bins[thin]:
                live -= 1
                break
        if not changed:
            break
    return [b for b in bins if b]


def pack_sequences(pieces: DataFrame, size: int, group_size: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there. ``group_size`` is the mean number
    of pieces packed together in one task; ``pieces`` must be a stored table."""

    def packer(first: int, last: bool):
        def pack(key, group: pd.DataFrame) -> pd.DataFrame:
            lengths = group["length"].tolist()
            bins = improve(best_fit(lengths, size), lengths, size)
            bins.sort(key=lambda b: sum(lengths[i] for i in b))
            order = [i for b in bins for i in b]
            out = group.iloc[order].drop(columns="part")
            out["sequence_id"] = np.repeat([first + (int(key[0]) << 32) + j for j in range(len(bins))], [len(b) for b in bins])
            sizes = out["length"].to_numpy()
            ends = np.cumsum(sizes)
            heads = np.cumsum([0, *(len(b) for b in bins)])[:-1]
            out["offset"] = ends - sizes - np.repeat((ends - sizes)[heads], [len(b) for b in bins])
            out["left"] = (out["sequence_id"] == first + (int(key[0]) << 32)) & (sum(lengths) % size > 0) & (not last)
            return out
        return pack

    columns = pieces.columns
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    done, left, level = None, pieces, 0
    while True:
        groups = -(-left.count() // group_size)
        last = groups <= 1
        part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(max(1, groups)))
        packed = keep(left.withColumn("part", part).groupBy("part").applyInPandas(
            packer(level << 58, last), f"{schema}, sequence_id long, offset long, left boolean"), "packed-pieces")
        settled = packed.where(~F.col("left")).drop("left")
        done = settled if done is None else done.unionByName(settled)
        if last:
            return done
        left, level = packed.where("left").select(*columns), level + 1


def pack_documents(docs: DataFrame, size: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``size`` tokens as the search finds.

    Returns a row per piece: doc_id, piece, start (the document's ids before it), length, ids_crc32,
    sequence_id and offset. A null or empty text is the end id alone; repeated rows are packed each
    for itself; an empty table gives no rows; other columns are ignored."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_sequences(keep(cut_documents(docs, size, end_id, folder), "token-pieces"), size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))
