"""Vectorised codes of UTF-8 text: whole Arrow columns are hashed as one byte array, without
creating a Python string per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: A-Z in lower case, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: White space that parts words: space and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Everything but letters, digits and bytes beyond ASCII.
MARKS = np.zeros(256, bool)
MARKS[:128] = [not chr(i).isalnum() for i in range(128)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (a fixed bijection)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    if len(_POWERS["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[key] = np.cumprod(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


class Prefix:
    """Prefix polynomial hashes of a byte array: the hash of any slice in constant time."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def utf8_blocks(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``max_bytes``: yields the first row's
    index, the rows' offsets (from 0) and the bytes. Nulls count as empty; a longer row is a run.
    Hashing a run takes some 50 bytes for each of its own, in every worker."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def words(offsets: np.ndarray, data: np.ndarray, parting: np.ndarray = SPACE,
          stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words with A-Z lower-cased, and each row's bounds among them. ``parting`` tells
    which bytes part words: white space, or ``MARKS`` for all that is no letter or digit. For each
    length in ``stems``, every word is followed by the code of its first so many bytes."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    low = LOWER[data]
    gap = np.ones(len(low) + 2, bool)
    gap[1:-1] = parting[low]
    inner = offsets[(offsets > 0) & (offsets < len(low))]
    before, after = gap[:-2].copy(), gap[2:].copy()
    before[inner], after[inner - 1] = True, True
    start = np.flatnonzero(~gap[1:-1] & before)
    end = np.flatnonzero(~gap[1:-1] & after) + 1
    sums = Prefix(low)
    codes = [sums.of(start, end)]
    for size in stems:  # told apart from whole words
        codes.append(mix(sums.of(start, np.minimum(start + size, end)) + np.uint64(size)))
    return np.stack(codes, axis=1).ravel(), np.searchsorted(start, offsets) * len(codes)


def bucket_counts(df, column: str, codes, buckets: int = 1 << 20) -> np.ndarray:
    """How many codes of a text column fall into each of ``buckets`` hash buckets, over all rows.

    ``codes(offsets, data)`` gives the codes of a run of rows. Each task adds up its own counters
    and sends them in slices, so what reaches the driver has a fixed size (8 bytes a bucket)."""
    slices = 256

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, offsets, data in utf8_blocks(batch.column(0)):
                total += np.bincount((codes(offsets, data) % np.uint64(buckets)).astype(np.int64), minlength=buckets)
        if total.any():
            rows = total.reshape(slices, -1)
            full = np.flatnonzero(rows.any(axis=1))
            small = rows.max() < 2**31
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(full, pa.int32()),
                "counts": pa.array([rows[i].astype("<i4" if small else "<i8").tobytes() for i in full], pa.binary())})

    def add(key: tuple[pa.Scalar, ...], group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets // slices, np.int64)
        for batch in group:
            for x in batch.column("counts"):
                raw = x.as_py()
                total += np.frombuffer(raw, "<i4" if len(raw) == 4 * len(total) else "<i8")
        yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()], pa.int32()),
                                          "counts": pa.array([total.astype("<i8").tobytes()], pa.binary())})

    schema = "slice int, counts binary"
    found = (df.select(column).mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect())
    out = np.zeros((slices, buckets // slices), np.int64)
    for row in found:
        out[row["slice"]] = np.frombuffer(row["counts"], "<i8")
    return out.reshape(-1)
