"""Bloom filters stored as tables of 32-bit words: build, merge, probe, save and load.

A filter with ``m`` bits and ``k`` hashes sets, for each key, the bits ``hash60(i, key) mod m`` for
``i = 0..k-1``. It is kept as rows ``(word, bits)`` for the words with any bit set, where
``word = position div 32`` and bit ``j`` of ``bits`` stands for position ``32 * word + j``. Building
is an aggregation (bitwise OR per word, combined map-side); probing is ``k`` broadcast semi-joins,
which never shuffle the probed table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import hash60

DEFAULT_BITS = 100_000_000
DEFAULT_HASHES = 6
# Largest filter (in words) probed by broadcast: 4M rows of two longs, about 100 MB as a hash relation.
MAX_BROADCAST_WORDS = 4_000_000


class BloomFilter:
    """A filter table with its parameters."""

    def __init__(self, words: DataFrame, m: int = DEFAULT_BITS, k: int = DEFAULT_HASHES,
                 n_words: int | None = None):
        self.words = words
        self.m = int(m)
        self.k = int(k)
        # Number of stored words when known (a loaded filter records it), so probes need not count.
        self.n_words = n_words

    def params(self, spark: SparkSession, n_words: int | None = None) -> DataFrame:
        return spark.createDataFrame([(self.m, self.k, n_words)], "m BIGINT, k INT, n_words BIGINT")

    def false_positive_rate(self, n_keys: int) -> float:
        return (1.0 - math.exp(-self.k * n_keys / self.m)) ** self.k


def bit_positions(key: Column, m: int, k: int) -> Column:
    """Array of the ``k`` bit positions of a key."""
    return F.array(*[hash60(F.lit(str(i)), key) % F.lit(m) for i in range(k)])


def _word_bits(df: DataFrame, key: str, m: int, k: int, by: list[str]) -> DataFrame:
    pos = df.where(F.col(key).isNotNull()).select(
        *by, F.explode(bit_positions(F.col(key).cast("string"), m, k)).alias("p"))
    return (pos.select(*by, (F.col("p") / 32).cast("bigint").alias("word"),
                       F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("p") % 32).cast("int")).alias("bit"))
            .groupBy(*by, "word").agg(F.bit_or("bit").alias("bits")))


def bloom_build(df: DataFrame, key: str, m: int = DEFAULT_BITS, k: int = DEFAULT_HASHES) -> BloomFilter:
    """Filter over the non-null keys of ``df``."""
    return BloomFilter(_word_bits(df, key, m, k, []), m, k)


def bloom_build_by(df: DataFrame, key: str, by: str, m: int = DEFAULT_BITS, k: int = DEFAULT_HASHES) -> DataFrame:
    """One filter per value of ``by``, all built in a single aggregation: rows ``(by, word, bits)``."""
    return _word_bits(df, key, m, k, [by])


def merge_grouped(words_by: DataFrame, m: int = DEFAULT_BITS, k: int = DEFAULT_HASHES) -> BloomFilter:
    """Merge a table of per-group filters ``(group, word, bits)`` sharing ``m`` and ``k`` into one
    filter: the words of all groups ORed together."""
    return bloom_union(BloomFilter(words_by.select("word", "bits"), m, k))


def bloom_union(*filters: BloomFilter) -> BloomFilter:
    """Bitwise OR of filters with the same ``m`` and ``k``; refuses any other combination."""
    if not filters:
        raise ValueError("nothing to merge")
    m, k = filters[0].m, filters[0].k
    for f in filters[1:]:
        if (f.m, f.k) != (m, k):
            raise ValueError(f"cannot merge Bloom filters with m={m}, k={k} and m={f.m}, k={f.k}")
    union = filters[0].words
    for f in filters[1:]:
        union = union.unionByName(f.words)
    return BloomFilter(union.groupBy("word").agg(F.bit_or("bits").alias("bits")), m, k)


def bloom_probe(df: DataFrame, key: str, bloom: BloomFilter, checked_words: int | None = None) -> DataFrame:
    """Rows of ``df`` whose key has all ``k`` bits set: no false negatives, some false positives.

    The filter is broadcast, and only after its size is known to be bounded: it has at most
    ``m / 32`` rows, and ``checked_words`` (the measured row count) may be passed to skip the count.
    Larger filters are probed with a shuffle join on the word, which regroups the probed rows."""
    if checked_words is not None:
        n_words = checked_words
    elif bloom.n_words is not None:
        n_words = bloom.n_words
    else:
        n_words = min(bloom.m // 32 + 1, bloom.words.count())
    words = bloom.words.select(F.col("word").alias("_w"), F.col("bits").alias("_b"))
    small = n_words <= MAX_BROADCAST_WORDS
    side = F.broadcast(words) if small else words
    out = df
    keytext = F.col(key).cast("string")
    for i in range(bloom.k):
        p = hash60(F.lit(str(i)), keytext) % F.lit(bloom.m)
        cond = ((p / 32).cast("bigint") == F.col("_w")) & \
               (F.call_function("shiftright", F.col("_b"), (p % 32).cast("int")).bitwiseAND(F.lit(1)) == 1)
        out = out.join(side, cond, "left_semi")
    return out


def bloom_save(bloom: BloomFilter, path: str, mode: str = "errorifexists") -> None:
    """Store the words under ``<path>/words`` and the parameters, with the number of stored words
    (counted from the parquet footers), under ``<path>/params``."""
    spark = bloom.words.sparkSession
    bloom.words.write.mode(mode).parquet(f"{path}/words")
    n_words = spark.read.parquet(f"{path}/words").count()
    bloom.params(spark, n_words).write.mode(mode).parquet(f"{path}/params")


def bloom_load(spark: SparkSession, path: str) -> BloomFilter:
    params = spark.read.parquet(f"{path}/params").first()
    schema = T.StructType([T.StructField("word", T.LongType()), T.StructField("bits", T.LongType())])
    n_words = params["n_words"] if "n_words" in params.asDict() else None
    return BloomFilter(spark.read.schema(schema).parquet(f"{path}/words"), params["m"], params["k"], n_words)
