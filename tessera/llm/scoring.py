"""Language-model scores of whole texts, beside those of a plain word-count model.

Texts are encoded into subword ids once. Ids and pairs of neighbouring ids are counted over all training
texts; the attention model starts from these counts and is trained on all windows of these texts, in the
tasks that read them. For the word-count model, the counts of frequent words are shared with every task, so
that only the rarer words of a text are joined with their counts.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.attention import STEP, AttentionModel, id_classes, windows
from tessera.llm.codes import mix, utf8_blocks, words
from tessera.llm.store import in_fold, keep, table
from tessera.llm.successors import Successors, count_pairs, id_counts, neighbour_sketches
from tessera.llm.tokens import SubwordEncoder

VOCABULARY = 50_257
END = VOCABULARY - 1
#: Words of at least this share of all training words, so at most 1 / FREQUENT, are shared with every task. Texts are
#: joined with the counts of all others, so this decides where a word is looked up, never whether.
FREQUENT = 1 / 1_000_000
#: Different words that a task counts before it passes their counts on.
COUNTED = 1_000_000
#: Windows that a task learns from at a time.
PART = 50_000
#: Sums of weights that reach the driver at most.
SUMS = 64


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word occurs in a column of texts, by its code."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, least = [], 0, COUNTED
        for batch in batches:
            for _, offsets, data in utf8_blocks(batch.column(0)):
                held.append(np.unique(words(offsets, data)[0], return_counts=True))
                size += len(held[-1][0])
                if size > least:
                    held = [_added(held)]
                    size = len(held[0][0])
                    if size > COUNTED:
                        yield _counts(*held[0])
                        held, size = [], 0
                    least = max(COUNTED, 2 * size)
        if held:
            yield _counts(*_added(held))

    def _added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, where = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
        return codes, np.bincount(where, np.concatenate([n for _, n in held]), minlength=len(codes)).astype(np.int64)

    def _counts(codes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def code_rows(rows: DataFrame, column: str, kind: type) -> DataFrame:
    """``(row, code, times)``: one row for each different code in each row's binary ``column``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(1).to_pylist()
            codes = np.frombuffer(b"".join(raw), kind)
            row = np.repeat(np.arange(len(raw)), [len(r) // codes.itemsize for r in raw])
            order = np.lexsort((codes, row))
            codes, row = codes[order], row[order]
            first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (row[1:] != row[:-1]))[:len(codes)])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[first])), pa.array(codes[first].astype(np.int64)),
                                              pa.array(np.diff(np.append(first, len(codes))))], ["row", "code", "times"])

    return rows.where(F.length(column) > 0).select("row", column).mapInArrow(unpack, "row long, code long, times long")


def _encoded(docs: DataFrame, folder: str, known: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each text's subword ids; its words, those that are among the ``known`` frequent ones, the sum of log10(count + 1)
    of these, and the codes of its other words."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(folder)
        common, counts = shared.value
        gain = np.log10(np.append(counts, 0) + 1.0)
        common = np.append(common, np.uint64(2**64 - 1))
        for batch in batches:
            ids, logs, n, rare = [], [], [], []
            for _, offsets, data in utf8_blocks(batch.column("text")):
                found, bounds = encoder.encode(offsets, data)
                ids += [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                codes, bounds = words(offsets, data)
                at = np.searchsorted(common, codes)
                is_rare = (common[at] != codes) | (at == len(counts))
                logs.append(np.diff(np.append(0, np.cumsum(np.where(is_rare, 0, gain[at])))[bounds]))
                n.append(np.diff(bounds))
                codes, cuts = codes[is_rare], np.append(0, np.cumsum(is_rare))[bounds]
                rare += [codes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            n = np.concatenate(n or [np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "key", "train")), pa.array(ids, pa.binary()), pa.array(np.concatenate(logs or [np.zeros(0)])),
                 pa.array(n), pa.array(n - np.array([len(r) // 8 for r in rare], np.int64)), pa.array(rare, pa.binary())],
                ["doc_id", "key", "train", "ids", "logs", "n_words", "n_known", "rare_words"])

    return (docs.select("doc_id", "key", "train", "text")
            .mapInArrow(encode, "doc_id long, key long, train boolean, ids binary, logs double, n_words long, n_known long, rare_words binary")
            .withColumn("row", F.monotonically_increasing_id()))


def training_windows(batches: Iterator[pa.RecordBatch], share: float = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(codes, rows)`` of all windows of the texts in ``batches(key, ids)``, or of a share of them chosen by hash;
    a row holds a window's inputs, then its targets, -1 beyond a text's end."""
    least = np.uint64(int((1 - min(1, share)) * (2**64 - 2**12)))
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            raw = [np.append(np.frombuffer(r, np.uint16), np.uint16(END)) for r in batch.column("ids").slice(start, 200).to_pylist()]
            keys = batch.column("key").slice(start, 200).to_numpy().view(np.uint64)
            bounds, ids = np.cumsum([0, *map(len, raw)]), np.concatenate(raw).astype(np.int32)
            code = lambda text, first: mix(keys[text] + mix((first - bounds[text]).astype(np.uint64)))
            inputs, target, text = windows(ids, bounds, END, lambda text, first: code(text, first) >= least)
            yield code(text, target[:, 0]), np.hstack([inputs, np.where(target >= 0, ids[target], -1)]).astype(np.int32)


def _portions(found: Iterator[tuple[np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same windows, at least ``size`` at a time except for the last ones."""
    held, n = [], 0
    for codes, rows in found:
        held.append((codes, rows))
        n += len(codes)
        if n >= size:
            yield tuple(map(np.concatenate, zip(*held)))
            held, n = [], 0
    if n:
        yield tuple(map(np.concatenate, zip(*held)))


def _fit(successors: Successors, shared: Broadcast[bytes], encoded: DataFrame, total: int) -> dict[str, np.ndarray]:
    """Weights of the attention model, learned from all windows of ``encoded``, which has about ``total``.

    A first fit to some windows gives the start. From there every task learns from all windows of its texts, a
    portion at a time, and the mean over all windows counts. The windows never leave the tasks that read the texts,
    and tasks add the weights up, so the driver gets a fixed number of sums."""

    def learn(model: AttentionModel, codes: np.ndarray, rows: np.ndarray, **settings) -> dict[str, np.ndarray]:
        rows = rows[np.argsort(codes, kind="stable")]  # so that the same windows give the same weights
        inputs, target = rows[:, :-STEP], rows[:, -STEP:]
        return model.fit(inputs, np.where(target >= 0, model.classes[target], -1), **settings).p

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, rows in training_windows(batches, PART / max(1, total)):
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array([r.tobytes() for r in rows], pa.binary())], ["code", "ids"])

    encoded = encoded.select("key", "ids")
    model = AttentionModel(successors.classes, successors.after, END)
    first = encoded.mapInArrow(choose, "code long, ids binary").toArrow()
    start = model.p
    if first.num_rows:
        rows = np.frombuffer(b"".join(first["ids"].to_pylist()), np.int32).reshape(first.num_rows, -1)
        start = learn(model, first["code"].to_numpy().view(np.uint64), rows)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        successors = pickle.loads(shared.value)
        model = AttentionModel(successors.classes, successors.after, END)
        n, sums = 0, {k: np.zeros(v.shape) for k, v in start.items()}
        for codes, rows in _portions(training_windows(batches), PART):
            model.p = {k: v.copy() for k, v in start.items()}
            weights = learn(model, codes, rows, steps=-(-len(codes) // 256), rate=0.003)
            n += len(codes)
            for k, v in weights.items():
                sums[k] += len(codes) * v.astype(float)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              pa.array([pickle.dumps(sums)], pa.binary())], ["n", "part", "weights"])

    def add(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        each = [pickle.loads(w) for w in group["weights"].to_pylist()]
        sums = {k: np.sum([w[k] for w in each], axis=0) for k in start}
        return pa.table({"n": [sum(group["n"].to_pylist())], "part": group["part"][:1], "weights": pa.array([pickle.dumps(sums)], pa.binary())})

    schema = "n long, part int, weights binary"
    found = encoded.mapInArrow(refine, schema).groupBy(F.col("part") % SUMS).applyInArrow(add, schema).toArrow().sort_by("part")
    if not found.num_rows:
        return start
    each, n = [pickle.loads(w) for w in found["weights"].to_pylist()], sum(found["n"].to_pylist())
    return {k: (np.sum([w[k] for w in each], axis=0) / n).astype(np.float32) for k in start}


def score_texts(docs: DataFrame, train: Column, tokenizer_dir: str | None = None) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``, learning from the rows for which ``train`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in training), train_tokens,
    base_score (log10 probability by word counts with one added) and score (log10 probability of the text
    by the attention model, which starts from counts over all training texts).
    Null texts count as empty and consist of their end. Repeated rows each get their score; without
    training rows all counts are 0; other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.coalesce(train, F.lit(False)).alias("train"),
                       F.xxhash64("doc_id", F.md5(text.cast("binary"))).alias("key"))
    counted = keep(count_words(docs.where("train").select("text")), "word-counts")
    total = counted.agg(F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    least = total["n"] * FREQUENT
    frequent = counted.where(F.col("n") >= least).toArrow()
    codes, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(codes)
    encoded = keep(_encoded(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], (codes[order], n[order])), "encoded-texts")
    pairs = keep(count_pairs(encoded.where("train").select("ids"), END), "id-pairs")
    counts = id_counts(pairs, VOCABULARY)
    successors = Successors(pairs, counts, id_classes(neighbour_sketches(pairs, counts), counts))
    # On average, a text's last window is half full.
    n_windows = int(counts.sum() // STEP + counts[END] // 2)
    shared = docs.sparkSession.sparkContext.broadcast(successors.packed())
    weights = _fit(successors, shared, encoded.where("train"), n_windows)

    base = ["row", "doc_id", "logs", "n_words", "n_known"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        successors = pickle.loads(shared.value)
        model = AttentionModel(successors.classes, successors.after, END)
        model.p = weights
        for batch in batches:
            scores, rare = [], []
            for start in range(0, batch.num_rows, 200):
                raw = [np.append(np.frombuffer(r, np.uint16), np.uint16(END)) for r in batch.column("ids").slice(start, 200).to_pylist()]
                bounds, ids = np.cumsum([0, *map(len, raw)]), np.concatenate(raw)
                # Each text ends with the id that also stands before the next one.
                within, is_rare, codes = successors.look_up(np.append(np.uint16(END), ids[:-1]), ids)
                scores.append((model.log_scores(ids, bounds) + np.add.reduceat(within, bounds[:-1], dtype=float)) / np.log(10))
                cuts = np.append(0, np.cumsum(is_rare))[bounds]
                rare += [codes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in base), pa.array(np.concatenate(scores or [np.zeros(0)])),
                                              pa.array(rare, pa.binary())], [*base, "score", "rare_pairs"])

    schema = "row long, doc_id long, logs double, n_words long, n_known long, score double, rare_pairs binary"
    scored = keep(encoded.select("ids", *base).mapInArrow(score, schema), "model-scores")
    # What the counts of rarer pairs and words add to a text's scores.
    none = F.lit(0).cast("long")
    of_pairs = (code_rows(scored, "rare_pairs", np.uint32).join(successors.gains(pairs, shared).withColumnRenamed("pair", "code"), "code")
                .select("row", (F.col("times") * F.col("gain")).alias("gain"), F.lit(0.0).alias("more"), none.alias("known")))
    of_words = (code_rows(encoded, "rare_words", np.uint64).join(counted.where(F.col("n") < least).withColumnRenamed("word", "code"), "code")
                .select("row", F.lit(0.0).alias("gain"), (F.col("times") * F.log10(F.col("n") + 1.0)).alias("more"), F.col("times").alias("known")))
    added = of_pairs.unionByName(of_words).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("gain", "more", "known")))
    ends = encoded.where("train").count()
    n, distinct = total["n"] + ends, total["distinct"] + (ends > 0)
    n_tokens = F.col("n_words") + 1
    return scored.join(added, "row", "left").select(
        "doc_id", n_tokens.alias("n_tokens"), (F.col("n_known") + F.coalesce("known", none) + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0)) + float(np.log10(ends + 1)) - n_tokens * float(np.log10(n + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0)) / float(np.log(10))).alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from those outside the held-out fold."""
    held_out = in_fold("doc_id", 7, 2)
    scored = score_texts(table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
