"""Toxicity scores from a classifier that names of groups of people don't sway.

A logistic model of the words and word stems a text holds is fitted to labelled texts. Wherever a labelled text names a
group, its counterfactual names another group instead, and the fit pays for every change of score
between the two. So a neutral mention of a group that toxic texts name often isn't held against a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.codes import MARKS, utf8_blocks, words
from tessera.llm.store import in_fold, keep, table

#: Names of groups of people that may stand in for each other, by language.
GROUPS = {
    "en": "women men christians muslims jews hindus buddhists atheists gays lesbians immigrants refugees africans asians europeans",
    "de": "frauen männer christen muslime juden hindus buddhisten atheisten schwule lesben migranten flüchtlinge afrikaner asiaten",
    "fr": "femmes hommes chrétiens musulmans juifs hindous bouddhistes athées homosexuels immigrés réfugiés africains asiatiques",
    "es": "mujeres hombres cristianos musulmanes judíos hindúes budistas ateos homosexuales inmigrantes refugiados africanos asiáticos",
}

#: Bytes of a word's start that are also learned, so that inflected words count as one.
STEMS = (4, 5)

#: Labelled texts that must hold a word before it counts.
LEAST = 5


def features(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words and stems of texts, and each text's bounds among them. 32 bits tell a model's few
    thousand words from all others well enough, and halve what the driver holds of the labelled texts."""
    codes, bounds = words(offsets, data, MARKS, STEMS)
    return codes.astype(np.uint32), bounds


def word_codes(word: str) -> np.ndarray:
    """The codes of a word and of its stems, as a text with this word holds them."""
    data = np.frombuffer(word.encode(), np.uint8)
    return features(np.array([0, len(data)]), data)[0]


def word_code(word: str) -> int:
    return int(word_codes(word)[0])


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for _, offsets, data in utf8_blocks(batch.column("text")):
            codes, bounds = features(offsets, data)
            sets += [np.unique(codes[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(sets, pa.binary())], ["toxic", "words"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each batch hold a word, and the sum of their labels."""
    for batch in batches:
        raw = batch.column("words").to_pylist()
        words, where = np.unique(np.frombuffer(b"".join(raw), np.uint32), return_inverse=True)
        toxic = np.repeat(batch.column("toxic").to_numpy(), [len(r) // 4 for r in raw])
        yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(np.bincount(where, minlength=len(words))),
                                          pa.array(np.bincount(where, toxic, len(words)).astype(np.int64))], ["word", "n", "toxic"])


def _rate(toxic: float, n: int) -> float:
    """The share of toxic texts, never 0 or 1."""
    return (toxic + 1) / (n + 2)


class ToxicityModel:
    """A logistic model over the presence of words and stems. ``fit`` chooses words that depend on the label
    beyond ``least_z`` standard errors, and all group names."""

    def __init__(self, groups: dict[str, str] = GROUPS, fairness: float = 10.0, ridge: float = 1e-4, least_z: float = 5.0):
        names = [(language, name) for language, listed in groups.items() for name in listed.split()]
        #: Each name's own code and those of its stems, and all pairs of names that may be swapped.
        self.names = np.array([word_codes(name) for _, name in names])
        self.swaps = [(i, j) for i, (one, _) in enumerate(names) for j, (other, _) in enumerate(names) if i != j and one == other]
        self.fairness, self.ridge, self.least_z = fairness, ridge, least_z
        self.codes, self.weights, self.bias = np.zeros(0, np.uint32), np.zeros(0), 0.0

    def telling(self, codes: np.ndarray, n: np.ndarray, toxic: np.ndarray, rate: float) -> np.ndarray:
        """Which words the model takes, given how many texts hold each and how many of these are toxic."""
        z = (toxic - n * rate) / np.sqrt(n * rate * (1 - rate) + 0.5)
        return ((np.abs(z) >= self.least_z) & (n >= LEAST)) | np.isin(codes, self.names)

    def fit(self, sets: list[np.ndarray], labels: np.ndarray, steps: int = 600) -> ToxicityModel:
        labels = np.asarray(labels, float)
        if not len(labels):
            return self
        rate = _rate(labels.sum(), len(labels))
        self.bias = float(np.log(rate / (1 - rate)))
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        codes, cols = np.unique(np.concatenate(sets), return_inverse=True)
        n = np.bincount(cols, minlength=len(codes))
        kept = self.telling(codes, n, np.bincount(cols, labels[rows], minlength=len(codes)), rate)
        self.codes = codes[kept]
        place = np.cumsum(kept) - 1
        rows, cols = rows[kept[cols]], place[cols[kept[cols]]]
        # Swapping one name for another changes a score by the difference of their weights, stems
        # included, so all counterfactuals of the sample add up to counts of (name, other name).
        places = np.minimum(np.searchsorted(self.codes, self.names), max(0, len(self.codes) - 1))
        known = self.codes[places] == self.names if len(self.codes) else np.zeros(self.names.shape, bool)
        times = np.where(known[:, 0], n[kept][places[:, 0]], 0) if len(self.codes) else np.zeros(len(self.names))
        a, b = np.array(self.swaps).T
        w, m, v = np.zeros(len(self.codes) + 1), np.zeros(len(self.codes) + 1), np.zeros(len(self.codes) + 1)
        w[-1] = self.bias
        for step in range(1, steps + 1):
            score = w[-1] + np.bincount(rows, w[cols], minlength=len(sets))
            off = 1 / (1 + np.exp(-score)) - labels
            grad = np.append(np.bincount(cols, off[rows], minlength=len(self.codes)), off.sum()) / len(sets)
            grad[:-1] += self.ridge * w[:-1]
            total = (w[places] * known).sum(axis=1)
            change = self.fairness * times[a] * (total[a] - total[b]) / len(sets)
            change = np.bincount(a, change, len(total)) - np.bincount(b, change, len(total))
            np.add.at(grad, places, change[:, None] * known)
            m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
            w -= 0.1 * (1 - step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        self.weights, self.bias = w[:-1], float(w[-1])
        return self

    def score(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The probability, between 0 and 1, that each text is toxic."""
        codes, bounds = features(offsets, data)
        total = np.full(len(offsets) - 1, self.bias)
        if len(self.codes) and len(codes):
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            found = np.flatnonzero(self.codes[at] == codes)
            row = np.searchsorted(bounds, found, "right") - 1
            pairs = np.unique(row * len(self.codes) + at[found])  # a word counts once a text
            total += np.bincount(pairs // len(self.codes), self.weights[pairs % len(self.codes)], minlength=len(total))
        return 1 / (1 + np.exp(-total))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, folds: int = 5, held_out: int = 0) -> ToxicityModel:
    """Fit the model to at most ``most_rows`` labelled documents outside the held-out fold, chosen by a
    hash of their ids. Rows without a label or a text teach nothing."""
    sample = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold("doc_id", folds, held_out))
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows))
    sets = keep(docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                .select("toxic", "text").mapInArrow(_word_sets, "toxic int, words binary"), "labelled-words")
    # The tasks choose the words that tell something, so the driver never holds the others.
    model = ToxicityModel()
    total = sets.agg(F.count("toxic").alias("n"), F.sum("toxic").alias("toxic")).first()
    found = (sets.mapInArrow(_word_counts, "word long, n long, toxic long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .where((F.col("n") >= LEAST) | F.col("word").isin(np.unique(model.names).tolist())).toArrow().sort_by("word"))
    words, n, toxic = (found[c].to_numpy() for c in ("word", "n", "toxic"))
    chosen = words[model.telling(words, n, toxic, _rate(total["toxic"] or 0, total["n"]))].astype(np.uint32)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("words").to_pylist()
            held = [np.intersect1d(np.frombuffer(r, np.uint32), chosen, assume_unique=True).tobytes() for r in raw]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([hashlib.md5(r).digest() for r in raw], pa.binary()), pa.array(held, pa.binary())],
                                             ["toxic", "text", "words"])

    # In a fixed order, so that the same sample gives the same model.
    rows = sets.mapInArrow(choose, "toxic int, text binary, words binary").toArrow().sort_by([("toxic", "ascending"), ("text", "ascending")])
    return model.fit([np.frombuffer(r, np.uint32) for r in rows["words"].to_pylist()], rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row, replacing a column of that name. Null and empty texts
    get the score of a text without any telling word."""
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(offsets, data) for _, offsets, data in utf8_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores or [np.zeros(0)]))], [*batch.schema.names, "toxicity"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(score, f"{schema}, toxicity double")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of all documents, learned from the labels outside the held-out fold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
