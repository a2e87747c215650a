"""Language identification by error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, over three-letter runs, says how
surely a text belongs to the languages with that bit set. Decoding adds up the loss of each codeword
under these answers and takes the nearest one; close seconds are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.codes import LOWER, utf8_blocks
from tessera.llm.store import in_fold, table

FEATURES = 4096
_LETTER = np.arange(256) >= 128
_LETTER[97:123] = True


def codewords(classes: int, seed: int = 1) -> np.ndarray:
    """A row of -1 and 1 per class. Few classes get every way to part them once, more classes get the
    random code with the largest least distance of 200 tried."""
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 5:
        splits = [[1 if i == 0 or not k >> (i - 1) & 1 else -1 for i in range(classes)] for k in range(1, 2 ** (classes - 1))]
        return np.array(splits, float).T
    rng = np.random.default_rng(seed)
    bits = 15 * int(np.ceil(np.log2(classes)))
    tried = (rng.choice([-1.0, 1.0], (classes, bits)) for _ in range(200))
    return max(tried, key=lambda code: -(code @ code.T - 2 * bits * np.eye(classes)).max())


def letter_runs(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text as square roots of the shares of its hashed three-letter runs, and whether it has a
    letter. Case is folded for ASCII and for the accented letters of the Latin-1 range."""
    low = LOWER[data]
    if len(low) > 1:
        accent = (low[:-1] == 0xC3) & (low[1:] >= 0x80) & (low[1:] <= 0x9E) & (low[1:] != 0x97)
        low[1:][accent] += 32
    low[~_LETTER[low]] = 32
    # Texts are parted by a gap, so that no run crosses from one to the next.
    codes = np.zeros(len(low), np.int64)
    if len(low) > 2:
        wide = low.astype(np.int64)
        codes[:-2] = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * 2654435761 >> 7) % FEATURES
    out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    lettered = np.zeros(len(out), bool)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        if b - a > 2:
            out[i] = np.bincount(codes[a:b - 2], minlength=FEATURES)
            out[i] = np.sqrt(out[i] / (b - a - 2))
        if (low[a:b] != 32).any():
            raw = data[a:b]
            lettered[i] = ((raw | 32) - 97 < 26).any() or any(map(str.isalpha, raw.tobytes().decode()))
    return out, lettered


class LanguageModel:
    def __init__(self):
        self.languages: list[str] = []

    def fit(self, shares: np.ndarray, languages: list[str], steps: int = 150) -> LanguageModel:
        self.languages = sorted(set(languages))
        self.code = codewords(len(self.languages))
        want = self.code[[self.languages.index(x) for x in languages]].astype(np.float32)
        counts = np.bincount([self.languages.index(x) for x in languages])
        even = (1 / counts[[self.languages.index(x) for x in languages]] / len(counts)).astype(np.float32)[:, None]
        self.weights = np.zeros((FEATURES, self.code.shape[1]), np.float32)
        self.bias = np.zeros(self.code.shape[1], np.float32)
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            off = -want * even / (1 + np.exp(np.clip(want * (shares @ self.weights + self.bias), -30, 30)))
            speed = 0.9 * speed - 8 * (shares.T @ off + 1e-5 * self.weights)
            self.weights += speed
            self.bias -= off.sum(axis=0)
        return self

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest codeword's index, its probability among all, and whether a second is near.
        A bit's weight in the loss is the classifier's own sureness."""
        answers = shares @ self.weights + self.bias
        loss = np.logaddexp(0, -answers[:, None, :] * self.code[None]).sum(axis=2)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        odds /= odds.sum(axis=1, keepdims=True)
        best = odds.argmax(axis=1)
        return best, odds.max(axis=1), odds.max(axis=1) < 0.6


def fit_languages(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """Fit to about ``per_language`` documents of each language that ``docs(doc_id, text, lang)`` names,
    chosen by a hash of their ids; rows without a text or a language teach nothing."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel()
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / n))) for lang, n in counts.items()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.astype(np.float16).tobytes() for _, o, d in utf8_blocks(batch.column(0)) for x in letter_runs(o, d)[0]]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], ["lang", "shares"])

    rows = sorted(chosen.select("text", "lang").mapInArrow(features, "lang string, shares binary").collect())
    return LanguageModel().fit(np.stack([np.frombuffer(r["shares"], np.float16) for r in rows]).astype(np.float32), [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row. Null texts and texts without letters
    are ``und`` with score 0, and so is every text if no language was learned."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, unsure = [], [], []
            for _, offsets, data in utf8_blocks(batch.column(1)):
                for start in range(0, len(offsets) - 1, 500):
                    cut = offsets[start:start + 501]
                    shares, lettered = letter_runs(cut - cut[0], data[cut[0]:cut[-1]])
                    if not model.languages:
                        lettered[:] = False
                        best, odds, close = (np.zeros(len(shares), int),) * 3
                    else:
                        best, odds, close = model.predict(shares)
                    names += [model.languages[b] if ok else "und" for b, ok in zip(best, lettered)]
                    scores.append(np.where(lettered, odds, 0.0).astype(float))
                    unsure.append(np.where(lettered, close, True).astype(bool))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)])),
                 pa.array(np.concatenate(unsure or [np.zeros(0, bool)]))], ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from those outside the held-out fold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, fit_languages(docs.where(~in_fold("doc_id", 3, 1))))
    return found.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "ambiguous")
