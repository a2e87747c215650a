"""Personal data in texts: exact patterns, and looser spans judged by weak supervision.

Well-formed addresses and numbers are found by fixed patterns. Spans that only resemble them (a phone
number without its country code, a spelt-out e-mail address) are voted on by labelers: the span's form, a
list of words that announce personal data, and the company it keeps. Expectation-maximisation estimates
from all votes how far each labeler can be trusted. The estimates label a sample of spans, on which the
final span classifier is trained.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import keep, table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[+0-9][\x20().0-9+-]*")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_LOOSE_NUMBER = re.compile(r"\(?[0-9]{2,4}[)\x20./-]{1,2}[0-9]{3}[\x20.-][0-9]{3,4}(?![0-9])")
_SPELT_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+ ?[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]+)+", re.I)
_CUES = re.compile(r"\b(phone|tel|telefon|teléfono|téléphone|call|fax|mobile|mail|email|e-mail|contact|reach|write)\b", re.I)
_COUNTER_CUES = re.compile(r"\b(version|isbn|issn|page|pages|order|invoice|model|serial|part|article|no|nr)\b|[$€£%#]", re.I)


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind as listed in ``KINDS``. Each kind's matches
    are the leftmost ones that don't overlap; matches that fail the kind's check are dropped."""
    out: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            out.append((start, end, "email"))
        at = text.find("@", max(end, at + 1))
    for run in _NUMERIC.finditer(text):
        a, b = run.span()
        if b - a < 7:
            continue
        if text.count(".", a, b) > 2:
            out += [(*m.span(), "ip") for m in _IP.finditer(text, a, b) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
        if b - a > 11:
            for m in _CARD.finditer(text, a, b):
                digits = re.sub("[^0-9]", "", m.group())
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    out.append((*m.span(), "card"))
        if "+" in run.group():
            out += [(*m.span(), "phone") for m in _PHONE.finditer(text, a, b) if 9 <= sum(map(str.isdigit, m.group())) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def loose_spans(text: str, exact: list[Span]) -> list[Span]:
    """Spans that resemble personal data and touch no exact span."""
    found = []
    if any(map(str.isdigit, text)):
        found += [(*m.span(), "phone") for m in _LOOSE_NUMBER.finditer(text)]
    if "at)" in text.lower() or "at]" in text.lower():
        found += [(*m.span(), "email") for m in _SPELT_ADDRESS.finditer(text)]
    return [s for s in found if not any(s[0] < e and a < s[1] for a, e, _ in exact)]


def votes(text: str, span: Span, exact: list[Span]) -> tuple[int, int, int, int]:
    """The labelers' answers about a loose span: 1 yes, 0 no, -1 no answer."""
    a, b, kind = span
    before, value = text[max(0, a - 40):a], text[a:b]
    form = 1 if kind == "email" else int(re.fullmatch(r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}", value) is not None)
    cue = 1 if _CUES.search(before) else -1
    counter = 0 if _COUNTER_CUES.search(before[-15:]) or text[a - 1:a].isalnum() or text[b:b + 1].isalnum() else -1
    near = 1 if any(x - 80 < b and a < y + 80 for x, y, _ in exact) else -1
    return form, cue, counter, near


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that each vote pattern means personal data. Expectation-maximisation over how
    often each labeler answers yes for true and for false spans, starting from a 80 % right labeler."""
    prior, right = 0.5, np.tile([[0.2], [0.8]], patterns.shape[1])  # chance of yes by truth and labeler
    said, yes = patterns >= 0, patterns == 1
    belief = np.full(len(patterns), 0.5)
    for _ in range(rounds):
        logs = [np.where(said, np.log(np.where(yes, right[t], 1 - right[t])), 0).sum(axis=1) for t in (0, 1)]
        belief = 1 / (1 + np.exp(logs[0] - logs[1] + np.log((1 - prior) / prior)))
        prior = ((belief * counts).sum() + 1) / (counts.sum() + 2)
        for t, share in enumerate((1 - belief, belief)):
            weight = (share * counts)[:, None]
            # Priors of ten answers keep labelers from swapping truth and falsehood.
            right[t] = ((weight * yes).sum(axis=0) + 10 * (0.2, 0.8)[t]) / ((weight * said).sum(axis=0) + 10)
    return belief


def span_features(text: str, span: Span) -> np.ndarray:
    """Form and surroundings of a span as 256 hashed marks."""
    a, b, kind = span
    shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]", "9", text[a:b]))
    marks = [kind, shape, *(shape[i:i + 3] for i in range(len(shape) - 2)), *(f"<{w}" for w in re.findall(r"\w+|[^\w\s]", text[max(0, a - 30):a].lower())[-3:])]
    out = np.zeros(256)
    for mark in marks:
        out[int.from_bytes(mark.encode()[:64], "little") * 2654435761 % (1 << 61) % 251] = 1
    out[-1] = 1
    return out


def fit_span_model(docs: DataFrame, most_spans: int = 5000) -> np.ndarray:
    """Weights of the span classifier, from the votes on all loose spans of ``docs``. It learns from at
    most ``most_spans`` spans, chosen by hash; without loose spans it accepts none."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in map(pa.StringScalar.as_py, batch.column(0)):
                exact = exact_spans(text) if text else []
                for span in loose_spans(text, exact) if text else []:
                    rows.append((",".join(map(str, votes(text, span, exact))), span_features(text, span).astype(np.uint8).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["votes", "marks"])

    # Equal spans with equal votes are counted, so a number on every page is one row.
    spans = docs.select("text").mapInArrow(vote, "votes string, marks binary").groupBy("votes", "marks").agg(F.count(F.lit(1)).alias("n"))
    spans = keep(spans, "loose-spans")
    patterns = sorted(spans.groupBy("votes").agg(F.sum("n").alias("n")).collect())
    if not patterns:
        return np.append(np.zeros(255), -10.0)
    belief = trust(np.array([[int(v) for v in r["votes"].split(",")] for r in patterns]), np.array([r["n"] for r in patterns], float))
    known = dict(zip((r["votes"] for r in patterns), belief))
    sample = spans.orderBy(F.xxhash64("marks", "votes"), "marks", "votes").limit(most_spans).collect()
    marks = np.stack([np.frombuffer(r["marks"], np.uint8) for r in sample]).astype(float)
    want, weight = np.array([known[r["votes"]] for r in sample]), np.array([r["n"] for r in sample], float)
    weights = np.zeros(256)
    for _ in range(500):
        off = weight * (1 / (1 + np.exp(-marks @ weights)) - want) / weight.sum()
        weights -= 0.5 * (marks.T @ off + 1e-4 * weights)
    return weights


def all_spans(text: str, weights: np.ndarray, least: float = 0.7) -> tuple[list[Span], list[Span]]:
    """Exact spans, and all spans with the loose ones that the classifier accepts."""
    exact = exact_spans(text)
    more = [s for s in loose_spans(text, exact) if 1 / (1 + np.exp(-span_features(text, s) @ weights)) >= least]
    return exact, sorted(exact + more, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, exact, spans)`` per row: spans as ``kind:start:end`` in characters, comma-joined. Null
    and empty texts have none; repeated rows are judged each for itself."""
    joined = lambda spans: ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text.as_py() or "", weights) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([joined(e) for e, _ in found], pa.string()),
                                              pa.array([joined(s) for _, s in found], pa.string())], ["doc_id", "exact", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, exact string, spans string")


def mask_text(text: str, spans: list[Span]) -> str:
    """Replace every span, overlapping ones together, by its first kind in brackets."""
    out, end = [], 0
    for a, b, kind in spans:
        if a >= end:
            out += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join(out) + text[end:]


def mask_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The same rows and columns with all personal data in ``text`` masked; null texts stay null."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else mask_text(t, all_spans(t, weights)[1]) for t in map(pa.StringScalar.as_py, batch.column("text"))]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the exact spans, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_span_model(docs))
    counts = [F.regexp_count("exact", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("exact").cast("binary"), 256).alias("base_sha256"), "spans")
