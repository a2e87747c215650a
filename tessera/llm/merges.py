"""Exact byte-pair encoding in linear time by backtracking, and decoding through an offset table.

A text is cut into pieces as the vocabulary's library cuts it. In a piece, an Aho-Corasick automaton
finds the longest token that starts at every byte. The encoder takes these tokens from left to right and
keeps one only if merging would leave it and the token before it apart. Where a token does not fit, its
next shorter prefix is tried. Where none fits, the encoder goes one token back and never ends a token
there again, so every byte is left at most once. The result equals merging pairs by rank.

Whether two tokens stay apart is worked out once per pair and kept in a table, and pieces that occurred
before are looked up. Both tables are emptied when they reach a fixed size, which changes no result.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tessera.llm.store import table
from tessera.llm.tokens import PATTERN

VOCABULARY = "byte_bpe_50k.json"

#: Ids after which a result is handed on, texts beyond which pieces are found one at a time.
BLOCK, LONG = 1 << 20, 1 << 20

_NEVER = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible in
    Latin-1, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merges of a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte, ids = byte_alphabet(), content["model"]["vocab"]
        tokens = {i: bytes(map(byte.__getitem__, token)) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.first = {tokens[i]: i for i in ids.values()}
        self.ranks, made = {}, {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.ranks[pair] = rank
            made[ids[left + right]] = rank, pair
        self.made = made
        self.length = {i: len(token) for i, token in tokens.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.first.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        tokens |= {i: text.encode() for text, i in self.special.items()}
        #: All tokens one after the other; token i stands at offsets[i]:offsets[i + 1].
        self.offsets = np.cumsum([0, *(len(tokens.get(i, b"")) for i in range(max(tokens) + 1))])
        self.pool = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(max(tokens) + 1)), np.uint8)
        #: The longest token that begins a token, or -1.
        self.shorter = {i: next((self.first[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.first), -1)
                        for token, i in self.first.items()}
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one side of a token while it is built up from bytes, each with the rank
        of the merge that takes it in. Side 0 is the left one, 1 the right one."""
        found = self._edges.get((token, side))
        if found is None:
            found, part, taken = [], token, _NEVER
            while part in self.made:
                found.append((part, taken))
                taken, pair = self.made[part]
                part = pair[side]
            found.append((part, taken))
            found.reverse()
            self._edges[token, side] = found
        return found

    def apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives these two tokens again."""
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (x, x_taken), (y, y_taken) = a[i], b[j]
            across = self.ranks.get((x, y), _NEVER)
            if across < x_taken and across <= y_taken and across != _NEVER:
                return False
            if x_taken == y_taken == _NEVER:
                return True
            if x_taken <= y_taken:  # of equal merges the left one comes first
                i += 1
            else:
                j += 1

    def text(self, ids: np.ndarray) -> str:
        """The text of some ids. Unknown ids give nothing, bytes that are no UTF-8 give U+FFFD."""
        ids = ids[(ids >= 0) & (ids < len(self.offsets) - 1)]
        parts = []
        for at in range(0, len(ids), BLOCK):
            start = self.offsets[ids[at:at + BLOCK]]
            n = self.offsets[ids[at:at + BLOCK] + 1] - start
            ends = np.cumsum(n)
            parts.append(self.pool[np.repeat(start - ends + n, n) + np.arange(n.sum())].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


class BacktrackingEncoder(dict):
    """Maps each piece of text to its place in a pool of ids. ``held`` bounds the pieces and the pairs kept."""

    def __init__(self, vocabulary: Vocabulary, held: int = 500_000):
        super().__init__()
        self.vocabulary, self.held = vocabulary, held
        self.pairs: dict[int, bool] = {}
        self.pool, self.ends = array("i"), array("q", [0])
        self.pattern = regex.compile(PATTERN)
        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.checked, self.unlike = set(map(chr, range(128))), set()
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None

    def __missing__(self, piece: str) -> int:
        self[piece] = place = len(self)
        self.pool.extend(self.merge(piece.encode()))
        self.ends.append(len(self.pool))
        return place

    def forget(self) -> None:
        """Empty tables that have reached their bound. Places given out before are void then."""
        if len(self) >= self.held:
            self.clear()
            self.pool, self.ends = array("i"), array("q", [0])
        if len(self.pairs) >= self.held:
            self.pairs.clear()

    def merge(self, raw: bytes) -> list[int]:
        """Ids of one piece of text."""
        length, shorter, pairs = self.vocabulary.length, self.vocabulary.shorter, self.pairs
        longest = [0] * len(raw) + [-1]
        for end, token in self.vocabulary.automaton.iter(raw.decode("latin-1")):
            longest[end + 1 - length[token]] = token  # a later end is a longer token
        usable = bytearray(b"\1") * (len(raw) + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < len(raw):
            before = ids[-1] if ids else -1
            while token >= 0:
                if usable[at + length[token]]:
                    if before < 0:
                        break
                    fits = pairs.get(before << 32 | token)
                    if fits is None:
                        fits = pairs[before << 32 | token] = self.vocabulary.apart(before, token)
                    if fits:
                        break
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                at += length[token]
                token = longest[at]
            else:
                usable[at] = 0
                token = ids.pop()
                at -= length[token]
        return ids

    def pieces(self, text: str) -> Iterable[str]:
        """A text's pieces. A character that the library would part otherwise than the pattern, since the
        two know different versions of Unicode, sends its text to the library."""
        new = set(text) - self.checked
        for char in new:
            probe = f"a{char}1{char}!{char} "
            if [probe[a:b] for _, (a, b) in self.library.pre_tokenize_str(probe)] != self.pattern.findall(probe):
                self.unlike.add(char)
        self.checked |= new
        if self.unlike and not self.unlike.isdisjoint(text):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]
        return self.pattern.findall(text) if len(text) < LONG else (m[0] for m in self.pattern.finditer(text))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; a special token written in it becomes that token."""
        parts = self.special.split(text) if self.special else [text]
        ids: list[np.ndarray] = []
        for i, part in enumerate(parts):
            if i % 2:
                ids.append(np.array([self.vocabulary.special[part]], np.int32))
            elif part:
                pieces = iter(self.pieces(part))
                while len(places := np.fromiter(map(self.__getitem__, islice(pieces, BLOCK)), np.int64)):
                    end = np.frombuffer(self.ends, np.int64)
                    start, n = end[places], end[places + 1] - end[places]
                    ends = np.cumsum(n)
                    ids.append(np.frombuffer(self.pool, np.int32)[np.repeat(start - ends + n, n) + np.arange(ends[-1])])
                    del end
                    self.forget()
        return np.concatenate(ids) if ids else np.zeros(0, np.int32)


def _path(folder: str | None) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY}"


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` per row of ``docs(doc_id, text)``: the ids of the whole text, without added special
    tokens. Null and empty texts have no ids; repeated rows stay; other columns are ignored."""
    path = _path(tokenizer_dir)
    kind = pa.list_(pa.int32())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BacktrackingEncoder(Vocabulary(path))

        def block(rows: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
            return pa.RecordBatch.from_arrays([rows, lists.cast(kind)], names=["doc_id", "ids"])

        for batch in batches:
            start, held, ids = 0, 0, []
            for i, text in enumerate(batch.column(1)):
                ids.append(encoder.encode(text.as_py() or ""))
                held += len(ids[-1])
                if held >= BLOCK or i == batch.num_rows - 1:
                    yield block(batch.column(0)[start:i + 1], ids)
                    start, held, ids = i + 1, 0, []

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, ids, text)`` per row of ``encoded(doc_id, ids)``: the text that the ids stand for, special
    tokens written out. Null ids and ids outside the vocabulary give nothing."""
    path = _path(tokenizer_dir)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(path)
        for batch in batches:
            texts = [vocabulary.text(np.array([], np.int64) if not row.is_valid else row.values.fill_null(-1).to_numpy())
                     for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    columns = encoded.select("doc_id", "ids")
    return columns.mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    decoded = decode_ids(encode_texts(table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
