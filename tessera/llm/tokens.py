"""Subword ids of whole texts by a public byte-level vocabulary, with repeated words encoded once."""

from __future__ import annotations

import base64
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tessera.llm.codes import SPACE, Prefix

#: How the vocabulary parts a text before it joins characters.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes beside which a space is no safe cut: white space, control characters, and the first bytes
#: of the characters that include all white space beyond ASCII.
_LOOSE = SPACE.copy()
_LOOSE[:32] = True
_LOOSE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


class SubwordEncoder:
    """Gives the ids that the tokenizer gives for a whole text.

    A byte-level vocabulary never joins characters across a single space that stands between two
    other characters. Texts are cut there, and each piece that occurred before is looked up by its
    64-bit code. New pieces are encoded as one long text from the same vocabulary's rank file.
    Texts that hold a special token go to the tokenizer whole. ``folder`` holds
    ``byte_bpe_50k.json`` and ``byte_bpe_50k.tiktoken``; ``held`` bounds the pieces kept in memory."""

    def __init__(self, folder: str, held: int = 1_000_000):
        self.folder = folder
        self.special = [t.content.encode() for t in self._load().get_added_tokens_decoder().values()]
        lines = Path(folder, "byte_bpe_50k.tiktoken").read_bytes().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.held = held
        self._forget()

    def _load(self) -> Tokenizer:
        return Tokenizer.from_file(f"{self.folder}/byte_bpe_50k.json")

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Held only by workers that meet a special token."""
        return self._load()

    def _forget(self) -> None:
        self.codes, self.at, self.n = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint16)

    def _learn(self, raw: bytes, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode pieces ``raw[start:end]`` that are not known yet."""
        after_space = np.frombuffer(raw, np.uint8)[start] == 32
        order = np.argsort(~after_space, kind="stable")
        inner, outer = order[:after_space.sum()], order[after_space.sum():]
        joined = b"".join([raw[a:b] for a, b in zip(start[inner].tolist(), end[inner].tolist())])
        ids = [np.array(self.ranks.encode_ordinary(joined.decode()), np.int64)]
        cuts = np.searchsorted(np.cumsum(self.lengths[ids[0]]), np.cumsum((end - start)[inner])) + 1
        counts = [np.diff(cuts, prepend=0)]
        for a, b in zip(start[outer].tolist(), end[outer].tolist()):
            ids.append(np.array(self.ranks.encode_ordinary(raw[a:b].decode()), np.int64))
            counts.append([len(ids[-1])])
        n = np.concatenate(counts).astype(np.int64)
        codes = np.concatenate([self.codes, codes[order]])
        at = np.concatenate([self.at, len(self.pool) + np.cumsum(n) - n])
        by_code = np.argsort(codes, kind="stable")  # fast, as the codes are a few sorted runs
        self.codes, self.at, self.n = codes[by_code], at[by_code], np.concatenate([self.n, n])[by_code]
        self.pool = np.concatenate([self.pool, np.concatenate(ids).astype(np.uint16)])

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of UTF-8 texts (``data[offsets[i]:offsets[i + 1]]``) and each text's bounds among them."""
        if not len(data):
            return np.zeros(0, np.uint16), np.zeros(len(offsets), np.int64)
        if len(self.codes) > self.held:
            self._forget()
        raw = data.tobytes()
        loose = _LOOSE[data]
        wide = loose & (data >= 0xC0)  # first bytes, found two or three bytes before a space
        cut = data == 32
        cut[[0, -1]] = False
        cut[1:] &= ~loose[:-1]
        cut[2:] &= ~wide[:-2]
        cut[3:] &= ~wide[:-3]
        cut[:-1] &= ~loose[1:]
        rows = offsets[:-1][np.diff(offsets) > 0]
        cut[rows] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        codes, first, which = np.unique(Prefix(data).of(start, end), return_index=True, return_inverse=True)
        seen = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        if len(self.codes):
            new = self.codes[np.minimum(seen, len(self.codes) - 1)] != codes
        if new.any():
            self._learn(raw, codes[new], start[first[new]], end[first[new]])
            seen = np.searchsorted(self.codes, codes)
        at, n = self.at[seen][which], self.n[seen][which]
        ends = np.cumsum(n)
        ids = self.pool[np.repeat(at - ends + n, n) + np.arange(ends[-1])]
        bounds = np.append(0, ends)[np.searchsorted(start, offsets)]
        if any(s in raw for s in self.special):
            return self._whole(offsets, raw, ids, bounds)
        return ids, bounds

    def _whole(self, offsets, raw, ids, bounds):
        """Replace the ids of texts that hold a special token by the tokenizer's own."""
        parts = []
        for i in range(len(offsets) - 1):
            text = raw[offsets[i]:offsets[i + 1]]
            if any(s in text for s in self.special):
                parts.append(np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint16))
            else:
                parts.append(ids[bounds[i]:bounds[i + 1]])
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
