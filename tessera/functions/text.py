"""Tokenizing and hashing expressions shared by the text, sampling and Bloom filter jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default token delimiters: space, tab, line feed, carriage return and form feed.
WHITESPACE_DELIMITERS = " \t\n\r\f"
# The same plus vertical tab, used for search queries.
QUERY_DELIMITERS = " \t\n\r\f\x0b"
# Phrase delimiters: tab, line feed, carriage return, form feed and , . : ; ? ! [ ] and the ASCII
# apostrophe. The space is deliberately not a delimiter, so tokens are phrases.
PHRASE_DELIMITERS = "\t\n\r\f,.:;?![]'"
# The same with the space, for single words.
WORD_DELIMITERS = " " + PHRASE_DELIMITERS

_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\f": r"\f", "\x0b": r"\x0B"}


def delimiter_class(delimiters: str, negate: bool = False) -> str:
    """A Java regular-expression character class for a set of delimiter characters."""
    body = []
    for ch in delimiters:
        if ch in _ESCAPES:
            body.append(_ESCAPES[ch])
        elif ch in "\\[]^-&":
            body.append("\\" + ch)
        else:
            body.append(ch)
    return "[" + ("^" if negate else "") + "".join(body) + "]"


def token_pattern(delimiters: str = WHITESPACE_DELIMITERS) -> str:
    """Pattern of a token: a longest run of non-delimiters, never empty."""
    return delimiter_class(delimiters, negate=True) + "+"


def tokens(c: str | Column, delimiters: str = WHITESPACE_DELIMITERS) -> Column:
    """Array of the tokens of a text column, in order; null text gives an empty array."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_extract_all(col, F.lit(token_pattern(delimiters)), 0), F.array().cast("array<string>"))


def hash60(a: str | Column, b: str | Column) -> Column:
    """Integer of the first 15 hex digits of md5(a ':' b), with a and b as text; 0 <= h < 2^60."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    text = F.concat(a.cast("string"), F.lit(":"), b.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
