"""Column expressions for delimited text: positional fields, digit tests, quotes and white space.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation.
ANSI mode is assumed: lookups use ``get`` and parses use ``try_cast`` so bad input gives null, not errors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as Java's ``\s`` knows it: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE_CLASS = r"[ \t\n\x0B\f\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: str | Column, sep: str = ",") -> Column:
    """Split at every separator, keeping empty pieces (including trailing ones) and quotes."""
    return F.split(_col(c), re.escape(sep), -1)


def field(fields: str | Column, index: int) -> Column:
    """Zero-based field of a split line; null when the line has fewer pieces."""
    return F.get(_col(fields), index)


def is_ascii_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else; false for null."""
    return F.coalesce(_col(c).rlike(r"\A[0-9]+\z"), F.lit(False))


def digits_to_long(c: str | Column) -> Column:
    """The integer value of an all-digit field, else null."""
    c = _col(c)
    return F.when(is_ascii_digits(c), c.try_cast("bigint"))


def digits_to_int(c: str | Column) -> Column:
    c = _col(c)
    return F.when(is_ascii_digits(c), c.try_cast("int"))


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), rf"\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z", "")


def has_inner_white_space(c: str | Column) -> Column:
    return _col(c).rlike(WHITE_SPACE_CLASS)


def is_decimal_number(c: str | Column) -> Column:
    """Text that reads as a plain decimal number: optional sign, digits, optional point."""
    return F.coalesce(_col(c).rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), F.lit(False))


def decimal_to_double(c: str | Column) -> Column:
    c = _col(c)
    return F.when(is_decimal_number(c), c.try_cast("double"))


def is_money(c: str | Column) -> Column:
    """Digits with an optional point and up to two decimals."""
    return F.coalesce(_col(c).rlike(r"\A[0-9]+(\.[0-9]{0,2})?\z"), F.lit(False))


def money(c: str | Column, precision: int = 12) -> Column:
    c = _col(c)
    return F.when(is_money(c), c.try_cast(f"decimal({precision},2)"))


def unquote_pair(c: str | Column) -> Column:
    """Remove one surrounding pair of double quotes when present (``"US"`` and ``US`` give ``US``)."""
    c = _col(c)
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(quoted, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def drop_first_last(c: str | Column) -> Column:
    """Drop the first and the last character; fewer than three characters give the empty text."""
    c = _col(c)
    return F.when(F.length(c) >= 3, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(F.lit(""))


def empty_as_null(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def before_first(c: str | Column, sep: str) -> Column:
    """Text before the first separator, or the whole text when there is none."""
    return F.substring_index(_col(c), sep, 1)


def after_first(c: str | Column, sep: str) -> Column:
    """Text after the first separator with later separators kept, or empty when there is none."""
    return F.coalesce(F.get(F.split(_col(c), re.escape(sep), 2), 1), F.lit(""))
