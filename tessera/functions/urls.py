"""URL checks for access logs, by syntax only, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.fields import WHITE_SPACE_CLASS, has_inner_white_space

_SCHEME = r"\A([^:/?#]*)://"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scheme(url: str | Column) -> Column:
    """Text before the first ``://``; null when there is none."""
    u = _col(url)
    return F.when(u.contains("://"), F.substring_index(u, "://", 1))


def host(url: str | Column) -> Column:
    """The text after ``://`` up to the first ``/``, ``?``, ``#`` or the end; null without ``://``."""
    u = _col(url)
    rest = F.substring(u, F.instr(u, "://") + 3, F.length(u))
    return F.when(u.contains("://"), F.regexp_extract(rest, r"\A([^/?#]*)", 1))


def is_valid_url(url: str | Column) -> Column:
    """Non-empty, no white space, ``http`` or ``https`` scheme in any case, non-empty host."""
    u = _col(url)
    ok = u.rlike(r"\A(?i:https?)://[^/?#]") & ~has_inner_white_space(u)
    return F.coalesce(ok, F.lit(False))


def host_without_port(url: str | Column) -> Column:
    """Lower-cased host with any ``:port`` suffix removed."""
    return F.lower(F.regexp_replace(host(url), r":[0-9]*\z", ""))


def url_problem(url: str | Column) -> Column:
    """First problem of a trimmed URL: empty_url, white_space, no_scheme, bad_scheme, no_host; else null."""
    u = _col(url)
    s = scheme(u)
    return (
        F.when(u.isNull() | (u == ""), F.lit("empty_url"))
        .when(u.rlike(WHITE_SPACE_CLASS), F.lit("white_space"))
        .when(~u.contains("://"), F.lit("no_scheme"))
        .when(~F.lower(s).isin("http", "https"), F.lit("bad_scheme"))
        .when(host(u) == "", F.lit("no_host"))
    )
