"""Time parsing expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch values below this are taken as seconds, others as milliseconds (the cut is the year 1973
# in milliseconds and the year 5138 in seconds, so real values of either unit never collide).
SECONDS_CUTOFF = 100_000_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_utc(c: str | Column) -> Column:
    """Parse ``yyMMddHHmmss`` (years 20yy) as a UTC timestamp; null when absent or invalid."""
    c = _col(c)
    ok = c.rlike(r"\A[0-9]{12}\z")

    def part(pos: int) -> Column:
        return F.substring(c, pos, 2).cast("int")

    ts = F.try_make_timestamp(
        F.lit(2000) + part(1), part(3), part(5), part(7), part(9), part(11).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return F.when(ok & (part(11) < 60), ts)


def epoch_to_timestamp(c: str | Column) -> Column:
    """An epoch number read as seconds when below the cutoff, otherwise as milliseconds."""
    c = _col(c)
    millis = F.when(c < SECONDS_CUTOFF, c * 1000).otherwise(c)
    return F.timestamp_millis(millis)


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding ``ts``, computed from epoch seconds, so the session time zone
    (even one with a half-hour offset) does not matter."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def is_clock_time(c: str | Column) -> Column:
    """True for ``HH:mm:ss`` with hour 00-23 and minute and second 00-59."""
    return F.coalesce(_col(c).rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"), F.lit(False))
