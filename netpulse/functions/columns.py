"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
Times are computed from epoch seconds, which does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_SECONDS = 900
FIVE_MINUTE_SECONDS = 300
DAY_SECONDS = 86400

# Text values that mean "missing" in landed data.
MISSING_TEXT = ["", "null", "-"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL, blank text, 'null' and '-'; the trimmed text otherwise."""
    t = F.trim(col(c))
    return F.when(t.isNull() | t.isin(*MISSING_TEXT), F.lit(None).cast("string")).otherwise(t)


NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def finite_number(c: str | Column) -> Column:
    """The text as a double when it spells a finite number; NULL for anything else.

    The spelling is checked first, since the cast alone would also read ``5d`` or ``Infinity``.
    """
    d = col(c).try_cast("double")
    return F.when(col(c).rlike(NUMBER_TEXT) & (F.abs(d) != F.lit(float("inf"))), d)


def floor_seconds(ts: str | Column, width: int) -> Column:
    """Floor a timestamp to a multiple of ``width`` seconds since the epoch."""
    secs = F.unix_seconds(col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(width)))


def shift_seconds(ts: str | Column, seconds: int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(col(ts)) + F.lit(seconds))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(DAY_SECONDS)).cast("int"))


def round4(c: str | Column) -> Column:
    """Round half away from zero to 4 decimals."""
    return F.round(col(c), 4)


def path_vendor(path: str | Column) -> Column:
    """Upper-cased first folder after the bucket: ``s3a://bucket/<vendor>/...``."""
    return F.upper(F.regexp_extract(col(path), r"^[A-Za-z0-9+.-]+://[^/]+/([^/]+)/", 1))


def path_host(path: str | Column) -> Column:
    """Host (bucket) part of an object URL."""
    return F.regexp_extract(col(path), r"^[A-Za-z0-9+.-]+://([^/]+)/", 1)


def path_arrival_slot(path: str | Column) -> Column:
    """Arrival slot from ``.../<yyyyMMdd>/<HHmm>/...`` or ``.../date=<yyyyMMdd>/time=<HHmm>/...``."""
    pattern = r"/(?:date=)?(\d{8})/(?:time=)?(\d{4})/"
    day = F.regexp_extract(col(path), pattern, 1)
    hhmm = F.regexp_extract(col(path), pattern, 2)
    return F.when(
        day != "",
        F.try_make_timestamp(
            F.substring(day, 1, 4).cast("int"),
            F.substring(day, 5, 2).cast("int"),
            F.substring(day, 7, 2).cast("int"),
            F.substring(hhmm, 1, 2).cast("int"),
            F.substring(hhmm, 3, 2).cast("int"),
            F.lit(0),
            F.lit("UTC"),
        ),
    )


def path_file_name(path: str | Column) -> Column:
    return F.regexp_extract(col(path), r"([^/]+)$", 1)


def utc_text(ts: str | Column, pattern: str) -> Column:
    """Format a timestamp in UTC (the jobs pin the session to UTC; see ``session.use_utc``)."""
    return F.date_format(col(ts), pattern)


def align_slot(ts: str | Column, width: int, mode: str = "floor") -> Column:
    """Align a timestamp to a slot of ``width`` seconds.

    ``floor``: start of the slot; ``ceil_minute``: ceiling on whole minutes (seconds dropped);
    ``ceil``: ceiling on seconds; ``nearest_minute``: add a minute when the second is 30 or
    more, then floor.
    """
    secs = F.unix_seconds(col(ts))
    w = F.lit(width)
    if mode == "floor":
        out = secs - F.pmod(secs, w)
    elif mode == "ceil_minute":
        minutes = secs - F.pmod(secs, F.lit(60))
        out = minutes + F.pmod(w - F.pmod(minutes, w), w)
    elif mode == "ceil":
        out = secs + F.pmod(w - F.pmod(secs, w), w)
    elif mode == "nearest_minute":
        rounded = secs + F.when(F.pmod(secs, F.lit(60)) >= 30, F.lit(60)).otherwise(F.lit(0))
        out = rounded - F.pmod(rounded, w)
    else:
        raise ValueError(f"unknown slot mode {mode}")
    return F.timestamp_seconds(out)


def parse_metadata(text: str | Column) -> Column:
    """``K@V##K@V`` text to a map, leaving out entries whose value is NULL, blank or 'null'."""
    m = F.str_to_map(col(text), F.lit("##"), F.lit("@"))
    return F.map_filter(m, lambda k, v: v.isNotNull() & (F.trim(v) != "") & (F.lower(F.trim(v)) != "null"))
