"""Date and time parsing and calendar parts.

Parsing is strict: the text must match the whole pattern and name a real day,
otherwise the result is NULL (never an error, whatever the session's ANSI flag).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str, trim: bool = False) -> Column:
    """Calendar day of text that is ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.

    The time, when present, must be a valid time of day and is then dropped.
    Impossible days (``2019-02-31``), other layouts and empty text give NULL.
    """
    text = _col(c)
    if trim:
        text = F.trim(text)
    return (
        F.when(text.rlike(f"^{_DAY}$"), F.try_to_date(text, "yyyy-MM-dd"))
        .when(
            text.rlike(f"^{_DAY} {_TIME}$"),
            F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
    )


def parse_timestamp(c: Column | str, accept_t: bool = True, accept_day: bool = True) -> Column:
    """Timestamp of text that is ``yyyy-MM-dd HH:mm:ss``, optionally with ``T``
    in place of the space, or a bare valid day (midnight). Else NULL."""
    text = _col(c)
    ts = F.when(
        text.rlike(f"^{_DAY} {_TIME}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    )
    if accept_t:
        ts = ts.when(
            text.rlike(f"^{_DAY}T{_TIME}$"),
            F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        )
    if accept_day:
        ts = ts.when(text.rlike(f"^{_DAY}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    return ts


def date_key(c: Column | str) -> Column:
    """Integer key yyyymmdd of a date, e.g. 2024-01-31 -> 20240131."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(c: Column | str) -> list[Column]:
    d = _col(c)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name with a capital first letter, e.g. Sunday."""
    return F.date_format(_col(c), "EEEE")
