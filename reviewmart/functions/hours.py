"""Opening-hour ranges ``H:m-H:m`` as minutes open."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewmart.schemas import WEEKDAYS

_RANGE = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})\z"


def day_range(text: Column) -> tuple[Column, Column]:
    """Minute of the day at which one day's range opens, and minutes open.
    Close before open runs past midnight; equal ends (``0:0-0:0``) mean open all
    day. Text that is not a valid range (hours 0-23, minutes 0-59) gives NULLs."""
    parts = [F.regexp_extract(text, _RANGE, i).try_cast("int") for i in range(1, 5)]
    h1, m1, h2, m2 = parts
    valid = (
        text.rlike(_RANGE)
        & (h1 <= 23) & (h2 <= 23) & (m1 <= 59) & (m2 <= 59)
    )
    start = h1 * 60 + m1
    end = h2 * 60 + m2
    minutes = (
        F.when(end > start, end - start)
        .when(end < start, end + 1440 - start)
        .otherwise(F.lit(1440))
    )
    return F.when(valid, start), F.when(valid, minutes)


def day_open_minutes(text: Column) -> Column:
    """Minutes open for one day's range; NULL if it is not valid."""
    return day_range(text)[1]


def weekly_open_minutes(hours: Column) -> tuple[Column, Column]:
    """(open_days, weekly_open_minutes) of an hours struct.

    A NULL day adds nothing; one unreadable day makes the weekly total NULL;
    both are NULL when the whole struct is NULL."""
    days = [hours[d] for d in WEEKDAYS]
    open_days = sum((F.when(d.isNotNull(), 1).otherwise(0) for d in days), F.lit(0))
    total = sum(
        (F.when(d.isNull(), F.lit(0)).otherwise(day_open_minutes(d)) for d in days), F.lit(0)
    )
    return (
        F.when(hours.isNotNull(), open_days).cast("int"),
        F.when(hours.isNotNull(), total).cast("int"),
    )
