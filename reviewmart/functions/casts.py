"""Casts that never fail on bad input: malformed or out-of-range values become NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Digits with an optional fraction made only of zeros, e.g. "4", " 12 ", "1.0".
_WHOLE_NUMBER_TEXT = r"^[0-9]+(\.0+)?\z"


def to_int(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """32-bit integer. Text is trimmed of spaces and must be unsigned digits,
    optionally followed by a fraction of zeros (``1.0``); anything else, and
    values outside the 32-bit range, give NULL instead of an error or a
    wrapped value."""
    c = F.col(c) if isinstance(c, str) else c
    if source_type is None or isinstance(source_type, T.StringType):
        text = F.trim(c.cast("string"))
        whole = F.regexp_extract(text, r"^([0-9]+)", 1)
        return F.when(text.rlike(_WHOLE_NUMBER_TEXT), whole.try_cast("int"))
    return c.try_cast("int")


def to_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("double")
