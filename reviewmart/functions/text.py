"""Text helpers for category lists and other labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate(c: Column | str, width: int = 255) -> Column:
    """First ``width`` characters (Unicode characters, not bytes); NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 1, width)


def normalize(c: Column | str) -> Column:
    """Lower-case, then strip leading and trailing U+0020 spaces (tabs stay)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.lower(c))
