"""Read the raw attribute texts of listings: literals, and dictionaries of literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r"""u?'[^']*'|u?"[^"]*\""""
#: A quoted text, or plain text without quotes, brackets and separators.
_ITEM = rf"""(?:{_QUOTED}|[^\s'"{{}}\[\](),:\\][^'"{{}}\[\](),:\\]*)"""
_ENTRY = rf"\x20*({_ITEM})\x20*:\x20*({_ITEM})\x20*"
_DICTIONARY = rf"^\{{\x20*(?:{_ENTRY}(?:,{_ENTRY})*)?\}}$"


def clean_literal(text: Column) -> Column:
    """The value of a literal: without outer spaces and quotes; ``None`` is NULL.
    Text with its own quote inside stays as it is."""
    text = F.trim(text)
    single, double = F.regexp_extract(text, "(?s)^u?'([^']*)'$", 1), F.regexp_extract(text, '(?s)^u?"([^"]*)"$', 1)
    return (
        F.when(text == "None", F.lit(None).cast("string"))
        .when(text.rlike("(?s)^u?'[^']*'$"), single)
        .when(text.rlike('(?s)^u?"[^"]*"$'), double)
        .otherwise(text)
    )


def is_dictionary(text: Column) -> Column:
    """Whether text is a flat dictionary of literals without backslashes."""
    return F.trim(text).rlike(_DICTIONARY) & ~text.contains("\\")


def dictionary_entries(text: Column) -> Column:
    """The entries of a dictionary as an array of (option, value), both cleaned.
    Of an option listed twice the last entry counts."""
    options = F.regexp_extract_all(text, F.lit(_ENTRY), F.lit(1))
    values = F.regexp_extract_all(text, F.lit(_ENTRY), F.lit(2))
    entries = F.arrays_zip(
        F.transform(options, clean_literal).alias("option"), F.transform(values, clean_literal).alias("value")
    )
    return F.filter(
        entries, lambda entry, i: ~F.exists(
            F.slice(entries, i + 2, F.size(entries)), lambda later: later["option"].eqNullSafe(entry["option"])
        ),
    )
