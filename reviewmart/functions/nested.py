"""Flatten nested business columns for row-oriented targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewmart.schemas import WEEKDAYS


def map_to_json(c: Column | str) -> Column:
    """JSON object text of a string map with keys in ascending binary order,
    compact (no spaces), non-ASCII text written as is; NULL stays NULL and an
    empty map gives ``{}``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        c.isNotNull(), F.to_json(F.map_from_entries(F.array_sort(F.map_entries(c))))
    )


def text_map(df: DataFrame, column: str) -> Column:
    """A map of texts, also where a schema inferred from JSON has one field for
    every key that occurs anywhere; a row then has those that aren't NULL."""
    if isinstance(df.schema[column].dataType, T.StructType):
        return F.from_json(F.to_json(column), "map<string, string>")
    return F.col(column)


def flatten_hours(df: DataFrame, column: str = "hours") -> list[Column]:
    """``monday_hours`` ... ``sunday_hours`` from a struct of weekday strings.

    A day missing from the struct's type (an inferred schema may lack one)
    gives a NULL column instead of an analysis error."""
    field = df.schema[column].dataType
    present = {f.name for f in field.fields} if isinstance(field, T.StructType) else set()
    out = []
    for day in WEEKDAYS:
        value = F.col(column)[day] if day in present else F.lit(None).cast("string")
        out.append(value.alias(f"{day.lower()}_hours"))
    return out
