"""Column -> Column helpers. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from reviewmart.functions.casts import to_double, to_int
from reviewmart.functions.dates import (
    date_key,
    date_parts,
    parse_day,
    parse_timestamp,
    weekday_name,
)
from reviewmart.functions.nested import flatten_hours, map_to_json
from reviewmart.functions.text import normalize, truncate

__all__ = [
    "date_key",
    "date_parts",
    "flatten_hours",
    "map_to_json",
    "normalize",
    "parse_day",
    "parse_timestamp",
    "to_double",
    "to_int",
    "truncate",
    "weekday_name",
]
