"""Add computed columns to a table of texts in one pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


#: Bytes of a batch that functions of ``add_columns`` get at once, more only for a single row.
LOT_BYTES = 4 << 20


def lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``LOT_BYTES``, so that what is computed from
    them stays small even where a result is many times as long as its text. Arrow
    then gives back the memory of each batch, which it would keep as long as the
    worker lives."""
    for batch in batches:
        rows = max(1, len(batch) * LOT_BYTES // max(1, batch.nbytes))
        for at in range(0, max(1, len(batch)), rows):
            yield batch.slice(at, rows)
        del batch
        pa.default_memory_pool().release_unused()


def add_columns(
    rows: DataFrame, added: str, compute: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]]
) -> DataFrame:
    """``rows`` with the columns named in the DDL string ``added``.

    ``compute()`` runs once in each task and returns a function from a batch to
    the values of the new columns. It sees every column of ``rows``; those that
    have the name of a new one are then replaced."""
    schema = StructType.fromDDL(added)
    new = {name.lower() for name in schema.names}
    kept = [field for field in rows.schema.fields if field.name.lower() not in new]
    names = [field.name for field in kept]
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in lots(batches):
            values = function(batch)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), *(_typed(values[f.name], f.type) for f in types)],
                names=[*names, *types.names],
            )

    return rows.mapInArrow(run, StructType([*kept, *schema.fields]))


def _typed(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def span_lists(row: np.ndarray, start: np.ndarray, end: np.ndarray, rows: int) -> pa.Array:
    """One list of (start, end) for each of ``rows`` rows; ``row`` is ascending."""
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets), spans)


def joined(arrays: list[pa.Array]) -> pa.Array | list:
    return pa.concat_arrays(arrays) if arrays else []
