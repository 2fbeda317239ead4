"""Stored tables that take small updates: layers of Parquet files and a commit log.

An update writes one new layer with the changed rows only. Layers that are not
much larger than the new one are folded into it, so a table of n rows has about
log n layers and each row is rewritten about log n times in all. One log row names
the layers of every table, so several tables change together or not at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LOG = "version long, note string, layers array<struct<table: string, path: string, rows: long>>"
#: A layer is folded into a new one if it has at most this many times its rows.
FOLD = 2


@dataclass
class Layers:
    """The committed state of a folder of layered tables, and changes not yet committed.

    One process at a time may commit to a folder. A run that dies before it
    commits leaves files that no reader sees, and can simply be repeated."""

    spark: SparkSession
    folder: str
    version: int = -1
    notes: dict[int, str] = field(default_factory=dict)
    tables: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    changed: bool = False

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Layers:
        """The newest committed state; empty for a folder without commits."""
        found = cls(spark, folder.rstrip("/"))
        try:
            log = spark.read.schema(_LOG).parquet(f"{found.folder}/_log").orderBy("version").collect()
        except AnalysisException:
            return found
        found.notes = {row["version"]: row["note"] for row in log}
        if log:
            found.version = log[-1]["version"]
            for table, path, rows in log[-1]["layers"]:
                found.tables.setdefault(table, []).append((path, rows))
        return found

    def read(self, table: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame | None:
        """All layers of a table reduced by ``merge``, or None if it has none.
        Each row's ``_layer`` is higher the later it was written."""
        layers = self._read(self.tables.get(table, []))
        return None if layers is None else merge(layers)

    def _read(self, layers: list[tuple[str, int]]) -> DataFrame | None:
        parts = [self.spark.read.parquet(path).withColumn("_layer", F.lit(i)) for i, (path, _) in enumerate(layers)]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def add(self, table: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> int:
        """Write rows as a new layer; ``merge`` reduces them with those of folded layers.
        Returns the number of rows given. Nothing is added if there are none."""
        path, given = self._write(table, rows)
        size = given
        if not given:
            return 0
        kept = list(self.tables.get(table, []))
        folded = [(path, size)]
        while kept and kept[-1][1] <= FOLD * size:
            folded.insert(0, kept.pop())
            size += folded[0][1]
        if len(folded) > 1:
            path, size = self._write(table, merge(self._read(folded)))
        self.tables[table], self.changed = [*kept, (path, size)], True
        return given

    def _write(self, table: str, rows: DataFrame) -> tuple[str, int]:
        """Write a new layer. Returns its path and its number of rows, counted on the way."""
        path, written = f"{self.folder}/{table}/{uuid.uuid4().hex}", Observation()
        rows.drop("_layer").observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return path, written.get["rows"]

    def commit(self, note: str) -> None:
        """Make the changes visible, with a note that ``notes`` keeps."""
        layers = [(table, path, rows) for table, some in self.tables.items() for path, rows in some]
        row = self.spark.createDataFrame([(self.version + 1, note, layers)], _LOG)
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/_log")
        self.version, self.changed = self.version + 1, False
        self.notes[self.version] = note


def newest(key: str) -> Callable[[DataFrame], DataFrame]:
    """Keep each key's row from the latest layer."""

    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (key, "_layer")]
        best = rows.groupBy(key).agg(F.max_by(F.struct(*others), "_layer").alias("_row"))
        return best.select(key, "_row.*")

    return merge
