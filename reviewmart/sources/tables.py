"""Read the raw source tables with their declared schemas.

A source folder holds one Parquet dataset per source, named after it
(``business.parquet``, ``review.parquet`` ...). Paths are joined with ``/`` so
object-store URIs work as well as local folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart import schemas


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source with its declared schema (no inference pass)."""
    return spark.read.schema(schemas.READABLE[name]).parquet(source_path(source_dir, name))


def read_sources(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    wanted = names or tuple(schemas.SOURCES)
    return {name: read_source(spark, source_dir, name) for name in wanted}
