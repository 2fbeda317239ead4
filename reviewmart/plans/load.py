"""Warehouse loads over JDBC: the seven star-schema tables with resumable
progress and round trips, and loads of a Parquet warehouse: the same seven
tables, the flat business and check-in tables, and appends.

A relational target is any JDBC URL. When a job is called without one it creates an
embedded in-memory Derby database for the run; such a database lives inside
one JVM, so it serves local mode only.
"""

from __future__ import annotations

import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reviewmart import schemas
from reviewmart.plans.warehouse import (
    business_with_checkins,
    checkin_table,
    date_table,
    elite_table,
    fact_table,
    friend_table,
    location_table,
    typed_business_table,
    user_table,
    wide_business_table,
)
from reviewmart.sinks.files import write_csv, write_json_lines
from reviewmart.sinks.jdbc import fitting_types, write_table
from reviewmart.sources import read_source, read_sources
from reviewmart.sources.files import read_csv, read_json, read_listings
from reviewmart.sources.jdbc import catalog_columns, read_query, read_table
from reviewmart.workspace import fresh_dir, record_written

#: The stored tables, and the source that each comes from.
TABLE_SOURCES = {
    "faits": "review", "business": "business", "users": "reviewer", "dates": "review", "location": "business",
    "friend": "friend_edge", "elite": "elite_year",
}
WAREHOUSE_TABLES = list(TABLE_SOURCES)
LOADED_SOURCES = ["review", "business", "reviewer", "friend_edge", "elite_year"]

# Business columns the typed business and location tables need.
_BUSINESS_SOURCE_COLUMNS = [
    "business_id", "name", "city", "state", "postal_code", "latitude", "longitude",
    "categories", "stars", "review_count",
]


def embedded_url(purpose: str) -> str:
    """A new in-memory Derby database for one run (local mode only)."""
    return f"jdbc:derby:memory:{purpose}_{uuid.uuid4().hex};create=true"


def build_warehouse(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven target tables as lazy plans over the sources."""
    return {
        "faits": fact_table(sources["review"]),
        "business": typed_business_table(sources["business"]),
        "users": user_table(sources["reviewer"]),
        "dates": date_table(sources["review"], weekday=False),
        "location": location_table(sources["business"]),
        "friend": friend_table(sources["friend_edge"]),
        "elite": elite_table(sources["elite_year"]),
    }


def _progress_table(load_id: str) -> str:
    return f"load_progress_{load_id}"


def finished_tables(spark: SparkSession, url: str, load_id: str, properties: dict[str, str] | None = None) -> set[str]:
    """Tables whose write a load with this id recorded as finished.

    Without a readable progress table (a first run) nothing counts as
    finished, so a resume rebuilds every table, which is always safe."""
    try:
        rows = read_table(spark, url, _progress_table(load_id), **(properties or {})).collect()
    except (Py4JJavaError, AnalysisException):
        return set()
    return {r["table_name"] for r in rows}


def mark_finished(
    spark: SparkSession, url: str, load_id: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Record that ``table`` was fully written by the load ``load_id``."""
    row = spark.createDataFrame([(table,)], "table_name string")
    write_table(row, url, _progress_table(load_id), mode="append", properties=properties)


def rows_written(
    spark: SparkSession, url: str, tables: list[str], properties: dict[str, str] | None = None
) -> DataFrame:
    """Row count of each table, counted by the target database."""
    counts = [
        read_query(spark, url, f"SELECT COUNT(*) AS n FROM {t}", **(properties or {})).select(
            F.lit(t).alias("table_name"), F.col("n").cast("long").alias("rows_written")
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def load_warehouse_tables(
    spark: SparkSession,
    source_dir: str,
    url: str,
    load_id: str = "warehouse",
    resume: bool = False,
    batch_size: int = 1000,
    max_connections: int = 32,
    verify: bool = False,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Load the seven tables from the Parquet sources in ``source_dir``; see ``load_tables``."""
    sources = read_sources(spark, source_dir, *LOADED_SOURCES)
    return load_tables(spark, sources, url, load_id, resume, batch_size, max_connections, verify, properties)


def load_tables(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    url: str,
    load_id: str = "warehouse",
    resume: bool = False,
    batch_size: int = 1000,
    max_connections: int = 32,
    verify: bool = False,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Build the seven tables from the sources, wherever these were read from, and
    replace them in the target at ``url``; return rows written per table.

    ``properties`` hold the target's user, password and driver class, apart from
    its address. Text columns are declared as wide as their longest value, which
    one aggregation of each table measures, and at least as wide as usual.

    Each finished table is recorded in a progress table of this ``load_id``.
    With ``resume`` a rerun skips recorded tables and rebuilds every other one
    from scratch with an overwrite, so a table left half-written by a stopped
    run never keeps its partial rows. Without ``resume`` the progress is reset
    and every table is rewritten. At most ``max_connections`` tasks insert
    into the target at once. With ``verify`` every table is read back and
    compared with what was built, as multisets (two ``exceptAll`` passes per
    table), and a difference raises ``WarehouseMismatch``.

    The business columns shared by the typed business and location tables
    are read once and kept (memory, spilling to disk) for the load. Reviews
    are not kept: the fact table reads eight review columns and the date
    table one, and two pruned columnar scans cost less than caching the
    largest table."""
    shared_business = sources["business"].select(*_BUSINESS_SOURCE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = build_warehouse({**sources, "business": shared_business})
        if resume:
            done = finished_tables(spark, url, load_id, properties)
        else:
            done = set()
            empty = spark.createDataFrame([], "table_name string")
            write_table(empty, url, _progress_table(load_id), mode="overwrite", properties=properties)
        for name in WAREHOUSE_TABLES:
            if name in done:
                continue
            write_table(
                tables[name], url, name, mode="overwrite", batch_size=batch_size,
                create_column_types=fitting_types(tables[name], schemas.WAREHOUSE_WIDTHS.get(name, {}), url),
                num_partitions=max_connections, properties=properties,
            )
            mark_finished(spark, url, load_id, name, properties)
        if verify:
            for name in WAREHOUSE_TABLES:
                verify_table(spark, url, name, tables[name], properties)
    finally:
        shared_business.unpersist()
    return rows_written(spark, url, WAREHOUSE_TABLES, properties)


def load_delivered_sources(
    spark: SparkSession,
    listings: str,
    source_url: str,
    target_url: str,
    source_properties: dict[str, str] | None = None,
    target_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Load the seven tables from a JSON file of business listings and a
    relational database that holds review, reviewer, friend_edge and elite_year.

    Returns per stored table its ``source`` (file or database), the rows read from
    the source table it comes from, and the rows it holds. The database is asked
    for the columns that a table needs, never for review texts."""
    sources = {"business": read_listings(spark, listings)}
    for name in LOADED_SOURCES:
        if name not in sources:
            stored = read_table(spark, source_url, name, **(source_properties or {}))
            sources[name] = stored.select(*(F.col(f.name).cast(f.dataType) for f in schemas.SOURCES[name] if f.name != "text"))
    written = load_tables(spark, sources, target_url, properties=target_properties)
    counts = [
        sources[source].agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(table).alias("table_name"), F.lit("file" if source == "business" else "database").alias("source"), "rows_read"
        )
        for table, source in TABLE_SOURCES.items()
    ]
    return reduce(DataFrame.unionByName, counts).join(written, "table_name")


class WarehouseMismatch(RuntimeError):
    """A table read back from the target differs from what was built."""


def verify_table(
    spark: SparkSession, url: str, table: str, built: DataFrame, properties: dict[str, str] | None = None
) -> None:
    """Raise ``WarehouseMismatch`` unless the stored table equals ``built`` as a
    multiset of rows (NULLs compare equal)."""
    stored = read_table(spark, url, table, **(properties or {})).select(*built.columns)
    stored = stored.select(*[stored[c].cast(built.schema[c].dataType).alias(c) for c in built.columns])
    missing = built.exceptAll(stored).limit(1).count()
    extra = stored.exceptAll(built).limit(1).count()
    if missing or extra:
        raise WarehouseMismatch(f"{table}: stored rows differ from the built table")


def committed_lake_tables(spark: SparkSession, target_dir: str) -> DataFrame:
    """table_name, load_id and folder of the newest committed version of each
    table in a Parquet warehouse folder (empty before the first commit)."""
    try:
        log = spark.read.parquet(f"{target_dir.rstrip('/')}/_commits")
    except AnalysisException:
        return spark.createDataFrame([], "table_name string, load_id string, path string, seq long")
    return log.groupBy("table_name").agg(F.max_by(F.struct("load_id", "path", "seq"), "seq").alias("c")).select(
        "table_name", "c.load_id", "c.path", "c.seq"
    )


def load_warehouse_lake(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    load_id: str,
) -> DataFrame:
    """Build the seven tables and write them as Parquet under ``target_dir``;
    return rows per table as stored.

    Each table is written to a new folder and then committed by appending one
    row to the warehouse's commit log; readers take each table's newest
    committed folder. A rerun with the same ``load_id`` skips tables already
    committed by that load, and rebuilds the rest into fresh folders. So a
    stopped load resumes without duplicating or losing rows, and a folder left
    half-written is never read. Nothing is overwritten or deleted. Unlike a
    JDBC target, every executor writes its own files in parallel, so this
    scales with the cluster. One load at a time may write to a warehouse
    folder (a single writer)."""
    target = target_dir.rstrip("/")
    sources = read_sources(spark, source_dir, "review", "business", "reviewer", "friend_edge", "elite_year")
    tables = build_warehouse(sources)
    committed = committed_lake_tables(spark, target).collect()
    done = {r["table_name"] for r in committed if r["load_id"] == load_id}
    seq = max([r["seq"] for r in committed], default=0)
    for name in WAREHOUSE_TABLES:
        if name in done:
            continue
        seq += 1
        commit_lake_table(spark, target, name, load_id, write_lake_folder(tables[name], target, name, load_id), seq)
    return lake_rows(spark, target)


def write_lake_folder(rows: DataFrame, target_dir: str, table: str, load_id: str) -> str:
    """Write a version of a table to a new folder, which no reader sees until it is committed."""
    folder = record_written(f"{target_dir}/{table}/load={load_id}-{uuid.uuid4().hex}")
    rows.write.mode("errorifexists").parquet(folder)
    return folder


def commit_lake_table(spark: SparkSession, target_dir: str, table: str, load_id: str, folder: str, seq: int) -> None:
    """Make a folder the newest version of a table."""
    commit = spark.createDataFrame([(table, load_id, folder, seq)], "table_name string, load_id string, path string, seq long")
    commit.coalesce(1).write.mode("append").parquet(f"{target_dir}/_commits")


def read_lake_table(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    """The newest committed version of ``table`` in a Parquet warehouse folder."""
    rows = committed_lake_tables(spark, target_dir).where(F.col("table_name") == table).collect()
    if not rows:
        raise LookupError(f"no committed table {table!r} in {target_dir}")
    return spark.read.parquet(rows[0]["path"])


def lake_rows(spark: SparkSession, target_dir: str) -> DataFrame:
    """Rows held by each committed table of a Parquet warehouse folder."""
    counts = [
        read_lake_table(spark, target_dir, t).select(F.lit(t).alias("table_name")).groupBy("table_name").agg(
            F.count(F.lit(1)).alias("rows_written")
        )
        for t in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def load_warehouse_lake_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the seven tables into a new Parquet warehouse folder under the
    session's checkpoint folder, rerun the same load (which commits nothing
    new), and report the rows each table holds."""
    target = fresh_dir(spark, "lake-warehouse")
    load_warehouse_lake(spark, source_dir, target, "initial")
    return load_warehouse_lake(spark, source_dir, target, "initial")


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the seven star-schema tables into a new embedded target and
    report the rows each holds afterwards."""
    return load_warehouse_tables(spark, source_dir, embedded_url("warehouse"), verify=True)


def warehouse_column_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the seven loaded tables as the target database reports them."""
    url = embedded_url("catalog")
    load_warehouse_tables(spark, source_dir, url).collect()
    return catalog_columns(spark, url, WAREHOUSE_TABLES)


def replace_business_table(spark: SparkSession, business: DataFrame, url: str, batch_size: int = 1000) -> None:
    """Replace the typed business table in the target, with declared widths."""
    typed = typed_business_table(business)
    types = fitting_types(typed, schemas.BUSINESS_TYPED_WIDTHS, url)
    write_table(typed, url, "business", mode="overwrite", batch_size=batch_size, create_column_types=types)


def warehouse_table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the business table twice in a new target and read it back."""
    url = embedded_url("business_roundtrip")
    business = read_source(spark, source_dir, "business")
    replace_business_table(spark, business, url)
    replace_business_table(spark, business, url)
    return read_table(spark, url, "business").select(*typed_business_table(business).columns)


def fact_append_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the review facts to an existing empty table of the Parquet
    warehouse twice and read it back: every fact row appears twice."""
    target = fresh_dir(spark, "faits")
    facts = fact_table(read_source(spark, source_dir, "review"))
    facts.limit(0).write.parquet(target)
    for _ in range(2):
        facts.write.mode("append").parquet(target)
    return spark.read.schema(facts.schema).parquet(target)


def _stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table as read back from a new folder of the Parquet warehouse."""
    folder = fresh_dir(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def business_checkin_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combined flat business and check-in table, written to the warehouse
    and read back. Nested attributes and hours are flattened before the write."""
    wide = wide_business_table(read_source(spark, source_dir, "business"))
    checkins = checkin_table(read_source(spark, source_dir, "checkin"))
    return _stored(business_with_checkins(wide, checkins), "business-checkin-wide")


def checkin_report_from_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the flat business table and the check-in table apart, then join
    the stored tables at report time."""
    wide = wide_business_table(read_source(spark, source_dir, "business"))
    checkins = checkin_table(read_source(spark, source_dir, "checkin"))
    return business_with_checkins(_stored(wide, "business-wide"), _stored(checkins, "business-checkins"))


def checkin_json_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write check-in records as JSON lines and read them back with a declared schema."""
    path = fresh_dir(spark, "checkin-json")
    write_json_lines(read_source(spark, source_dir, "checkin"), path)
    return read_json(spark, path, schemas.CHECKIN)


def tip_csv_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read a tip CSV export with a header and inferred column types, keeping
    business_id, date and user_id. Inference costs one extra pass over the
    file; declared schemas avoid it in regular loads."""
    path = fresh_dir(spark, "tip-csv-inferred")
    write_csv(read_source(spark, source_dir, "tip"), path)
    return read_csv(spark, path, infer=True).select("business_id", "date", "user_id")


def tip_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write tips as CSV with a header and read them back as text."""
    path = fresh_dir(spark, "tip-csv")
    write_csv(read_source(spark, source_dir, "tip"), path)
    return read_csv(spark, path, schemas.TIP)


# ---------------------------------------------------------------- the same results as DuckDB SQL

LOAD_WAREHOUSE_SQL = """
SELECT 'faits' AS table_name, count(*) AS rows_written FROM review
UNION ALL SELECT 'business', count(*) FROM business
UNION ALL SELECT 'users', count(*) FROM reviewer
UNION ALL SELECT 'dates', count(*) FROM (SELECT DISTINCT CAST(date AS DATE) FROM review)
UNION ALL SELECT 'location', count(*) FROM business
UNION ALL SELECT 'friend', count(*) FROM friend_edge
UNION ALL SELECT 'elite', count(*) FROM elite_year
"""

WAREHOUSE_TABLE_ROUNDTRIP_SQL = """
SELECT business_id, name, city, state, postal_code, latitude, longitude,
       substr(categories, 1, 255) AS categories, stars, review_count,
       trim(lower(string_split(substr(categories, 1, 255), ',')[1]), ' ') AS type
FROM business
"""

FACT_APPEND_RERUN_SQL = """
WITH f AS (
  SELECT business_id, user_id, review_id, CAST(date AS DATE) AS date, stars,
         TRY_CAST(useful AS INTEGER) AS useful, TRY_CAST(funny AS INTEGER) AS funny,
         TRY_CAST(cool AS INTEGER) AS cool
  FROM review
)
SELECT * FROM f UNION ALL SELECT * FROM f
"""

BUSINESS_WIDE_SQL = """
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
       TRY_CAST(review_count AS INTEGER) AS review_count, TRY_CAST(is_open AS INTEGER) AS is_open,
       CAST(to_json(map_from_entries(list_sort(map_entries(attributes)))) AS VARCHAR) AS attributes,
       categories,
       hours.Monday AS monday_hours, hours.Tuesday AS tuesday_hours, hours.Wednesday AS wednesday_hours,
       hours.Thursday AS thursday_hours, hours.Friday AS friday_hours,
       hours.Saturday AS saturday_hours, hours.Sunday AS sunday_hours
FROM business
"""

BUSINESS_CHECKIN_TABLE_SQL = """
WITH wide AS (""" + BUSINESS_WIDE_SQL + """), pieces AS (
  SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS piece FROM checkin
), checkins AS (
  SELECT business_id,
         CASE WHEN regexp_full_match(piece, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(piece AS DATE)
              WHEN regexp_full_match(piece, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN CAST(TRY_STRPTIME(piece, '%Y-%m-%d %H:%M:%S') AS DATE)
         END AS checkin_date
  FROM pieces
)
SELECT w.*, c.checkin_date FROM wide w LEFT JOIN checkins c ON w.business_id = c.business_id
"""

CHECKIN_REPORT_FROM_STORED_SQL = BUSINESS_CHECKIN_TABLE_SQL

CHECKIN_JSON_ROUNDTRIP_SQL = "SELECT business_id, date FROM checkin"

TIP_CSV_ROUNDTRIP_SQL = "SELECT business_id, user_id, text, date, compliment_count FROM tip"
