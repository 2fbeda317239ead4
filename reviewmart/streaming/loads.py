"""Streaming loads with checkpointed progress.

Sources are read as file streams with their declared schemas. Every query keeps
its progress (and any aggregation state) in a checkpoint folder, so a stopped
query restarted with the same checkpoint resumes after the last committed
micro-batch: nothing is lost and nothing is written twice. Parquet file sinks
commit each batch through their own metadata log, so readers of the sink see
exactly the committed batches.

Running counts are kept as a change table: each micro-batch appends the new
totals of the keys it touched under its own ``batch=N`` folder. A batch
replayed after a failure recomputes the same totals from the checkpointed
state, so a repeated row changes nothing. The current count of a key is its
value in the highest batch, so no batch rewrites the whole table and nothing
is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reviewmart import schemas
from reviewmart.operators.reviews import fact_columns
from reviewmart.plans.tips import conform_tips
from reviewmart.plans.warehouse import checkin_table
from reviewmart.workspace import fresh_dir


def read_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """A source as a file stream with its declared schema.

    By default the stream is the dataset ``<name>.parquet`` in ``source_dir``,
    one file or a folder of files.
    When new data lands as files in a folder of its own, pass that ``folder``:
    every Parquet file in it is read once, new files in later micro-batches,
    at most ``max_files_per_trigger`` per batch."""
    reader = spark.readStream.schema(schemas.SOURCES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if folder is not None:
        return reader.parquet(folder.rstrip("/"))
    # File streams take a folder or a pattern. This pattern matches just the dataset, whichever it is.
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parque[t]")


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(writer: DataStreamWriter, spark: SparkSession | None = None) -> None:
    """Process everything available now, in as many micro-batches as needed, then stop.

    When ``spark`` is given (stateful queries) and the session names no state
    store provider, the query starts on the RocksDB provider, which keeps
    state in RocksDB on the executors' local disks and copies its files to the
    checkpoint, instead of holding it in executor memory. The provider is
    recorded in the checkpoint, so restarts keep it; the session setting is
    restored right after the start."""
    previous = spark.conf.get(_STATE_PROVIDER, None) if spark is not None else None
    use_rocksdb = spark is not None and previous is None
    if use_rocksdb:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB_PROVIDER)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if use_rocksdb:
            if previous is None:
                spark.conf.unset(_STATE_PROVIDER)
            else:
                spark.conf.set(_STATE_PROVIDER, previous)
    query.awaitTermination()


def _ensure_table(stream: DataFrame, path: str) -> None:
    """An empty table with the stream's columns, so that a stream without rows can be read back."""
    stream.sparkSession.createDataFrame([], stream.schema).write.mode("ignore").parquet(path)


def append_to_table(stream: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    _ensure_table(stream, table_path)
    return (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def _write_changes(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{table_path}/batch={batch_id}")

    return write


def update_change_table(stream_counts: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Running aggregates in update mode, each batch's new totals written to
    the change table at ``table_path``."""
    _ensure_table(stream_counts, f"{table_path}/batch=-1")
    return (
        stream_counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(table_path))
    )


def current_counts(spark: SparkSession, table_path: str, keys: list[str], value: str) -> DataFrame:
    """Latest total of each key in a change table."""
    changes = spark.read.parquet(table_path)
    return changes.groupBy(*keys).agg(F.max_by(value, "batch").alias(value))


# ---------------------------------------------------------------- resumable steps
#
# Each step processes what is available and stops; calling it again with the
# same table and checkpoint resumes after the last committed micro-batch.

def load_review_facts_stream(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, folder: str | None = None
) -> None:
    """Append review facts from the review stream to ``table_path``."""
    facts = fact_columns(read_stream(spark, source_dir, "review", folder=folder))
    run_available(append_to_table(facts, table_path, checkpoint))


def update_daily_review_counts(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, folder: str | None = None
) -> None:
    """Keep per-business daily review counts in the change table at
    ``table_path``. No watermark: a late row still counts in its own day."""
    counts = (
        read_stream(spark, source_dir, "review", folder=folder)
        .where(F.col("date").isNotNull())
        .groupBy("business_id", F.to_date("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    run_available(update_change_table(counts, table_path, checkpoint), spark)


def append_hourly_review_counts(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    folder: str | None = None,
) -> None:
    """Append hourly review counts per business once each window is older than
    the watermark (latest event time minus ``lateness``); rows arriving after
    their window was finalised are dropped. State is bounded by the windows
    still open."""
    events = (
        read_stream(spark, source_dir, "review", folder=folder)
        .where(F.col("date").isNotNull())
        .withColumn("event_time", F.col("date").cast("timestamp"))
        .withWatermark("event_time", lateness)
    )
    counts = events.groupBy("business_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("reviews")
    ).select("business_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reviews")
    run_available(append_to_table(counts, table_path, checkpoint), spark)


def pass_new_reviews(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, folder: str | None = None
) -> None:
    """Append each review_id the first time it is seen. The seen ids live in
    the query's state, kept across micro-batches and restarts."""
    first = (
        read_stream(spark, source_dir, "review", folder=folder)
        .select("review_id", "user_id", "business_id", "date")
        .dropDuplicates(["review_id"])
    )
    run_available(append_to_table(first, table_path, checkpoint), spark)


def load_checkins_stream(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, folder: str | None = None
) -> None:
    """Append one row per check-in from the check-in stream."""
    rows = checkin_table(read_stream(spark, source_dir, "checkin", folder=folder))
    run_available(append_to_table(rows, table_path, checkpoint))


def update_tip_hourly_counts(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, folder: str | None = None
) -> None:
    """Keep tips per business and one-hour window of tip time in the change
    table at ``table_path``; late tips count in their own window."""
    tips = conform_tips(read_stream(spark, source_dir, "tip", folder=folder)).where(F.col("date").isNotNull())
    counts = tips.groupBy("business_id", F.date_trunc("hour", "date").alias("window_start")).agg(
        F.count(F.lit(1)).alias("tips")
    )
    run_available(update_change_table(counts, table_path, checkpoint), spark)


# ---------------------------------------------------------------- jobs
#
# Each job runs its step, then runs it again as a restart would; the second
# run finds its progress in the checkpoint and adds nothing.

def review_fact_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream reviews into the fact table, with one restart."""
    base = fresh_dir(spark, "review-fact-stream")
    for _ in range(2):
        load_review_facts_stream(spark, source_dir, f"{base}/faits", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/faits")


def streaming_daily_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-business daily review counts kept up to date from the review stream."""
    base = fresh_dir(spark, "daily-review-counts")
    for _ in range(2):
        update_daily_review_counts(spark, source_dir, f"{base}/counts", f"{base}/_checkpoint")
    return current_counts(spark, f"{base}/counts", ["business_id", "day"], "reviews")


def streaming_review_counts_watermarked(
    spark: SparkSession, source_dir: str, lateness: str = "2 hours"
) -> DataFrame:
    """Hourly review counts per business, finalised after a lateness bound."""
    base = fresh_dir(spark, "hourly-review-counts")
    append_hourly_review_counts(spark, source_dir, f"{base}/counts", f"{base}/_checkpoint", lateness)
    return spark.read.parquet(f"{base}/counts")


def streaming_review_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review_id passed through the stream once."""
    base = fresh_dir(spark, "review-dedup")
    for _ in range(2):
        pass_new_reviews(spark, source_dir, f"{base}/reviews", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/reviews")


def streaming_checkin_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per check-in from the check-in stream, appended to the check-in table."""
    base = fresh_dir(spark, "checkin-stream")
    for _ in range(2):
        load_checkins_stream(spark, source_dir, f"{base}/checkins", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/checkins")


def streaming_tip_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips per business in one-hour windows of tip time, late tips included."""
    base = fresh_dir(spark, "tip-hourly")
    for _ in range(2):
        update_tip_hourly_counts(spark, source_dir, f"{base}/counts", f"{base}/_checkpoint")
    return current_counts(spark, f"{base}/counts", ["business_id", "window_start"], "tips")


# ---------------------------------------------------------------- the same results as DuckDB SQL

REVIEW_FACT_STREAM_LOAD_SQL = """
SELECT business_id, user_id, review_id, CAST(date AS DATE) AS date, stars,
       TRY_CAST(useful AS INTEGER) AS useful, TRY_CAST(funny AS INTEGER) AS funny,
       TRY_CAST(cool AS INTEGER) AS cool
FROM review
"""

STREAMING_DAILY_REVIEW_COUNTS_SQL = """
SELECT business_id, CAST(date AS DATE) AS day, count(*) AS reviews
FROM review WHERE date IS NOT NULL GROUP BY 1, 2
"""

STREAMING_CHECKIN_EXPLODE_SQL = """
WITH pieces AS (
  SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS piece FROM checkin
)
SELECT business_id,
       CASE WHEN regexp_full_match(piece, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(piece AS DATE)
            WHEN regexp_full_match(piece, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN CAST(TRY_STRPTIME(piece, '%Y-%m-%d %H:%M:%S') AS DATE)
       END AS checkin_date
FROM pieces
"""

STREAMING_TIP_HOURLY_COUNTS_SQL = """
WITH t AS (
  SELECT business_id,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN TRY_STRPTIME(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(TRY_CAST(date AS DATE) AS TIMESTAMP)
         END AS ts
  FROM tip
)
SELECT business_id, date_trunc('hour', ts) AS window_start, count(*) AS tips
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""
