"""Erase users from the tables of a Parquet warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reviewmart.plans.load import WAREHOUSE_TABLES, commit_lake_table, committed_lake_tables, write_lake_folder
from reviewmart.workspace import remove_written

#: Columns that name a user, by table. A row goes if any of them is on the list.
USER_COLUMNS = {"faits": ["user_id"], "users": ["user_id"], "elite": ["user_id"], "friend": ["user_id", "friend_id"]}
_LOG = "erasure_id string, table_name string, rows_removed long, rows_left long, seq long"


def erase_users(spark: SparkSession, target_dir: str, user_ids: DataFrame, erasure_id: str) -> DataFrame:
    """Remove every row that names one of ``user_ids`` (its first column) from the
    warehouse in ``target_dir``. Returns ``table_name``, ``rows_removed`` and
    ``rows_left`` for each table.

    A table that names such users is written anew without them, committed, and
    its older versions are removed. Each finished table is logged under
    ``erasure_id``, so an erasure that stopped part way goes on from there when it
    is run again with the same list. Tables without a match aren't touched.

    Only versions that this process wrote are removed here. Those of earlier
    processes may belong to backups or other readers: ``superseded_folders`` lists
    them, and the erasure is complete when the warehouse's owner has removed them."""
    target = target_dir.rstrip("/")
    listed = user_ids.select(F.col(user_ids.columns[0]).alias("_erased")).where("_erased is not null").distinct().checkpoint()
    current = {row["table_name"]: row for row in committed_lake_tables(spark, target).collect()}
    load_id, seq = f"erase-{erasure_id}", max(row["seq"] for row in current.values())
    done = {
        row["table_name"] for row in _report(spark, target, erasure_id).collect()
        if not row["rows_removed"] or current[row["table_name"]]["load_id"] == load_id
    }
    for table in WAREHOUSE_TABLES:
        if table not in done:
            stored = spark.read.parquet(current[table]["path"])
            kept = reduce(
                lambda left, column: left.join(listed, F.col(column) == F.col("_erased"), "left_anti"), USER_COLUMNS.get(table, []), stored
            )
            rows = stored.count()
            left = kept.count() if table in USER_COLUMNS else rows
            folder = write_lake_folder(kept, target, table, "erased") if left < rows else ""
            # Logged before the commit: a stop in between repeats the table, and the same entry.
            seq += 1
            entry = spark.createDataFrame([(erasure_id, table, rows - left, left, seq)], _LOG)
            entry.coalesce(1).write.mode("append").parquet(f"{target}/_erasures")
            if folder:
                commit_lake_table(spark, target, table, load_id, folder, seq)
        for folder in superseded_folders(spark, target, table) if table in USER_COLUMNS else []:
            remove_written(spark, folder)
    return _report(spark, target, erasure_id)


def superseded_folders(spark: SparkSession, target_dir: str, table: str) -> list[str]:
    """Folders that held older versions of a table. Some may be gone already."""
    log = spark.read.parquet(f"{target_dir.rstrip('/')}/_commits").where(F.col("table_name") == table)
    return [row["path"] for row in log.orderBy(F.desc("seq")).select("path").collect()[1:]]


def _report(spark: SparkSession, target: str, erasure_id: str) -> DataFrame:
    try:
        log = spark.read.schema(_LOG).parquet(f"{target}/_erasures").where(F.col("erasure_id") == erasure_id)
    except AnalysisException:
        log = spark.createDataFrame([], _LOG)
    last = log.groupBy("table_name").agg(F.max_by(F.struct("rows_removed", "rows_left"), "seq").alias("last"))
    return last.select("table_name", "last.*")
