"""Exact top-k per group without sending a whole group to one task.

Rows are first ranked inside (group, bucket) slices, where the bucket is a hash
of the row's tie-break key; only the best k of each slice survive, so the final
ranking per group sees at most ``k * buckets`` rows however large the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    bucket_cols: list[str],
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` (which must be a
    total order so the result is deterministic), numbered 1..k in ``rank_col``.

    ``buckets`` trades the two rankings: more buckets spread a large group
    over more tasks in the first ranking, and the final ranking then sees up
    to ``k * buckets`` rows per group."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_cols]), F.lit(buckets))
    sliced = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = (
        sliced.withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_local_rank", "_bucket")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final).cast("int")).where(
        F.col(rank_col) <= k
    )


def positions_within_groups(df: DataFrame, group_col: str, order_col: str, position_col: str = "position") -> DataFrame:
    """1-based position of each row inside its group under ``order_col``
    (which must be unique within a group), without sending a group to one task.

    Rows are range-partitioned by (group, order), so a large group spans
    several partitions. Each row gets its position inside its (partition,
    group) slice; each slice's offset is the running count of the slices of the
    same group in earlier partitions, computed on a table with one row per
    slice. The partitioned rows are checkpointed, as both uses must see the same
    partitions."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, group_col, order_col).withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint()
    local = Window.partitionBy("_part", group_col).orderBy(order_col)
    with_local = ranged.withColumn("_local", F.row_number().over(local))
    slices = with_local.groupBy("_part", group_col).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).select(
        "_part", group_col, "_offset"
    )
    return with_local.join(offsets, ["_part", group_col]).select(
        *df.columns, (F.col("_local") + F.col("_offset")).cast("long").alias(position_col)
    )
