"""Mergeable sketches for one-pass approximate answers over skewed data.

Each sketch is a fixed-size partial aggregate built per task and merged after
the shuffle, so a hot key costs one sketch, not one task holding all its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: Column | str, lg_config_k: int = 14) -> Column:
    """Distinct count by an HLL sketch (relative standard error about
    1.04 / sqrt(2 ** lg_config_k), 0.8% at the default). Small groups stay in the
    sketch's exact list mode, so counts below a few hundred are exact barring
    hash collisions, and the sketch only grows as a group's cardinality does."""
    c = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))


def heavy_hitters(
    df: DataFrame,
    key: str,
    report_share: float = 0.0075,
    tracked_per_candidate: int = 64,
) -> DataFrame:
    """Keys whose estimated row count exceeds ``report_share`` of all rows.

    One global aggregation computes the row count N and a frequent-items
    sketch together. At most 1 / ``report_share`` keys can exceed the share, and that
    many candidates are returned. Each task keeps ``tracked_per_candidate``
    counters for each of them, at least 16384, so the estimate error is a small
    fraction of the share. The sketch holds at most a million counters, which
    bounds the share from below."""
    candidates = math.ceil(1 / report_share) + 1
    tracked = max(16384, tracked_per_candidate * candidates)
    if tracked > 1_000_000:
        raise ValueError(f"a share of {report_share} needs {tracked} counters; a sketch holds 1000000")
    summary = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{key}`, {candidates}, {tracked})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") > F.col("n") * report_share).select(
        F.col("t.item").alias(key), F.col("t.count").cast("long").alias("reviews")
    )
