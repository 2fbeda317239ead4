"""Keep stored review tables up to date from successive deliveries.

Three tables are maintained: the review facts (one row per review, in its latest
version), the calendar of days with reviews, and the totals of each business. A
delivery is compared with the stored facts. Only reviews that it adds or changes
are written, and only the businesses that these concern are totalled again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.operators.layers import Layers, newest
from reviewmart.operators.reviews import fact_columns, latest_versions
from reviewmart.plans.reviews import business_totals
from reviewmart.plans.warehouse import date_table

REPORT = "delivery string, delivered long, new_reviews long, changed_reviews long, new_days long, reviews_stored long"


def refresh_review_tables(spark: SparkSession, folder: str, delivery: DataFrame, name: str) -> dict[str, object]:
    """Merge a delivery of review rows into the tables stored in ``folder``.

    Returns what it brought, which the folder's log keeps too: rows ``delivered``;
    ``new_reviews`` and ``changed_reviews``, its distinct ids that weren't and were
    stored; ``new_days``; and ``reviews_stored`` afterwards. The three tables change
    in one commit, so a merge that stopped part way is simply run again. Merging a
    delivery once more writes and changes nothing, whatever came in between."""
    state = Layers.open(spark, folder)
    # Facts, days and the count all need the delivery: it is read once.
    rows = delivery.select("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "date").checkpoint()
    offered = latest_versions(rows).checkpoint()
    layers = state.read("facts")
    stored = offered.limit(0) if layers is None else latest_versions(_having(layers, "review_id", offered))
    same = F.col("new.review_id").eqNullSafe(F.col("old.review_id"))
    old = F.when(F.col("old._stored"), F.struct(*(F.col(f"old.{c}") for c in offered.columns)))
    new = F.struct(*(F.col(f"new.{c}") for c in offered.columns))
    pairs = offered.alias("new").join(stored.withColumn("_stored", F.lit(True)).alias("old"), same, "left")
    pairs = pairs.select(new.alias("new"), old.alias("old")).checkpoint()
    known = F.col("old").isNotNull()
    counts = pairs.agg(F.count(F.lit(1)).alias("ids"), F.count_if(known).alias("known")).first()
    # Structs compare field by field, and these begin with the id and the date.
    changed = pairs.where(~known | (F.col("new") > F.col("old")))
    if state.add("facts", changed.select("new.*"), latest_versions):
        _refresh_totals(state, changed)
    days = date_table(rows)
    calendar = state.read("days")
    if calendar is not None:
        stored_days = calendar.select(F.col("date").alias("_stored"))
        days = days.join(stored_days, F.col("date").eqNullSafe(F.col("_stored")), "left_anti")
    before = json.loads(state.notes[state.version])["reviews_stored"] if state.version >= 0 else 0
    report = {
        "delivery": name, "delivered": rows.count(), "new_reviews": counts["ids"] - counts["known"],
        "changed_reviews": counts["known"], "new_days": state.add("days", days, lambda layers: layers),
        "reviews_stored": before + counts["ids"] - counts["known"],
    }
    if state.changed or state.version < 0:
        state.commit(json.dumps(report))
    return report


def _having(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose key is among the wanted ones, NULL included."""
    keys = wanted.select(F.col(key).alias("_key"))
    return rows.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def _refresh_totals(state: Layers, changed: DataFrame) -> None:
    """Total the businesses of changed reviews again, from their reviews alone.

    A review that once moved to another business still has its old version in
    some layer. Such reviews are kept in a table of their own, and all their
    versions are read, so that the old ones don't count."""
    moves = changed.where(F.col("old").isNotNull() & ~F.col("old.business_id").eqNullSafe(F.col("new.business_id")))
    state.add("moved", moves.select("new.review_id"), lambda layers: layers.select("review_id").distinct())
    touched = changed.select("new.business_id").union(changed.select("old.business_id")).distinct().checkpoint()
    layers, moved = state.read("facts"), state.read("moved")
    facts = _having(layers, "business_id", touched)
    if moved is not None:
        facts = facts.unionByName(_having(layers, "review_id", moved))
    found = business_totals(latest_versions(facts))
    # A business that has lost its last review gets a total of none.
    totals = touched.join(found, touched["business_id"].eqNullSafe(found["business_id"]), "left")
    totals = totals.drop(found["business_id"]).fillna(0, "reviews")
    state.add("totals", totals, newest("business_id"))


def stored_review_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The maintained tables: ``facts``, ``days`` and ``totals``."""
    state = Layers.open(spark, folder)
    totals = state.read("totals", newest("business_id"))
    return {
        "facts": fact_columns(state.read("facts", latest_versions), with_review_first=True),
        "days": state.read("days").drop("_layer"),
        "totals": totals.where("reviews > 0"),
    }
