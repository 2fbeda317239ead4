"""Category tokens and labels on the hand-written business rows."""

from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.operators import categories as cat
from reviewmart.plans.warehouse import typed_business_table

# Made-up category lists covering case, spaces, repeats, empty tokens and a cut token.
LONG = "x" * 250
ROWS = [
    ("e1", "Tea, Food"),
    ("e2", "FOOD ,Bars"),
    ("e3", "Bars, Food, bars"),
    ("e4", None),
    ("e5", ""),
    ("e6", "Zoo,,Tea"),
    ("e7", LONG + ", Food"),
]


def business(spark):
    rows = [(b, None, None, None, None, None, None, None, None, None, None, None, c, None) for b, c in ROWS]
    return spark.createDataFrame(rows, schemas.BUSINESS)


def test_tokens_and_counts(spark):
    b = business(spark)
    tokens = cat.category_tokens(b)
    assert tokens.count() == 13
    counts = {r["category"]: r["count"] for r in cat.category_counts(tokens).collect()}
    assert counts == {"food": 3, "bars": 3, "tea": 2, "": 2, "zoo": 1, LONG: 1, "foo": 1}


def test_tiers_partition_counts(spark):
    tokens = cat.category_tokens(business(spark))
    counts = cat.category_counts(tokens)
    popular = {r[0] for r in cat.popular(counts, 3).collect()}
    rare = {r[0] for r in cat.rare(counts, 3).collect()}
    assert popular == {"food", "bars"} and not popular & rare and len(popular | rare) == 7
    tiers = cat.category_tiers(tokens, counts, 3)
    assert tiers.where(F.col("tier") == "unknown").count() == 0
    partial = counts.where(F.col("category") != "zoo")
    labels = {(r["business_id"], r["pos"]): (r["tier"], r["label"])
              for r in cat.category_tiers(tokens, partial, 3).collect()}
    assert labels[("e6", 0)] == ("unknown", "unknown")
    assert labels[("e1", 1)] == ("popular", "food")
    assert labels[("e1", 0)] == ("rare", "tea")


def test_first_and_most_frequent(spark):
    b = business(spark)
    typed = {r["business_id"]: r["type"] for r in typed_business_table(b).collect()}
    assert typed == {"e1": "tea", "e2": "food", "e3": "bars", "e4": None, "e5": "", "e6": "zoo", "e7": LONG}
    first = {r["business_id"]: r["type"] for r in cat.first_category(cat.category_tokens(b)).collect()}
    assert first == {k: v for k, v in typed.items() if v is not None}
    counts = cat.category_counts(cat.category_tokens(b))
    most = {r["business_id"]: r["type"] for r in cat.most_frequent_category(b, counts).collect()}
    assert most == {"e1": "food", "e2": "food", "e3": "bars", "e4": "unknown", "e5": "unknown",
                    "e6": "tea", "e7": LONG}


def test_pairs_are_distinct_and_ordered(spark):
    pairs = cat.category_pairs(business(spark)).collect()
    got = sorted((r[0], r[1]) for r in pairs)
    assert ("bars", "food") in got and all(a < b for a, b in got)
    assert got.count(("bars", "food")) == 2


def test_label_strategies(spark):
    import pytest

    b = business(spark)
    most = {r["business_id"]: r["type"] for r in typed_business_table(b, strategy="most_frequent").collect()}
    assert most["e1"] == "food" and most["e4"] == "unknown"
    with pytest.raises(ValueError):
        typed_business_table(b, strategy="loudest")


def test_location_without_coordinates(spark):
    from reviewmart.plans.warehouse import location_table

    cols = location_table(business(spark), coordinates=False).columns
    assert cols == ["location_id", "business_id", "city", "state", "postal_code"]
