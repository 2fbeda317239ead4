"""Reports on where businesses are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.operators.nearest import nearest_in_group, valid_place
from reviewmart.plans.warehouse import typed_business_table
from reviewmart.sources import read_source


def nearest_competitors_of(business: DataFrame, k: int = 5) -> DataFrame:
    """For each open business with a type and valid coordinates, the ``k`` nearest
    others of its type, with their distance and stars."""
    is_open = business.where(F.col("is_open") == 1)
    places = typed_business_table(is_open).where((F.col("type") != "") & valid_place())
    found = nearest_in_group(places, "business_id", "type", k)
    stars = places.select(F.col("business_id").alias("competitor_id"), F.col("stars").alias("competitor_stars"))
    return found.withColumnRenamed("neighbour", "competitor_id").join(stars, "competitor_id").select(
        "business_id", "rank", "competitor_id", "distance_km", "competitor_stars"
    )


def nearest_competitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest open businesses of the same type, for each open business."""
    return nearest_competitors_of(read_source(spark, source_dir, "business"))


NEAREST_COMPETITORS_SQL = """
WITH places AS (
  SELECT business_id, latitude, longitude, stars, radians(latitude) AS phi, radians(longitude) AS lambda,
         trim(lower(string_split(substr(categories, 1, 255), ',')[1]), ' ') AS type
  FROM business
  WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT a.business_id, b.business_id AS competitor_id, b.stars AS competitor_stars,
         2 * 6371.0088 * asin(sqrt(least(1, power(sin((b.phi - a.phi) / 2), 2)
           + cos(a.phi) * cos(b.phi) * power(sin((b.lambda - a.lambda) / 2), 2)))) AS distance_km
  FROM places a JOIN places b ON a.type = b.type AND a.business_id <> b.business_id
  WHERE a.type <> ''
)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY distance_km, competitor_id) AS INTEGER) AS rank,
       competitor_id, distance_km, competitor_stars
FROM pairs
QUALIFY rank <= 5
"""
