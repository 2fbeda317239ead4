"""The nearest places on a sphere, by a spatial index of cells of many sizes.

Places are points in space on the unit sphere, so neither a pole nor the 180°
meridian is special. Cubes of halving edges cover them. A place looks at the
smallest cube of its own that holds enough others; all its nearest ones are then
within that cube's diagonal, and so in the next larger cubes around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
#: Level 0 is one cube around everything; edges at level n are 4 / 2**n, down to about 6 m.
LEVELS = 22


def distance_km(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Great-circle distance of two points given in degrees, exactly 0 for equal ones."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((latitude_a, latitude_b), (longitude_a, longitude_b))]
    a = half[0] * half[0] + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * half[1] * half[1]
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def valid_place(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def _cell(level: Column, step: Column | None = None) -> Column:
    """The cube of a level that a place lies in, or the one ``step`` cubes from it."""
    edges = [F.floor((F.col(axis) + 1) * F.pow(F.lit(2.0), level - 2)) for axis in "xyz"]
    if step is not None:
        edges = [edge + step[axis] for edge, axis in zip(edges, "xyz", strict=True)]
    return F.struct(*(edge.cast("int").alias(axis) for edge, axis in zip(edges, "xyz", strict=True)))


def nearest_in_group(places: DataFrame, key: str, group: str, k: int) -> DataFrame:
    """For each place the ``k`` nearest others of its group, however far away.

    Places have a unique ``key``, ``group``, ``latitude`` and ``longitude`` (valid
    and not NULL). Returns ``key``, ``rank`` from 1 on, ``neighbour`` (its key) and
    ``distance_km``. Equally far places are ranked by key. Fewer than ``k`` rows
    mean that the group has no more.

    Places at the same coordinates are searched for once, and stand in for one
    another: at most k + 1 of them can be among anyone's nearest. So the work
    doesn't grow with the square of a crowd at one address."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    # 0.0 and -0.0 are the same place.
    places = places.select(key, group, *((F.col(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")))
    spot = [group, "latitude", "longitude"]
    order = Window.partitionBy(*spot).orderBy(key)
    few = places.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    members = few.groupBy(*spot).agg(F.sort_array(F.collect_list(key)).alias("keys"))
    counts = places.groupBy(*spot).agg(F.count(F.lit(1)).alias("n"))
    spots = counts.join(members, spot).withColumns({
        "x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude),
    }).checkpoint()

    levels = spots.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumn("cell", _cell(F.col("level")))
    full = levels.groupBy(group, "level", "cell").agg(F.sum("n").alias("held")).where(F.col("held") > k)
    start = levels.join(full, [group, "level", "cell"], "left_semi").groupBy(*spot).agg(F.max("level").alias("level"))
    # One level up, cubes are wider than the diagonal. Groups of k or fewer lie in level 0 whole.
    search = spots.select(*spot, "x", "y", "z").join(start, spot, "left").withColumn(
        "level", F.greatest(F.coalesce("level", F.lit(0)) - 1, F.lit(0))
    ).checkpoint()
    steps = F.array(*(
        F.struct(*(F.lit(value).alias(axis) for value, axis in zip((x, y, z), "xyz", strict=True)))
        for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)
    ))
    around = search.withColumn("step", F.explode(steps)).withColumn("cell", _cell(F.col("level"), F.col("step")))
    around = around.select(*spot, "level", "cell")
    wanted = around.select(group, "level", "cell").distinct()
    offered = levels.select(
        group, "level", "cell", "keys", F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude")
    ).join(wanted, [group, "level", "cell"], "left_semi")
    apart = distance_km(*(F.col(c) for c in ("latitude", "longitude", "_latitude", "_longitude")))
    found = around.join(offered, [group, "level", "cell"]).withColumn("distance_km", apart)
    # Each spot holds someone, so no place further away than k + 1 distances counts.
    found = found.withColumn("_near", F.dense_rank().over(Window.partitionBy(*spot).orderBy("distance_km")))
    found = found.where(F.col("_near") <= k + 1)
    found = found.select(*spot, "distance_km", F.explode("keys").alias("neighbour"))
    nearest = Window.partitionBy(*spot).orderBy("distance_km", "neighbour")
    found = found.withColumn("_near", F.row_number().over(nearest)).where(F.col("_near") <= k + 1)
    lists = found.groupBy(*spot).agg(F.sort_array(F.collect_list(F.struct("distance_km", "neighbour"))).alias("near"))
    others = F.slice(F.filter("near", lambda other: other["neighbour"] != F.col(key)), 1, k)
    ranked = places.join(lists, spot).select(key, F.posexplode(others).alias("_rank", "other"))
    return ranked.select(
        key, (F.col("_rank") + 1).alias("rank"), F.col("other.neighbour").alias("neighbour"), F.col("other.distance_km").alias("distance_km")
    )
