"""Nearest places, compared with all pairs."""

import math
import random

from reviewmart.operators.nearest import EARTH_RADIUS_KM, nearest_in_group


def distance(a, b):
    """By the angle between two vectors, which also holds across the 180° meridian and at the poles."""
    (x, y), (u, v) = [[math.radians(c) for c in p] for p in (a, b)]
    p, q = [(math.cos(s) * math.cos(t), math.cos(s) * math.sin(t), math.sin(s)) for s, t in ((x, y), (u, v))]
    cross = [p[1] * q[2] - p[2] * q[1], p[2] * q[0] - p[0] * q[2], p[0] * q[1] - p[1] * q[0]]
    return EARTH_RADIUS_KM * math.atan2(math.hypot(*cross), sum(i * j for i, j in zip(p, q, strict=True)))


def test_nearest_equal_all_pairs(spark):
    pick = random.Random(6)
    spots = [(90, 0), (90, 77), (-90, 5), (0, 180), (0, -180), (0.001, 179.999), (0.001, -179.999), (12.5, 12.5)]
    places = []
    for i in range(900):
        kind = pick.choice(["town", "town", "anywhere", "same spot", "edge"])
        at = {
            "town": (48 + pick.gauss(0, 0.01), 11 + pick.gauss(0, 0.01)), "same spot": (12.5, 12.5), "edge": pick.choice(spots),
            "anywhere": (math.degrees(math.asin(pick.uniform(-1, 1))), pick.uniform(-180, 180)),
        }[kind]
        places.append((f"{i:04}", pick.choice(["cafe"] * 9 + ["bank", "zoo"]), float(at[0]), float(at[1])))
    places += [("alone", "museum", 1.0, 1.0), ("one", "port", 0.0, 0.0), ("two", "port", -0.0, 180.0)]
    table = spark.createDataFrame(places, "id string, type string, latitude double, longitude double").repartition(4)
    found = {}
    for row in nearest_in_group(table, "id", "type", 5).collect():
        found.setdefault(row.id, {})[row.rank] = (row.neighbour, row.distance_km)
    where = {place[0]: place[2:] for place in places}
    for key, group, *at in places:
        others = sorted((distance(at, p[2:]), p[0]) for p in places if p[1] == group and p[0] != key)[:5]
        got = [found.get(key, {})[i + 1] for i in range(len(found.get(key, {})))]
        assert len(got) == len(others)
        for (name, far), (want, _) in zip(got, others, strict=True):
            assert abs(far - want) < 1e-4 and abs(distance(at, where[name]) - far) < 1e-4
        ties = [(far, name) for name, far in got]
        assert ties == sorted(ties)
    same = [p[0] for p in places if p[1] == "cafe" and p[2:] == (12.5, 12.5)]
    assert [found[same[-1]][i + 1] for i in range(5)] == [(key, 0.0) for key in sorted(same)[:5]]
