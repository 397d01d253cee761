"""Spatial joins equal brute-force comparisons of all pairs on small made-up points."""

from __future__ import annotations

import math
import random

import pytest

from siterank.config import EARTH_RADIUS_M


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def _sites_and_points(seed=7):
    rng = random.Random(seed)
    sites = [(1, 35.3, -97.5), (2, 35.305, -97.505), (3, 60.0, 10.0), (4, 89.99, 45.0), (5, -33.9, 179.999),
             (6, 0.0, 0.0), (7, 35.31, -97.49)]
    points = []
    for i in range(600):
        _, lat, lon = sites[i % len(sites)]
        points.append((f"p{i}", lat + rng.uniform(-0.02, 0.02), ((lon + rng.uniform(-0.03, 0.03) + 180) % 360) - 180))
    points += [("far", -60.0, -100.0), ("null", None, 1.0)]
    return sites, points


def _inside(x, y, rings):
    odd = False
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
            if (bx - ax) * (y - ay) - (by - ay) * (x - ax) == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                odd = not odd
    return odd


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_asof_random_points_equal_brute_force(spark, seed):
    from siterank.operators.asof import asof_backward

    rng = random.Random(seed)
    # Made-up points on a few longitudes, with repeated latitudes and repeated permits.
    lons = [-97.5, -97.5001, -97.4]
    lats = [round(35 + rng.randint(0, 40) * 0.0001, 4) for _ in range(60)]
    zones = [(i, f"Z{i}", rng.choice(lats), rng.choice(lons)) for i in range(80)]
    zones += [(100 + i, f"S{i}", zones[i][2], zones[i][3]) for i in range(10)]
    permits = [(i, round(rng.choice(lats) + rng.choice([0, 0.0001, 0.0005, 0.001, 0.0011, -0.0001]), 4), rng.choice(lons))
               for i in range(200)]
    permits += permits[:20] + [(999, None, -97.5)]
    zdf = spark.createDataFrame(zones, "objectid bigint, ZONE_CMPLT string, zone_latitude double, longitude double")
    pdf = spark.createDataFrame(permits, "permit_id bigint, latitude double, longitude double")
    got = sorted(((r["permit_id"], r["latitude"], r["objectid"]) for r in asof_backward(
        pdf, zdf, 0.001, right_lat="zone_latitude", right_lon="longitude", right_order="objectid").collect()), key=str)
    want = []
    for pid, plat, plon in permits:
        best = None
        for oid, _, zlat, zlon in zones:
            if plat is not None and zlon == plon and 0 <= plat - zlat <= 0.001:
                best = max(best, (zlat, oid)) if best else (zlat, oid)
        want.append((pid, plat, best[1] if best else None))
    assert got == sorted(want, key=str)
