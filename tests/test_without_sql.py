"""Jobs without reference SQL, checked on the stored tables against brute force or exact values."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest

from siterank.config import EARTH_RADIUS_M
from siterank.plans import approx, catalog, feeds, zoning
from siterank.plans.scoring import catalog_sites


def _haversine_matrix(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1)[:, None], np.radians(lat2)[None, :]
    dl = np.radians(lon2)[None, :] - np.radians(lon1)[:, None]
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1.0, np.sqrt(h)))


@pytest.fixture(scope="module")
def placed(spark, sf01):
    rows = [r for r in feeds.listings(spark, sf01).collect() if r["lat"] is not None and r["long"] is not None]
    sites = sorted(catalog_sites(spark, sf01).collect(), key=lambda r: r["cluster_id"])
    return rows, sites


def _rings(wkt):
    return [[tuple(map(float, pt.split())) for pt in ring.split(",")] for ring in re.findall(r"\(([^()]+)\)", wkt)]


def _on_or_inside(x, y, rings):
    odd = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            if (bx - ax) * (y - ay) - (by - ay) * (x - ax) == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                odd = not odd
    return odd


def test_approximate_counts_within_bounds(spark, sf01):
    rows = feeds.api_rows(spark, sf01, distinct_responses=False).collect()
    exact = {}
    for r in rows:
        if r["id"] is not None:
            exact.setdefault(r["cluster_id"], set()).add(r["id"])
    for g in approx.approx_site_business_counts(spark, sf01).collect():
        n = len(exact.get(g["cluster_id"], ()))
        assert abs(g["approx_businesses"] - n) <= 0.05 * n + 1


def test_approximate_quantiles_within_bounds(spark, sf01):
    values = {}
    for r in feeds.listings(spark, sf01).collect():
        if r["cluster_id"] is not None and r["review_count"] is not None:
            values.setdefault(r["cluster_id"], []).append(r["review_count"])
    for g in approx.approx_footfall_quantiles(spark, sf01).collect():
        v = sorted(values[g["cluster_id"]])
        n = len(v)
        assert g["n"] == n
        for q, p in ((g["p50"], 0.5), (g["p90"], 0.9)):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1


def test_labels_plan_manifest_and_validation(spark, sf01):
    for r in catalog.centre_label(spark, sf01).collect():
        lat, lon = re.fullmatch(r"\((-?\d+\.\d{4}), (-?\d+\.\d{4})\)", r["label"]).groups()
        assert (float(lat), float(lon)) == (r["lat_parsed"], r["long_parsed"])
    sites = catalog_sites(spark, sf01).count()
    plan = catalog.probe_plan(spark, sf01).collect()
    assert len(plan) == 2 * sites and {r["feed"] for r in plan} == {"yelp", "opentable"}
    assert all(re.fullmatch(r"\d{8}T2100", r["date_time"]) for r in plan if r["feed"] == "opentable")
    manifest = {r["source"]: r for r in catalog.source_manifest(spark, sf01).collect()}
    assert manifest["zoning"]["row_count"] == zoning.drop_unzoned(spark, sf01).count()
    assert manifest["yelp"]["row_count"] == feeds.api_first_probe_dedup(spark, sf01).count()
    assert manifest["opentable"]["n_clusters"] == sites and not manifest["opentable"]["skipped"]
    report = {r["table_name"]: r for r in zoning.table_validation(spark, sf01).collect()}
    assert all(r["valid"] and r["missing_columns"] == [] for r in report.values())
