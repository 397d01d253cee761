"""Hand-worked cases for the rules of each operator, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from siterank.functions.labels import centre_label, next_saturday_slot, parse_centre_label
from siterank.functions.prices import price_from_band, price_from_symbols
from siterank.operators import cleaning as CL
from siterank.operators import listings as L
from siterank.operators import reports as R
from siterank.operators import scoring as S
from siterank.operators.asof import asof_backward
from siterank.operators.clustering import weighted_kmeans
from siterank.schemas import LISTINGS
from siterank.sources import page_feed
from siterank.functions.geometry import with_centroid


def _listings(spark, rows):
    return spark.createDataFrame(rows, LISTINGS)


# Made-up listings for the test: seven businesses over three sites and one unplaced row.
PROFILE_ROWS = [
    ("a", "A", 100, 4.0, ["Mexican"], 1.0, 1.0, 1, 0, "yelp"),
    ("b", "B", 300, 5.0, ["Mexican", "Bars"], 1.0, 1.0, 3, 0, "yelp"),
    ("c", "C", 50, 3.0, ["Thai"], 1.0, 1.0, 2, 0, "yelp"),
    ("d", "D", 100, 3.5, ["Mexican"], 1.0, 1.0, 1, 1, "yelp"),
    ("e", "E", 250, 4.0, ["New Mexican Cuisine"], 1.0, 1.0, 3, 2, "yelp"),
    ("f", "F", 10, 2.0, [], 1.0, 1.0, 2, 3, "yelp"),
    ("g", "G", 999, 5.0, ["Mexican"], 1.0, 1.0, 4, None, "yelp"),
]


def test_profiles_and_scores(spark):
    listings = _listings(spark, PROFILE_ROWS)
    profiles = {r["cluster_id"]: r for r in S.site_profiles(listings, "Mexican").collect()}
    assert sorted(profiles) == [0, 1, 2]
    assert (profiles[0]["category_count"], profiles[0]["total_footfall"], profiles[0]["avg_rating"],
            profiles[0]["avg_price"], profiles[0]["business_density"]) == (2, 400, 4.5, 2.0, 3)
    scored = S.score_all_strategies(S.minmax_features(S.site_profiles(listings, "Mexican")))
    got = {(r["strategy"], r["cluster_id"]): r["score"] for r in scored.collect()}
    expected = {
        0: {"Low_Capital_Low_Risk": -4.5, "Low_Capital_High_Risk": -2.5, "High_Capital_High_Risk": 7.5, "High_Capital_Low_Risk": 1.25},
        1: {"Low_Capital_Low_Risk": 0.0, "Low_Capital_High_Risk": 0.0, "High_Capital_High_Risk": 0.0, "High_Capital_Low_Risk": 0.0},
        2: {"Low_Capital_Low_Risk": -1.5, "Low_Capital_High_Risk": -1.25, "High_Capital_High_Risk": 3.75, "High_Capital_Low_Risk": 2.5},
    }
    for cluster, by_strategy in expected.items():
        for strategy, score in by_strategy.items():
            assert got[(strategy, cluster)] == pytest.approx(score)


def test_exact_filter_and_single_site(spark):
    listings = _listings(spark, PROFILE_ROWS)
    exact = S.site_profiles(listings.where(F.array_contains("categories", "Mexican")), None)
    assert sorted(r["cluster_id"] for r in exact.collect()) == [0, 1]
    thai = S.score_all_strategies(S.minmax_features(S.site_profiles(listings, "Thai"))).collect()
    assert len(thai) == 4 and all(r["score"] == 0.0 for r in thai)


def test_all_null_reviews_give_zero_footfall(spark):
    rows = [("x", "X", None, 4.0, ["Mexican"], 1.0, 1.0, 2, 5, "yelp"),
            ("y", "Y", None, None, ["Mexican"], 1.0, 1.0, 2, 5, "yelp")]
    r = S.site_profiles(_listings(spark, rows), "Mexican").first()
    assert r["total_footfall"] == 0 and r["avg_rating"] == 4.0


def test_unknown_strategy_is_rejected():
    with pytest.raises(ValueError):
        S.check_strategy("Medium_Capital_Low_Risk")
    with pytest.raises(ValueError):
        S.strategy_name("Huge", "Low")


def test_missing_feature_scores_null_and_ranks_last(spark):
    rows = [("x", "X", 10, None, ["Thai"], 1.0, 1.0, 2, 1, "yelp"),
            ("y", "Y", 20, 4.0, ["Thai"], 1.0, 1.0, 2, 2, "yelp"),
            ("z", "Z", 30, 3.0, ["Thai"], 1.0, 1.0, 3, 3, "yelp")]
    scored = S.score_all_strategies(S.minmax_features(S.site_profiles(_listings(spark, rows), "Thai")))
    ranked = S.ranked_sites(scored, "High_Capital_High_Risk").orderBy("rank").collect()
    assert ranked[-1]["cluster_id"] == 1 and ranked[-1]["score"] is None


CENTROIDS = [
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))", 2.0, 2.0),
    ("POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0))", 2.0, 2.0),
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))", 61 / 30, 61 / 30),
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1))", 61 / 30, 61 / 30),
    ("MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((4 0, 4 1, 5 1, 5 0, 4 0)))", 1.7, 0.9),
    ("POLYGON ((-118.24371 34.05223, -118.24361 34.05223, -118.24361 34.05233, -118.24371 34.05233, -118.24371 34.05223))",
     -118.24366, 34.05228),
    ("POINT (-97.2742 35.3043)", -97.2742, 35.3043),
    ("LINESTRING (0 0, 2 0, 2 1)", 4 / 3, 1 / 6),
    ("junk", None, None), ("", None, None), (None, None, None), ("POLYGON EMPTY", None, None),
    ("MULTIPOLYGON (((-97.63590 35.44090, -97.63587 35.4", None, None),
]


def test_centroids(spark):
    df = spark.createDataFrame([(i, g) for i, (g, _, _) in enumerate(CENTROIDS)], "i int, g string")
    got = {r["i"]: (r["centroid_longitude"], r["centroid_latitude"]) for r in with_centroid(df, "g").collect()}
    for i, (_, x, y) in enumerate(CENTROIDS):
        if x is None:
            assert got[i] == (None, None)
        else:
            assert got[i][0] == pytest.approx(x, abs=1e-9) and got[i][1] == pytest.approx(y, abs=1e-9)


def test_weighted_kmeans_small_case(spark):
    cells = spark.createDataFrame([(5.0, 0.0, 3), (5.0, 1.0, 1), (5.0, 10.0, 1)],
                                  "lat_rounded double, long_rounded double, frequency bigint")
    table, centres = weighted_kmeans(cells, 2)
    got = sorted(r["centre_long"] for r in table.collect())
    assert got == pytest.approx([0.25, 10.0])
    assert sum(r["weight"] for r in table.collect()) == 5


def test_weighted_kmeans_fewer_cells_than_k(spark):
    cells = spark.createDataFrame([(1.0, 1.0, 2), (2.0, 2.0, 1)], "lat_rounded double, long_rounded double, frequency bigint")
    table, _ = weighted_kmeans(cells, 5)
    assert sorted((r["cluster"], r["centre_lat"]) for r in table.collect()) == [(0, 1.0), (1, 2.0)]


def test_asof_cases(spark):
    zones = spark.createDataFrame([(1, "R1", 34.0, -118.0)], "objectid bigint, ZONE_CMPLT string, zone_latitude double, longitude double")
    permits = spark.createDataFrame(
        [(1, 34.0, -118.0), (2, 34.0005, -118.0), (3, 34.002, -118.0), (4, 33.9999, -118.0), (5, 34.0, -118.00001),
         (6, None, -118.0), (2, 34.0005, -118.0)],
        "permit_id bigint, latitude double, longitude double")
    out = asof_backward(permits, zones, 0.001, right_lat="zone_latitude", right_lon="longitude",
                        right_order="objectid", right_cols=["zone_latitude", "longitude", "objectid", "ZONE_CMPLT"])
    got = sorted((r["permit_id"], r["objectid"]) for r in out.collect())
    assert got == [(1, 1), (2, 1), (2, 1), (3, None), (4, None), (5, None), (6, None)]


def test_asof_prefers_greatest_latitude_then_objectid(spark):
    zones = spark.createDataFrame([(1, "A", 34.0, -118.0), (2, "B", 34.0004, -118.0), (3, "C", 34.0004, -118.0)],
                                  "objectid bigint, ZONE_CMPLT string, zone_latitude double, longitude double")
    permits = spark.createDataFrame([(1, 34.0006, -118.0)], "permit_id bigint, latitude double, longitude double")
    out = asof_backward(permits, zones, 0.001, right_lat="zone_latitude", right_lon="longitude", right_order="objectid")
    assert out.first()["ZONE_CMPLT"] == "C"


def _page(items_json: str) -> str:
    """A made-up search page: a decoy config script, then the listing script."""
    return ('<html><head><script type="application/json" id="cfg">{"flags":{"restaurants":[]}}</script>'
            '<script type="application/json">{"windowVariables":{"__INITIAL_STATE__":{"multiSearch":'
            '{"restaurants":' + items_json + '}}}}</script></head></html>')


def test_page_items_features_and_drop_rule(spark):
    # Made-up restaurant items: one complete, one without a review, one with a null review,
    # one whose neighbourhood is plain text, and one that is not an object.
    items = ('[{"restaurantId":7,"name":"Casa Uno","priceBand":{"name":"Moderate"},"primaryCuisine":{"name":"Mexican"},'
             '"features":{"outdoor":true,"counter":false,"note":"true","bar":true,"one":1,"none":null},'
             '"statistics":{"reviews":{"allTimeTextReviewCount":12,"ratings":{"overall":{"rating":4.5}}}},'
             '"coordinates":{"latitude":34.05,"longitude":-118.25}},'
             '{"restaurantId":8,"name":"No Review"},'
             '{"restaurantId":9,"name":"Null Review","topReview":null},'
             '{"restaurantId":10,"name":"Plain Hood","neighborhood":"Downtown"},'
             '"not an object"]')
    pages = spark.createDataFrame([(1, 3, 0, "u", 200, _page(items)), (2, 3, 1, "u", 403, "<html></html>")],
                                  "page_id bigint, cluster_id int, probe_seq bigint, url string, status int, html string")
    got = {r["restaurantId"]: r for r in page_feed.restaurant_items(pages).collect()}
    assert sorted(got) == [7, 8]
    assert got[7]["features"] == ["outdoor", "bar"] and got[7]["reviewCount"] == 12 and got[7]["rating"] == 4.5
    assert got[7]["script_ordinal"] == 1 and got[8]["features"] == []
    report = {r["page_id"]: r for r in page_feed.extract_report(pages).collect()}
    assert (report[1]["scripts"], report[1]["used_scripts"], report[1]["items"], report[1]["kept_items"],
            report[1]["dropped_items"]) == (2, 1, 5, 2, 3)
    assert report[2]["scripts"] == 0


def test_price_levels(spark):
    df = spark.createDataFrame([("$$$", "Very Expensive"), ("€€", "budget"), (None, None), (" $", "Budget")],
                               "p string, b string")
    got = [(r[0], r[1]) for r in df.select(price_from_symbols("p"), price_from_band("b")).collect()]
    assert got == [(3, 4), (2, 2), (2, 2), (2, 1)]


def test_saturday_slot_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5), 35.00715, -97.5), (dt.date(2024, 1, 6), -0.00004, 12.34565)],
                               "d date, lat double, long double")
    rows = df.select(next_saturday_slot(F.col("d")).alias("s"), centre_label(F.col("lat"), F.col("long")).alias("l")).collect()
    assert [r["s"] for r in rows] == ["20240106T2100", "20240113T2100"]
    assert rows[0]["l"] == "(35.0072, -97.5000)"
    parsed = spark.createDataFrame([("(35.0072, -97.5000)",)], "l string").select(parse_centre_label(F.col("l")).alias("p")).first()
    assert (parsed["p"]["lat"], parsed["p"]["long"]) == (35.0072, -97.5)


def test_first_probe_and_cross_source_rules(spark):
    api = spark.createDataFrame([
        (1, 1, 0, 0, "X", "Taco", 5, 4.0, [], 1.0, 2.0, 2, 2, "yelp"),
        (2, 0, 0, 3, "X", "Taco", 9, 4.0, [], 1.0, 2.0, 2, 9, "yelp"),
        (3, 0, 0, 0, "Y", "Same", 1, 3.0, [], None, None, 2, 9, "yelp"),
    ], "response_id bigint, probe_seq bigint, script_ordinal int, position int, id string, name string, review_count bigint, "
       "rating double, categories array<string>, lat double, long double, price_category int, cluster_id int, source string")
    first = {r["id"]: r for r in L.api_first_probe(api).collect()}
    assert first["X"]["cluster_id"] == 9 and first["X"]["review_count"] == 9
    page = spark.createDataFrame([
        (1, 0, 0, 0, "42", "Same", 1, 3.0, ["Thai"], None, None, 2, 4, "opentable"),
    ], "page_id bigint, probe_seq bigint, script_ordinal int, position int, id string, name string, review_count bigint, "
       "rating double, categories array<string>, lat double, long double, price_category int, cluster_id int, source string")
    merged = L.cross_source_dedup(L.union_listings(L.api_first_probe(api), L.page_first_probe(page))).collect()
    same = [r for r in merged if r["name"] == "Same"]
    assert len(same) == 1 and same[0]["source"] == "yelp"


def test_cleaner_rules(spark):
    df = spark.createDataFrame([
        (1, "a", "1", "true", None, 1.0),
        (2, "b", "2", "False", None, 2.0),
        (3, None, None, "True", None, None),
        (3, None, None, "True", None, None),
    ], "k bigint, t string, n string, b string, empty double, x double")
    assert CL.clean_distinct(df).count() == 3
    assert CL.clean_completeness(df).count() == 2
    filled = CL.clean_fill_median(df)
    assert filled.schema["x"].dataType.simpleString() == "double"
    assert sorted(r["x"] for r in filled.collect()) == [1.0, 1.5, 1.5, 2.0]
    assert filled.schema["k"].dataType.simpleString() == "bigint"
    assert [r["empty"] for r in filled.collect()] == [None] * 4
    assert dict(CL.infer_boolean_columns(df)) == {"t": False, "n": False, "b": True}
    types = dict(CL.infer_numeric_types(spark.createDataFrame(
        [("1", "1", "1", None), ("2", "2.5", "2F", None)], "i string, d string, s string, z string")))
    assert types == {"i": "bigint", "d": "double", "s": "string", "z": "string"}
    cleaned = CL.clean_table(spark.createDataFrame(
        [(1, "1", "x", "x", "x"), (2, "2", "y", "y", "y"), (3, None, "z", "z", "z")],
        "k bigint, `Text Col` string, a string, b string, c string"))
    assert cleaned.columns[1] == "text_col"
    assert sorted(r["text_col"] for r in cleaned.collect()) == ["1", "2", "unknown"]
    with pytest.raises(ValueError):
        CL.clean_column_names(spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int"))


def test_histogram_with_constant_scores(spark):
    scores = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, None)], "cluster_id int, score double")
    hist = {r["bin"]: r for r in R.score_histogram(scores).collect()}
    assert len(hist) == 30 and hist[1]["sites"] == 2 and hist[1]["lower"] == 2.0 and sum(r["sites"] for r in hist.values()) == 2
    empty = spark.createDataFrame([(1, None)], "cluster_id int, score double")
    assert R.score_histogram(empty).count() == 0
    box = R.score_box_stats(empty).first()
    assert box["n"] == 0 and box["outliers"] == 0 and box["q1"] is None


def test_clean_sources_merges_or_stacks(spark):
    zoning = spark.createDataFrame([(1, "R1", 34.0, -118.0)], "objectid bigint, ZONE_CMPLT string, latitude double, longitude double")
    permits = spark.createDataFrame([(7, 34.0005, -118.0)], "permit_id bigint, latitude double, longitude double")
    other = spark.createDataFrame([("x",)], "name string")

    def merge(z, p):
        return asof_backward(p, z.withColumnRenamed("latitude", "zone_latitude"), 0.001,
                             right_lat="zone_latitude", right_lon="longitude", right_order="objectid")

    merged = CL.clean_sources({"zoning": zoning, "permits": permits, "other": other}, merge).collect()
    assert len(merged) == 1 and merged[0]["zone_cmplt"] == "R1"
    stacked = CL.clean_sources({"permits": permits, "other": other}, merge)
    assert stacked.count() == 2 and "name" in stacked.columns
