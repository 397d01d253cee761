"""Snapshots round-trip exactly and a half-written or earlier snapshot is never disturbed."""

from __future__ import annotations

import os
import tempfile

import pytest

from siterank.schemas import LISTINGS
from siterank.sources import snapshots as SN

# Made-up listings with awkward names: commas, quotes, line breaks, padding, non-ASCII.
ODD_LISTINGS = [
    ("1", "Taco, Inc.", 5, 4.5, ["Mexican", "Fast Food"], 35.1, -97.1, 2, 1, "yelp"),
    ("2", 'The "Best" Grill', None, None, [], None, None, 2, None, "opentable"),
    ("3", "Line\nBreak", 0, 1.0, None, 0.0, -0.0, 1, 3, "yelp"),
    ("4", " Blue Grill", 7, 2.5, ["Café", ""], 35.123456789012, -97.98765432109, 4, 4, "yelp"),
    ("5", "", 1, 3.0, ["A,B"], 1e-7, 123.0, 3, 5, "opentable"),
    (None, None, None, None, None, None, None, 2, None, "yelp"),
    ("\\N", "\\\\N", 1, 3.0, ["\\N"], 1.0, 2.0, 3, 5, "\\"),
]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_round_trip(spark, fmt):
    base = tempfile.mkdtemp(prefix="snap-")
    df = spark.createDataFrame(ODD_LISTINGS, LISTINGS)
    stamp = SN.write_snapshot(df, base, fmt, "20260101_000000")
    back = SN.read_snapshot(spark, base, stamp, fmt, LISTINGS)
    assert sorted(map(tuple, back.drop("snapshot").collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert {r["snapshot"] for r in back.collect()} == {"20260101_000000"}
    with pytest.raises(Exception):
        SN.write_snapshot(df, base, fmt, stamp)


def test_latest_complete_snapshot_skips_half_written(spark):
    base = tempfile.mkdtemp(prefix="snap-")
    df = spark.createDataFrame(ODD_LISTINGS, LISTINGS)
    SN.write_snapshot(df, base, "parquet", "20260101_000000")
    os.makedirs(os.path.join(base, "snapshot=20270101_000000"))
    assert SN.complete_stamps(spark, base) == ["20260101_000000"]
    assert SN.read_latest_snapshot(spark, base, "parquet", LISTINGS).count() == len(ODD_LISTINGS)
    assert SN.fresh_stamp(spark, base) not in SN.complete_stamps(spark, base)


def test_zoning_csv_reader_round_trip(spark, sf001):
    from siterank.sources.tables import read_table, read_zoning_csv
    zoning = read_table(spark, sf001, "zoning_parcels")
    folder = tempfile.mkdtemp(prefix="zoning-csv-")
    zoning.write.options(header="true", escape='"', nullValue="NA", emptyValue='""', ignoreLeadingWhiteSpace="false",
                         ignoreTrailingWhiteSpace="false").mode("overwrite").csv(folder)
    back = read_zoning_csv(spark, folder)
    assert back.schema == zoning.schema
    def plain(r):
        # An empty text comes back as null: CSV has one spelling for both.
        return tuple("nan" if isinstance(v, float) and v != v else (None if v == "" else v) for v in r)

    want = [plain(r) for r in zoning.collect()]
    got = [plain(r) for r in back.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_strategy_outputs_are_versioned_per_category(spark, odd):
    from siterank.plans import scoring

    out = tempfile.mkdtemp(prefix="strategies-")
    first = scoring.site_strategy_scoring(spark, odd, "Mexican", out).count()
    scoring.site_strategy_scoring(spark, odd, "Thai", out)
    again = scoring.site_strategy_scoring(spark, odd, "Mexican", out).count()
    assert first == again > 0
    mexican = os.path.join(out, "category=Mexican")
    assert len([d for d in os.listdir(mexican) if d.startswith("snapshot=")]) == 2
    assert len(SN.complete_stamps(spark, os.path.join(out, "category=Thai"))) == 1
    scan = scoring.strategy_output_scan(spark, odd, "Mexican", "High", "Low", out)
    assert {r["strategy"] for r in scan.collect()} == {"High_Capital_Low_Risk"}
    assert scan.count() == first // 4
    with pytest.raises(ValueError):
        scoring.strategy_output_scan(spark, odd, "Mexican", "Medium", "Low", out)


@pytest.mark.parametrize("category", [None, "No such food"])
def test_any_category_can_be_scored(spark, odd, category):
    from siterank.plans import scoring

    out = tempfile.mkdtemp(prefix="strategies-")
    got = scoring.site_strategy_scoring(spark, odd, category, out)
    assert (got.count() > 0) == (category is None)
    assert scoring.strategy_output_scan(spark, odd, category, out_dir=out).count() == got.count() // 4
