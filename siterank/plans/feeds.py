"""Jobs from the stored feeds to unified restaurant listings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from siterank.config import dataset_path
from siterank.operators import listings as L
from siterank.schemas import LISTINGS
from siterank.sources import api_feed, page_feed, snapshots
from siterank.sources.tables import read_table, spread

log = logging.getLogger(__name__)


def _write_report(spark: SparkSession, data_dir: str, kind: str, report: DataFrame) -> None:
    """Keeps what a feed skipped beside its rows, as a new snapshot."""
    base = dataset_path(spark, kind, data_dir)
    snapshots.write_snapshot(report, base, "parquet", snapshots.fresh_stamp(spark, base))


def api_business_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business of each usable stored API response (stored copies count once).

    How many responses were skipped for each reason is written to ``api_skips`` in the work folder.
    """
    responses = spread(read_table(spark, data_dir, "api_responses"))
    _write_report(spark, data_dir, "api_skips", api_feed.skip_counts(responses))
    return api_feed.business_rows(responses)


def api_response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that yield no business, with the reason; their stored rows are also written
    unchanged to a separate table so they can be retried."""
    responses = spread(read_table(spark, data_dir, "api_responses"))
    base = dataset_path(spark, "quarantine", data_dir)
    snapshots.write_snapshot(api_feed.quarantined_responses(responses), base, "parquet",
                             snapshots.fresh_stamp(spark, base))
    return api_feed.response_quarantine(responses)


def page_restaurant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 flat fields of every kept item of the stored search pages.

    The scripts skipped and items dropped on each page are written to ``page_skips`` in the work folder.
    """
    pages = spread(read_table(spark, data_dir, "search_pages"))
    counts = page_feed.extract_report(pages)
    skipped = counts.select("page_id", (F.col("scripts") - F.col("used_scripts")).alias("skipped_scripts"), "dropped_items")
    _write_report(spark, data_dir, "page_skips", skipped.where("skipped_scripts > 0 or dropped_items > 0"))
    return page_feed.restaurant_items(pages)


def page_extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored page: scripts and items found, used, kept and dropped."""
    return page_feed.extract_report(spread(read_table(spark, data_dir, "search_pages")))


def api_rows(spark: SparkSession, data_dir: str, distinct_responses: bool = True) -> DataFrame:
    """API business rows as unified listing columns with their probe order."""
    return L.normalize_api(api_feed.business_rows(spread(read_table(spark, data_dir, "api_responses")), distinct_responses))


def _page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_feed.restaurant_items(spread(read_table(spark, data_dir, "search_pages")))


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page items as unified listing columns with their probe order."""
    return L.normalize_page(_page_items(spark, data_dir))


def api_listing_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every API business occurrence as the ten unified columns plus its probe order."""
    return api_rows(spark, data_dir)


def page_listing_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept page item as the ten unified columns plus its probe order."""
    return page_rows(spark, data_dir)


def api_first_probe_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One API listing per business id, from the earliest probe."""
    # The per-id minimum already collapses stored copies, so the response-level pass is skipped.
    return L.api_first_probe(api_rows(spark, data_dir, distinct_responses=False))


def page_first_probe_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page listing per restaurant id, from the earliest probe, script and position."""
    return L.page_first_probe(page_rows(spark, data_dir))


def union_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both de-duplicated feeds stacked, API feed first."""
    return L.union_listings(api_first_probe_dedup(spark, data_dir), page_first_probe_dedup(spark, data_dir))


def cross_source_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing per exact name and coordinates, the API feed winning."""
    return L.cross_source_dedup(union_listings(spark, data_dir))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified listing table as one lazy plan (no snapshot written)."""
    return cross_source_dedup(spark, data_dir)


def listings_dir(spark: SparkSession, data_dir: str) -> str:
    """The work folder of one input folder's listing snapshots."""
    return dataset_path(spark, "listings", data_dir)


def unified_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full process step: both feeds to de-duplicated listings, with snapshots.

    Each feed's first-probe rows and the unified table are written as time-stamped
    snapshots, beside a report of what the feeds skipped (responses per reason, scripts
    and items found, used, kept), counted by observed metrics during the same pass; the
    result is read back from the unified snapshot, so later work starts from the written
    table instead of recomputing the feeds.
    """
    out_dir = out_dir or listings_dir(spark, data_dir)
    stamp = snapshots.fresh_stamp(spark, f"{out_dir}/yelp", f"{out_dir}/opentable", f"{out_dir}/unified")
    responses = spread(read_table(spark, data_dir, "api_responses"))
    pages = spread(read_table(spark, data_dir, "search_pages"))
    api_seen, page_seen = Observation("api_skips"), Observation("page_extraction")
    api_first = L.api_first_probe(L.normalize_api(
        api_feed.business_rows(responses, distinct_responses=False, observation=api_seen)))
    page_first = L.page_first_probe(L.normalize_page(page_feed.restaurant_items(pages, observation=page_seen)))
    for name, frame in (("yelp", api_first), ("opentable", page_first)):
        snapshots.write_snapshot(frame, f"{out_dir}/{name}", "parquet", stamp)
    # What the feeds skipped, counted while they were read: one row per feed and measure.
    seen = [("yelp", k, int(v)) for k, v in api_seen.get.items()]
    seen += [("opentable", k, int(v)) for k, v in page_seen.get.items()]
    log.info("feed extraction counts: %s", seen)
    report = spark.createDataFrame(seen, "feed string, measure string, n bigint")
    snapshots.write_snapshot(report, f"{out_dir}/feed_reports", "parquet", stamp)
    api_back = spark.read.parquet(f"{out_dir}/yelp/snapshot={stamp}")
    page_back = spark.read.parquet(f"{out_dir}/opentable/snapshot={stamp}")
    unified = L.cross_source_dedup(L.union_listings(api_back, page_back))
    snapshots.write_snapshot(unified, f"{out_dir}/unified", "parquet", stamp)
    return spark.read.schema(LISTINGS).parquet(f"{out_dir}/unified/snapshot={stamp}")


def price_from_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct API price text (null included) with its price level."""
    from siterank.functions.prices import price_from_symbols as level
    prices = api_feed.business_rows(spread(read_table(spark, data_dir, "api_responses")), distinct_responses=False).select("price").distinct()
    return prices.select("price", level("price").alias("price_category"))


def price_from_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct page price band (null included) with its price level."""
    from siterank.functions.prices import price_from_band as level
    bands = _page_items(spark, data_dir).select("priceBand").distinct()
    return bands.select("priceBand", level("priceBand").alias("price_category"))


def cuisine_to_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct primary cuisine (null included) as a category list."""
    from siterank.functions.listing import cuisine_to_categories as categories
    cuisines = _page_items(spark, data_dir).select("primaryCuisine").distinct()
    return cuisines.select("primaryCuisine", categories("primaryCuisine").alias("categories"))


def enabled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The switched-on feature flags of every kept page item, in page order."""
    return _page_items(spark, data_dir).select("page_id", "script_ordinal", "position", "features")
