"""Normalize the two listing feeds, keep each listing's first probe, and merge the feeds.

"First" is explicit: every row carries its probe order (``probe_seq``), the script it came
from (``script_ordinal``, 0 for the API feed) and its position, and a de-duplication keeps
the row with the smallest such key. The choice is made by ``min`` over a struct that starts
with the key, an aggregate Spark combines on the map side, so a business that recurs in
every probe (a chain, or the hot downtown site) is reduced before the shuffle instead of
landing whole in one task, and the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.functions.listing import cuisine_to_categories
from siterank.functions.prices import price_from_band, price_from_symbols
from siterank.schemas import LISTING_COLUMNS

# Source tags the listing table carries for the business-search API feed and the search page feed.
API_SOURCE = "yelp"
PAGE_SOURCE = "opentable"


def normalize_api(business_rows: DataFrame) -> DataFrame:
    """API business rows to the ten unified columns plus their ordering columns."""
    return business_rows.select(
        "response_id", "probe_seq", F.lit(0).cast("int").alias("script_ordinal"), "position",
        "id", "name", "review_count", "rating",
        F.col("category_titles").alias("categories"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("long"),
        price_from_symbols("price").alias("price_category"),
        "cluster_id", F.lit(API_SOURCE).alias("source"),
    )


def normalize_page(items: DataFrame) -> DataFrame:
    """Page items to the ten unified columns plus their ordering columns."""
    return items.select(
        "page_id", "probe_seq", "script_ordinal", "position",
        F.col("restaurantId").cast("string").alias("id"),
        "name",
        F.col("reviewCount").alias("review_count"),
        "rating",
        cuisine_to_categories("primaryCuisine").alias("categories"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("long"),
        price_from_band("priceBand").alias("price_category"),
        "cluster_id", F.lit(PAGE_SOURCE).alias("source"),
    )


def keep_first(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys`` (nulls equal): the row with the smallest ``order``; ``columns`` out."""
    carried = [c for c in columns if c not in order and c not in keys]
    winner = F.min(F.struct(*[F.col(c) for c in order + carried])).alias("_w")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_w.{c}") for c in order + carried]).select(*columns)


API_DEDUP_COLUMNS = LISTING_COLUMNS + ["probe_seq", "position"]
PAGE_DEDUP_COLUMNS = LISTING_COLUMNS + ["probe_seq", "script_ordinal", "position"]


def api_first_probe(api_rows: DataFrame) -> DataFrame:
    """One API listing per id: smallest (probe_seq, position, response_id)."""
    keyed = keep_first(api_rows, ["id"], ["probe_seq", "position", "response_id"],
                       API_DEDUP_COLUMNS + ["response_id"])
    return keyed.select(*API_DEDUP_COLUMNS)


def page_first_probe(page_rows: DataFrame) -> DataFrame:
    """One page listing per id: smallest (probe_seq, script_ordinal, position, page_id)."""
    keyed = keep_first(page_rows, ["id"], ["probe_seq", "script_ordinal", "position", "page_id"],
                       PAGE_DEDUP_COLUMNS + ["page_id"])
    return keyed.select(*PAGE_DEDUP_COLUMNS)


UNION_COLUMNS = ["source_rank"] + LISTING_COLUMNS + ["probe_seq", "script_ordinal", "position"]


def union_listings(api_first: DataFrame, page_first: DataFrame) -> DataFrame:
    """Both de-duplicated feeds stacked by name, API first (source_rank 0, then 1)."""
    api = api_first.withColumn("source_rank", F.lit(0)).withColumn("script_ordinal", F.lit(0))
    page = page_first.withColumn("source_rank", F.lit(1))
    return api.select(*UNION_COLUMNS).unionByName(page.select(*UNION_COLUMNS))


def cross_source_dedup(stacked: DataFrame) -> DataFrame:
    """One listing per exact (name, lat, long), nulls equal; the API feed wins, then probe order."""
    return keep_first(
        stacked, ["name", "lat", "long"],
        ["source_rank", "probe_seq", "script_ordinal", "position", "id"],
        LISTING_COLUMNS,
    )


def unified_listings(api_rows: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Normalized feed rows to the de-duplicated listing table."""
    return cross_source_dedup(union_listings(api_first_probe(api_rows), page_first_probe(page_rows)))
