"""Declared schemas of the stored inputs and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ZONING_PARCELS = _struct(
    ("objectid", LongType()),
    ("the_geom", StringType()),
    ("ZONE_CMPLT", StringType()),
    ("ZONE_CLASS", StringType()),
    ("ZONE_SMRY", StringType()),
    ("SHAPE_Len", DoubleType()),
    ("SHAPE_Area", DoubleType()),
    ("GlobalID", StringType()),
)

SITE_CATALOG = _struct(
    ("version", LongType()),
    ("written_at", TimestampType()),
    ("file_name", StringType()),
    ("catalog_json", StringType()),
)

API_RESPONSES = _struct(
    ("response_id", LongType()),
    ("cluster_id", IntegerType()),
    ("probe_seq", LongType()),
    ("request_offset", IntegerType()),
    ("request_limit", IntegerType()),
    ("requested_at", TimestampType()),
    ("stored_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

SEARCH_PAGES = _struct(
    ("page_id", LongType()),
    ("cluster_id", IntegerType()),
    ("probe_seq", LongType()),
    ("fetched_at", TimestampType()),
    ("url", StringType()),
    ("status", IntegerType()),
    ("html", StringType()),
)

API_SNAPSHOT_ROWS = _struct(
    ("snapshot", StringType()),
    ("id", StringType()),
    ("alias", StringType()),
    ("name", StringType()),
    ("review_count", LongType()),
    ("rating", DoubleType()),
    ("price", StringType()),
    ("categories", StringType()),
    ("coordinates", StringType()),
    ("location", StringType()),
    ("cluster_id", LongType()),
    ("distance", DoubleType()),
)

PERMITS = _struct(
    ("permit_id", LongType()),
    ("permit_nbr", StringType()),
    ("permit_type", StringType()),
    ("work_description", StringType()),
    ("status", StringType()),
    ("applied_at", TimestampType()),
    ("issued_at", TimestampType()),
    ("valuation", StringType()),
    ("units", StringType()),
    ("fee_paid", StringType()),
    ("stories", LongType()),
    ("address", StringType()),
    ("zip_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

POSTCODE_AREAS = _struct(
    ("postcode", StringType()),
    ("area_wkt", StringType()),
    ("city", StringType()),
    ("state", StringType()),
)

RAW_TABLES = {
    "zoning_parcels": ZONING_PARCELS,
    "site_catalog": SITE_CATALOG,
    "api_responses": API_RESPONSES,
    "search_pages": SEARCH_PAGES,
    "api_snapshot_rows": API_SNAPSHOT_ROWS,
    "permits": PERMITS,
    "postcode_areas": POSTCODE_AREAS,
}

# The ten columns of a unified listing, in order.
LISTING_COLUMNS = [
    "id", "name", "review_count", "rating", "categories", "lat", "long",
    "price_category", "cluster_id", "source",
]

LISTINGS = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("review_count", LongType()),
    ("rating", DoubleType()),
    ("categories", ArrayType(StringType())),
    ("lat", DoubleType()),
    ("long", DoubleType()),
    ("price_category", IntegerType()),
    ("cluster_id", IntegerType()),
    ("source", StringType()),
)

# The 25 flat fields of a page item, in output order, with their JSON paths inside the item.
PAGE_ITEM_FIELDS = [
    ("restaurantId", "restaurantId", LongType()),
    ("name", "name", StringType()),
    ("type", "type", StringType()),
    ("profileLink", "urls.profileLink.link", StringType()),
    ("priceBand", "priceBand.name", StringType()),
    ("currencySymbol", "priceBand.currencySymbol", StringType()),
    ("neighborhood", "neighborhood.name", StringType()),
    ("recentReservations", "statistics.recentReservationCount", LongType()),
    ("reviewCount", "statistics.reviews.allTimeTextReviewCount", LongType()),
    ("rating", "statistics.reviews.ratings.overall.rating", DoubleType()),
    ("primaryCuisine", "primaryCuisine.name", StringType()),
    ("isPromoted", "isPromoted", BooleanType()),
    ("features", None, ArrayType(StringType())),
    ("diningStyle", "diningStyle", StringType()),
    ("latitude", "coordinates.latitude", DoubleType()),
    ("longitude", "coordinates.longitude", DoubleType()),
    ("address_line1", "address.line1", StringType()),
    ("address_line2", "address.line2", StringType()),
    ("city", "address.city", StringType()),
    ("state", "address.state", StringType()),
    ("postcode", "address.postCode", StringType()),
    ("description", "description", StringType()),
    ("topReview", "topReview.highlightedText", StringType()),
    ("hasTakeout", "hasTakeout", BooleanType()),
    ("phone", "contactInformation.formattedPhoneNumber", StringType()),
]
