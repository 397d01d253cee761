"""The listing table does not depend on row order, partitioning or stored copies of inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siterank.operators import listings as L
from siterank.sources import api_feed, page_feed
from siterank.sources.tables import read_table


def _listing_rows(responses, pages):
    api = L.normalize_api(api_feed.business_rows(responses, distinct_responses=False))
    page = L.normalize_page(page_feed.restaurant_items(pages))
    return sorted((tuple(r) for r in L.unified_listings(api, page).collect()), key=str)


@settings(max_examples=3, deadline=None)
@given(parts=st.integers(min_value=1, max_value=13), seed=st.integers(min_value=0, max_value=10_000),
       copies=st.integers(min_value=1, max_value=3))
def test_listings_ignore_order_partitioning_and_copies(spark_session_for_hypothesis, parts, seed, copies):
    spark, odd, baseline = spark_session_for_hypothesis
    responses = read_table(spark, odd, "api_responses")
    pages = read_table(spark, odd, "search_pages")
    shuffled_responses = responses
    for _ in range(copies - 1):
        shuffled_responses = shuffled_responses.unionByName(responses)
    shuffled_responses = shuffled_responses.orderBy(F.rand(seed)).repartition(parts)
    shuffled_pages = pages.orderBy(F.rand(seed + 1)).repartition(parts)
    assert _listing_rows(shuffled_responses, shuffled_pages) == baseline
