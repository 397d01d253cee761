"""Streaming ingestion jobs over the stored feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siterank.sources.tables import table_path
from siterank.streaming import listings as ST


def api_stream_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-probe API listings, ingested as a restartable stream."""
    return ST.api_stream_listings(spark, table_path(data_dir, "api_responses"))


def page_stream_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-probe page listings, ingested as a restartable stream."""
    return ST.page_stream_listings(spark, table_path(data_dir, "search_pages"))
