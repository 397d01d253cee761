"""Streamed first-probe listings equal the batch result across batches, restarts and late rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from siterank.operators import listings as L
from siterank.plans import feeds
from siterank.sources.tables import read_table
from siterank.streaming import listings as ST


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_api_stream_in_batches_restarts_and_late_rows(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    responses = read_table(spark, odd, "api_responses")
    ordered = responses.withColumn("_b", F.col("probe_seq") % 3)
    # The earliest probes arrive last, so later batches must replace earlier choices.
    for part in (2, 1):
        ordered.where(F.col("_b") == part).drop("_b").write.parquet(os.path.join(folder, f"part={part}"))
    spark.conf.set("spark.sql.streaming.schemaInference", "false")
    first = ST.api_stream_listings(spark, folder, max_files_per_trigger=1)
    partial = L.api_first_probe(L.normalize_api(
        __import__("siterank.sources.api_feed", fromlist=["x"]).business_rows(
            responses.where(F.col("probe_seq") % 3 != 0), distinct_responses=False)))
    assert _rows(first) == _rows(partial)
    ordered.where(F.col("_b") == 0).drop("_b").write.parquet(os.path.join(folder, "part=0"))
    again = ST.api_stream_listings(spark, folder, max_files_per_trigger=1)
    assert _rows(again) == _rows(feeds.api_first_probe_dedup(spark, odd))
    replay = ST.api_stream_listings(spark, folder, max_files_per_trigger=1)
    assert _rows(replay) == _rows(again)


def test_page_stream_equals_batch(spark, odd):
    streamed = ST.page_stream_listings(spark, os.path.join(odd, "search_pages.parquet"))
    assert _rows(streamed) == _rows(feeds.page_first_probe_dedup(spark, odd))
