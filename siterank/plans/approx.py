"""Approximate per-site statistics, one aggregation each, with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.plans import feeds

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_site_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct businesses returned by each site's API probes."""
    rows = feeds.api_rows(spark, data_dir, distinct_responses=False)
    return rows.groupBy("cluster_id").agg(
        F.approx_count_distinct("id", rsd=DISTINCT_RSD).cast("bigint").alias("approx_businesses"))


def approx_footfall_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of review counts of each site's listings."""
    placed = feeds.listings(spark, data_dir).where(F.col("cluster_id").isNotNull() & F.col("review_count").isNotNull())
    q = F.percentile_approx("review_count", [0.5, 0.9], QUANTILE_ACCURACY)
    return placed.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "cluster_id", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
