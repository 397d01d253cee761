"""Dashboard reports over scored sites: top table, metrics, distribution, heat points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even on the binary value, as NumPy does: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def location_counts(listings: DataFrame, sites: DataFrame) -> DataFrame:
    """Number of listings per site, for the sites in ``sites`` only.

    ``sites`` is a top-k table (at most k rows), so the semi join broadcasts it and the
    listing table is filtered before the aggregation's shuffle.
    """
    wanted = F.broadcast(sites.select("cluster_id").distinct())
    return (
        listings.join(wanted, "cluster_id", "left_semi")
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("location_count"))
    )


def dashboard_top_sites(scored: DataFrame, strategy: str, listings: DataFrame, catalog_sites: DataFrame,
                        n: int = 6) -> DataFrame:
    """Top ``n`` sites of a strategy with rounded score, listing count and site coordinates."""
    top = scored.where((F.col("strategy") == strategy) & (F.col("rank") <= n)).select("rank", "cluster_id", "score")
    counts = location_counts(listings, top)
    coords = catalog_sites.select("cluster_id", "lat", "long")
    return (
        top.join(counts, "cluster_id", "left")
        .join(coords, "cluster_id", "left")
        .select(
            "rank", "cluster_id",
            round_half_even(F.col("score"), 2).alias("score"),
            F.coalesce(F.col("location_count"), F.lit(0)).cast("bigint").alias("location_count"),
            round_half_even(F.col("lat"), 6).alias("lat"),
            round_half_even(F.col("long"), 6).alias("long"),
        )
    )


def top_sites_summary(top_sites: DataFrame) -> DataFrame:
    """Average and highest rounded score, total and average listing count; always one row."""
    return top_sites.agg(
        F.avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
        F.coalesce(F.sum("location_count"), F.lit(0)).cast("bigint").alias("total_locations"),
        F.avg("location_count").alias("avg_locations"),
    )


def heat_points(scored: DataFrame, strategy: str, catalog_sites: DataFrame) -> DataFrame:
    """One (lat, long, score) point per scored site of a strategy; null scores stay."""
    return (
        scored.where(F.col("strategy") == strategy)
        .select("cluster_id", "score")
        .join(catalog_sites.select("cluster_id", "lat", "long"), "cluster_id", "left")
        .select("cluster_id", "lat", "long", "score")
    )


def score_histogram(scores: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins between the lowest and highest non-null score; empty bins included.

    The bounds are one scalar subquery; the bin rows are generated from that one row, so
    nothing is joined against a table that grows with the data.
    """
    values = scores.where(F.col("score").isNotNull()).select("score")
    bounds = values.select(F.struct(F.min("score").alias("lo"), F.max("score").alias("hi"))).scalar()
    # One reference to the subquery; the bins read its fields through the column.
    framed = values.select("score", bounds.alias("_b"))
    lo, hi = F.col("_b.lo"), F.col("_b.hi")
    width = (hi - lo) / F.lit(float(bins))
    idx = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("score") - lo) / width) + 1, F.lit(bins))
    ).cast("int")
    counts = framed.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("sites"))
    frame = values.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).where(F.col("lo").isNotNull())
    grid = frame.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
            F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
            F.coalesce(F.col("sites"), F.lit(0)).cast("bigint").alias("sites"),
        )
    )


def score_box_stats(scores: DataFrame) -> DataFrame:
    """Count, extremes, quartiles (linear interpolation), mean, 1.5 IQR whiskers, outliers."""
    values = scores.where(F.col("score").isNotNull()).select("score")
    quartiles = values.select(F.percentile("score", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).scalar()
    # One reference to the subquery; fences and outputs read it through the column.
    framed = values.select("score", quartiles.alias("_q"))
    q1, median, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    low_fence = q1 - F.lit(1.5) * (q3 - q1)
    high_fence = q3 + F.lit(1.5) * (q3 - q1)
    s = F.col("score")
    stats = framed.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(s).alias("min"),
        F.first(q1).alias("q1"),
        F.first(median).alias("median"),
        F.first(q3).alias("q3"),
        F.max(s).alias("max"),
        F.avg(s).alias("mean"),
        F.min(F.when(s >= low_fence, s)).alias("lower_whisker"),
        F.max(F.when(s <= high_fence, s)).alias("upper_whisker"),
        F.count(F.when((s < low_fence) | (s > high_fence), F.lit(1))).alias("outliers"),
    )
    return stats.select(
        "n", "min", F.col("q1").cast("double").alias("q1"), F.col("median").cast("double").alias("median"),
        F.col("q3").cast("double").alias("q3"), "max", "mean", "lower_whisker", "upper_whisker", "outliers",
    )
