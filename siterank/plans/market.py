"""Jobs on the market around the sites: gaps in supply, growing demand, doubled listings and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siterank.operators import scoring as S
from siterank.operators.categories import matches_substring
from siterank.operators.coverage import missing_requests
from siterank.operators.matching import SAME_PLACE_M, same_business_groups as business_groups
from siterank.operators.nearest import nearest_by_group
from siterank.operators.spatial import postcode_of_points
from siterank.config import materialize
from siterank.plans.feeds import listings
from siterank.plans.scoring import catalog_sites, scored_sites
from siterank.sources.tables import read_table, spread


def missing_probe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API requests still to send so that every catalog site's results are complete."""
    sites = catalog_sites(spark, data_dir).select("cluster_id", "lat", "long")
    return missing_requests(sites, spread(read_table(spark, data_dir, "api_responses")))


def same_business_groups(spark: SparkSession, data_dir: str, distance_m: float = SAME_PLACE_M) -> DataFrame:
    """The unified listings grouped by business, so that competition is not counted twice."""
    return business_groups(listings(spark, data_dir), distance_m)


def unserved_category_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every dashboard category, the busy sites without such a restaurant, busiest first.

    ``nearest_m`` is the way from the site to the nearest restaurant of the category, whichever site it
    belongs to.
    """
    names = F.array(*[F.when(matches_substring(c), F.lit(c)) for c in S.DASHBOARD_CATEGORIES])
    rows = materialize(listings(spark, data_dir).select("cluster_id", "review_count", "lat", "long", F.array_compact(names).alias("served")), "served")
    # One row per site, with the categories that it has.
    sites = rows.where("cluster_id is not null").groupBy("cluster_id").agg(
        F.count("*").alias("business_density"), F.coalesce(F.sum("review_count"), F.lit(0)).alias("total_footfall"),
        F.array_distinct(F.flatten(F.collect_set("served"))).alias("served"))
    every = F.array(*[F.lit(c) for c in S.DASHBOARD_CATEGORIES])
    unserved = sites.select(F.explode(F.array_except(every, "served")).alias("category"), "cluster_id", "business_density", "total_footfall")
    near = nearest_by_group(catalog_sites(spark, data_dir), rows.select(F.explode("served").alias("category"), "lat", "long"), "category")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("total_footfall"), "cluster_id"))
    return unserved.join(near, ["category", "cluster_id"], "left").select(
        "category", rank.alias("rank"), "cluster_id", "business_density", "total_footfall", "nearest_m")


def site_review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews that each site's listings gained up to each stored snapshot, in all and per day.

    A listing is compared with its last earlier snapshot that has a count, so gaps do no harm.
    """
    rows = read_table(spark, data_dir, "api_snapshot_rows").where("review_count is not null")
    rows = rows.groupBy("id", "snapshot").agg(F.min(F.struct("review_count", "cluster_id")).alias("r")).select("id", "snapshot", "r.*")
    earlier = Window.partitionBy("id").orderBy("snapshot")
    seconds = lambda c: F.unix_timestamp(F.to_timestamp(c, "yyyyMMdd_HHmmss"))
    gained = rows.withColumns({"before": F.lag("snapshot").over(earlier), "gain": F.col("review_count") - F.lag("review_count").over(earlier)})
    days = (seconds(F.col("snapshot")) - seconds(F.col("before"))) / 86400
    return gained.where("before is not null").groupBy("cluster_id", "snapshot").agg(
        F.count("*").alias("listings"), F.sum("gain").alias("new_reviews"), F.sum(F.col("gain") / days).alias("reviews_per_day"))


def site_scores_by_postcode(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    """Each strategy's site scores summarized by the postcode area of the site centres.

    Sites outside all areas, or missing from the catalog, are one group without a postcode.
    """
    scored = scored_sites(spark, data_dir, category).select("strategy", "rank", "cluster_id", "score")
    areas = postcode_of_points(catalog_sites(spark, data_dir).select("cluster_id", "lat", "long"), ["cluster_id"], read_table(spark, data_dir, "postcode_areas"))
    return scored.join(areas.select("cluster_id", "postcode"), "cluster_id", "left").groupBy("postcode", "strategy").agg(
        F.count("*").alias("sites"), F.avg("score").alias("avg_score"), F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.min_by("cluster_id", "rank").alias("best_cluster_id"))
