"""The first run for a new city: from its zoning export to new sites and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.config import DEFAULT_K, DEFAULT_RADIUS_M, dataset_path, materialize
from siterank.operators import scoring as S
from siterank.operators.spatial import radius_pairs
from siterank.operators.zoning import ZONING_REQUIRED, drop_unzoned, round4
from siterank.plans.feeds import listings
from siterank.plans.scoring import write_strategy_outputs
from siterank.plans.zoning import clustered_parcels, written_centroids
from siterank.sources.tables import read_zoning_csv


def listings_of_sites(found: DataFrame, sites: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """The listings within the radius of a site, each with the lowest-numbered of those sites as its ``cluster_id``."""
    pairs = radius_pairs(sites, found.drop("cluster_id"), radius_m)
    # One aggregate finds the site and carries what a profile needs.
    own = F.min(F.struct("cluster_id", "review_count", "rating", "price_category", "categories")).alias("own")
    return pairs.groupBy("source", "id").agg(own).select("source", "id", "own.*")


def sites_from_zoning_csv(spark: SparkSession, csv_path: str, data_dir: str, k: int = DEFAULT_K, category: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """New candidate sites from a zoning CSV export, with their scores under every strategy.

    Clusters the zoned parcels of the file, writes them with the site catalog, finds the stored listings around
    each centre and writes one ranked output per strategy. Returns one row per strategy and site; rank and
    score are null where no listing matches the category. A missing file, an empty one or a missing column
    is an error.
    """
    parcels = read_zoning_csv(spark, csv_path)
    missing = [c for c in ZONING_REQUIRED if c not in parcels.columns]
    if missing or parcels.isEmpty():
        raise ValueError(f"{csv_path} " + (f"lacks the columns {missing}" if missing else "has no rows"))
    out_dir = out_dir or dataset_path(spark, "zoning_csv", csv_path)
    centres = materialize(clustered_parcels(written_centroids(drop_unzoned(parcels)), k, out_dir)[1], "centres")
    sites = centres.select(F.col("cluster").alias("cluster_id"), "centre_lat", "centre_long", F.col("weight").alias("parcels"))

    probes = sites.select("cluster_id", round4(F.col("centre_lat")).alias("lat"), round4(F.col("centre_long")).alias("long"))
    members = materialize(listings_of_sites(listings(spark, data_dir), probes), "site_listings")
    scored = materialize(S.score_all_strategies(S.minmax_features(S.site_profiles(members, category))), "site_scores")
    write_strategy_outputs(scored, category, f"{out_dir}/strategies")

    counts = members.groupBy("cluster_id").agg(F.count("*").alias("location_count"))
    every = sites.join(counts, "cluster_id", "left").select(F.explode(F.array(*[F.lit(s) for s in S.STRATEGIES])).alias("strategy"), "*")
    return every.join(scored.select("strategy", "cluster_id", "rank", "score"), ["strategy", "cluster_id"], "left").select(
        "strategy", "cluster_id", "centre_lat", "centre_long", "parcels", F.coalesce("location_count", F.lit(0)).alias("location_count"), "rank", "score")
