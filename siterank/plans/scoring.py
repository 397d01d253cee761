"""Jobs that profile, score and rank sites, and the dashboard reports built on them."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.config import dataset_path
from siterank.functions.labels import strategy_display, strategy_from_display
from siterank.operators import categories as C
from siterank.operators import reports as R
from siterank.operators import scoring as S
from siterank.plans.feeds import listings
from siterank.sources.catalog import latest_site_catalog
from siterank.sources import snapshots as SN
from siterank.sources.tables import read_table

DEFAULT_CATEGORY = "Mexican"
DEFAULT_STRATEGY = "Low_Capital_Low_Risk"

# Columns of a stored strategy output.
_STORED_SCHEMA = (
    "strategy string, rank int, cluster_id int, category_count bigint, total_footfall bigint, avg_rating double, "
    "avg_price double, business_density bigint, norm_total_footfall double, norm_avg_rating double, "
    "norm_avg_price double, norm_category_count double, score double, category string"
)


def catalog_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites of the newest stored catalog version."""
    return latest_site_catalog(read_table(spark, data_dir, "site_catalog"))


def site_profiles(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """Competition, demand, rating and price profile of each site for a category."""
    return S.site_profiles(listings(spark, data_dir), category)


def minmax_features(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """The profiles with the four features scaled to 0..1 over the profiled sites."""
    return S.minmax_features(site_profiles(spark, data_dir, category))


def _score(strategy: str):
    def job(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
        return S.score_strategy(minmax_features(spark, data_dir, category), strategy)
    job.__doc__ = f"Score of every profiled site under {strategy}."
    job.__name__ = f"score_{strategy.lower()}"
    return job


score_low_capital_low_risk = _score("Low_Capital_Low_Risk")
score_low_capital_high_risk = _score("Low_Capital_High_Risk")
score_high_capital_high_risk = _score("High_Capital_High_Risk")
score_high_capital_low_risk = _score("High_Capital_Low_Risk")


def scored_sites(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """Every profiled site under all four strategies, ranked (no output written)."""
    return S.score_all_strategies(minmax_features(spark, data_dir, category))


def strategy_outputs_dir(spark: SparkSession, data_dir: str) -> str:
    """The work folder of one input folder's stored strategy outputs."""
    return dataset_path(spark, "strategies", data_dir)


def _category_dir(out_dir: str, category: str | None) -> str:
    """The folder of a category's outputs; that of all restaurants is for no category."""
    return f"{out_dir}/category={quote(category, safe='')}" if category else f"{out_dir}/all_categories"


def write_strategy_outputs(scored: DataFrame, category: str | None, out_dir: str) -> str:
    """Writes one output per (category, strategy) as a new version of the category.

    Each run adds a version folder, partitioned by strategy, and never touches earlier
    versions or other categories; readers take the newest complete version, so a rewrite
    replaces exactly the outputs of the pairs it wrote. Returns the version stamp.
    """
    base = _category_dir(out_dir, category)
    stamp = SN.fresh_stamp(scored.sparkSession, base)
    (
        scored.withColumn("category", F.lit(category).cast("string"))
        .write.mode("errorifexists")
        .partitionBy("strategy")
        .parquet(f"{base}/snapshot={stamp}")
    )
    return stamp


def site_strategy_scoring(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY,
                          out_dir: str | None = None) -> DataFrame:
    """Scores and ranks all sites under the four strategies and writes one output per pair."""
    out_dir = out_dir or strategy_outputs_dir(spark, data_dir)
    write_strategy_outputs(scored_sites(spark, data_dir, category), category, out_dir)
    return read_strategy_outputs(spark, out_dir, category).select(*S.SCORED_COLUMNS)


def read_strategy_outputs(spark: SparkSession, out_dir: str, category: str | None, strategy: str | None = None) -> DataFrame:
    """The newest complete stored outputs of one category (and strategy); no other category
    is read, and the strategy filter prunes the other strategies' folders."""
    base = _category_dir(out_dir, category)
    stamps = SN.complete_stamps(spark, base)
    if not stamps:
        return spark.createDataFrame([], _STORED_SCHEMA)
    folder = f"{base}/snapshot={stamps[-1]}"
    # A category without a match left no file to take a schema from.
    df = spark.read.schema(_STORED_SCHEMA).option("basePath", folder).parquet(folder)
    if strategy is not None:
        df = df.where(F.col("strategy") == strategy)
    return df


def strategy_output_scan(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY,
                         capital: str = "Low", risk: str = "Low", out_dir: str | None = None) -> DataFrame:
    """The stored ranked output for one category and capital/risk choice.

    The outputs are produced first if this category of this input folder was never scored.
    """
    strategy = S.strategy_name(capital, risk)
    out_dir = out_dir or strategy_outputs_dir(spark, data_dir)
    if not SN.complete_stamps(spark, _category_dir(out_dir, category)):
        site_strategy_scoring(spark, data_dir, category, out_dir)
    return read_strategy_outputs(spark, out_dir, category, strategy).select(
        "strategy", "rank", "cluster_id", "score", "category_count", "total_footfall",
        "avg_rating", "avg_price", "business_density",
    )


def ranked_sites(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY,
                 strategy: str = DEFAULT_STRATEGY) -> DataFrame:
    """All scored sites of one strategy in rank order."""
    S.check_strategy(strategy)
    return S.ranked_sites(scored_sites(spark, data_dir, category), strategy)


def top_k_sites(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY,
                strategy: str = DEFAULT_STRATEGY, k: int = 6) -> DataFrame:
    """The k best sites of one strategy."""
    S.check_strategy(strategy)
    return S.ranked_sites(scored_sites(spark, data_dir, category), strategy, k)


def dashboard_top_sites(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY,
                        strategy: str = DEFAULT_STRATEGY, n: int = 6) -> DataFrame:
    """The dashboard table of the n best sites."""
    S.check_strategy(strategy)
    all_listings = listings(spark, data_dir)
    scored = S.score_all_strategies(S.minmax_features(S.site_profiles(all_listings, category)))
    return R.dashboard_top_sites(scored, strategy, all_listings, catalog_sites(spark, data_dir), n)


def top_sites_summary(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY,
                      strategy: str = DEFAULT_STRATEGY) -> DataFrame:
    """The dashboard metrics over the six best sites."""
    return R.top_sites_summary(dashboard_top_sites(spark, data_dir, category, strategy))


def heat_points(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY,
                strategy: str = DEFAULT_STRATEGY) -> DataFrame:
    """One map point per scored site."""
    S.check_strategy(strategy)
    return R.heat_points(scored_sites(spark, data_dir, category), strategy, catalog_sites(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY,
                    strategy: str = DEFAULT_STRATEGY, bins: int = 30) -> DataFrame:
    """Score distribution in equal-width bins."""
    return R.score_histogram(ranked_sites(spark, data_dir, category, strategy), bins)


def score_box_stats(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY,
                    strategy: str = DEFAULT_STRATEGY) -> DataFrame:
    """Box-plot statistics of the scores."""
    return R.score_box_stats(ranked_sites(spark, data_dir, category, strategy))


def category_filter_substring(spark: SparkSession, data_dir: str, target: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """Listings having a category that contains the target text."""
    return C.filter_substring(listings(spark, data_dir), target)


def category_filter_exact(spark: SparkSession, data_dir: str, target: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """Listings having exactly the target category."""
    return C.filter_exact(listings(spark, data_dir), target)


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each category over all listings."""
    return C.category_frequency(listings(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent categories."""
    return C.top_categories(category_frequency(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category pie with its shown and true category counts."""
    return C.category_share(category_frequency(spark, data_dir))


def site_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, listings and share of each category."""
    return C.site_category_mix(listings(spark, data_dir))


def category_sweep_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top six sites per dashboard category and strategy, in one job."""
    return S.category_sweep(listings(spark, data_dir))


def strategy_label(spark: SparkSession, data_dir: str, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """Stored strategy names with their display names, both ways."""
    names = scored_sites(spark, data_dir, category).select("strategy").distinct()
    return names.select(
        "strategy",
        strategy_display(F.col("strategy")).alias("display"),
        strategy_from_display(strategy_display(F.col("strategy"))).alias("back"),
    )
