"""Site profiles, min-max features and the four capital and risk strategies.

The heavy step is the profile: one aggregation of the listing table by site. Matching and
non-matching listings are counted in the same pass (conditional aggregates), so the site's
business density needs no second scan and no join. Everything after it works on one row per
site, a table bounded by the number of candidate sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siterank.operators.categories import matches_substring

# Profile features and the names of their scaled versions, in output order.
FEATURES = ["total_footfall", "avg_rating", "avg_price", "category_count"]
NORM = {f: f"norm_{f}" for f in FEATURES}

# Strategy weights on the scaled features, each written in the order of its formula:
# F = footfall, R = rating, P = price, C = category count.
STRATEGIES = {
    "Low_Capital_Low_Risk": [(-3.0, "category_count"), (-2.0, "total_footfall"), (-1.0, "avg_price"), (1.0, "avg_rating")],
    "Low_Capital_High_Risk": [(2.0, "total_footfall"), (-2.5, "avg_rating"), (-1.5, "category_count"), (-1.0, "avg_price")],
    "High_Capital_High_Risk": [(3.0, "total_footfall"), (2.5, "avg_rating"), (1.5, "category_count"), (1.0, "avg_price")],
    "High_Capital_Low_Risk": [(2.5, "total_footfall"), (-3.0, "category_count"), (1.5, "avg_rating"), (0.5, "avg_price")],
}

# Categories the dashboard offers.
DASHBOARD_CATEGORIES = [
    "Mexican", "Italian", "Chinese", "Japanese", "Korean", "Indian", "Thai", "Mediterranean",
    "American", "Fast Food", "Pizza", "Burgers", "Seafood", "Barbeque", "Food Trucks", "Cafes",
    "Coffee & Tea", "Desserts", "Bakeries", "Breakfast & Brunch",
]

PROFILE_COLUMNS = ["cluster_id", "category_count", "total_footfall", "avg_rating", "avg_price", "business_density"]
MINMAX_COLUMNS = PROFILE_COLUMNS + [NORM[f] for f in FEATURES]
SCORED_COLUMNS = ["strategy", "rank"] + MINMAX_COLUMNS + ["score"]


def check_strategy(strategy: str) -> str:
    """The strategy name itself, or ValueError when it is not one of the four."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {sorted(STRATEGIES)}")
    return strategy


def strategy_name(capital: str, risk: str) -> str:
    """'Low'/'High' capital and risk to the stored strategy name."""
    for value in (capital, risk):
        if value not in ("Low", "High"):
            raise ValueError(f"capital and risk are 'Low' or 'High', not {value!r}")
    return check_strategy(f"{capital}_Capital_{risk}_Risk")


def _profile_aggregates(match: Column) -> list[Column]:
    return [
        F.count(F.when(match, F.lit(1))).alias("category_count"),
        F.coalesce(F.sum(F.when(match, F.col("review_count"))), F.lit(0)).cast("bigint").alias("total_footfall"),
        F.avg(F.when(match, F.col("rating"))).alias("avg_rating"),
        F.avg(F.when(match, F.col("price_category"))).alias("avg_price"),
        F.count(F.lit(1)).alias("business_density"),
    ]


def site_profiles(listings: DataFrame, category: str | None) -> DataFrame:
    """One row per site with at least one listing matching ``category`` (substring rule)."""
    match = matches_substring(category)
    return (
        listings.where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(*_profile_aggregates(match))
        .where(F.col("category_count") > 0)
        .select(*PROFILE_COLUMNS)
    )


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def minmax_features(profiles: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Adds ``norm_*`` for the four features: (x - min) / (max - min), 0 for a constant.

    Without ``by`` the bounds are one scalar subquery over all profile rows (Spark runs it
    once and reuses the profile's shuffle); with ``by`` they are window aggregates per group.
    """
    if by:
        w = Window.partitionBy(*by)
        cols = [_scaled(F.col(f), F.min(f).over(w), F.max(f).over(w)).alias(NORM[f]) for f in FEATURES]
        return profiles.select("*", *cols)
    bounds = profiles.select(
        F.struct(*[agg(f).alias(f"{name}_{f}") for f in FEATURES for name, agg in (("lo", F.min), ("hi", F.max))])
    ).scalar()
    # The subquery is referenced once, as a column, so the plan holds a single copy of it.
    with_bounds = profiles.select("*", bounds.alias("_b"))
    cols = [_scaled(F.col(f), F.col(f"_b.lo_{f}"), F.col(f"_b.hi_{f}")).alias(NORM[f]) for f in FEATURES]
    return with_bounds.select(*profiles.columns, *cols)


def strategy_score(strategy: str) -> Column:
    """The weighted sum of the scaled features for one strategy; null if any is null."""
    expr = None
    for weight, feature in STRATEGIES[check_strategy(strategy)]:
        term = F.lit(weight) * F.col(NORM[feature])
        expr = term if expr is None else expr + term
    return expr


def score_strategy(features: DataFrame, strategy: str) -> DataFrame:
    """(cluster_id, score) of every scaled profile under one strategy."""
    return features.select("cluster_id", strategy_score(strategy).alias("score"))


def score_all_strategies(features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Four rows per site, one per strategy, ranked within (``by``, strategy).

    The strategies are generated per row by an explode of four scored structs, so no
    join with a weights table is needed.
    """
    by = by or []
    scored = F.array(*[
        F.struct(F.lit(name).alias("strategy"), strategy_score(name).alias("score")) for name in STRATEGIES
    ])
    rows = features.select("*", F.explode(scored).alias("_s")).select("*", "_s.strategy", "_s.score").drop("_s")
    rank = F.row_number().over(
        Window.partitionBy(*by, "strategy").orderBy(F.desc_nulls_last("score"), F.asc("cluster_id"))
    )
    return rows.withColumn("rank", rank.cast("int")).select(*by, *SCORED_COLUMNS)


def ranked_sites(scored: DataFrame, strategy: str, k: int | None = None) -> DataFrame:
    """Scored sites of one strategy in rank order; with ``k``, only ranks 1..k."""
    out = scored.where(F.col("strategy") == F.lit(check_strategy(strategy)))
    if k is not None:
        out = out.where(F.col("rank") <= k)
    return out.select("rank", "cluster_id", "score")


def category_sweep(listings: DataFrame, categories: list[str] = DASHBOARD_CATEGORIES, top: int = 6) -> DataFrame:
    """Top sites per (category, strategy) for many categories in one job.

    Each listing emits one row per category it matches, plus one marker row that counts it
    in its site's density. One aggregation by (site, category) builds every category's
    profile; scaling and ranking then use windows per category over those small rows.
    """
    cats = F.array(*[F.lit(c) for c in categories])
    matched = F.filter(cats, lambda t: F.coalesce(F.exists("categories", lambda x: x.contains(t)), F.lit(False)))
    rows = listings.where(F.col("cluster_id").isNotNull()).select(
        "cluster_id", "review_count", "rating", "price_category",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), matched)).alias("category"),
    )
    agg = rows.groupBy("cluster_id", "category").agg(*_profile_aggregates(F.lit(True)))
    density = F.max(F.when(F.col("category").isNull(), F.col("business_density"))).over(Window.partitionBy("cluster_id"))
    profiles = agg.withColumn("business_density", density).where(F.col("category").isNotNull())
    scored = score_all_strategies(minmax_features(profiles, by=["category"]), by=["category"])
    return scored.where(F.col("rank") <= top).select("category", "strategy", "rank", "cluster_id", "score")
