"""Category filters and category counts over unified listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def matches_substring(target: str | None, categories: Column | str = "categories") -> Column:
    """Some category element contains ``target`` (exact code points). Null or '' matches all."""
    if target is None or target == "":
        return F.lit(True)
    categories = F.col(categories) if isinstance(categories, str) else categories
    return F.coalesce(F.exists(categories, lambda c: c.contains(F.lit(target))), F.lit(False))


def matches_exact(target: str | None, categories: Column | str = "categories") -> Column:
    """Some category element equals ``target`` exactly. Null or '' matches all."""
    if target is None or target == "":
        return F.lit(True)
    categories = F.col(categories) if isinstance(categories, str) else categories
    return F.coalesce(F.array_contains(categories, F.lit(target)), F.lit(False))


def filter_substring(listings: DataFrame, target: str | None) -> DataFrame:
    """Listings with a category containing ``target``; all listings for null or ''."""
    return listings.where(matches_substring(target))


def filter_exact(listings: DataFrame, target: str | None) -> DataFrame:
    """Listings with exactly the category ``target``; all listings for null or ''."""
    return listings.where(matches_exact(target))


def category_frequency(listings: DataFrame) -> DataFrame:
    """Occurrences of each category text as a list element over all listings."""
    return (
        listings.select(F.explode("categories").alias("category"))
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_categories(frequency: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent categories, ties by category text, ranked 1..n."""
    top = frequency.orderBy(F.desc("n"), F.asc("category")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("category")))
    return top.select(rank.cast("int").alias("rank"), "category", "n")


def category_share(frequency: DataFrame, n: int = 10) -> DataFrame:
    """Each top category's share of the top ``n``, the shown and true counts and the leader."""
    top = top_categories(frequency, n)
    everything = Window.partitionBy()
    total_categories = frequency.select(F.count(F.lit(1))).scalar()
    return top.select("*", total_categories.alias("_total")).select(
        "rank", "category", "n",
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
        F.count(F.lit(1)).over(everything).alias("shown_categories"),
        F.col("_total").alias("total_categories"),
        F.first(F.when(F.col("rank") == 1, F.col("category")), ignorenulls=True).over(everything).alias("most_common"),
        F.first(F.when(F.col("rank") == 1, F.col("n")), ignorenulls=True).over(everything).alias("most_common_n"),
    )


def site_category_mix(listings: DataFrame) -> DataFrame:
    """Per (site, category): listings carrying the category, and their share of the site.

    One scan and one aggregation: each listing emits one marker row for the site total
    and one row per distinct category it carries.
    """
    marker = F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("category"))
    cats = F.transform(
        F.array_distinct(F.filter("categories", lambda c: c.isNotNull())),
        lambda c: F.struct(F.lit(False).alias("total"), c.alias("category")),
    )
    rows = listings.where(F.col("cluster_id").isNotNull()).select(
        "cluster_id",
        F.explode(F.concat(F.array(marker), F.coalesce(cats, F.array().cast("array<struct<total:boolean,category:string>>")))).alias("e"),
    )
    counts = rows.groupBy("cluster_id", F.col("e.total").alias("total"), F.col("e.category").alias("category")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    site_total = F.max(F.when(F.col("total"), F.col("listings"))).over(Window.partitionBy("cluster_id"))
    return counts.withColumn("share", F.col("listings") / site_total).where(~F.col("total")).select(
        "cluster_id", "category", "listings", "share"
    )
