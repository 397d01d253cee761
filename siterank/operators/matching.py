"""Find listings that are one business under slightly different names or positions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siterank.config import materialize
from siterank.operators.spatial import radius_pairs

# How far apart two listings of one business may lie, in metres.
SAME_PLACE_M = 100.0


@F.pandas_udf(StringType())
def _composed_lower(names: pd.Series) -> pd.Series:
    """Lower case in Unicode form NFC, for which Spark has no function."""
    return names.map(lambda x: unicodedata.normalize("NFC", unicodedata.normalize("NFC", x).lower()), na_action="ignore")


def name_key(name: Column) -> Column:
    """The letters, combining marks and digits of a name, in lower case; accents count."""
    return F.regexp_replace(_composed_lower(name), r"[^\p{L}\p{M}\p{Nd}]", "")


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest node (``group``) that each linked ``node`` is connected with, from links ``a`` and ``b``.

    Every pass links each node's larger neighbours, and then its smaller ones, to the smallest of them, until
    all links of a group lead to its smallest node. Nodes may be of any type that sorts.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        # The larger neighbours of each node, led to the smallest.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = materialize(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20, 0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
        state = seen


def same_business_groups(listings: DataFrame, distance_m: float = SAME_PLACE_M, first_source: str = "yelp") -> DataFrame:
    """Each listing with the id of the one to keep of its business and the number of its listings.

    Listings are linked when their name keys are equal and not empty and they lie within ``distance_m``; a
    business is what links connect. Kept is a listing of ``first_source`` before others, then the smallest id.
    """
    # Nodes sort as the kept listing is chosen: the source, then the id, null last.
    node = F.concat(F.when(F.col("source") == first_source, "0").otherwise("1"), F.when(F.col("id").isNull(), "1").otherwise("0"), F.coalesce("id", F.lit("")))
    rows = materialize(listings.select("id", "source", "lat", "long", name_key(F.col("name")).alias("key"), node.alias("node")), "name_keys")
    named = rows.where("key != '' and lat is not null and long is not null")
    # Listings at one point are linked to the first of them, which alone is compared with other points.
    points = named.groupBy("key", "lat", "long").agg(F.min("node").alias("point"))
    points = materialize(points, "named_points")
    together = named.join(points, ["key", "lat", "long"]).select(F.col("node").alias("a"), F.col("point").alias("b"))
    shared = points.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    others = points.join(shared, "key")
    near = radius_pairs(others.select(F.col("point").alias("b"), "lat", "long", "key"), others.withColumnRenamed("point", "a"), distance_m,
                        site_cols=("b", "lat", "long"), same="key").where("a > b").select("a", "b")
    groups = connected_groups(together.unionByName(near))
    found = rows.select("id", "source", "node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    sizes = found.groupBy("group").agg(F.count("*").alias("group_size"))
    kept = F.when(F.substring("group", 2, 1) == "0", F.expr("substring(group, 3)"))
    return found.join(sizes, "group").select("id", "source", kept.alias("kept_id"), "group_size")
