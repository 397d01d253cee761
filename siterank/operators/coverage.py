"""Which search requests a feed still has to send, from the responses it already has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siterank.functions.variants import is_object, parse_whole_json


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses that cover result positions: status 200 and an object with an array of businesses and a whole,
    non-negative total. Columns: cluster_id, response_id, requested_at, first, after (exclusive) and total."""
    parsed = responses.where("status = 200").withColumn("_doc", parse_whole_json(F.col("body")))
    total = F.try_variant_get("_doc", "$.total", "variant")
    whole = F.when(F.schema_of_variant(total) == "BIGINT", F.try_variant_get("_doc", "$.total", "bigint"))
    listed = F.try_variant_get("_doc", "$.businesses", "array<variant>").isNotNull()
    return parsed.where(is_object(F.col("_doc")) & listed).select(
        "cluster_id", "response_id", "requested_at", F.col("request_offset").cast("long").alias("first"),
        (F.col("request_offset").cast("long") + F.col("request_limit")).alias("after"), whole.alias("total")).where("total >= 0")


def missing_requests(sites: DataFrame, responses: DataFrame, limit: int = 50) -> DataFrame:
    """The requests, of at most ``limit`` results, that complete every site's results.

    A site's newest usable response says how many results there are. Those that no response covers are
    cut into requests; a site without a usable response starts with one full request.
    """
    usable = usable_responses(responses)
    totals = usable.groupBy("cluster_id").agg(F.max_by("total", F.struct("requested_at", "response_id")).alias("total"))
    wanted = sites.join(totals, "cluster_id", "left").withColumn("total", F.coalesce("total", F.lit(limit)))
    # Responses that start at the same position are one interval, so a much probed site has few.
    covered = usable.groupBy("cluster_id", "first").agg(F.max("after").alias("after")).where("after > first")
    ends = wanted.select("cluster_id", F.col("total").alias("first"), F.col("total").alias("after"))
    earlier = Window.partitionBy("cluster_id").orderBy("first", "after").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.unionByName(ends).withColumn("start", F.greatest(F.coalesce(F.max("after").over(earlier), F.lit(0)), F.lit(0)))
    gaps = gaps.join(wanted, "cluster_id").withColumn("stop", F.least("first", "total")).where("start < stop")
    return gaps.select("cluster_id", "lat", "long", "stop", F.explode(F.expr(f"sequence(start, stop - 1, {limit}L)")).alias("request_offset")).select(
        "cluster_id", "lat", "long", "request_offset", F.least(F.lit(limit), F.col("stop") - F.col("request_offset")).cast("long").alias("request_limit"))
