"""Stored business-search API responses to one row per returned business.

Every response is parsed once into a VARIANT; fields are read by path. A response
gives rows only when its status is 200 and its body is a JSON object whose
``businesses`` value is an array; each object element is one business row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.variants import is_object, parse_whole_json, titles

_BUSINESS_FIELDS = [
    ("id", "$.id", "string"),
    ("alias", "$.alias", "string"),
    ("name", "$.name", "string"),
    ("review_count", "$.review_count", "bigint"),
    ("rating", "$.rating", "double"),
    ("price", "$.price", "string"),
    ("distance", "$.distance", "double"),
]


def _parsed(responses: DataFrame) -> DataFrame:
    doc = F.when(F.col("status") == 200, parse_whole_json(F.col("body")))
    return responses.withColumn("_doc", doc).withColumn(
        "_businesses", F.try_variant_get("_doc", "$.businesses", "array<variant>")
    )


SKIP_REASONS = ["status", "null_body", "bad_json", "no_businesses", "empty_businesses"]


def _reason(parsed: DataFrame) -> Column:
    has_object = F.exists("_businesses", is_object)
    return (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.col("body").isNull(), F.lit("null_body"))
        .when(~is_object(F.col("_doc")), F.lit("bad_json"))
        .when(F.col("_businesses").isNull(), F.lit("no_businesses"))
        .when(~F.coalesce(has_object, F.lit(False)), F.lit("empty_businesses"))
    )


def business_rows(responses: DataFrame, distinct_responses: bool = True, observation=None) -> DataFrame:
    """One row per business object in a usable response, with its 0-based position.

    ``distinct_responses`` removes the copies of a response stored twice (alike by
    ``response_id``); it runs after the projection, so the shuffle carries only the
    extracted fields, never the raw bodies. Callers that keep one row per business
    anyway may turn it off and save the shuffle.
    """
    parsed = _parsed(responses)
    if observation is not None:
        # Stored responses skipped per reason, counted during this same pass.
        reason = _reason(parsed)
        parsed = parsed.observe(
            observation, F.count(F.lit(1)).alias("responses"),
            *[F.count(F.when(reason == r, F.lit(1))).alias(r) for r in SKIP_REASONS])
    exploded = parsed.where(F.col("status") == 200).select(
        "response_id", "cluster_id", "probe_seq",
        F.posexplode("_businesses").alias("position", "_b"),
    )
    b = F.col("_b")
    rows = exploded.where(is_object(b)).select(
        "response_id", "cluster_id", "probe_seq", F.col("position").cast("int").alias("position"),
        *[F.try_variant_get(b, path, dtype).alias(name) for name, path, dtype in _BUSINESS_FIELDS],
        F.coalesce(
            titles(F.try_variant_get(b, "$.categories", "array<variant>")),
            F.array().cast("array<string>"),
        ).alias("category_titles"),
        F.try_variant_get(b, "$.coordinates.latitude", "double").alias("latitude"),
        F.try_variant_get(b, "$.coordinates.longitude", "double").alias("longitude"),
    )
    if distinct_responses:
        rows = rows.dropDuplicates(["response_id", "position"])
    return rows


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Every stored response with the reason it yields no business, or null when it does."""
    parsed = _parsed(responses)
    return parsed.withColumn("reason", _reason(parsed)).drop("_doc", "_businesses")


def response_quarantine(responses: DataFrame) -> DataFrame:
    """The responses that yield no business rows, one per response id, with the reason."""
    return (
        response_outcomes(responses)
        .where(F.col("reason").isNotNull())
        .select("response_id", "cluster_id", "probe_seq", "status", "reason")
        .dropDuplicates(["response_id"])
    )


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """The stored rows of the quarantined responses, unchanged, for a separate table."""
    return (
        response_outcomes(responses)
        .where(F.col("reason").isNotNull())
        .drop("reason")
    )


def skip_counts(responses: DataFrame) -> DataFrame:
    """How many distinct responses were skipped for each reason (status, null_body,
    bad_json, no_businesses, empty_businesses)."""
    return (
        response_quarantine(responses)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("responses"))
    )
