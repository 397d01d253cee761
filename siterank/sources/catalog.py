"""The site catalog: one JSON object from cluster id text to a centre, per written version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CENTRES = "map<string, struct<latitude: double, longitude: double>>"


def latest_site_catalog(catalog: DataFrame) -> DataFrame:
    """Sites of the newest catalog version (greatest written_at, then version).

    The key order of the JSON object is the probe order, so ``probe_seq`` is the
    0-based position of the key in the text, not the numeric order of the ids.
    """
    # One aggregate (combined per partition) picks the newest version's text.
    latest = catalog.agg(F.max_by("catalog_json", F.struct("written_at", "version")).alias("catalog_json"))
    entries = latest.select(F.posexplode(F.from_json("catalog_json", _CENTRES)).alias("probe_seq", "key", "centre"))
    return entries.select(
        F.col("key").cast("int").alias("cluster_id"),
        F.col("centre.latitude").alias("lat"),
        F.col("centre.longitude").alias("long"),
        F.col("probe_seq").cast("bigint").alias("probe_seq"),
    )


def catalog_json(centres: DataFrame, id_col: str = "cluster", lat_col: str = "centre_lat",
                 long_col: str = "centre_long") -> DataFrame:
    """One row holding the keyed JSON object of all centres, ids in ascending order.

    The object has one entry per centre, so it is bounded by the number of clusters k.
    """
    entry = F.struct(
        F.col(id_col).alias("id"),
        F.col(id_col).cast("string").alias("key"),
        F.struct((F.rint(F.col(lat_col) * 1e4) / 1e4).alias("latitude"),
                 (F.rint(F.col(long_col) * 1e4) / 1e4).alias("longitude")).alias("centre"),
    )
    ordered = F.array_sort(F.collect_list(entry))
    return centres.where(F.col(id_col).isNotNull() & (F.col(id_col) != -1)).agg(
        F.to_json(F.map_from_entries(F.transform(ordered, lambda e: F.struct(e["key"], e["centre"])))).alias("catalog_json")
    )
