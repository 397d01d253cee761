"""Jobs over the site catalog and the per-probe request values."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.config import DEFAULT_K, DEFAULT_RADIUS_M
from siterank.functions.labels import centre_label as label_of, next_saturday_slot as slot_after
from siterank.functions.labels import parse_centre_label, utc_date
from siterank.operators import listings as L
from siterank.plans import feeds
from siterank.plans.scoring import catalog_sites
from siterank.plans.zoning import drop_unzoned
from siterank.sources.tables import read_table

# Results per API probe and the sort order of page probes.
API_PAGE_LIMIT = 50
PAGE_SORT = "distance"


def latest_site_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites of the newest catalog version, with the key order as probe order."""
    return catalog_sites(spark, data_dir)


def centre_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site centre as a '(lat, long)' label, and the label parsed back."""
    sites = catalog_sites(spark, data_dir).withColumn("label", label_of(F.col("lat"), F.col("long")))
    parsed = parse_centre_label(F.col("label"))
    return sites.select("cluster_id", "label", parsed["lat"].alias("lat_parsed"), parsed["long"].alias("long_parsed"))


def next_saturday_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reservation slot for every distinct probe date of the stored API responses."""
    dates = read_table(spark, data_dir, "api_responses").select(utc_date(F.col("requested_at")).alias("probe_date")).distinct()
    return dates.select("probe_date", slot_after(F.col("probe_date")).alias("slot"))


def probe_plan(spark: SparkSession, data_dir: str, run_date: date | None = None, offset: int = 0) -> DataFrame:
    """Two request rows per catalog site, one per feed; nothing is sent."""
    run_date = run_date or datetime.now(timezone.utc).date()
    sites = catalog_sites(spark, data_dir)
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    api = sites.select(
        "cluster_id", F.lit(L.API_SOURCE).alias("feed"), "probe_seq", "lat", "long",
        F.lit(int(DEFAULT_RADIUS_M)).alias("radius_m"), F.lit(API_PAGE_LIMIT).alias("request_limit"),
        F.lit(offset).alias("request_offset"), null_str.alias("date_time"), null_str.alias("sort_by"),
    )
    page = sites.select(
        "cluster_id", F.lit(L.PAGE_SOURCE).alias("feed"), "probe_seq", "lat", "long",
        null_int.alias("radius_m"), null_int.alias("request_limit"), null_int.alias("request_offset"),
        slot_after(F.lit(run_date)).alias("date_time"), F.lit(PAGE_SORT).alias("sort_by"),
    )
    return api.unionByName(page)


def _count_or_skip(frame_of) -> tuple[int, bool]:
    try:
        n = frame_of().count()
    except Exception:
        return 0, True
    return n, n == 0


def source_manifest(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """One row per named source with its row and site counts; a failing source is skipped."""
    try:
        sites = catalog_sites(spark, data_dir).count()
    except Exception:
        sites = 0
    rows = []
    for source, frame_of, clusters in (
        ("zoning", lambda: drop_unzoned(spark, data_dir), k),
        (L.API_SOURCE, lambda: feeds.api_first_probe_dedup(spark, data_dir), sites),
        (L.PAGE_SOURCE, lambda: feeds.page_first_probe_dedup(spark, data_dir), sites),
    ):
        n, skipped = _count_or_skip(frame_of)
        rows.append((source, n, clusters, skipped))
    return spark.createDataFrame(rows, "source string, row_count bigint, n_clusters bigint, skipped boolean")
