"""Jobs from raw zoning parcels to clustered parcels and a site catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.config import DEFAULT_K, dataset_path, materialize
from siterank.functions.labels import centre_label
from siterank.operators import clustering as K
from siterank.operators import zoning as Z
from siterank.sources import snapshots as SN
from siterank.sources.catalog import catalog_json
from siterank.sources.tables import read_table, spread, table_path

# Required columns of each raw input the jobs validate.
REQUIRED_COLUMNS = {
    "zoning_parcels": Z.ZONING_REQUIRED,
    "api_responses": ["cluster_id", "probe_seq", "status", "body"],
    "search_pages": ["cluster_id", "probe_seq", "status", "html"],
}

# Largest centre table joined by broadcast; the centres are on the driver, so the size is known.
MAX_BROADCAST_CENTRES = 1_000_000


def table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns and row presence of each raw input, one row per table.

    The tables are opened with the columns their files declare, so a missing column shows.
    """
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in REQUIRED_COLUMNS}
    return Z.table_validation(tables, REQUIRED_COLUMNS)


def require_valid_zoning(spark: SparkSession, data_dir: str) -> None:
    """Stops the zoning job when the zoning table lacks a required column or rows."""
    report = Z.table_validation({"zoning_parcels": spark.read.parquet(table_path(data_dir, "zoning_parcels"))},
                                REQUIRED_COLUMNS).first()
    if not report["valid"]:
        raise ValueError(f"zoning_parcels is invalid: rows={report['row_count']}, missing={report['missing_columns']}")


def drop_unzoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoning parcels that carry a zone code."""
    return Z.drop_unzoned(spread(read_table(spark, data_dir, "zoning_parcels")))


def parcel_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zoning parcel with the planar area-weighted centroid of its geometry."""
    return Z.parcel_centroids(spread(read_table(spark, data_dir, "zoning_parcels"))).select(
        "objectid", "ZONE_CMPLT", "centroid_latitude", "centroid_longitude")


def zoned_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored zoned parcels with centroids."""
    return written_centroids(drop_unzoned(spark, data_dir))


def written_centroids(parcels: DataFrame) -> DataFrame:
    """Parcels with centroids, written: the centroid is the costly step and every later stage
    (cells, k-means passes, labels) reads it again."""
    centroids = Z.parcel_centroids(parcels).select("objectid", "ZONE_CMPLT", "ZONE_SMRY", "centroid_latitude", "centroid_longitude")
    return materialize(centroids, "zoned_centroids")


def centroid_grid_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels per four-decimal centroid cell: the weights of the clustering."""
    return Z.grid_frequency(zoned_centroids(spark, data_dir))


def _cells_and_centres(centroids: DataFrame, k: int):
    cells = materialize(Z.grid_frequency(centroids), "centroid_cells")
    table, centres = K.weighted_kmeans(cells, k)
    return cells, table, centres


def weighted_site_kmeans(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Candidate site centres of a weighted k-means over the centroid cells."""
    return _cells_and_centres(zoned_centroids(spark, data_dir), k)[1]


def cell_majority_cluster(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Every grid cell with its cluster: the nearest centre, ties to the lower number."""
    cells, _, centres = _cells_and_centres(zoned_centroids(spark, data_dir), k)
    return K.nearest_centre(cells, centres, "lat_rounded", "long_rounded").select(
        "lat_rounded", "long_rounded", "frequency", "cluster")


def _labels(table: DataFrame, n_centres: int) -> DataFrame:
    labels = table.select("cluster", centre_label(F.col("centre_lat"), F.col("centre_long")).alias("centroid_coord"))
    return F.broadcast(labels) if n_centres <= MAX_BROADCAST_CENTRES else labels


def site_clustering(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """Raw parcels to clustered parcels and a centre catalog.

    Validates the zoning table, drops unzoned parcels, adds centroids, clusters the centroid
    cells, labels every parcel with the centre nearest its cell, and writes the clustered
    parcels and the catalog (one keyed JSON object, no null cluster) as new time-stamped
    snapshots under ``out_dir``; nothing already there is replaced.
    """
    require_valid_zoning(spark, data_dir)
    out_dir = out_dir or dataset_path(spark, "zoning", data_dir)
    return clustered_parcels(zoned_centroids(spark, data_dir), k, out_dir)[0]


def clustered_parcels(centroids: DataFrame, k: int, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clusters the parcels, writes them and the site catalog; returns the written parcels and the centres."""
    spark = centroids.sparkSession
    cells, table, centres = _cells_and_centres(centroids, k)
    # Each cell is labelled once; a parcel takes the label of its cell.
    cells = K.nearest_centre(cells, centres, "lat_rounded", "long_rounded").join(_labels(table, len(centres)), "cluster")
    parcels = Z.with_cell(centroids.select("objectid", "centroid_latitude", "centroid_longitude"))
    clustered = parcels.join(cells.drop("frequency"), ["lat_rounded", "long_rounded"], "left").select(
        "objectid", "centroid_latitude", "centroid_longitude", "cluster", "centroid_coord")
    stamp = SN.fresh_stamp(spark, f"{out_dir}/clustered_parcels", f"{out_dir}/site_catalog")
    SN.write_snapshot(clustered, f"{out_dir}/clustered_parcels", "parquet", stamp)
    # The catalog is one JSON object of at most k entries, written as one text file.
    catalog_json(table).coalesce(1).write.mode("errorifexists").text(f"{out_dir}/site_catalog/snapshot={stamp}")
    return spark.read.parquet(f"{out_dir}/clustered_parcels/snapshot={stamp}"), table
