"""Zoning parcels: zone filter, centroid grid cells and the table checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.geometry import with_centroid

# Columns the zoning job reads; a zoning table without them, or without rows, is invalid.
ZONING_REQUIRED = ["the_geom", "ZONE_CMPLT", "SHAPE_Len", "SHAPE_Area"]


def drop_unzoned(parcels: DataFrame) -> DataFrame:
    """Parcels whose ZONE_CMPLT is neither null nor ''; padded or lower-case codes stay."""
    return parcels.where(F.col("ZONE_CMPLT").isNotNull() & (F.col("ZONE_CMPLT") != ""))


def parcel_centroids(parcels: DataFrame) -> DataFrame:
    """Every parcel with centroid_latitude and centroid_longitude of its geometry."""
    return with_centroid(parcels, "the_geom")


def round4(col: Column) -> Column:
    """Half-to-even rounding at four decimals: rint(x * 10^4) / 10^4."""
    return F.rint(col * F.lit(1e4)) / F.lit(1e4)


def with_cell(parcels: DataFrame, lat_col: str = "centroid_latitude", long_col: str = "centroid_longitude") -> DataFrame:
    """Adds the four-decimal grid cell (lat_rounded, long_rounded) of each centroid."""
    return parcels.withColumn("lat_rounded", round4(F.col(lat_col))).withColumn("long_rounded", round4(F.col(long_col)))


def grid_frequency(centroids: DataFrame) -> DataFrame:
    """Parcels per four-decimal centroid cell; parcels without a centroid are left out."""
    return (
        with_cell(centroids.where(F.col("centroid_latitude").isNotNull() & F.col("centroid_longitude").isNotNull()))
        .groupBy("lat_rounded", "long_rounded")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def table_validation(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """One report row per table: row count, required columns missing, and validity.

    Each count is an aggregate over its own table; the per-table rows are stacked by a union.
    """
    reports = None
    for name, df in tables.items():
        missing = sorted(c for c in required.get(name, []) if c not in df.columns)
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
            ((F.col("row_count") > 0) & F.lit(not missing)).alias("valid"),
        )
        reports = row if reports is None else reports.unionByName(row)
    return reports
