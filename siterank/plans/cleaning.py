"""Jobs of the generic table cleaner over the permit and zoning tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.config import dataset_path, materialize
from siterank.operators import cleaning as CL
from siterank.operators.asof import asof_backward
from siterank.operators.zoning import round4
from siterank.plans.zoning import zoned_centroids
from siterank.sources import snapshots as SN
from siterank.sources.tables import read_table


def _permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "permits")


def clean_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits without fully repeated rows."""
    return CL.clean_distinct(_permits(spark, data_dir))


def clean_completeness_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permit rows with at least 80 percent of their columns filled."""
    return CL.clean_completeness(_permits(spark, data_dir))


def clean_fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits with missing text replaced by 'unknown'."""
    return CL.clean_fill_text(_permits(spark, data_dir))


def clean_fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits with missing numbers replaced by their column's exact median."""
    return CL.clean_fill_median(_permits(spark, data_dir))


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permits with standardized column names."""
    return CL.clean_column_names(_permits(spark, data_dir))


def clean_infer_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric type inferred for each permit text column; ``permits_with_numeric_types`` is written."""
    permits = _permits(spark, data_dir)
    types = CL.infer_numeric_types(permits)
    _write_converted(spark, data_dir, "permits_with_numeric_types", CL.apply_types(permits, types))
    return spark.createDataFrame(types, "column_name string, inferred_type string")


def clean_infer_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each permit text column holds only true and false words; ``permits_with_booleans`` is written."""
    permits = _permits(spark, data_dir)
    flags = CL.infer_boolean_columns(permits)
    _write_converted(spark, data_dir, "permits_with_booleans", CL.apply_booleans(permits, flags))
    return spark.createDataFrame(flags, "column_name string, is_boolean boolean")


def _write_converted(spark: SparkSession, data_dir: str, name: str, permits: DataFrame) -> None:
    base = dataset_path(spark, name, data_dir)
    SN.write_snapshot(permits, base, "parquet", SN.fresh_stamp(spark, base))


def converted_permits(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The permits as last converted: ``permits_with_numeric_types`` or ``permits_with_booleans``."""
    base = dataset_path(spark, name, data_dir)
    stamps = SN.complete_stamps(spark, base)
    if not stamps:
        raise FileNotFoundError(f"no {name} for {data_dir}")
    return spark.read.parquet(f"{base}/snapshot={stamps[-1]}")


def clean_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaner over permits, read back from a written table."""
    return materialize(CL.clean_table(_permits(spark, data_dir)), "clean_permits")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoning parcels and permits stacked by column name."""
    return CL.union_sources([read_table(spark, data_dir, "zoning_parcels"), _permits(spark, data_dir)])


def permit_zoning_cleaning(spark: SparkSession, data_dir: str, tolerance: float = 0.001) -> DataFrame:
    """Cleans zoning points and permits, then attaches to each permit the zone at or just
    south of it on the same longitude.

    The zoning side is the zoned parcels at their centroid rounded to four decimals, under
    the names latitude and longitude. Columns both sides carry get _x (permit) and _y
    (zoning) suffixes; the matched zone latitude is zone_latitude. A missing position is not
    filled, so a permit without one has no zone.
    """
    points = zoned_centroids(spark, data_dir).select(
        "objectid", "ZONE_CMPLT", "ZONE_SMRY",
        round4(F.col("centroid_latitude")).alias("latitude"),
        round4(F.col("centroid_longitude")).alias("longitude"),
    )
    def merge(zoning: DataFrame, permits: DataFrame) -> DataFrame:
        zoning = zoning.withColumnRenamed("latitude", "zone_latitude")
        permits, zoning = CL.with_suffixes(materialize(permits, "clean_permits"), zoning, keep={"longitude", "zone_latitude"})
        return asof_backward(permits, zoning, tolerance, lat="latitude", lon="longitude",
                             right_lat="zone_latitude", right_lon="longitude", right_order="objectid")

    return CL.clean_sources({"zoning": points, "permits": _permits(spark, data_dir)}, merge, unfilled=("latitude", "longitude"))
