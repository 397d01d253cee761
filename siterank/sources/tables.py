"""Read the stored input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from siterank.schemas import RAW_TABLES, ZONING_PARCELS

# Texts a parcel export uses for a missing value. An empty field, quoted or not, is read as
# null too (CSV cannot tell '' from a missing value); NaN stays NaN in number columns.
CSV_NULL_MARKERS = ("NA", "null", "NULL", "None")


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of a stored table in a folder of tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table as Parquet, read with its declared schema (never inferred)."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spreads a scan over all cores when it has fewer partitions than cores.

    Used before CPU-heavy per-row parsing (WKT, JSON, HTML). A large table already has
    many more splits than cores and passes through untouched; a small one stored as a
    single row group would otherwise be parsed by one task.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan's own splits.
        return df
    return df.repartition(cores) if partitions < cores else df


def read_zoning_csv(spark: SparkSession, path: str, null_markers: tuple[str, ...] = CSV_NULL_MARKERS) -> DataFrame:
    """A headed CSV export of zoning parcels, columns cast by name to their declared types.

    Quoted fields may hold doubled quotes and line breaks. Every column is read as text and
    the known columns are cast afterwards, so a column order change or an extra column does
    not break the read; missing-value markers become null. A missing file is an error.
    """
    raw = spark.read.options(header="true", escape='"', multiLine="true", inferSchema="false").csv(path)
    cols = []
    for name in raw.columns:
        value = F.when(~F.col(f"`{name}`").isin(list(null_markers)), F.col(f"`{name}`"))
        if name in ZONING_PARCELS.fieldNames():
            cols.append(value.try_cast(ZONING_PARCELS[name].dataType).alias(name))
        else:
            cols.append(value.alias(name))
    return raw.select(*cols)
