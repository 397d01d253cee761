"""Time-stamped snapshots of a table, written so that a half-written one is never read.

Each snapshot is its own folder ``<base>/snapshot=<yyyyMMdd_HHmmss>``, written by one Spark
job. Spark's commit protocol writes ``_SUCCESS`` only after every file is in place, and
readers take the newest folder that has it, so a job stopped mid-write leaves a folder no
reader will pick. A snapshot folder is never overwritten.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

STAMP_FORMAT = "%Y%m%d_%H%M%S"


def new_stamp() -> str:
    """The run start time as a snapshot stamp, in UTC."""
    return datetime.now(timezone.utc).strftime(STAMP_FORMAT)


def fresh_stamp(spark: SparkSession, *bases: str) -> str:
    """A stamp for the current second that no snapshot under ``bases`` uses yet.

    Two runs within one second would share a stamp; the later one waits for the next
    second, so an earlier snapshot is never overwritten.
    """
    while True:
        stamp = new_stamp()
        if not any(path_exists(spark, f"{base}/snapshot={stamp}") for base in bases):
            return stamp
        time.sleep(0.25)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark job finished writing ``folder``."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def complete_stamps(spark: SparkSession, base: str) -> list[str]:
    """Stamps of the snapshots under ``base`` whose write finished, ascending."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    stamps = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            stamps.append(name.split("=", 1)[1])
    return sorted(stamps)


def _nested_to_json(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (ArrayType, MapType, StructType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def _nested_from_json(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[
        F.from_json(F.col(f.name), f.dataType).alias(f.name) if isinstance(f.dataType, (ArrayType, MapType, StructType))
        else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def _escaped(df: DataFrame) -> DataFrame:
    """Texts that start with a backslash get another one, so that none looks like the null marker."""
    return df.select(*[
        F.when(F.startswith(F.col(f.name), F.lit("\\")), F.concat(F.lit("\\"), F.col(f.name))).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields
    ])


def _unescaped(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.when(F.startswith(F.col(f.name), F.lit("\\")), F.substr(F.col(f.name), F.lit(2))).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields
    ])


# CSV options: a null is written as the marker \N (the reader cannot tell an empty quoted
# field from an empty one, so '' and null need different texts), an empty text as "",
# quotes inside text are doubled, line breaks stay inside quotes and nothing is trimmed.
CSV_NULL = "\\N"
CSV_COMMON = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "encoding": "UTF-8",
}
CSV_WRITE = {**CSV_COMMON, "emptyValue": '""'}
CSV_READ = {**CSV_COMMON, "emptyValue": ""}


def write_snapshot(df: DataFrame, base: str, fmt: str, stamp: str | None = None) -> str:
    """Writes ``df`` as a new snapshot in ``fmt`` ('csv', 'json' or 'parquet'); returns its stamp."""
    stamp = stamp or new_stamp()
    folder = f"{base}/snapshot={stamp}"
    writer = (_escaped(_nested_to_json(df)) if fmt == "csv" else df).write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(folder)
    elif fmt == "json":
        writer.option("ignoreNullFields", "false").json(folder)
    elif fmt == "parquet":
        writer.parquet(folder)
    else:
        raise ValueError(f"unknown snapshot format {fmt!r}")
    return stamp


def read_snapshot(spark: SparkSession, base: str, stamp: str, fmt: str, schema: StructType) -> DataFrame:
    """Reads one snapshot back with its declared schema, plus the ``snapshot`` column."""
    folder = f"{base}/snapshot={stamp}"
    if fmt == "csv":
        text_schema = StructType([
            f if not isinstance(f.dataType, (ArrayType, MapType, StructType)) else type(f)(f.name, StringType(), True)
            for f in schema.fields
        ])
        raw = spark.read.schema(text_schema).options(**CSV_READ).csv(folder)
        df = _nested_from_json(_unescaped(raw), schema)
    elif fmt == "json":
        df = spark.read.schema(schema).json(folder)
    elif fmt == "parquet":
        df = spark.read.schema(schema).parquet(folder)
    else:
        raise ValueError(f"unknown snapshot format {fmt!r}")
    return df.withColumn("snapshot", F.lit(stamp))


def read_latest_snapshot(spark: SparkSession, base: str, fmt: str, schema: StructType) -> DataFrame:
    """The newest complete snapshot under ``base``; none is an error."""
    stamps = complete_stamps(spark, base)
    if not stamps:
        raise FileNotFoundError(f"no complete snapshot under {base}")
    return read_snapshot(spark, base, stamps[-1], fmt, schema)


def latest_stamp_rows(rows: DataFrame, stamp_col: str = "snapshot") -> DataFrame:
    """Rows of a table holding several snapshots whose stamp is the greatest present.

    The greatest stamp is one scalar subquery (an aggregate with map-side combine);
    an empty table is an error raised by the caller's check.
    """
    newest = rows.select(F.max(stamp_col)).scalar()
    return rows.where(F.col(stamp_col) == newest)
