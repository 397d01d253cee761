"""Session helpers and shared defaults."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

# Sphere radius used for every haversine distance, in metres (mean Earth radius).
EARTH_RADIUS_M = 6_371_008.8

# Default number of candidate sites for the weighted k-means.
DEFAULT_K = 1000

# Default search radius of a probe around a site centre, in metres.
DEFAULT_RADIUS_M = 1000.0


def build_session(master: str = "local[*]", app_name: str = "siterank", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, ANSI, AQE and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and job outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own, which is then registered as the
    checkpoint folder; a cluster session without it is a configuration error, because a
    machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    configured = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return _parent_of_checkpoint(current, configured)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running siterank jobs")
    folder = tempfile.mkdtemp(prefix="siterank-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _parent_of_checkpoint(current: str, configured: str | None) -> str:
    if configured:
        return configured
    # setCheckpointDir adds a random sub-folder; the shared folder is its parent.
    return str(Path(current.replace("file:", "")).parent) if current.startswith(("file:", "/")) else current.rsplit("/", 1)[0]


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return os.path.join(work_dir(spark), *parts)


def dataset_path(spark: SparkSession, kind: str, data_dir: str) -> str:
    """The work folder of one kind of output for one input folder, so that outputs of
    different input folders never mix."""
    import hashlib

    # A URI names the same folder from everywhere; only a plain path depends on where we are.
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return output_path(spark, kind, hashlib.sha1(place.encode()).hexdigest()[:12])


def materialize(df, name: str):
    """Writes ``df`` as a Parquet table in the shared work folder and reads it back.

    Cuts the lineage of an expensive intermediate that several later jobs read, so a lost
    executor recomputes from the written table, not from the raw input. Each call writes a
    new folder, so concurrent runs never share one.
    """
    import uuid

    spark = df.sparkSession
    path = output_path(spark, "materialized", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
