"""Stream stored feed rows into first-probe listing tables, restartable after a stop.

The stream keeps, per listing id, the row with the smallest probe key in Spark's state
store (a streaming aggregation of ``min`` over a struct that starts with the key). Each
micro-batch emits the ids whose best row changed, and ``foreachBatch`` writes them into
a new folder of an update log for every attempt of the batch.
The listing table is the minimum per id over the log, so a late row from an earlier probe
replaces the older choice, and a replayed or repeated row changes nothing. Progress
(source offsets and state) lives in the checkpoint folder, so a restart neither loses
nor doubles rows.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siterank.config import output_path
from siterank.operators import listings as L
from siterank.schemas import API_RESPONSES, SEARCH_PAGES
from siterank.sources import api_feed, page_feed


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a folder where files arrive, or over one stored file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single file is streamed through a pattern that matches only it.
    return reader.option("basePath", os.path.dirname(path)).parquet(path + "*")


# Version of the folder layout (checkpoint plus update log); part of the folder name.
_LAYOUT = "update-log-2"


def _stream_folder(spark: SparkSession, name: str, source: str) -> str:
    tag = hashlib.sha1(f"{source}|{_LAYOUT}".encode()).hexdigest()[:12]
    return output_path(spark, "streams", f"{name}-{tag}")


def first_probe_stream(rows: DataFrame, keys: list[str], order: list[str], columns: list[str], folder: str):
    """Starts the streaming query that logs, per key, the row with the smallest ``order``."""
    carried = [c for c in columns if c not in order and c not in keys]
    best = rows.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in order + carried])).alias("_w"))
    log_dir = f"{folder}/log"

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        # Every attempt of a batch gets its own folder: a batch replayed after a restart adds
        # the same rows again, which the minimum per key ignores, and nothing is replaced.
        batch.write.mode("errorifexists").parquet(f"{log_dir}/batch={epoch_id}-{uuid.uuid4().hex}")

    return (
        best.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_first_probe_table(spark: SparkSession, folder: str, keys: list[str], order: list[str],
                           columns: list[str]) -> DataFrame:
    """The listing table: the smallest logged row per key over all batches."""
    carried = [c for c in columns if c not in order and c not in keys]
    log = spark.read.parquet(f"{folder}/log")
    best = log.groupBy(*keys).agg(F.min("_w").alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + carried]).select(*columns)


def _run(spark: SparkSession, name: str, source: str, rows: DataFrame, keys, order, columns) -> DataFrame:
    folder = _stream_folder(spark, name, source)
    query = first_probe_stream(rows, keys, order, columns, folder)
    query.awaitTermination()
    return read_first_probe_table(spark, folder, keys, order, columns)


def api_stream_listings(spark: SparkSession, responses_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """First-probe API listings from stored responses read as a stream."""
    stream = read_stream(spark, responses_path, API_RESPONSES, max_files_per_trigger)
    rows = L.normalize_api(api_feed.business_rows(stream, distinct_responses=False))
    order = ["probe_seq", "position", "response_id"]
    table = _run(spark, "api_listings", responses_path, rows, ["id"], order, L.API_DEDUP_COLUMNS + ["response_id"])
    return table.select(*L.API_DEDUP_COLUMNS)


def page_stream_listings(spark: SparkSession, pages_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """First-probe page listings from stored search pages read as a stream."""
    stream = read_stream(spark, pages_path, SEARCH_PAGES, max_files_per_trigger)
    rows = L.normalize_page(page_feed.restaurant_items(stream))
    order = ["probe_seq", "script_ordinal", "position", "page_id"]
    table = _run(spark, "page_listings", pages_path, rows, ["id"], order, L.PAGE_DEDUP_COLUMNS + ["page_id"])
    return table.select(*L.PAGE_DEDUP_COLUMNS)
