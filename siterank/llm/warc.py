"""Write web pages as WARC archives with an index, and read records back by byte range.

Every record is a gzip member of its own, so its offset and length in the archive are enough to
read it. Reading starts from the index: the ranges of the selected records are sorted, ranges that
lie close together are joined into one read, and the records are cut out of what was read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from siterank.llm.scratch import Scratch
from siterank.sources.tables import spread, table_path

# Ranges with less than GAP bytes between them are read together, up to READ bytes at once.
GAP, READ = 1 << 16, 1 << 23
# Bytes of an archive that one task reads.
TASK = 1 << 27

INDEX = "page_id long, url string, digest string, record_type string, refers_to long, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path of a folder that all executors share, as Spark names it."""
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def sha1_base32(payload: bytes) -> str:
    """A payload digest as WARC headers hold it, without its algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: tuple[int | None, str | None] | None) -> bytes:
    """One WARC record: a response, or a revisit that holds the HTTP header alone and names the page it repeats.

    Every record has an id of its own, also if rows repeat; the fields Page-ID and Refers-To-Page-ID hold the ids of the pages.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body), "Page-ID": page_id,
    }
    if refers_to:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To-Target-URI": refers_to[1], "Refers-To-Page-ID": refers_to[0]}
    lines = [f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A") for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORDS`` from one record; a revisit's payload is null."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name]) if name in fields else None
    original = fields["WARC-Type"] == "response"
    return {
        "page_id": number("Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]), "payload": payload if original else None,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes one record per page to archives in ``folder`` and returns their index, ``INDEX``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty payload. Among pages
    with equal payloads that with the largest page_id is stored whole, as a response; the others
    revisit it. Rows that repeat that page_id are responses too. The returned index is lazy: save
    it before use, since computing it writes the archives.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html)).alias("_sha1"))
    newest = pages.select("page_id", "url", F.unhex(F.sha1(html)).alias("_sha1")).groupBy("_sha1").agg(F.max(F.struct("page_id", "url")).alias("_newest"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, path = open_folder(folder)
        # Each attempt writes a file of its own; the index names the one that finished.
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        store.create_dir(path)
        offset = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, text, newest in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    payload, newest_id = text.encode(), newest["page_id"]
                    original = page_id == newest_id
                    digest = sha1_base32(payload)
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    data = packer.compress(record(page_id, url, payload, digest, None if original else (newest_id, newest["url"]))) + packer.flush()
                    out.write(data)
                    rows.append((page_id, url, digest, "response" if original else "revisit", None if original else newest_id, name, offset, len(data)))
                    offset += len(data)
                yield _batch(INDEX, rows)

    return spread(keyed).join(newest, "_sha1").select("page_id", "url", "html", "_newest").mapInArrow(write, INDEX)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of an index name, as ``RECORDS``.

    The selected ranges are dealt to tasks by the bytes of the archives, and read in order.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK))
    # Neighbouring records stay together, in parts small enough to be dealt evenly.
    part = F.floor(F.col("offset") / min(TASK, max(size // (4 * tasks), GAP)))
    by_place = index.select("file", "offset", "length").repartition(tasks, "file", part).sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for file, ranges in coalesced(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            start, end = ranges[0][0], sum(ranges[-1])
            with store.open_input_file(f"{path}/{file}") as archive:
                data = archive.read_at(end - start, start)
            rows = (parse_record(zlib.decompress(data[at - start : at - start + size], 31)) for at, size in ranges)
            yield _batch(RECORDS, [tuple(row.values()) for row in rows])

    return by_place.mapInArrow(read, RECORDS)


def coalesced(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Joins sorted (file, offset, length) ranges that lie close together into single reads."""
    file, ranges = None, []
    for name, offset, length in rows:
        if ranges and (name != file or offset - sum(ranges[-1]) > GAP or offset + length - ranges[0][0] > READ):
            yield file, ranges
            ranges = []
        file = name
        ranges.append((offset, length))
    if ranges:
        yield file, ranges


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [(name, types[kind]) for name, kind in (x.split() for x in schema.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all stored pages, then reads every record back: one row per page."""
    scratch = Scratch(spark, "warc")
    folder = scratch.path("archives")
    index = scratch.save(write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder), "index")
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
