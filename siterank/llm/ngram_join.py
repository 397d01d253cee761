"""Join documents whose word n-grams overlap: MinHash candidates, pruned by their posterior odds.

Documents with the same set of n-grams form a class and are compared once. MinHash bands name
the classes that may be similar; chains of shared bands give loose clusters, so that each text is
sent to the one task (or, for large clusters, the few) that compares it. There the MinHash values
of a candidate pair are compared step by step. The pair is dropped as soon as the probability that
its similarity reaches the threshold falls below a tolerance, and the rest is verified exactly on
the n-grams themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siterank.llm.cells import cells
from siterank.llm.components import connected_components, local_components
from siterank.llm.hashing import distinct_by_text, mix, shingle_hashes, slices, word_hashes
from siterank.llm.scratch import Scratch
from siterank.sources.tables import spread, table_path

BANDS, ROWS = 28, 5
# MinHash values compared between two looks at the posterior.
STEP = 20
# N-grams that a block of a cell holds; each text counts for at least TEXT_WEIGHT of them.
BLOCK_WEIGHT, TEXT_WEIGHT = 1 << 20, 512
_PIECE = 1 << 15
_PAIRS = 1 << 16

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def ngram_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text: sorted hashes, and where each text's start.

    Words are runs of letters and digits, without regard to case.
    """
    words, _, bounds = word_hashes(pc.utf8_lower(texts))
    return distinct_by_text(*shingle_hashes(words, bounds, size))


def minhash(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of BANDS * ROWS MinHash values for each set; zeros for an empty one."""
    low = grams.astype(np.uint32)
    out = np.zeros((BANDS * ROWS, len(bounds) - 1), dtype=np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    at = 0
    while at < len(full):
        start = bounds[full[at]]
        stop = max(at + 1, int(np.searchsorted(bounds[full + 1], start + _PIECE, side="right")))
        some = full[at:stop]
        values, starts = low[start : bounds[some[-1] + 1]], bounds[some] - start
        for k in range(BANDS * ROWS):
            out[k, some] = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], starts)
        at = stop
    return out.T


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key for each band of a signature; texts that agree in a band share its key."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        key = mix(key * np.uint64(31) + parts[:, :, k])
    return key.astype(np.int64)


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values among ``compared`` that leave a pair in the race.

    With a uniform prior the similarity after m matches of n follows Beta(m + 1, n - m + 1); it
    reaches the threshold with the probability that a binomial draw of n + 1 is m at most.
    """
    n, reached = compared + 1, 0.0
    for m in range(compared + 1):
        reached += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if reached >= tolerance:
            return m
    return compared


def _classes(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each text's class (a hash of its n-gram set), its number of n-grams and its band keys."""
    for batch in slices(batches, "text"):
        grams, bounds = ngram_sets(batch.column("text"), size)
        full = np.flatnonzero(np.diff(bounds))
        key, count = np.zeros(len(batch), dtype=np.uint64), np.diff(bounds)
        if len(full):
            key[full] = mix(np.add.reduceat(mix(grams), bounds[full]) + count[full].astype(np.uint64))
        bands = band_keys(minhash(grams, bounds))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
            "class_key": pa.array(key.astype(np.int64), mask=count == 0), "n_grams": pa.array(count.astype(np.int64)),
            "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()), pa.array(bands.ravel())),
        })


def _candidates(bands: np.ndarray, block: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows (a < b) that share a band, each once."""
    n = len(bands)
    near = np.zeros((n, n), dtype=bool)
    for column in bands.T:
        order = np.argsort(column, kind="stable")
        cuts = np.flatnonzero(np.diff(column[order])) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, n)
        for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            near[np.ix_(order[s:e], order[s:e])] = True
    if across:
        near &= block[:, None] != block[None, :]
    return np.nonzero(np.triu(near, 1))


def _still_likely(a: np.ndarray, b: np.ndarray, signatures: np.ndarray, threshold: float, tolerance: float) -> np.ndarray:
    """Which pairs survive the step-by-step comparison of their MinHash values."""
    alive, same = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for k in range(0, BANDS * ROWS, STEP):
        part = signatures[:, k : k + STEP]
        same[alive] += (part[a[alive]] == part[b[alive]]).sum(axis=1)
        alive = alive[same[alive] >= fewest_matches(k + STEP, threshold, tolerance)]
    return alive


def _overlaps(a: np.ndarray, b: np.ndarray, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many n-grams the rows of each pair share; the pairs are sorted by ``a``."""
    _, codes = np.unique(grams, return_inverse=True)
    marked = np.zeros(int(codes.max(initial=0)) + 1, dtype=np.int32)
    out = np.zeros(len(a), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(a)) + 1
    for s, e in zip(np.append(0, cuts), np.append(cuts, len(a)), strict=True):
        if s == e:
            continue
        own = codes[bounds[a[s]] : bounds[a[s] + 1]]
        marked[own] = 1
        if e - s > 0.2 * (len(bounds) - 1):
            out[s:e] = np.add.reduceat(marked[codes], bounds[:-1])[b[s:e]]
        else:
            out[s:e] = [marked[codes[bounds[j] : bounds[j + 1]]].sum() for j in b[s:e]]
        marked[own] = 0
    return out


def _links(cell: pa.Table, size: int, threshold: float, tolerance: float) -> pa.Table:
    """For every class of a cell with links in it: how many documents it meets, and its local group."""
    keys, first = np.unique(cell.column("class_key").to_numpy(), return_index=True)
    cell = cell.take(pa.array(first))
    copies, across = cell.column("copies").to_numpy(), cell.column("across")[0].as_py()
    grams, bounds = ngram_sets(cell.column("text"), size)
    signatures = minhash(grams, bounds)
    a, b = _candidates(band_keys(signatures), cell.column("block").to_numpy(), across)
    likely = [s + _still_likely(a[s : s + _PAIRS], b[s : s + _PAIRS], signatures, threshold, tolerance) for s in range(0, len(a), _PAIRS)]
    likely = np.concatenate(likely) if likely else np.zeros(0, dtype=np.int64)
    a, b = a[likely], b[likely]
    shared, count = _overlaps(a, b, grams, bounds), np.diff(bounds)
    linked = shared >= threshold * (count[a] + count[b] - shared) - 1e-9
    a, b = a[linked], b[linked]
    met = np.bincount(a, copies[b], len(keys)) + np.bincount(b, copies[a], len(keys))
    some = np.flatnonzero(met)
    return pa.table({"class_key": keys[some], "met": met[some].astype(np.int64), "root": keys[local_components(len(keys), a, b)[some]]})


def ngram_jaccard_join(docs: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-4) -> DataFrame:
    """Links documents whose sets of word n-grams have a Jaccard similarity of ``threshold`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. One row for each row of it:
    ``doc_id``, ``text_key`` (hash of the text), ``n_links`` (other documents linked directly,
    copies included), ``group_id`` (the smallest doc_id reachable by links, itself included) and
    ``kept`` (whether this is the document that stands for its group). A null, empty or wordless
    text links with nothing and is kept. A text of fewer than ``size`` words counts as one n-gram.
    Repeated rows are documents like any other; all rows that repeat the group's standing one
    are marked as kept. ``tolerance`` bounds the chance that pruning loses a link.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    schema = "doc_id long, text_key long, class_key long, n_grams long, bands array<long>"
    rows = scratch.save(spread(texts).mapInArrow(partial(_classes, size=size), schema), "rows")
    standing = F.min(F.struct("doc_id", "text_key"))
    classes = rows.where("class_key is not null").groupBy("class_key").agg(
        F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"), standing.alias("first"))
    classes = scratch.save(classes, "classes")

    # Classes next to each other in a band form a chain; chains join into loose clusters.
    bands = rows.where("class_key is not null").select("class_key", F.explode("bands").alias("band")).distinct()
    before = F.lag("class_key").over(Window.partitionBy("band").orderBy("class_key"))
    chains = bands.select(F.col("class_key").alias("a"), before.alias("b")).where("b is not null")
    clusters = scratch.save(connected_components(chains, scratch, "clusters"), "clusters")

    members = clusters.join(classes, clusters.node == classes.class_key).select(
        "component", "class_key", "copies", "n_grams", F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
    placed = cells(members, "component", "class_key", F.col("n_grams") + TEXT_WEIGHT, BLOCK_WEIGHT)
    placed = scratch.save(placed, "placed")
    # The members grow with the documents, so they are never broadcast.
    held = placed.hint("merge").join(texts, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")))

    def compare(cell: pa.Table) -> pa.Table:
        return _links(cell, size, threshold, tolerance)

    found = held.select("cell", "block", "across", "class_key", "copies", "text").groupBy("cell").applyInArrow(
        compare, "class_key long, met long, root long")
    found = scratch.save(found, "found")

    groups = connected_components(found.select(F.col("class_key").alias("a"), F.col("root").alias("b")), scratch, "groups")
    met = found.groupBy("class_key").agg(F.sum("met").alias("met"))
    classes = classes.join(met, "class_key", "left").join(groups.withColumnRenamed("node", "class_key"), "class_key", "left")
    classes = classes.withColumn("component", F.coalesce("component", "class_key"))
    stands = classes.groupBy("component").agg(F.min("first").alias("stands"))
    classes = classes.join(stands, "component").select(
        "class_key", (F.col("copies") - 1 + F.coalesce("met", F.lit(0))).alias("n_links"), "stands")
    own = F.struct("doc_id", "text_key")
    return rows.join(classes, "class_key", "left").select(
        "doc_id", "text_key", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("stands").isNull(), F.col("doc_id")).otherwise(F.col("stands.doc_id")).alias("group_id"),
        F.coalesce(own.eqNullSafe(F.col("stands")) | F.col("stands").isNull(), F.lit(True)).alias("kept"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies among all stored documents: five-word n-grams, similarity 0.8 or more."""
    return ngram_jaccard_join(spark.read.parquet(table_path(data_dir, "documents"))).drop("text_key")
