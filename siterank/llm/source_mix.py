"""Mix sources to target weights by choosing whole documents whose words add up to a budget.

Every source gets a target number of words. As many full passes over the source as fit are
taken, and the rest of its budget is filled by a subset: documents are counted by exact length,
most of the budget is spread evenly over the lengths, and a bounded-knapsack dynamic programme
finds further lengths that add up to what is left. Documents of each length are then chosen in a
seeded order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siterank.llm.scratch import Scratch
from siterank.sources.tables import spread, table_path

WORD = r"[^\x20\x09-\x0D]+"
# Documents of one source and length are ranked in this many parts, in order of their hash.
PARTS = 64


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest below ``budget``.

    ``lengths`` are distinct and positive, ``counts`` say how many documents have each. Memory
    follows the longest document, not the budget.
    """
    taken = np.zeros(len(lengths), dtype=np.int64)
    if not len(lengths) or budget <= 0:
        return taken
    order = np.argsort(lengths)
    words, longest = int((lengths * counts).sum()), int(lengths.max())
    share = min(1.0, max(0, budget - longest) / words)
    # Rounding the running count keeps the sum within one longest document of its share.
    taken[order] = np.diff(np.floor(share * np.cumsum(counts[order])), prepend=0).astype(np.int64)
    rest = budget - int((taken * lengths).sum())
    if rest <= 0:
        return taken
    mask, reach, steps = (1 << rest + 1) - 1, 1, []
    for i in order[::-1]:
        free, batch = int(counts[i] - taken[i]), 1
        while free and lengths[i] * batch <= rest and not reach >> rest & 1:
            batch = min(batch, free)
            steps.append((i, batch, reach))
            reach |= reach << int(lengths[i]) * batch & mask
            free, batch = free - batch, batch * 2
    at = reach.bit_length() - 1
    for i, batch, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += batch
            at -= int(lengths[i]) * batch
    return taken


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_passes: float) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    The sources, in code point order with null last, take the ``weights`` in turn and divide
    ``total_share`` times all words among them. No target exceeds ``most_passes`` times its
    source's size; what is cut off goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(place, F.lit(len(weights))) + 1)
    rows = sizes.withColumn("_weight", weight).withColumn("_most", most_passes * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight; those from the first that does
    # not reach it on share what is left by weight.
    by_limit = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    rows = rows.withColumn("_level", (total_share * F.sum("source_size").over(everything) - before) / onward)
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))
    rows = rows.withColumn("_level", F.max(fits).over(everything))
    return rows.withColumn("target", F.coalesce(F.least("_most", F.col("_level") * F.col("_weight")), "_most")).drop("_weight", "_most", "_level")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, most_passes: int = 2, seed: int = 0) -> DataFrame:
    """How often each document is taken into a mix of its sources.

    ``docs`` has ``doc_id``, ``text`` and ``source``. One row for each row of it: ``doc_id``,
    ``text_key`` (hash of the text), ``source``, ``size`` (its words, runs of anything but ASCII
    white space; 0 for null), ``source_size``, ``target`` (see ``source_targets``), ``copies`` (0 to
    ``most_passes``) and ``taken`` (words). A source's taken words are the nearest sum below its target
    that the search finds, usually the target itself. The same documents and seed give the same mix.
    A null source is a source of its own; documents without words are taken with every full pass.
    """
    scratch = Scratch(docs.sparkSession, "source-mix")
    text = F.coalesce("text", F.lit(""))
    rows = spread(docs.select("doc_id", "source", "text")).select(
        "doc_id", "source", F.xxhash64(text).alias("text_key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
    order = F.xxhash64("doc_id", "text_key", F.lit(seed))
    rows = rows.withColumn("order", order).withColumn("part", F.shiftrightunsigned(F.col("order").bitwiseXOR(F.lit(-(1 << 63))), 58).cast("int"))
    rows = scratch.save(rows, "rows")

    counts = scratch.save(rows.groupBy("source", "size", "part").agg(F.count("*").alias("n")), "counts")
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, total_share, most_passes)
    targets = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("int"))
    targets = scratch.save(targets.withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")), "targets")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        picked = fit_lengths(group["size"].to_numpy(), group["n"].to_numpy(), int(group["rest"].iloc[0]))
        return group[["source", "size"]].assign(picked=picked)

    same_source = lambda a, b: a.source.eqNullSafe(b.source)
    lengths = counts.where("size > 0").groupBy("source", "size").agg(F.sum("n").alias("n"))
    lengths = lengths.join(targets, same_source(lengths, targets)).select(lengths.source, "size", "n", "rest")
    picked = lengths.groupBy("source").applyInPandas(fit, "source string, size long, picked long").where("picked > 0")

    # A document's rank in its source and length: its rank in its part, after all earlier parts.
    earlier = F.sum("n").over(Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    quota = counts.withColumn("earlier", F.coalesce(earlier, F.lit(0)))
    quota = quota.join(picked, quota.source.eqNullSafe(picked.source) & (quota["size"] == picked["size"])).select(
        quota.source, quota["size"], "part", (F.col("picked") - F.col("earlier")).alias("quota")).where("quota > 0")
    quota = scratch.save(quota, "quota")
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "doc_id"))
    ranked = rows.withColumn("rank", rank)
    chosen = ranked.join(quota, same_source(ranked, quota) & (ranked["size"] == quota["size"]) & (ranked.part == quota.part), "left").select(
        ranked.doc_id, ranked.text_key, ranked.source, ranked["size"], F.coalesce(F.col("rank") <= F.col("quota"), F.lit(False)).cast("int").alias("extra"))
    return chosen.join(targets, same_source(chosen, targets)).select(
        "doc_id", "text_key", chosen.source, "size", "source_size", "target",
        (F.col("passes") + F.col("extra")).alias("copies")).withColumn("taken", F.col("size") * F.col("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents in a mix whose sources weigh 3, 1, 2 in turn and add up to 150% of all words."""
    mixed = mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
