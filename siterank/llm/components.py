"""Connected groups of links, over the cluster and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """The group of every linked node: columns ``node`` and ``component``, its smallest node.

    ``links`` has the long columns ``a`` and ``b``. Every pass points each node at the neighbour
    that comes first in a fresh random order and merges the two, which removes a constant share
    of the nodes, whatever the graph's shape. Passes end when no link is left; nothing but the
    number of links left reaches the driver. A node without links is not returned.
    """
    edges = scratch.save(_plain(links), f"{name}-edges-0")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        k = len(steps)
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(k)).alias("order"), F.col(c).alias("node"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("near"))
        step = step.select("node", F.least("near", order("node"))["node"].alias("into"))
        step = scratch.save(step, f"{name}-step-{k}")
        steps.append(step)
        a = step.select(F.col("node").alias("a"), F.col("into").alias("to_a"))
        b = step.select(F.col("node").alias("b"), F.col("into").alias("to_b"))
        merged = edges.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        edges = scratch.save(_plain(merged), f"{name}-edges-{k + 1}")
        scratch.drop(f"{name}-edges-{k}")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[-1]
    for step in reversed(steps[:-1]):
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"))
        found = step.join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    found = scratch.save(found, f"{name}-roots")
    scratch.drop(f"{name}-edges-{len(steps)}", *(f"{name}-step-{k}" for k in range(len(steps))))
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")


def _plain(links: DataFrame) -> DataFrame:
    """Each link once, the smaller node first, without links of a node to itself."""
    ends = links.where(F.col("a") != F.col("b"))
    return ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 linked by the pairs (a, b): the smallest node of each one's group."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        while True:
            jumped = after[after]
            if np.array_equal(jumped, after):
                break
            after = jumped
        if np.array_equal(after, label):
            return label
        label = after
