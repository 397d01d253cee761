"""Find each query's nearest vectors by scanning a few dimensions of most candidates.

Vectors are dealt into lists around centres, and a query probes the lists nearest to it. Within a
list the vectors are held rotated at random and in blocks of columns. After each block the part of
a squared distance seen so far estimates the whole; a hypothesis test against the distance to beat
abandons most candidates long before their last column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siterank.llm.vectors import distinct_vectors, matrix, usable
from siterank.sources.tables import spread, table_path

# The index is fitted on SAMPLE vectors, whatever the table's size; every vector is indexed.
SAMPLE, LISTS = 4096, 32
# Lists are probed until they hold this share of the sample's true neighbours.
COVERED = 0.98
COLUMNS = 16
# A candidate is abandoned if its estimated distance is above the one to beat by this factor / sqrt(columns seen).
CONFIDENCE = 2.1
# Vectors and queries that meet in one task.
VECTOR_BLOCK, QUERY_BLOCK = 1 << 15, 1 << 12


@dataclass
class Index:
    """What is fitted on the sample: the longest norm, a rotation, the centres, and the number of probes."""

    sample: np.ndarray
    ids: np.ndarray
    norm: float
    k: int

    def __post_init__(self) -> None:
        random = np.random.default_rng(3)
        size = self.sample.shape[1] + 1
        self.turn = np.linalg.qr(random.standard_normal((size, size)))[0]
        self.turned = self.rotate(self.sample)
        self.centres = self.turned[random.permutation(len(self.turned))[:LISTS]]
        for _ in range(10):
            own = self.near(self.turned)[:, 0]
            self.centres = np.array([self.turned[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(self.centres)])
        self.probes = self._probes()

    def rotate(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Rotated vectors with one more component, which gives all but queries the same norm.

        The nearest of those to a query are then the ones with the largest inner product.
        """
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.turn

    def near(self, turned: np.ndarray) -> np.ndarray:
        """The lists by distance, the nearest first."""
        return np.argsort((self.centres**2).sum(axis=1) - 2 * turned @ self.centres.T, axis=1, kind="stable")

    def best(self, queries: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best sample vectors for each query: their places and products, the best first."""
        products = np.where(self.ids == ids[:, None], -np.inf, queries @ self.sample.T)
        top = np.argsort(-products, axis=1, kind="stable")[:, : self.k]
        return top, np.take_along_axis(products, top, axis=1)

    def _probes(self) -> int:
        """The fewest lists that hold COVERED of the neighbours that sample vectors have in the sample."""
        some = self.sample[:512]
        products = np.where(self.ids == self.ids[:512, None], -np.inf, some @ self.sample.T)
        best = np.argsort(-products, axis=1)[:, : self.k]
        place = np.argsort(self.near(self.rotate(some, queries=True)), axis=1)
        at = np.take_along_axis(place, self.near(self.turned)[:, 0][best], axis=1)
        return int(np.quantile(at, COVERED, method="higher")) + 1


def scan(turned: np.ndarray, queries: np.ndarray, to_beat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector that no test abandons; ``to_beat`` are squared distances."""
    size = turned.shape[1]
    seen = np.zeros((len(queries), len(turned)))
    q = v = None
    for start in range(0, size, COLUMNS):
        a, b = queries[:, start : start + COLUMNS], turned[:, start : start + COLUMNS]
        used = min(start + COLUMNS, size)
        slack = 1.0 + 1e-9 if used == size else (1 + CONFIDENCE / np.sqrt(used)) ** 2
        if q is None:
            seen += (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
            alive = seen * (size / used) <= slack * to_beat[:, None]
            if alive.mean() < 0.1 or used == size:  # go on pair by pair
                q, v = np.nonzero(alive)
                seen = seen[q, v]
        else:
            seen += ((a[q] - b[v]) ** 2).sum(axis=1)
            alive = seen * (size / used) <= slack * to_beat[q]
            q, v, seen = q[alive], v[alive], seen[alive]
    return q, v


def _nearest(cell: pa.Table, index: Index) -> pa.Table:
    """The k best vectors of a cell for each of its queries, as far as they can be among the best of all."""
    asks = cell.column("asks").combine_chunks().to_numpy(zero_copy_only=False)
    ids, vectors, bound = cell.column("vec_id").to_numpy(), matrix(cell.column("embedding")), cell.column("to_beat").to_numpy()
    found = []
    own_ids, own = ids[~asks], vectors[~asks]
    turned = index.rotate(own)
    for at in range(0, int(asks.sum()) if len(own) else 0, 256):
        q_ids, q_own, q_bound = (x[asks][at : at + 256] for x in (ids, vectors, bound))
        far = index.norm**2 + (q_own**2).sum(axis=1) - 2 * q_bound
        q, v = scan(turned, index.rotate(q_own, queries=True), far + 1e-9 * (1 + index.norm**2))
        q, v = (x[q_ids[q] != own_ids[v]] for x in (q, v))
        score = (q_own[q] * own[v]).sum(axis=1)
        order = np.lexsort((own_ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < index.k
        found.append((q_ids[q[best]], own_ids[v[best]], score[best]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_vectors(table: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that meets the condition ``asks``.

    ``table`` has ``vec_id`` and ``embedding``. Returned are ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, in double precision; ties go to the smaller vec_id. A query is no candidate of its
    own. Rows that repeat a vec_id count once. Null ids, vectors that are null, zero or not finite, and those
    whose length is not the most common one take no part.
    """
    vectors = distinct_vectors(table.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable("embedding")))
    lengths = vectors.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)).alias("norm"))
    common = lengths.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return table.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("embedding") == common["size"])
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    index = Index(matrix(sample.column("embedding")), sample.column("vec_id").to_numpy(), float(np.sqrt(common.norm)), k)
    shared = table.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, asking = matrix(batch.column("embedding")), batch.column("asks").to_numpy(zero_copy_only=False)
            if not len(batch):
                continue
            lists = [[int(x)] for x in shared.value.near(shared.value.rotate(own))[:, 0]]
            bound = np.full(len(own), -np.inf)
            if asking.any():
                ids = batch.column("vec_id").to_numpy()[asking]
                products = shared.value.best(own[asking], ids)[1]
                if products.shape[1] == k:  # what the sample has, the answer can only better
                    bound[asking] = products[:, -1]
                probed = shared.value.near(shared.value.rotate(own[asking], queries=True))[:, : shared.value.probes]
                for i, some in zip(np.flatnonzero(asking), probed.tolist(), strict=True):
                    lists[i] = some
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32())), pa.array(bound)], [*batch.schema.names, "lists", "to_beat"])

    # Each list's vectors and each list's queries are cut into blocks, and every two blocks meet.
    both = vectors.withColumn("asks", F.lit(False)).unionByName(vectors.where(asks).withColumn("asks", F.lit(True)))
    placed = spread(both).mapInArrow(place, "vec_id long, embedding array<float>, asks boolean, lists array<int>, to_beat double")
    blocks = [int(common.n // (LISTS * VECTOR_BLOCK)) + 1, int(common.n // (20 * QUERY_BLOCK)) + 1]
    block = F.pmod(F.xxhash64("vec_id"), F.when(F.col("asks"), blocks[1]).otherwise(blocks[0]))
    others = F.when(F.col("asks"), F.sequence(F.lit(0), F.lit(blocks[0] - 1))).otherwise(F.sequence(F.lit(0), F.lit(blocks[1] - 1)))
    dealt = placed.withColumn("block", block).withColumn("list", F.explode("lists")).withColumn("other", F.explode(others)).drop("lists")
    cell = [F.col("list"), F.when(F.col("asks"), F.col("other")).otherwise(F.col("block")).alias("v"), F.when(F.col("asks"), F.col("block")).otherwise(F.col("other")).alias("q")]

    def search(rows: pa.Table) -> pa.Table:
        return _nearest(rows, shared.value)

    found = dealt.select("vec_id", "embedding", "asks", "to_beat", *cell).groupBy("list", "v", "q").applyInArrow(
        search, "query_id long, vec_id long, score double")

    def from_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, ids = matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
            if len(batch):
                top, products = shared.value.best(own, ids)
                q, place = np.nonzero(np.isfinite(products))
                at = top[q, place]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[q], shared.value.ids[at], (own[q] * shared.value.sample[at]).sum(axis=1))], ["query_id", "vec_id", "score"])

    # The sample's own best may lie in lists that a query does not probe.
    found = found.unionByName(vectors.where(asks).select("vec_id", "embedding").mapInArrow(from_sample, found.schema))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every one whose vec_id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
