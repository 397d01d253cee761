"""Group near-copies among embeddings with small-world graphs.

The vectors of each label are cut into shards. A hierarchical navigable small-world graph links
the vectors of a shard, and every vector of the label searches it with a beam. The beam is widened
for all until an audit against exact answers passes, and for a single query as long as it is full
of near-copies. Links are verified by their exact cosine and joined into components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.llm.cells import cells
from siterank.llm.components import connected_components, local_components
from siterank.llm.scratch import Scratch
from siterank.llm.vectors import distinct_vectors, matrix, usable
from siterank.sources.tables import table_path

SHARD = 1 << 13
# Neighbours that a new vector links to, the most that any keeps, and the first width of beams.
LINKS, MOST_LINKS, BEAM = 12, 24, 32
# Queries of each shard that are checked against exact answers, and the share of links they have to find.
AUDITED, RECALL = 64, 0.995
_BATCH = 256


class SmallWorld:
    """A layered graph over unit vectors. Each layer holds about an eighth of the one below."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        random = np.random.default_rng(len(vectors))
        order = random.permutation(len(vectors))
        sizes = [len(vectors)]
        while sizes[-1] > 4 * MOST_LINKS:
            sizes.append(sizes[-1] // 8)
        # Layers are built from the top, so that each is entered through the ones above.
        self.layers: list[np.ndarray] = []
        self.top = order[: sizes[-1]]
        for size in reversed(sizes[:-1]):
            self._build(order[:size])

    def _build(self, nodes: np.ndarray) -> None:
        links = np.full((len(self.vectors), MOST_LINKS), -1, dtype=np.int32)
        near = np.full(links.shape, -np.inf)
        done = min(len(nodes), 2 * MOST_LINKS)
        similar = self.vectors[nodes[:done]] @ self.vectors[nodes[:done]].T
        np.fill_diagonal(similar, -np.inf)
        best = np.argsort(-similar, axis=1)[:, : min(LINKS, done - 1)]
        self._link(links, near, np.repeat(nodes[:done], best.shape[1]), nodes[best].ravel(), np.take_along_axis(similar, best, axis=1).ravel())
        entries = self._enter(self.vectors[nodes], nodes[0])
        self.layers.append(links)
        while done < len(nodes):
            some = slice(done, min(len(nodes), done + min(_BATCH, done)))
            # An entry that is not yet in this layer has no links here; the first node always has.
            starts = np.column_stack([entries[some], np.full(some.stop - some.start, nodes[0])])
            found, score = self._search(links, self.vectors[nodes[some]], starts, BEAM)[:2]
            keep = (found[:, :LINKS] >= 0) & (found[:, :LINKS] != nodes[some, None])
            self._link(links, near, np.repeat(nodes[some], keep.sum(axis=1)), found[:, :LINKS][keep], score[:, :LINKS][keep])
            done = some.stop

    @staticmethod
    def _link(links: np.ndarray, near: np.ndarray, a: np.ndarray, b: np.ndarray, score: np.ndarray) -> None:
        """Links both ways; a node with too many keeps its nearest."""
        a, b, score = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([score, score])
        order = np.lexsort((-score, a))
        a, b, score = a[order], b[order], score[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        nodes = np.unique(a)
        fresh, fresh_near = np.full((len(nodes), MOST_LINKS), -1, dtype=np.int32), np.full((len(nodes), MOST_LINKS), -np.inf)
        fits, row = place < MOST_LINKS, np.searchsorted(nodes, a)
        fresh[row[fits], place[fits]], fresh_near[row[fits], place[fits]] = b[fits], score[fits]
        both, both_near = np.hstack([links[nodes], fresh]), np.hstack([near[nodes], fresh_near])
        best = np.argsort(-both_near, axis=1, kind="stable")[:, :MOST_LINKS]
        links[nodes], near[nodes] = np.take_along_axis(both, best, axis=1), np.take_along_axis(both_near, best, axis=1)

    def _enter(self, queries: np.ndarray, default: int) -> np.ndarray:
        """A near node of the lowest built layer for each query, found from the top down."""
        if not len(self.top):
            return np.full(len(queries), default)
        entry = self.top[np.argmax(queries @ self.vectors[self.top].T, axis=1)]
        for links in self.layers:
            for at in range(0, len(queries), _BATCH):
                some = slice(at, at + _BATCH)
                entry[some] = self._search(links, queries[some], entry[some, None], 4)[0][:, 0]
        return entry

    def _search(self, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int, threshold: float = np.inf) -> tuple:
        """Follows links from the best nodes of each query's beam until none in it is left to follow.

        Returns the beams, best first, their cosines, and every (query, node) met with a cosine of
        ``threshold`` or more.
        """
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
        seen[:, -1] = True
        nodes, score = np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf)
        open_ = np.zeros(nodes.shape, dtype=bool)
        hits, active, fresh = [], rows, starts
        while len(active):
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            new = ~seen[active[:, None], fresh]
            seen[active[:, None], fresh] = True
            cosine = np.full(fresh.shape, -np.inf)
            r, c = np.nonzero(new)
            cosine[r, c] = (queries[active[r]] * self.vectors[fresh[r, c]]).sum(axis=1)
            if threshold < np.inf:
                r, c = np.nonzero(cosine >= threshold)
                hits.append((active[r], fresh[r, c]))
            all_nodes, all_score = np.hstack([nodes[active], fresh]), np.hstack([score[active], cosine])
            best = np.argsort(-all_score, axis=1, kind="stable")[:, :beam]
            nodes[active], score[active] = np.take_along_axis(all_nodes, best, axis=1), np.take_along_axis(all_score, best, axis=1)
            to_follow = np.take_along_axis(np.hstack([open_[active], new]), best, axis=1)
            # The four best open nodes of each beam are followed at once.
            turn = to_follow & (np.cumsum(to_follow, axis=1) <= 4)
            open_[active] = to_follow & ~turn
            going = turn.any(axis=1)
            followed = np.where(turn, nodes[active], -1)[going]
            active = active[going]
            picked = -np.sort(-followed, axis=1)[:, :4]
            fresh = np.where(picked[:, :, None] >= 0, links[picked], -1).reshape(len(active), picked.shape[1] * MOST_LINKS)
        q, v = (np.concatenate(x) for x in zip(*hits, strict=True)) if hits else (np.zeros(0, int), np.zeros(0, int))
        return nodes, score, q, v

    def within(self, queries: np.ndarray, threshold: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a node whose cosine is ``threshold`` or more, as far as beams find them."""
        found = []
        entry = self._enter(queries, 0)
        waiting = np.arange(len(queries))
        while len(waiting):
            if beam >= len(self.vectors) // 8:  # a beam this wide costs more than looking at every node
                found += [(waiting[at + q], v) for at in range(0, len(waiting), _BATCH)
                          for q, v in [np.nonzero(queries[waiting[at : at + _BATCH]] @ self.vectors.T >= threshold)]]
                break
            full = []
            for at in range(0, len(waiting), _BATCH):
                some = waiting[at : at + _BATCH]
                _, score, q, v = self._search(self.layers[-1], queries[some], entry[some, None], beam, threshold)
                more = score[:, -1] >= threshold
                full.append(some[more])
                found.append((some[q[~more[q]]], v[~more[q]]))
            waiting, beam = np.concatenate(full), beam * 4
        q, v = zip(*found, strict=True) if found else ((np.zeros(0, int),), (np.zeros(0, int),))
        return np.concatenate(q), np.concatenate(v)


def near_pairs(nodes: np.ndarray, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a node with a cosine of ``threshold`` or more, audited against exact answers."""
    graph, beam = SmallWorld(nodes), BEAM
    audited = np.random.default_rng(1).permutation(len(queries))[:AUDITED]
    true = (queries[audited] @ nodes.T >= threshold).sum()
    while beam < len(nodes) // 8 and len(graph.within(queries[audited], threshold, beam)[0]) < RECALL * true:
        beam *= 2
    return graph.within(queries, threshold, beam)


def _links(cell: pa.Table, threshold: float) -> pa.Table:
    """For every vector of a cell with links in it: how many it meets, and its local group."""
    ids, label, block = (cell.column(c).to_numpy() for c in ("vec_id", "label", "block"))
    across = cell.column("across")[0].as_py()
    vectors = cell.column("embedding")
    size = np.array([len(x) for x in vectors])
    a, b = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for kind in np.unique(np.column_stack([label, size]), axis=0):
        own = np.flatnonzero((label == kind[0]) & (size == kind[1]))
        unit = matrix(vectors.take(pa.array(own)))
        unit /= np.sqrt((unit**2).sum(axis=1, keepdims=True))
        shard = block[own] == block[own].min() if across else np.ones(len(own), dtype=bool)
        asking = ~shard if across else shard
        if asking.any():
            q, v = near_pairs(unit[shard], unit[asking], threshold - 1e-9)
            q, v = np.flatnonzero(asking)[q], np.flatnonzero(shard)[v]
            exact = np.concatenate([(unit[q[i : i + 65536]] * unit[v[i : i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536)] or [np.zeros(0)])
            low, high = np.minimum(q, v), np.maximum(q, v)
            pairs = np.unique((low * len(own) + high)[(exact >= threshold) & (low < high)])
            a.append(own[pairs // len(own)])
            b.append(own[pairs % len(own)])
    a, b = np.concatenate(a), np.concatenate(b)
    met = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
    some = np.flatnonzero(met)
    return pa.table({"vec_id": ids[some], "met": met[some].astype(np.int64), "root": ids[local_components(len(ids), a, b)[some]]})


def group_embeddings(table: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links vectors of equal label whose cosine is ``threshold`` or more, and groups what links reach.

    ``table`` has ``vec_id``, ``embedding`` and ``label``. One row for each vec_id that is not null (rows that
    repeat one count once): ``vec_id``, ``n_links``, ``component_id`` (the smallest vec_id reachable) and
    ``kept`` (whether it is that one). Vectors with a null label, and those that are null, zero or not
    finite, link with nothing.
    """
    scratch = Scratch(table.sparkSession, "embeddings")
    vectors = scratch.save(distinct_vectors(table.select("vec_id", "embedding", "label").where("vec_id is not null")), "vectors")
    placed = cells(vectors.where(F.col("label").isNotNull() & usable("embedding")), "label", "vec_id", F.lit(1), SHARD)

    def compare(cell: pa.Table) -> pa.Table:
        return _links(cell, threshold)

    found = scratch.save(placed.groupBy("cell").applyInArrow(compare, "vec_id long, met long, root long"), "found")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), scratch)
    met = found.groupBy("vec_id").agg(F.sum("met").alias("n_links"))
    joined = vectors.select("vec_id").join(met, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all stored embeddings: equal labels and a cosine of 0.93 or more."""
    return group_embeddings(spark.read.parquet(table_path(data_dir, "embeddings")))
