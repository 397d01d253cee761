"""Weighted k-means over centroid grid cells, refined to an exact fixed point.

MLlib's KMeans (k-means|| seeding, ``weightCol``) finds the first solution: over the cells, or
over squares of cells where there are many. Lloyd's algorithm then needs more passes the more cells
there are, so most passes run over a summary of bounded size. A Spark job over all cells assigns
each to its nearest centre and merges those far from a border between clusters into squares; the
others stay as they are. Passes over that summary run on the driver, and the next job starts from there.

Over the first summaries, each pass carries the centres on in the direction of their last move, since plain
passes take very many small steps. A border that moves into a square cuts it: each side gets its part, so
centres do not come to rest just because whole squares are too coarse to change sides. Once a summary moves no centre by more
than a cell, plain passes over whole points go on until the centres rest. As each square lies in one
cluster, the first pass over a summary moves the centres exactly as a pass over all cells would: when
it moves none, the centres are a fixed point.

Centres are numbered 0..k'-1 by ascending latitude, then longitude; nearest-centre ties go
to the lower number.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.operators.nearest import PointIndex, positions, squared_degrees, with_nearest

log = logging.getLogger(__name__)

# Squares of cells for each centre that the first solution is found on.
SQUARES_PER_CENTRE = 64
# Passes over these squares; finer summaries go on from there.
SQUARE_PASSES = 20
# Squares along each side of the box around all cells, which are divided further where cells are dense.
_SIDE = 128
# Squares of a summary between a centre and the one nearest to it.
_REACH = 12
# Squares near a border, by a lead of up to so many sides, are divided into so many parts along each side.
_NEAR, _PARTS = 1.0, 4
# Sides of a square by which a centre at rest may still move.
_LEAST_REACH = 0.02
# Border cells in a summary: about so many at most, and never more than this share of all cells.
MAX_BORDER_CELLS = 500_000
MAX_BORDER_SHARE = 0.25
# Passes over one summary, and summaries after which each serves one pass only: such passes always end.
MAX_PASSES = 1000
MAX_SUMMARIES = 200
# Summaries at most whose passes carry the centres on in the direction of their last move, how many passes, and the share of that move.
SWINGING, SWINGS, _SWING = 8, 500, 0.95
# Degrees, one cell, within which a summary must leave all centres for the later ones to take plain passes.
CLOSE = 1e-4
# Centres near its own that a point is compared with, passes after which these are found anew, and points compared at once.
_NEIGHBOURS, _RENEWED, _AT_ONCE = 20, 10, 1 << 13
# Centres that move by no more degrees than this are at rest.
AT_REST = 1e-12
# The same while borders cut squares, whose cells the next summary tells apart.
NEARLY_AT_REST = 1e-7


def _sorted_centres(centres) -> np.ndarray:
    arr = np.asarray(centres, dtype=float).reshape(-1, 2)
    order = np.lexsort((arr[:, 1], arr[:, 0]))
    return arr[order]


def nearest_centre(df: DataFrame, centres: np.ndarray, lat_col: str, long_col: str,
                   out_col: str = "cluster") -> DataFrame:
    """Adds the number of the nearest centre (Euclidean in degrees) to every row.

    ``centres`` is a (k, 2) array of (lat, long) already in numbering order. An index over the centres
    leaves a row only the few that are near it; rows with a null point get null.
    """
    table = np.asarray(centres, dtype=float).reshape(-1, 2)
    return with_nearest(df, np.arange(len(table), dtype=np.int32), PointIndex(table), lat_col, long_col, out_col)


def _initial_centres(cells: DataFrame, k: int, seed: int, max_iter: int) -> np.ndarray:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = VectorAssembler(inputCols=["lat_rounded", "long_rounded"], outputCol="features").transform(
        cells.select("lat_rounded", "long_rounded", "frequency"))
    # The fit scans its input once per iteration; keep the small vector table in memory
    # (spilling to disk if needed) for the duration of the fit only.
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # tol 0: MLlib iterates until no centre moves, which Lloyd's algorithm reaches in
        # finitely many steps; the passes below then only confirm the fixed point.
        model = KMeans(k=k, seed=seed, weightCol="frequency", maxIter=max_iter, tol=0.0,
                       featuresCol="features").fit(features)
    finally:
        features.unpersist()
    return np.array([list(c) for c in model.clusterCenters()], dtype=float)


def _squares(cells: DataFrame, n_cells: int, n: int) -> DataFrame:
    """The cells merged into about ``n`` squares, smaller where cells are dense: the mean point and the weight of each."""
    lat, lon, w = F.col("lat_rounded"), F.col("long_rounded"), F.col("frequency")
    box = cells.agg(F.min(lat).alias("y"), F.min(lon).alias("x"), F.greatest(F.max(lat) - F.min(lat), F.max(lon) - F.min(lon)).alias("side")).first()
    side = (box["side"] or 1.0) / _SIDE
    up, right = (lat - F.lit(box["y"])) / F.lit(side), (lon - F.lit(box["x"])) / F.lit(side)
    placed = cells.select("*", F.floor(up).alias("_y"), F.floor(right).alias("_x"), (up - F.floor(up)).alias("_up"), (right - F.floor(right)).alias("_right"))
    parts = placed.groupBy("_y", "_x").agg(F.ceil(F.sqrt(F.count("*") * F.lit(n / n_cells))).alias("_parts"))
    return placed.join(F.broadcast(parts), ["_y", "_x"]).groupBy(
        "_y", "_x", F.floor(F.col("_up") * F.col("_parts")).alias("_i"), F.floor(F.col("_right") * F.col("_parts")).alias("_j")).agg(
        (F.sum(w * lat) / F.sum(w)).alias("lat_rounded"), (F.sum(w * lon) / F.sum(w)).alias("long_rounded"), F.sum(w).alias("frequency"))


def _summary(cells: DataFrame, centres: np.ndarray, share: float, moves: np.ndarray | None = None) -> pa.Table:
    """Weighted points that stand for all cells: the ``share`` nearest to a border, and squares of the others.

    Each has its cluster, its weight and the weighted sums of its cells' offsets from the centre. ``moves``
    tells how far each centre moved last: the farther those on both sides of a border did, the more cells count as near it.
    """
    apart = PointIndex(centres).leads(centres)[2]
    side = np.clip(apart, 1e-9, 1.0) / _REACH
    reach = side if moves is None else np.maximum(moves, _LEAST_REACH * side)
    near = side * (0 if moves is None else _NEAR)
    shared = cells.sparkSession.sparkContext.broadcast((centres, side, reach, near))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, side, reach, near = shared.value
        index = PointIndex(centres)
        for batch in batches:
            at = positions(batch, "lat_rounded", "long_rounded")
            placed = np.isfinite(at).all(axis=1)
            at, weight = at[placed], batch.column("frequency").cast(pa.float64()).to_numpy(zero_copy_only=False)[placed]
            own, other, lead = index.leads(at)
            off = at - centres[own]
            # A square is known by its steps from the centre, a border cell by its offset.
            parts = np.where(lead < near[own], _PARTS, 1)
            key = np.clip(np.floor(off / (side[own] / parts)[:, None]), -_REACH * parts[:, None], _REACH * parts[:, None] - 1)
            border = np.argsort(lead / (reach[own] + reach[other]), kind="stable")[: int(share * len(at))]
            key[border], parts[border] = off[border], 0
            yield pa.RecordBatch.from_pydict({
                "cluster": own, "parts": parts, "y": key[:, 0], "x": key[:, 1], "weight": weight, "lat": weight * off[:, 0], "long": weight * off[:, 1],
                "lat2": weight * off[:, 0] ** 2, "long2": weight * off[:, 1] ** 2, "both": weight * off[:, 0] * off[:, 1]})

    points = cells.select("lat_rounded", "long_rounded", "frequency").mapInArrow(
        place, "cluster long, parts long, y double, x double, weight double, lat double, long double, lat2 double, long2 double, both double")
    return points.groupBy("cluster", "parts", "y", "x").agg(*[F.sum(c).alias(c) for c in ("weight", "lat", "long", "lat2", "long2", "both")]).toArrow()


def _neighbours(centres: np.ndarray) -> np.ndarray:
    """For each centre, the numbers of those nearest to it, itself included, in ascending order."""
    out = np.repeat(np.arange(len(centres))[:, None], min(_NEIGHBOURS, len(centres)), axis=1)
    for rows, some, d in PointIndex(centres).meetings(centres, squared_degrees):
        n = min(out.shape[1], len(some))
        out[rows, :n] = some[np.argpartition(d, n - 1, axis=1)[:, :n]]
    return np.sort(out, axis=1)


def _spread(summary: pa.Table, mean: np.ndarray) -> np.ndarray:
    """How far the cells of each point of a summary lie apart: the variances of latitude and longitude, and their covariance."""
    if "both" not in summary.column_names:
        return np.zeros((len(mean), 3))
    squares = np.column_stack([summary.column(c).to_numpy() for c in ("lat2", "long2", "both")]) / summary.column("weight").to_numpy()[:, None]
    spread = squares - np.column_stack([mean**2, mean[:, 0] * mean[:, 1]])
    spread[summary.column("parts").to_numpy() == 0] = 0.0
    spread[:, :2] = np.maximum(spread[:, :2], 0)
    return spread


def _lloyd_passes(centres: np.ndarray, summary: pa.Table, most: int, swing: int = 0) -> tuple[np.ndarray, np.ndarray, int]:
    """Up to ``most`` Lloyd passes over a summary: how far each centre moved, the weights of the clusters and the passes.

    They end when no centre moves, or when one has no points left. In the first ``swing`` passes the centres
    go on in the direction of their last move, and with ``swing`` borders cut squares, as if their cells were spread evenly.
    """
    mine, weight, lat, lon = (summary.column(c).to_numpy() for c in ("cluster", "weight", "lat", "long"))
    mine, by = mine.copy(), np.column_stack([lat, lon])
    at = centres[mine] + by / weight[:, None]
    spread = _spread(summary, by / weight[:, None]) if swing else np.zeros((len(at), 3))
    width = np.sqrt(3 * (spread[:, 0] + spread[:, 1]))
    # Parts of squares that lie beyond a border: from which centre to which, with what weight and where.
    parted = None
    # By how much the nearest centre is surely nearer than any other: only points without such a lead are compared again.
    lead = np.zeros(len(at))
    means = place = np.zeros_like(centres)
    passes = 0
    while True:
        total, lat, lon = (np.bincount(mine, v, len(centres)) for v in (weight, by[:, 0], by[:, 1]))
        if parted is not None:
            a, b, part, places = parted
            for ends, sign in ((a, -1), (b, 1)):
                off = part[:, None] * (places - centres[ends])
                total, lat, lon = (x + sign * np.bincount(ends, v, len(centres)) for x, v in ((total, part), (lat, off[:, 0]), (lon, off[:, 1])))
        if not total.all():
            return means, total, passes
        before, means, passes = means, np.column_stack([lat, lon]) / total[:, None], passes + 1
        # A centre that is carried on may meet its mean by chance: it rests when its mean stays as well.
        still = AT_REST if parted is None or not len(parted[0]) else NEARLY_AT_REST
        rests = np.abs(means - place).max() <= still and (passes == 1 or np.abs(means - before).max() <= still)
        if passes == most or rests:
            return means, total, passes
        last, place = place, means
        if 1 < passes < swing:
            place = means + min(_SWING, passes / (passes + 3)) * (means - before)
        if passes % _RENEWED == 1:
            near = _neighbours(centres + place)
        step = np.hypot(*(place - last).T)
        lead -= (step + step[near].max(axis=1))[mine]
        unsure = np.flatnonzero(lead <= 0)
        # By how much a neighbour's squared distance exceeds that of the own centre: linear in the point's offset from it.
        now = centres + place
        away = now[near] - now[:, None]
        up, right, apart = away[..., 0], away[..., 1], (away**2).sum(axis=2)
        up, right = -2 * up, -2 * right
        parts = []
        for rows in np.array_split(unsure, len(unsure) // _AT_ONCE + 1):
            own, row = mine[rows], np.arange(len(rows))
            off = at[rows] - now[own]
            d = up[own]
            d *= off[:, :1]
            more = right[own]
            more *= off[:, 1:]
            d += more
            d += apart[own]
            first, square = d.argmin(axis=1), (off**2).sum(axis=1)
            least = d[row, first]
            d[row, first] = np.inf
            second = d.argmin(axis=1)
            more = d[row, second]
            lead[rows] = np.sqrt(np.maximum(more + square, 0)) - np.sqrt(np.maximum(least + square, 0)) - 2 * width[rows]
            chosen, other = near[own, first], near[own, second]
            wide = np.flatnonzero((lead[rows] <= 0) & (width[rows] > 0))
            if len(wide):
                a, b, of = chosen[wide], other[wide], rows[wide]
                to = now[b] - now[a]
                apart_by = np.maximum(np.hypot(*to.T), 1e-300)
                to /= apart_by[:, None]
                inside = (more - least)[wide] / (2 * apart_by)
                half = np.sqrt(3 * np.maximum(spread[of, 0] * to[:, 0] ** 2 + spread[of, 1] * to[:, 1] ** 2 + 2 * spread[of, 2] * to[:, 0] * to[:, 1], 0))
                cut = np.flatnonzero(half > inside)
                inside, half, of = inside[cut], half[cut], of[cut]
                parts.append((a[cut], b[cut], weight[of] * (half - inside) / (2 * half), at[of] + to[cut] * ((half + inside) / 2)[:, None]))
            changed = chosen != own
            rows, chosen = rows[changed], chosen[changed]
            mine[rows], by[rows] = chosen, weight[rows, None] * (at[rows] - centres[chosen])
        parted = tuple(map(np.concatenate, zip(*parts, strict=True))) if parts else None


def _farthest_cells(cells: DataFrame, centres: np.ndarray, m: int) -> np.ndarray:
    assigned = nearest_centre(cells, centres, "lat_rounded", "long_rounded")
    table = [(i, float(a), float(b)) for i, (a, b) in enumerate(centres)]
    ctab = assigned.sparkSession.createDataFrame(table, "cluster int, c_lat double, c_long double")
    far = (
        assigned.join(F.broadcast(ctab), "cluster")
        .withColumn("_d", F.pow(F.col("lat_rounded") - F.col("c_lat"), 2) + F.pow(F.col("long_rounded") - F.col("c_long"), 2))
        .orderBy(F.desc("_d"), "lat_rounded", "long_rounded")
        .limit(m)
        .select("lat_rounded", "long_rounded")
        .collect()
    )
    return np.array([(r[0], r[1]) for r in far], dtype=float).reshape(-1, 2)


def weighted_kmeans(cells: DataFrame, k: int, seed: int = 42, init_iter: int = 300) -> tuple[DataFrame, np.ndarray]:
    """Centres of a weighted k-means over (lat_rounded, long_rounded) with weight frequency.

    Returns the centre table (cluster, centre_lat, centre_long, weight, cells) and the
    (k', 2) centre array in numbering order, where k' = min(k, number of cells). ``cells``
    should be materialized (checkpointed) by the caller: it is scanned once per summary.
    """
    spark = cells.sparkSession
    n_cells = cells.count()
    if n_cells == 0:
        empty = spark.createDataFrame([], "cluster int, centre_lat double, centre_long double, weight bigint, cells bigint")
        return empty, np.zeros((0, 2))
    many = n_cells > SQUARES_PER_CENTRE * k
    if n_cells <= k:
        centres = _sorted_centres(cells.select("lat_rounded", "long_rounded").collect())
    else:
        start = _squares(cells, n_cells, SQUARES_PER_CENTRE * k) if many else cells
        centres = _sorted_centres(_initial_centres(start, k, seed, min(init_iter, SQUARE_PASSES) if many else init_iter))
        if len(centres) < k:
            # The seeding found fewer distinct centres than asked: start the rest at the
            # cells farthest from the centres found.
            centres = _sorted_centres(np.vstack([centres, _farthest_cells(cells, centres, k - len(centres))]))

    share, summaries, moves, swing = min(MAX_BORDER_SHARE, MAX_BORDER_CELLS / n_cells), 0, None, SWINGS
    while True:
        summaries += 1
        most = MAX_PASSES if summaries <= MAX_SUMMARIES else 1
        moved, weights, passes = _lloyd_passes(centres, _summary(cells, centres, 0.0 if many and moves is None else share, moves), most, swing)
        log.info("k-means summary %d: %d passes moved the centres by up to %g degrees", summaries, passes, np.abs(moved).max())
        if not passes:
            # Centres without cells restart at the cells farthest from their centres.
            centres = _sorted_centres(np.vstack([centres[weights > 0], _farthest_cells(cells, centres, int((weights == 0).sum()))]))
            moves = None
            continue
        order = np.lexsort((centres + moved).T[::-1])
        centres, moves = (centres + moved)[order], np.hypot(*moved[order].T)
        if summaries == SWINGING or moves.max() < CLOSE:
            swing = 0
        if passes == 1 and np.abs(moved).max() <= AT_REST:
            break

    w, lat, lon = F.col("frequency").cast("double"), F.col("lat_rounded"), F.col("long_rounded")
    means = nearest_centre(cells, centres, "lat_rounded", "long_rounded").groupBy("cluster").agg(F.sum(w * lat) / F.sum(w), F.sum(w * lon) / F.sum(w))
    centres = _sorted_centres([r[1:] for r in means.where("cluster is not null").collect()])
    # The numbers follow these very positions: a sum in another order could differ in the last digit.
    numbered = spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(centres)], "cluster int, centre_lat double, centre_long double")
    sizes = nearest_centre(cells, centres, "lat_rounded", "long_rounded").groupBy("cluster").agg(
        F.sum("frequency").cast("bigint").alias("weight"), F.count(F.lit(1)).alias("cells"))
    return numbered.join(sizes, "cluster"), centres
