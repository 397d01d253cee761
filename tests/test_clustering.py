"""The site k-means reaches a weighted fixed point and conserves the weights."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from siterank.operators import clustering
from siterank.operators import zoning as Z
from siterank.operators.clustering import weighted_kmeans
from siterank.plans import zoning


@pytest.mark.parametrize("scale,k", [("sf001", 25), ("sf01", 1000)])
def test_fixed_point_on_stored_parcels(spark, request, scale, k):
    cells = Z.grid_frequency(zoning.zoned_centroids(spark, request.getfixturevalue(scale))).cache()
    table, centres = weighted_kmeans(cells, k)
    pts = np.array([(r["lat_rounded"], r["long_rounded"], r["frequency"]) for r in cells.collect()])
    assert len(centres) == min(k, len(pts))
    d = ((pts[:, None, 0] - centres[None, :, 0]) ** 2 + (pts[:, None, 1] - centres[None, :, 1]) ** 2)
    label = d.argmin(axis=1)
    for i in range(len(centres)):
        mine = pts[label == i]
        assert len(mine) > 0
        assert centres[i][0] == pytest.approx(np.average(mine[:, 0], weights=mine[:, 2]), abs=1e-9)
        assert centres[i][1] == pytest.approx(np.average(mine[:, 1], weights=mine[:, 2]), abs=1e-9)
    rows = table.collect()
    assert sum(r["weight"] for r in rows) == pts[:, 2].sum()
    order = sorted(rows, key=lambda r: r["cluster"])
    assert [(r["centre_lat"], r["centre_long"]) for r in order] == sorted((r["centre_lat"], r["centre_long"]) for r in rows)


def test_site_clustering_labels_every_zoned_parcel(spark, sf001):
    out = zoning.site_clustering(spark, sf001, k=25)
    assert out.count() == zoning.drop_unzoned(spark, sf001).count()
    labelled = out.where("centroid_latitude IS NOT NULL")
    assert labelled.where("cluster IS NULL").count() == 0
    assert out.where("centroid_latitude IS NULL AND cluster IS NOT NULL").count() == 0


def test_every_cell_and_its_parcels_have_the_most_frequent_label(spark, sf001):
    cells = zoning.cell_majority_cluster(spark, sf001, k=25).toPandas()
    parcels = Z.with_cell(zoning.site_clustering(spark, sf001, k=25)).dropna(subset=["cluster"]).toPandas()
    counts = parcels.groupby(["lat_rounded", "long_rounded"]).cluster.agg(["size", "nunique"])
    assert (counts["nunique"] == 1).all()
    assert counts["size"].to_dict() == cells.set_index(["lat_rounded", "long_rounded"]).frequency.to_dict()
    assert set(cells.cluster) == set(range(25))


def test_site_catalog_file_round_trips(spark, sf001):
    import glob
    import json
    import os
    import tempfile

    out = tempfile.mkdtemp(prefix="zoning-")
    parcels = zoning.site_clustering(spark, sf001, k=25, out_dir=out)
    (text_file,) = glob.glob(os.path.join(out, "site_catalog", "snapshot=*", "part-*"))
    catalog = json.loads(open(text_file).read())
    labels = {r["cluster"]: r["centroid_coord"] for r in parcels.where("cluster IS NOT NULL").collect()}
    assert sorted(int(k) for k in catalog) == sorted(labels)
    for key, centre in catalog.items():
        assert labels[int(key)] == f"({centre['latitude']:.4f}, {centre['longitude']:.4f})"


def test_many_cells_are_first_clustered_as_few_squares(spark, monkeypatch):
    rng = np.random.default_rng(5)
    places = np.concatenate([rng.normal((35.3, -97.5), 0.004, (9000, 2)), rng.uniform((35.0, -97.8), (35.6, -97.2), (9000, 2))])
    places, counts = np.unique(places.round(4), axis=0, return_counts=True)
    cells = spark.createDataFrame([(*map(float, p), int(n)) for p, n in zip(places, counts)], "lat_rounded double, long_rounded double, frequency long")
    seen, first = [], clustering._initial_centres

    def spy(start, *args):
        seen.append(start.agg({"*": "count", "frequency": "sum"}).first().asDict())
        return first(start, *args)

    monkeypatch.setattr(clustering, "_initial_centres", spy)
    table, centres = weighted_kmeans(cells, 20)
    # Every parcel counts from the start, but far fewer points than cells are clustered first.
    assert seen[0]["sum(frequency)"] == counts.sum() and seen[0]["count(1)"] < len(places) / 2
    label = ((places[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    means = [np.average(places[label == i], axis=0, weights=counts[label == i]) for i in range(20)]
    assert np.allclose(means, centres, rtol=0, atol=1e-9)
    assert [r.weight for r in table.orderBy("cluster").collect()] == [counts[label == i].sum() for i in range(20)]


def test_centres_carried_on_by_their_last_move_come_to_rest_in_fewer_passes():
    rng = np.random.default_rng(3)
    places = rng.uniform(0, 1, (40_000, 2))
    centres = places[:100]

    def passes(start, *limits):
        own = ((places[:, None] - start[None]) ** 2).sum(axis=2).argmin(axis=1)
        off = places - start[own]
        summary = pa.table({"cluster": own, "weight": np.ones(len(own)), "lat": off[:, 0], "long": off[:, 1]})
        moved, _, n = clustering._lloyd_passes(start, summary, *limits)
        return start + moved, n

    slow = passes(centres, 1000)[1]
    carried, n = passes(centres, 60, 60)
    rest, more = passes(carried, 1000)
    assert n == 60 and n + more < slow / 2
    own = ((places[:, None] - rest[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose([places[own == i].mean(axis=0) for i in range(100)], rest, rtol=0, atol=1e-9)


def test_borders_cut_squares_so_centres_do_not_rest_early():
    rng = np.random.default_rng(4)
    places = rng.uniform(0, 1, (100_000, 2))
    start = rng.uniform(0, 1, (50, 2))

    def nearest(centres):
        return ((places[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)

    own = nearest(start)
    off = places - start[own]
    squares = pa.table({"cluster": own, "parts": np.ones(len(own), dtype=np.int64), "y": np.floor(off[:, 0] / 0.02), "x": np.floor(off[:, 1] / 0.02),
                        "weight": np.ones(len(own)), "lat": off[:, 0], "long": off[:, 1], "lat2": off[:, 0] ** 2, "long2": off[:, 1] ** 2, "both": off[:, 0] * off[:, 1]})
    sums = ["weight", "lat", "long", "lat2", "long2", "both"]
    squares = squares.group_by(["cluster", "parts", "y", "x"]).aggregate([(c, "sum") for c in sums]).rename_columns(["cluster", "parts", "y", "x", *sums])
    rest = start + clustering._lloyd_passes(start, squares, 1000, 500)[0]
    label = nearest(rest)
    step = np.hypot(*(np.array([places[label == i].mean(axis=0) for i in range(50)]) - rest).T)
    assert len(squares) < len(places) / 20 and np.sqrt((step**2).mean()) < 0.0008
