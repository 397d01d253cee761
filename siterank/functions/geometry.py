"""Planar geometry of WKT text as Spark expressions: centroids, haversine, point in polygon.

WKT puts x (longitude) first. No projection is applied: coordinates are planar degrees.
Centroids are computed by an Arrow UDF on whole columns. All other work is done with regular
expressions and higher-order array functions, so it runs in the JVM without a geometry library.

Validity is checked in two cheap parts instead of one large regular expression (whose
nested repetition would recurse once per vertex on parcels with hundreds of vertices):
the parenthesis skeleton must have the shape of the declared type, and every
comma-separated coordinate must be two numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from siterank.config import EARTH_RADIUS_M
from siterank.functions.centroids import centroids

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_PAIR = rf"^\s*{_NUM}\s+{_NUM}\s*$"
# Parenthesis skeletons (everything but parentheses removed) of each supported type. Groups
# repeat possessively: Java then loops over them, where it would else recurse once for each
# part or hole and overflow the stack.
_SKELETONS = {
    "POINT": r"^\(\)$",
    "LINESTRING": r"^\(\)$",
    "POLYGON": r"^\((?:\(\))++\)$",
    "MULTIPOLYGON": r"^\((?:\((?:\(\))++\))++\)$",
}
# One polygon inside a MULTIPOLYGON (or the body of a POLYGON): its parenthesised rings.
_POLYGON_GROUP = r"\(\s*+(\([^()]*+\)(?:\s*+,\s*+\([^()]*+\))*+)\s*+\)"
_RING = r"\(([^()]*)\)"


def _kind(wkt: Column) -> Column:
    return F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))


def _body(wkt: Column) -> Column:
    return F.regexp_extract(wkt, r"(?s)^\s*[A-Za-z]+\s*(\(.*\))\s*$", 1)


def _skeleton_ok(kind: Column, body: Column) -> Column:
    skeleton = F.regexp_replace(body, r"[^()]", "")
    ok = F.lit(False)
    for name, pattern in _SKELETONS.items():
        ok = F.when(kind == name, skeleton.rlike(pattern)).otherwise(ok)
    return ok


_X_OF_PAIR = rf"({_NUM})\s+{_NUM}"
_Y_OF_PAIR = rf"{_NUM}\s+({_NUM})"
_RING_CHARS = r"^[-+0-9.eE\s,]*$"


def _ring(sign: Column, text: Column) -> Column:
    """struct(sign, xs, ys, ok) of one ring's coordinate text.

    ``ok`` holds when the text is exactly a comma-separated list of number pairs: only
    number characters, as many x and y values as pairs, and two numbers per pair.
    """
    xs = F.transform(F.regexp_extract_all(text, F.lit(_X_OF_PAIR), 1), lambda v: v.try_cast("double"))
    ys = F.transform(F.regexp_extract_all(text, F.lit(_Y_OF_PAIR), 1), lambda v: v.try_cast("double"))
    pairs = F.size(F.split(text, ","))
    ok = (
        text.rlike(_RING_CHARS)
        & (F.size(xs) == pairs) & (F.size(ys) == pairs)
        & (F.regexp_count(text, F.lit(_NUM)) == pairs * 2)
        & F.forall(xs, lambda v: v.isNotNull()) & F.forall(ys, lambda v: v.isNotNull())
    )
    return F.struct(sign.alias("sign"), xs.alias("xs"), ys.alias("ys"), ok.alias("ok"))


def _rings(kind: Column, body: Column) -> Column:
    """array<struct<sign, xs, ys, ok>>: polygon rings (shell +1, holes -1), or the one path."""
    polygons = F.regexp_extract_all(body, F.lit(_POLYGON_GROUP), 1)
    rings = F.flatten(F.transform(
        polygons,
        lambda p: F.transform(
            F.regexp_extract_all(p, F.lit(_RING), 1),
            lambda r, i: _ring(F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)), r),
        ),
    ))
    single = F.array(_ring(F.lit(1.0), F.regexp_extract(body, _RING, 1)))
    return F.when(kind.isin("POLYGON", "MULTIPOLYGON"), rings).otherwise(single)


@F.arrow_udf(StructType([StructField("lat", DoubleType()), StructField("long", DoubleType())]))
def _centroid(wkt: pa.Array) -> pa.Array:
    rows, lat, long = centroids(wkt)
    missing = np.ones(len(wkt), dtype=bool)
    missing[rows] = False
    both = np.zeros((2, len(wkt)))
    both[:, rows] = lat, long
    return pa.StructArray.from_arrays([pa.array(v, mask=missing) for v in both], ["lat", "long"])


def with_centroid(df: DataFrame, wkt_col: str, lat_col: str = "centroid_latitude",
                  long_col: str = "centroid_longitude") -> DataFrame:
    """Adds the planar area-weighted centroid of the WKT column, or nulls.

    POLYGON: the first ring adds its area and every hole subtracts it, whatever the winding.
    MULTIPOLYGON: polygons weighted by area. POINT: the point. LINESTRING: the
    length-weighted mean of segment midpoints. Degenerate (zero-area) polygons fall back to
    the length-weighted centre of their rings. Anything else gives nulls.

    The texts are parsed in Arrow batches, a whole column at once.
    """
    found = df.withColumn("_g_c", _centroid(F.col(wkt_col)))
    return found.withColumn(lat_col, F.col("_g_c.lat")).withColumn(long_col, F.col("_g_c.long")).drop("_g_c")


def is_valid_wkt(wkt: Column) -> Column:
    """POINT, LINESTRING, POLYGON or MULTIPOLYGON text that is complete and numeric."""
    kind, body = _kind(wkt), _body(wkt)
    rings = _rings(kind, body)
    return F.coalesce(
        wkt.isNotNull() & (F.length(body) > 0) & _skeleton_ok(kind, body)
        & (F.size(rings) > 0) & F.forall(rings, lambda r: r["ok"]),
        F.lit(False),
    )


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def polygon_rings(wkt: Column | str) -> Column:
    """array<struct<sign, xs, ys, ok>> of a POLYGON or MULTIPOLYGON: shells +1, holes -1."""
    wkt = F.col(wkt) if isinstance(wkt, str) else wkt
    return _rings(F.lit("POLYGON"), _body(wkt))


def polygon_edges(wkt: Column | str) -> Column:
    """array<struct<ax, ay, bx, by>> of all edges of a POLYGON or MULTIPOLYGON, holes included."""
    def of_ring(r: Column) -> Column:
        xs, ys, n = r["xs"], r["ys"], F.size(r["xs"])
        return F.transform(F.sequence(F.lit(0), n - 1), lambda j: F.struct(
            F.get(xs, j).alias("ax"), F.get(ys, j).alias("ay"), F.get(xs, (j + 1) % n).alias("bx"), F.get(ys, (j + 1) % n).alias("by")))

    return F.flatten(F.transform(polygon_rings(wkt), of_ring))


def crosses_or_touches(edges: Column, lat: Column, lon: Column) -> Column:
    """Whether a point lies inside the edges' polygon, boundary included (even-odd rule).

    A point is inside when it lies on an edge, or when a ray to the east crosses the edges an odd
    number of times. Edges that the ray cannot meet make no difference.
    """
    def on_edge(e: Column) -> Column:
        cross = (e["bx"] - e["ax"]) * (lat - e["ay"]) - (e["by"] - e["ay"]) * (lon - e["ax"])
        return ((cross == 0) & (lon >= F.least(e["ax"], e["bx"])) & (lon <= F.greatest(e["ax"], e["bx"]))
                & (lat >= F.least(e["ay"], e["by"])) & (lat <= F.greatest(e["ay"], e["by"])))

    def crosses(e: Column) -> Column:
        straddles = (e["ay"] > lat) != (e["by"] > lat)
        return straddles & (lon < e["ax"] + (lat - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"]))

    crossings = F.aggregate(edges, F.lit(0), lambda n, e: n + F.when(crosses(e), 1).otherwise(0))
    return F.exists(edges, on_edge) | (crossings % 2 == 1)
