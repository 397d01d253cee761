"""Backward as-of join on latitude within equal longitude.

Each permit takes the zoning point at or just south of it on exactly the same longitude,
within a tolerance. Both sides are first reduced to distinct points (many permits or
stacked parcels share one), so no partition of the match can hold more than the distinct
points of one longitude band, however hot one address is. The match is an equi-join on
(longitude, latitude band) with the zones copied into the bands their tolerance reaches,
and the result goes back to every permit row by an equi-join on its point, which AQE can
split when one point is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asof_backward(left: DataFrame, right: DataFrame, tolerance: float = 0.001,
                  lat: str = "latitude", lon: str = "longitude",
                  right_lat: str = "zone_latitude", right_lon: str = "longitude",
                  right_order: str = "objectid", right_cols: list[str] | None = None) -> DataFrame:
    """Every ``left`` row with the ``right`` row whose ``right_lon`` equals its ``lon`` and
    whose ``right_lat`` is the greatest with 0 <= lat - right_lat <= tolerance.

    Among right rows at the same point the greatest ``right_order`` wins. ``right_cols``
    (default: all right columns) are added; unmatched rows keep nulls in them.
    """
    right_cols = right_cols or [c for c in right.columns]
    carried = [c for c in right_cols if c not in (right_lat, right_lon, right_order)]
    # One row per distinct right point: the greatest order key wins.
    zones = right.where(F.col(right_lat).isNotNull() & F.col(right_lon).isNotNull()).groupBy(
        F.col(right_lat).alias("_zlat"), F.col(right_lon).alias("_zlon")
    ).agg(F.max(F.struct(F.col(right_order).alias("_order"), *[F.col(c) for c in carried])).alias("_z"))
    def band(c):
        return F.floor(c / F.lit(tolerance)).cast("bigint")

    # A zone matches permits in its own band and the next; one more band absorbs rounding.
    zones = zones.select("*", F.explode(F.array(*[band(F.col("_zlat")) + i for i in range(3)])).alias("_band"))
    points = left.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(lat).alias("_plat"), F.col(lon).alias("_plon")).distinct()
    points = points.withColumn("_band", band(F.col("_plat")))
    pairs = points.join(zones, (points["_plon"] == zones["_zlon"]) & (points["_band"] == zones["_band"]))
    diff = F.col("_plat") - F.col("_zlat")
    pairs = pairs.where((diff >= 0) & (diff <= F.lit(tolerance)))
    best = pairs.groupBy("_plat", "_plon").agg(
        F.max(F.struct(F.col("_zlat"), F.col("_z"))).alias("_m"))
    best = best.select(
        "_plat", "_plon",
        F.col("_m._zlat").alias(right_lat),
        F.col("_m._z._order").alias(right_order),
        *[F.col(f"_m._z.{c}").alias(c) for c in carried],
    )
    joined = left.join(best, (left[lat] == best["_plat"]) & (left[lon] == best["_plon"]), "left")
    return joined.drop("_plat", "_plon")
