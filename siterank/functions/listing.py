"""Expressions over listing fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cuisine_to_categories(col: Column | str) -> Column:
    """A primary cuisine as a one-element category list; null gives an empty list."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.isNull(), F.array().cast("array<string>")).otherwise(F.array(col))


def enabled_features(features: Column | str) -> Column:
    """Keys of a ``map<string, variant>`` whose value is the JSON literal true, in input order.

    A null map gives an empty list. The string "true" and the number 1 do not count.
    """
    features = F.col(features) if isinstance(features, str) else features
    on = F.map_keys(F.map_filter(features, lambda k, v: F.to_json(v) == F.lit("true")))
    return F.coalesce(on, F.array().cast("array<string>"))
