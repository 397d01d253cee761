"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(table: DataFrame) -> DataFrame:
    """One row for each ``vec_id``; of rows that repeat it, that with the smallest embedding and label."""
    first = F.min(F.struct("embedding", *[c for c in ("label",) if c in table.columns])).alias("first")
    return table.groupBy("vec_id").agg(first).select("vec_id", "first.*")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of a column, all of one length, as rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
