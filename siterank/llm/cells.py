"""Split groups of any size into blocks, and compare them block by block.

A group of rows that have to be compared with one another may hold a few rows or a third of the
table. Groups up to the size of a block are packed together; a larger group is dealt into blocks
and every pair of its blocks becomes a cell. A task then holds two blocks at most, and every two
rows of a group meet in exactly one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cells(rows: DataFrame, group: str, row_id: str, weight: Column, block_weight: int, together: bool = False) -> DataFrame:
    """Adds ``cell``, ``block`` and ``across`` to the rows, copying those of groups with several blocks.

    ``weight`` is what a row takes of a block's ``block_weight``. In a cell with ``across`` only
    pairs of rows from different blocks are new; in any other all pairs of its groups' rows are.
    With ``together``, small groups with the same smallest ``row_id`` share a cell, so that pairs which
    meet in several groups can be compared once.
    """
    total = rows.groupBy(group).agg(F.sum(weight).alias("_weight"), (F.min(row_id) if together else F.first(group)).alias("_pack"))
    small = total.where(F.col("_weight") <= block_weight).agg(F.sum("_weight")).first()[0] or 0
    packs = int(small // block_weight) + 1
    sized = total.withColumn("_blocks", F.ceil(F.col("_weight") / block_weight).cast("int"))
    several = F.col("_blocks") > 1
    dealt = rows.join(sized, group).withColumn(
        "block", F.when(several, F.pmod(F.xxhash64(row_id, F.lit(1)), "_blocks")).otherwise(0).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.when(several, F.sequence(F.lit(0), F.col("_blocks") - 1)).otherwise(F.array(F.lit(0)))))
    cell = F.when(several, F.xxhash64(group, F.least("block", "_other"), F.greatest("block", "_other"))).otherwise(
        F.pmod(F.xxhash64("_pack", F.lit(2)), F.lit(packs)))
    return dealt.withColumn("cell", cell).withColumn("across", F.col("block") != F.col("_other")).drop("_weight", "_pack", "_blocks", "_other")
