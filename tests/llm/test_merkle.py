"""The Merkle manifest against trees that are built whole, in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from siterank.llm.merkle import folded, merkle_manifest, record


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def whole_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over the nodes, and for each node the hashes that prove it, joined."""
    proofs, below, level = ["" for _ in nodes], [[i] for i in range(len(nodes))], nodes
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf] += "".join(level[j] for j in run if j != i)
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        level = [digest("".join(level[i] for i in run)) for run in runs]
    return level[0], proofs


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_manifest_equals_whole_trees(spark, block_levels):
    # A large group, a lone leaf, a null group, repeated rows and null places.
    rows = [("big", i % 40, digest(str(i))) for i in range(50)] + [("one", 7, digest("x")), (None, None, digest("y")), (None, 3, digest("z")), (None, 3, digest("z"))]
    got = merkle_manifest(spark.createDataFrame(rows, "group string, place long, digest string"), block_levels)
    got = got.withColumn("again", folded(F.col("digest"))).withColumn("other", folded(F.lit(digest("other")))).collect()

    order = lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])
    groups: dict = {}
    for row in sorted(rows, key=order):
        groups.setdefault(row[0], []).append(row)
    trees = {g: whole_tree([r[2] for r in members]) for g, members in groups.items()}
    root, above = whole_tree([t[0] for t in trees.values()])
    want = [(*row, trees[g][0], root, proof + above[k]) for k, (g, members) in enumerate(groups.items()) for row, proof in zip(members, trees[g][1], strict=True)]
    have = [(r["group"], r.place, r.digest, r.subroot, r.root, "".join(b + a for b, a in zip(r.before, r.after, strict=True))) for r in got]
    key = lambda r: (*order(r), r[-1])
    assert sorted(have, key=key) == sorted(want, key=key)
    assert all(r.again == root != r.other for r in got)


def test_empty_table_has_an_empty_manifest(spark):
    assert merkle_manifest(spark.createDataFrame([], "group string, place long, digest string")).count() == 0


def test_a_record_tells_its_values_apart(spark):
    row = spark.sql("select 'é' a, cast(null as string) b, '' c, 12L d").select(record(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()
    assert row[0] == "2:é-0:2:12"
