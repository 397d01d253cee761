"""A Merkle manifest of a table: one hash for all rows, and for each row the proof that it belongs.

Rows form one tree per group and the groups' roots form a last tree above them. Nodes are appended
from left to right. A run of ``ARITY`` siblings that is complete closes into its parent, and every
leaf below it gets the run's other hashes as the next step of its proof (its witness), so no proof is
ever computed anew. The leaves of a group are dealt into aligned blocks that grow side by side; the
roots of the blocks are then appended in the same way.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.llm.scratch import Scratch
from siterank.sources.tables import table_path

# Children of a node.
ARITY = 3
# Levels of the tree that one block of leaves spans, so it has ARITY ** BLOCK_LEVELS leaves at most.
BLOCK_LEVELS = 7

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Appender:
    """The open end of a tree: appended nodes whose run of siblings is not complete yet.

    ``before`` and ``after`` hold, for each leaf and level, the hashes of the siblings on both sides.
    """

    def __init__(self, arity: int = ARITY):
        self.arity = arity
        self.before: list[list[str]] = []
        self.after: list[list[str]] = []
        self._open: list[list[tuple[str, range]]] = [[]]

    def append(self, digest: str) -> None:
        """Adds the next leaf."""
        leaf = len(self.before)
        self.before.append([])
        self.after.append([])
        self._add(0, digest, range(leaf, leaf + 1))

    def _add(self, level: int, digest: str, leaves: range) -> None:
        self._open[level].append((digest, leaves))
        if len(self._open[level]) == self.arity:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [digest for digest, _ in run]
        for place, (_, leaves) in enumerate(run):
            before, after = "".join(digests[:place]), "".join(digests[place + 1 :])
            for leaf in leaves:
                self.before[leaf].append(before)
                self.after[leaf].append(after)
        if level + 1 == len(self._open):
            self._open.append([])
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def finish(self, levels: int) -> str:
        """Closes incomplete runs up to ``levels`` above the leaves and returns the node there."""
        for level in range(levels):
            if level < len(self._open) and self._open[level]:
                self._close(level)
        return self._open[levels][0][0]


def levels_above(leaves: int, arity: int = ARITY) -> int:
    """How many levels a tree has above its leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // arity), levels + 1
    return levels


def _grow(block: pa.Table, block_levels: int) -> pa.Table:
    """The proofs of a block's nodes within the block, and the node on top of it."""
    block = block.sort_by("at")
    tree, total = Appender(), block.column("total")[0].as_py()
    for digest in block.column("digest").to_pylist():
        tree.append(digest)
    top = tree.finish(min(block_levels, levels_above(total)))
    steps = pa.list_(pa.string())
    return block.append_column("before", pa.array(tree.before, steps)).append_column("after", pa.array(tree.after, steps)).append_column(
        "top", pa.array([top] * len(block), pa.string()))


def _numbered(nodes: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Nodes with their place ``at`` in their group and the group's size ``total``.

    ``nodes`` has ``group``, ``place`` (any type that sorts) and ``digest``. Rows are sorted over all
    tasks, so a group of any size is numbered from the sizes of its parts.
    """
    row = F.monotonically_increasing_id()
    dealt = nodes.repartitionByRange("group", "place", "digest").sortWithinPartitions("group", "place", "digest")
    dealt = scratch.save(dealt.withColumn("row", row).withColumn("part", F.shiftright("row", 33)), name)
    parts = dealt.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    parts = parts.selectExpr(
        "*", "sum(size) over (partition by group) as total",
        "sum(size) over (partition by group order by part) - size as offset")
    return dealt.join(parts.drop("size"), ["group", "part"]).withColumn("at", F.expr("row - first + offset")).drop("row", "part", "first", "offset")


def _proofs(nodes: DataFrame, scratch: Scratch, name: str, block_levels: int) -> list[DataFrame]:
    """The proofs of the nodes of ``_numbered`` within their blocks, then those of the blocks' tops, and so on.

    The last table has one block for each group, whose ``top`` is the group's root.
    """
    size = ARITY**block_levels
    most = nodes.agg(F.max("total")).first()[0] or 0

    def grow(block: pa.Table) -> pa.Table:
        return _grow(block, block_levels)

    grown: list[DataFrame] = []
    while True:
        dealt = nodes.withColumn("block", F.expr(f"at div {size}"))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
        blocks = dealt.groupBy("group", "block").applyInArrow(grow, f"{schema}, before array<string>, after array<string>, top string")
        grown.append(scratch.save(blocks, f"{name}-{len(grown)}"))
        if most <= size:
            return grown
        most = -(-most // size)
        nodes = grown[-1].where(f"at % {size} = 0").select(
            "group", F.col("block").alias("at"), F.expr(f"(total + {size - 1}) div {size}").alias("total"), F.col("top").alias("digest"))


def _composed(grown: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """Whole proofs of the lowest nodes: through their blocks, the blocks above and the groups' proofs ``above``."""
    found = grown[-1].drop("block", "total")
    if above is not None:
        found = continued(found, above, ["group"])
    for lower in reversed(grown[:-1]):
        upper = found.drop("digest").withColumnRenamed("at", "block")
        found = continued(lower.drop("top", "total"), upper, ["group", "block"]).drop("block")
    return found


def continued(lower: DataFrame, upper: DataFrame, keys: list[str]) -> DataFrame:
    """Proofs ``before`` and ``after`` of the lower rows, followed by those of the upper rows with the same keys."""
    upper = upper.withColumnsRenamed({"before": "_before", "after": "_after"})
    joined = lower.join(upper, keys)
    return joined.withColumns({"before": F.concat("before", "_before"), "after": F.concat("after", "_after")}).drop("_before", "_after")


def record(*values: Column) -> Column:
    """The bytes that a leaf is the hash of: for each value its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def merkle_manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The place of every leaf in one tree: columns ``before``, ``after``, ``subroot`` and ``root`` join the given ones.

    ``leaves`` has ``group`` (string), ``place`` (any type that sorts), ``digest`` and any further columns,
    whose names are none of those that are added and do not start with ``_``. A group's leaves stand in the
    order of ``place``, then ``digest``; a null place comes first, and so does the null group. Repeated
    rows are leaves of their own. An empty table gives an empty manifest.
    ``before`` and ``after`` are the proof: for each level the hashes left and right of the path.
    """
    scratch = Scratch(leaves.sparkSession, "merkle")
    others = [c for c in leaves.columns if c not in ("group", "place", "digest")]
    # A null group gets a key that sorts before all others.
    keyed = leaves.select(
        F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("group"), "place", "digest", F.struct("group", *others).alias("_own"))
    grown = _proofs(_numbered(keyed, scratch, "leaves"), scratch, "proofs", block_levels)
    tops = grown[-1].where("at = 0").select(F.lit("").alias("group"), F.col("group").alias("place"), F.col("top").alias("digest"))
    groups = _composed(_proofs(_numbered(tops, scratch, "groups"), scratch, "group-proofs", block_levels))
    above = groups.select(F.col("place").alias("group"), "before", "after", F.col("top").alias("root"))
    return _composed(grown, above).select("_own.*", "place", "digest", "before", "after", F.col("top").alias("subroot"), "root")


def folded(digest: Column) -> Column:
    """The root that a leaf's hash and the proof in ``before`` and ``after`` lead to."""
    return F.aggregate(F.arrays_zip("before", "after"), digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all stored documents, one tree per source, with a trial of its proofs.

    Each document's proof is folded to a root again: for every second document (by checksum of its id)
    with the line feeds taken out of its text. ``verified`` says whether the manifest's root came out.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(*FIELDS)
    fields = [F.col(c) for c in FIELDS[:-1]]
    leaf = F.sha2(record(*fields, F.col("text")), 256)
    altered = F.sha2(record(*fields, F.replace("text", F.lit("\n"), F.lit(""))), 256)
    changes = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaves = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("place"), leaf.alias("digest"), F.when(changes, altered).alias("altered"))
    rows = merkle_manifest(leaves).withColumn("folded_root", folded(F.coalesce("altered", "digest")))
    siblings = F.array_join(F.zip_with("before", "after", lambda a, b: F.concat(a, b)), "")
    return rows.select(
        F.col("place").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
