"""Keep one occurrence of every line that recurs, exactly or nearly, anywhere in a collection.

A line is compared by its words, so case, punctuation and spacing do not matter. Each distinct
line gets MinHash keys of its runs of characters, of shorter runs where the line is short, so that
a changed word or a typo leaves most runs as they are. The lines that share a key are compared by
their edit similarity, a large group of them block by block. Similar pairs join lines into groups,
and of each group only the first occurrence stays in its document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siterank.llm.cells import cells
from siterank.llm.components import connected_components
from siterank.llm.hashing import LETTERS_AND_DIGITS, mix, slices, text_bytes, word_hashes
from siterank.llm.scratch import Scratch
from siterank.sources.tables import spread, table_path


@dataclass(frozen=True)
class KeyKind:
    """How lines of ``least`` to ``most`` bytes get ``keys`` keys, each of ``rows`` MinHash values.

    The values are minima over all runs of ``run`` bytes, ``values`` of them in all; several keys
    may use the same one. More rows keep unrelated lines apart, which matters the more lines there are.
    """

    least: int
    most: int
    run: int
    values: int
    keys: int
    rows: int


# The kinds overlap by more than similar lines can differ in length, so such lines always have keys of one kind.
KINDS = (KeyKind(1, 48, 5, 64, 32, 4), KeyKind(38, 110, 5, 64, 32, 5), KeyKind(88, 1 << 62, 8, 24, 16, 4))
# Characters that a block of a cell holds; each line counts for at least LINE_WEIGHT of them.
BLOCK_WEIGHT, LINE_WEIGHT = 1 << 19, 128
# Cells that a task compares, one after the other.
_CELLS_A_TASK = 8
# Bits that tell which runs of three characters a line has.
_MARKS = 1024
# Unrelated texts of n characters are usually more than n / _UNRELATED edits apart.
_UNRELATED = 1.7
# Up to how many words of two texts are passed over to find where they go on alike, nearest places first.
_SKIPS = sorted(((x, y) for x in range(5) for y in range(5) if x or y), key=lambda skip: (max(skip), sum(skip)))
# Lines that one line is compared with at a time.
_NEXT = 64
# Runs that are hashed at once, so that temporary arrays stay in the cache.
_PIECE = 1 << 16

_random = np.random.default_rng(11)
_MOST_VALUES = max(kind.values for kind in KINDS)
_FACTORS = _random.integers(0, 1 << 32, _MOST_VALUES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, _MOST_VALUES, dtype=np.uint32)


def _choices(kind: KeyKind) -> np.ndarray:
    """Which values make up each key: every value is used about equally often, never twice in a key."""
    each = kind.values // kind.rows
    deals = [_random.permutation(kind.values)[: each * kind.rows].reshape(each, kind.rows) for _ in range(-(-kind.keys // each))]
    return np.concatenate(deals)[: kind.keys]


_CHOICES = [_choices(kind) for kind in KINDS]


def _run_hashes(values: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` values from each place on; a line's last runs end with the line."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(values))
    padded = np.append(values, np.zeros(size, dtype=np.uint64))
    out = np.zeros(len(values), dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k : k + len(values)] + np.uint64(1), np.uint64(0))
    return mix(out)


def _byte_runs(values: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A hash of the up to eight bytes from each place on; a line's last runs end with the line."""
    out, n = np.append(values, np.zeros(8, dtype=np.uint64)), len(values)
    for k in (1, 2, 4):
        out[:-k] |= out[k:] << np.uint64(8 * k)
    out = out[:n] & np.uint64((1 << 8 * size) - 1)
    for left in range(1, size):  # places with fewer bytes left in their line
        at = (bounds[1:] - left)[np.diff(bounds) >= left]
        out[at] &= np.uint64((1 << 8 * left) - 1)
    return mix(out)


def line_keys(lines: pa.Array) -> np.ndarray:
    """One row of keys for each line, which has words: those of each kind in turn, 0 where a kind is not for its length."""
    body, offsets = text_bytes(lines)
    inside = LETTERS_AND_DIGITS[body]
    # What separates two words counts as one space.
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    starts = offsets[:-1]
    kept[starts] = inside[starts]
    # What follows the last word makes no difference.
    places = np.flatnonzero(kept)
    last = places[np.cumsum(np.add.reduceat(kept, starts, dtype=np.int64)) - 1]
    kept[last] = inside[last]
    size = np.add.reduceat(kept, starts, dtype=np.int64)
    values, line = np.where(inside, body, 32)[kept].astype(np.uint64), np.repeat(np.arange(len(size)), size)
    out, column = np.zeros((len(size), sum(kind.keys for kind in KINDS)), dtype=np.uint64), 0
    for kind, choices in zip(KINDS, _CHOICES, strict=True):
        some = (size >= kind.least) & (size <= kind.most)
        rows, own, bounds = np.flatnonzero(some), values[some[line]], np.append(0, np.cumsum(size[some]))
        least, at = np.zeros((kind.values, len(rows)), dtype=np.uint32), 0
        while at < len(rows):
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _PIECE, side="right")) - 1)
            cuts = bounds[at : stop + 1] - bounds[at]
            runs = _byte_runs(own[bounds[at] : bounds[stop]], cuts, kind.run).astype(np.uint32)
            for v in range(kind.values):
                least[v, at:stop] = np.minimum.reduceat(runs * _FACTORS[v] + _SHIFTS[v], cuts[:-1])
            at = stop
        for k, chosen in enumerate(choices, column):
            key = np.full(len(rows), k + 1, dtype=np.uint64)
            for v in chosen:
                key = mix(key * np.uint64(31) + least[v])
            out[rows, k] = key | np.uint64(1)
        column += kind.keys
    return out


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with words: its document, position, length, key (hash of its words) and MinHash keys."""
    for batch in slices(batches, "text"):
        lines = pc.split_pattern(batch.column("text"), "\n")
        starts, flat = lines.offsets.to_numpy() - lines.offsets[0].as_py(), pc.utf8_lower(lines.flatten())
        words, _, bounds = word_hashes(flat)
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            continue
        cuts = np.append(bounds[full], bounds[-1])
        place = np.arange(len(words)) - np.repeat(cuts[:-1], np.diff(cuts))
        key = mix(np.add.reduceat(mix(words + place.astype(np.uint64)), cuts[:-1]))
        doc = np.searchsorted(starts, full, side="right") - 1
        near = line_keys(flat.take(pa.array(full)))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").take(pa.array(doc)), "text_key": batch.column("text_key").take(pa.array(doc)),
            "pos": pa.array((full - starts[doc]).astype(np.int32)), "line_key": pa.array(key.astype(np.int64)),
            "n_chars": pc.utf8_length(flat).take(pa.array(full)).cast(pa.int32()),
            "near": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum((near > 0).sum(axis=1))), pa.int32()), pa.array(near[near > 0].view(np.int64))),
        })


def trim(a: str, b: str) -> tuple[str, str]:
    """Both texts without what they have in common at the start and then at the end."""
    start, most = 0, min(len(a), len(b))
    while start < most and a[start : start + 16] == b[start : start + 16]:
        start += 16
    while start < most and a[start] == b[start]:
        start += 1
    start, end = min(start, most), 0
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    return a[start : len(a) - end], b[start : len(b) - end]


def edit_distance(a: str, b: str) -> int:
    """Fewest single-character insertions, deletions and replacements that turn ``a`` into ``b``.

    Bit-parallel: one column of the distance table is a pair of integers of len(a) bits.
    """
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    mask, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = mask, 0, len(a)
    for c in b:
        same = where.get(c, 0)
        vertical, diagonal = same | down, (((same & up) + up) ^ up) | same
        right, left = (down | ~(diagonal | up)) & mask, up & diagonal
        distance += bool(right & last) - bool(left & last)
        right, left = (right << 1 | 1) & mask, left << 1 & mask
        up, down = (left | ~(vertical | right)) & mask, right & vertical
    return distance


def word_edits(a: list[str], b: list[str]) -> int:
    """Edits that surely turn text ``a`` into ``b``: whole words replaced, left out or put in.

    Where the words differ, the nearest place at which both go on alike comes next. This takes one
    walk along the words, and for texts with a few changed words it is close to the edit distance.
    """
    i = j = edits = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            continue
        for x, y in _SKIPS:
            if i + x < len(a) and j + y < len(b) and a[i + x] == b[j + y]:
                break
        else:
            break
        edits += max(sum(map(len, a[i : i + x])) + x, sum(map(len, b[j : j + y])) + y)
        i, j = i + x, j + y
    return edits + max(sum(map(len, a[i:])) + len(a) - i, sum(map(len, b[j:])) + len(b) - j)


def similar(a: str, b: str, threshold: float) -> bool:
    """Whether 1 - edit distance / length of the longer text is at least ``threshold``."""
    longest = max(len(a), len(b))
    allowed = (1 - threshold) * longest + 1e-9
    if abs(len(a) - len(b)) > allowed:
        return False
    a, b = trim(a, b)
    # Replacing the whole rest takes as many edits as the longer one has characters.
    if max(len(a), len(b)) <= allowed:
        return True
    if word_edits(a.split(" "), b.split(" ")) <= allowed:
        return True
    # The first n characters of both are at most as far apart as the texts, plus the difference in
    # length. Those of unrelated texts exceed that soon, and so do the last n.
    spare = allowed + abs(len(a) - len(b))
    n = int(_UNRELATED * spare) + 8
    if 2 * n < min(len(a), len(b)) and (edit_distance(a[:n], b[:n]) > spare or edit_distance(a[-n:], b[-n:]) > spare):
        return False
    return edit_distance(a, b) <= allowed


def marks(texts: list[str]) -> np.ndarray:
    """For each text, a row of bits that tell which runs of three characters it has.

    One edit changes three runs at most, so texts that differ in more than three bits for each
    allowed edit need no comparison.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    bounds = np.append(0, np.cumsum([len(x) for x in texts]))
    bit = (_run_hashes(codes, bounds, 3) % np.uint64(_MARKS)).astype(np.int64)
    has = np.zeros((len(texts), _MARKS), dtype=bool)
    has[np.repeat(np.arange(len(texts)), np.diff(bounds)), bit] = True
    return np.packbits(has, axis=1).view(np.uint64)


def _links(cell: pa.Table, threshold: float) -> pa.Table:
    """Links that join the similar lines of a cell: each line with another of its group.

    Every two lines with the same ``key`` are candidates. Lines already joined are not compared again, so
    thousands of near-copies take about one comparison each.
    """
    keys, first, line = np.unique(cell.column("line_key").to_numpy(), return_index=True, return_inverse=True)
    plain = [" ".join(re.findall(r"[^\W_]+", x)) for x in pc.utf8_lower(cell.column("line").take(pa.array(first))).to_pylist()]
    has, size = marks(plain), np.array([len(x) for x in plain])
    block, across = cell.column("block").to_numpy()[first], cell.column("across")[0].as_py()
    group, members_of = np.arange(len(keys)), {i: [i] for i in range(len(keys))}
    apart: set[tuple[int, int]] = set()

    order = np.lexsort((line, cell.column("key").to_numpy()))
    for members in np.split(line[order], np.flatnonzero(np.diff(cell.column("key").to_numpy()[order])) + 1):
        for place, i in enumerate(members[1:].tolist(), 1):
            at = place
            while at:  # the nearest before it first: once it has joined their group, that group needs no more comparison
                others, at = members[max(0, at - _NEXT) : at][::-1], max(0, at - _NEXT)
                others = others[group[others] != group[i]]
                edits = (1 - threshold) * np.maximum(size[i], size[others]) + 1e-9
                possible = np.abs(size[others] - size[i]) <= edits
                for x, y in ((has[i], ~has[others]), (~has[i], has[others])):
                    possible &= np.bitwise_count(x & y).sum(axis=1) <= 3 * edits
                if across:
                    possible &= block[others] != block[i]
                for j in others[possible].tolist():
                    if group[i] == group[j] or (i, j) in apart:
                        continue
                    if similar(plain[i], plain[j], threshold):
                        less, more = sorted((int(group[i]), int(group[j])), key=lambda g: len(members_of[g]))
                        group[members_of[less]] = more
                        members_of[more] += members_of.pop(less)
                    else:
                        apart.add((i, j))
    joined = np.flatnonzero(group != np.arange(len(keys)))
    return pa.table({"a": keys[joined], "b": keys[group[joined]]})


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Which lines of which documents repeat another: ``doc_id``, ``text_key`` and ``removed``.

    ``removed`` lists the positions, from 0, of the lines that are not the first occurrence of
    their group, in the order of doc_id, text_key (hash of the text) and position. Documents
    without such lines are not returned.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    texts = _texts(docs).select("doc_id", "text_key", "text")
    schema = "doc_id long, text_key long, pos int, line_key long, n_chars int, near array<long>"
    rows = scratch.save(spread(texts).mapInArrow(_line_rows, schema), "rows")
    lines = scratch.save(rows.groupBy("line_key").agg(
        F.min(F.struct("doc_id", "text_key", "pos")).alias("first"), F.count("*").alias("times"), F.max("n_chars").alias("n_chars")), "lines")

    # The keys that different lines share.
    places = rows.select("line_key", F.explode("near").alias("key"))
    key = Window.partitionBy("key")
    shared = places.withColumn("differ", F.min("line_key").over(key) != F.max("line_key").over(key)).where("differ")
    shared = scratch.save(shared.select("key", "line_key").distinct(), "shared")
    weight = F.col("n_chars") + LINE_WEIGHT
    members = shared.join(lines, "line_key").select("key", "line_key", "n_chars", "first.*")
    sizes = members.groupBy("key").agg(F.sum(weight).alias("weight"), F.min("line_key").alias("least"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("line_key")).alias("all"))
    sizes = scratch.save(sizes, "sizes")
    # Near-copies share many keys. Of keys with the same lines one is enough, and large groups that overlap are one.
    small = sizes.where(F.col("weight") <= BLOCK_WEIGHT).groupBy("n", "all").agg(F.min("key").alias("key")).select("key")
    overlaps = shared.join(sizes.where(F.col("weight") > BLOCK_WEIGHT), "key").select(F.col("line_key").alias("a"), F.col("least").alias("b"))
    large = connected_components(overlaps, scratch, "large").withColumnsRenamed({"node": "line_key", "component": "key"})
    members = members.join(small, "key").unionByName(large.join(lines, "line_key").select("key", "line_key", "n_chars", "first.*"))
    placed = scratch.save(cells(members, "key", "line_key", weight, BLOCK_WEIGHT, together=True), "placed")
    split = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    # The members grow with the documents, so they are never broadcast.
    held = placed.withColumnRenamed("doc_id", "_repeated_id").hint("merge").join(split, ["text_key", "pos"]).where(F.col("_repeated_id").eqNullSafe(F.col("doc_id")))

    # Comparing takes far longer than reading, so the number of tasks follows the cells, not their bytes.
    tasks = placed.select("cell").distinct().count() // _CELLS_A_TASK + 1

    def compare(cell: pa.Table) -> pa.Table:
        return _links(cell, threshold)

    links = held.select("cell", "key", "block", "across", "line_key", "line").repartition(tasks, "cell").groupBy("cell").applyInArrow(compare, "a long, b long")
    groups = scratch.save(connected_components(links, scratch, "groups"), "groups")

    grouped = lines.join(groups.withColumnRenamed("node", "line_key"), "line_key", "left")
    grouped = grouped.where("times > 1 or component is not null").withColumn("component", F.coalesce("component", "line_key"))
    stays = grouped.groupBy("component").agg(F.min("first").alias("stays"))
    repeated = grouped.join(stays, "component").select("line_key", "stays")
    own = F.struct("doc_id", "text_key", "pos")
    removed = rows.join(repeated, "line_key").where(~own.eqNullSafe(F.col("stays")))
    return removed.groupBy("doc_id", "text_key").agg(F.collect_set("pos").alias("removed"))


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents with one occurrence of each line that recurs in the collection.

    ``docs`` has ``doc_id`` and ``text`` and any other columns, which stay as they are. Added are
    ``n_lines`` (lines before) and ``n_removed``. Lines without words stay, and so do null texts. A
    document keeps its row even if no line is left. Rows that repeat one another in doc_id and
    text are treated alike.
    """
    removed = repeated_lines(docs, threshold).select(
        F.col("doc_id").alias("_repeated_id"), F.col("text_key").alias("_repeated_key"), F.col("removed").alias("_repeated_at"))
    keyed = docs.withColumn("_repeated_text", _text_key())
    joined = keyed.join(removed.hint("merge"), (F.col("_repeated_text") == F.col("_repeated_key")) & F.col("_repeated_id").eqNullSafe(F.col("doc_id")), "left")
    rest = F.expr(r"""transform(array(split(text, '\n')), lines -> array_join(transform(
        array_except(sequence(0, size(lines) - 1), _repeated_at), i -> lines[i]), '\n'))[0]""")
    return joined.withColumns({
        "n_lines": F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)),
        "n_removed": F.when(F.col("_repeated_at").isNull(), 0).otherwise(F.size("_repeated_at")),
        "text": F.when(F.col("_repeated_at").isNull(), F.col("text")).otherwise(rest),
    }).drop("_repeated_id", "_repeated_key", "_repeated_at", "_repeated_text")


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _text_key().alias("text_key"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents without their repeated lines: doc_id, text, n_lines and n_removed."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs)
