"""Mine word sequences that occur together far more often than their parts would by chance.

Each slice of the texts becomes weighted acyclic automata: a path spells a language and a run of
words, and its last arc carries how often the run occurs. They are built in one pass over sorted
runs. Runs that start alike belong to one range, whose automata are united into one by adding up the
weights; a run below the least count ends its path there. The counts of a phrase's parts, which lie
in other ranges, are then looked up by walking those ranges' automata.

A run can only be frequent if all its words and word pairs are. Two passes count those by their
hashes and leave two bitmaps of a fixed size, which keep most rare runs out of the automata. A
crowded bitmap lets more rare runs through, but never changes the result.
"""

from __future__ import annotations

import itertools
import pickle
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siterank.llm.hashing import mix, slices, text_bytes, word_spans
from siterank.llm.scratch import Scratch
from siterank.sources.tables import spread, table_path

UNKNOWN = "und"
LEAST, LONGEST, TOP = 100, 5, 2000
# Percentage of a phrase's occurrences within one longer phrase from which on only the longer one counts.
ABSORBED = 100
# Bits of each bitmap, as a power of two.
FILTER_BITS = 27
# Ranges for each input partition.
RANGES = 4

# Bytes that end a piece of text: . , ; : ! ? and line breaks. Within a piece, spaces and tabs separate words.
_CUT = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = ~_CUT & ~np.isin(np.arange(256), list(b" \t"))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

State = tuple[tuple[str, int, int], ...]


class CountAutomaton:
    """States are tuples of arcs (symbol, weight, next state); equal states are one. State 0 has no arcs."""

    def __init__(self, states: list[State], root: int):
        self.states, self.root = states, root

    @classmethod
    def build(cls, counted: Iterable[tuple[tuple[str, ...], int]]) -> CountAutomaton:
        """From symbol sequences in sorted order with their weights; a missing prefix weighs 0."""
        known: dict[State, int] = {(): 0}
        unfinished: list[list[tuple[str, int, int]]] = [[]]
        last: tuple[str, ...] = ()

        def finish(depth: int) -> None:
            while len(unfinished) > depth + 1:
                state = known.setdefault(tuple(unfinished.pop()), len(known))
                if state:
                    unfinished[-1][-1] = (*unfinished[-1][-1][:2], state)

        for symbols, weight in counted:
            same = 0
            while same < len(last) and same < len(symbols) and last[same] == symbols[same]:
                same += 1
            finish(same)
            for depth in range(same, len(symbols)):
                unfinished[-1].append((symbols[depth], weight if depth + 1 == len(symbols) else 0, 0))
                unfinished.append([])
            last = symbols
        finish(0)
        root = known.setdefault(tuple(unfinished[0]), len(known))
        return cls(list(known), root)

    def weight(self, symbols: Iterable[str]) -> int:
        """The weight of the path that spells the symbols; 0 if there is none."""
        state, found = self.root, 0
        for symbol in symbols:
            arc = next((x for x in self.states[state] if x[0] == symbol), None)
            if arc is None:
                return 0
            _, found, state = arc
        return found

    def paths(self) -> Iterator[tuple[tuple[str, ...], int]]:
        """All symbol sequences with a weight."""
        return united([self], 1)


def united(automata: list[CountAutomaton], least: int) -> Iterator[tuple[tuple[str, ...], int]]:
    """The sequences whose weights add up to ``least`` or more, in sorted order.

    From the language and two words on, a sequence weighs no more than its start, so a light one is not
    followed any further. What a shorter one weighs may be in another range.
    """
    def walk(at: list[tuple[list[State], int]], path: tuple[str, ...]) -> Iterator[tuple[tuple[str, ...], int]]:
        arcs: dict[str, list] = {}
        for states, state in at:
            for symbol, weight, after in states[state]:
                arc = arcs.setdefault(symbol, [0, []])
                arc[0] += weight
                if after:
                    arc[1].append((states, after))
        for symbol in sorted(arcs):
            weight, after = arcs[symbol]
            if weight >= least:
                yield (*path, symbol), weight
            if after and (weight >= least or len(path) < 2):
                yield from walk(after, (*path, symbol))

    return walk([(a.states, a.root) for a in automata], ())


def range_of(symbols: tuple[str, ...], ranges: int) -> int:
    """The range of a sequence, which depends on its language and first two words."""
    return zlib.crc32("\0".join(symbols[:3]).encode()) % ranges


class _Words:
    """The words of a batch of texts, with hashes of each word and of each two neighbours in their language."""

    def __init__(self, batch: pa.RecordBatch):
        body, offsets = text_bytes(batch.column("text"))
        self.body = _LOWER[body]
        self.starts, self.ends, self.hashes = word_spans(self.body, offsets, _WORD)
        row = np.searchsorted(offsets, self.starts, side="right") - 1
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = langs.indices.to_numpy()[row].astype(np.int64)
        self.word_keys = mix(self.hashes + np.array([zlib.crc32(x.encode()) for x in self.langs], dtype=np.uint64)[self.lang])
        cuts = np.append(0, np.cumsum(_CUT[self.body], dtype=np.int32))
        self.joined = (row[1:] == row[:-1]) & (cuts[self.starts[1:]] == cuts[self.ends[:-1]])
        self.pair_keys = mix(self.word_keys[:-1] * np.uint64(31) + self.hashes[1:])


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _counted(keys: np.ndarray, share_bits: int) -> pa.RecordBatch:
    """The keys with their counts, in one row for each share of the key space (their first ``share_bits`` bits)."""
    values, counts = np.unique(keys >> np.uint64(32 - share_bits), return_counts=True)
    shares, first = np.unique(values >> np.uint64(32), return_index=True)
    at = pa.array(np.append(first, len(values)).astype(np.int32))
    return pa.RecordBatch.from_pydict({
        "share": pa.array(shares.astype(np.int32)), "keys": pa.ListArray.from_arrays(at, pa.array(values.astype(np.uint32).view(np.int32))),
        "times": pa.ListArray.from_arrays(at, pa.array(counts.astype(np.int32)))})


def _bitmap(counts: DataFrame, least: int, share_bits: int) -> np.ndarray:
    """A bitmap of the keys whose counts add up to ``least``, of a fixed size whatever their number."""
    def mark(share: pa.Table) -> pa.Table:
        keys, inverse = np.unique(share.column("keys").combine_chunks().flatten().to_numpy().view(np.uint32), return_inverse=True)
        frequent = np.bincount(inverse, share.column("times").combine_chunks().flatten().to_numpy()) >= least
        bits = np.zeros(1 << FILTER_BITS - share_bits, dtype=np.uint8)
        bits[keys[frequent] >> np.uint32(32 - FILTER_BITS + share_bits)] = 1
        return pa.table({"share": share.column("share")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    out = np.zeros((1 << share_bits, (1 << FILTER_BITS - share_bits) // 8), dtype=np.uint8)
    for row in counts.groupBy("share").applyInArrow(mark, "share int, bits binary").toLocalIterator():
        out[row.share] = np.frombuffer(row.bits, dtype=np.uint8)
    return out.ravel()


def _runs(words: _Words, frequent: np.ndarray, pairs: np.ndarray, longest: int, ranges: int) -> list[tuple[int, tuple[str, ...], int]]:
    """The range, symbols and count of every run of frequent pairs, of every frequent word, and of each language."""
    at = np.flatnonzero(frequent)
    _, first, inverse = np.unique(words.hashes[at], return_index=True, return_inverse=True)
    spelled = [words.body[words.starts[i] : words.ends[i]].tobytes().decode() for i in at[first]]
    word = np.zeros(len(frequent), dtype=np.int64)
    word[at] = inverse
    names = [(lang,) for lang in words.langs]
    places = [range_of(x, ranges) for x in names]
    out = list(zip(places, names, np.bincount(words.lang, minlength=len(names)).tolist(), strict=True))
    node = words.lang
    for size in range(1, longest + 1):
        if size > 1:  # a longer run takes up the next pair
            at = at[at + size - 1 < len(frequent)]
            at = at[pairs[at + size - 2]]
        keys, own, counts = np.unique(node[at] * len(spelled) + word[at + size - 1], return_inverse=True, return_counts=True)
        before, added = np.divmod(keys, max(len(spelled), 1))
        names = [(*names[i], spelled[k]) for i, k in zip(before.tolist(), added.tolist(), strict=True)]
        places = [range_of(x, ranges) for x in names] if size < 3 else [places[i] for i in before.tolist()]
        out += zip(places, names, counts.tolist(), strict=True)
        node = np.zeros(len(frequent), dtype=np.int64)
        node[at] = own
    return out


def _rows(found: Iterable[tuple[int, CountAutomaton]]) -> pa.Table:
    places, automata = [], []
    for place, automaton in found:
        places.append(place)
        automata.append(zlib.compress(pickle.dumps((automaton.states, automaton.root)), 1))
    return pa.table({"range": pa.array(places, pa.int32()), "automaton": pa.array(automata, pa.binary())})


def _automata(table: pa.Table) -> list[CountAutomaton]:
    return [CountAutomaton(*pickle.loads(zlib.decompress(x))) for x in table.column("automaton").to_pylist()]


def count_automata(docs: DataFrame, least: int, longest: int, ranges: int) -> DataFrame:
    """One automaton for each range, of all runs of up to ``longest`` words that occur ``least`` times in a language."""
    context = docs.sparkSession.sparkContext
    share_bits = min(ranges.bit_length(), FILTER_BITS - 3)
    schema = "share int, keys array<int>, times array<int>"

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 23):
            yield _counted(_Words(batch).word_keys, share_bits)

    word_filter = context.broadcast(_bitmap(docs.mapInArrow(word_counts, schema), least, share_bits))

    def frequent_pairs(words: _Words) -> tuple[np.ndarray, np.ndarray]:
        frequent = _has(word_filter.value, words.word_keys)
        return frequent, words.joined & frequent[1:] & frequent[:-1]

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 23):
            words = _Words(batch)
            yield _counted(words.pair_keys[frequent_pairs(words)[1]], share_bits)

    pair_filter = context.broadcast(_bitmap(docs.mapInArrow(pair_counts, schema), least, share_bits))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 23):
            words = _Words(batch)
            frequent, pairs = frequent_pairs(words)
            runs = sorted(_runs(words, frequent, pairs & _has(pair_filter.value, words.pair_keys), longest, ranges))
            parts = itertools.groupby(runs, key=lambda run: run[0])
            yield from _rows((place, CountAutomaton.build(run[1:] for run in part)) for place, part in parts).to_batches()

    def unite(part: pa.Table) -> pa.Table:
        return _rows([(part.column("range")[0].as_py(), CountAutomaton.build(united(_automata(part), least)))])

    schema = "range int, automaton binary"
    return docs.mapInArrow(build, schema).groupBy("range").applyInArrow(unite, schema)


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for automaton in _automata(pa.Table.from_batches([batch])):
            found = list(automaton.paths())
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([x[0] for x, _ in found], pa.string()), "words": pa.array([x[1:] for x, _ in found], pa.list_(pa.string())),
                "times": pa.array([n for _, n in found], pa.int64())})


def _looked_up(asked: pa.Table, part: pa.Table) -> pa.Table:
    """How often the asked runs occur, from their range's automaton."""
    automata = _automata(part)
    found = [sum(a.weight((lang, *words)) for a in automata) for lang, words in zip(asked.column("lang").to_pylist(), asked.column("part").to_pylist(), strict=True)]
    return pa.table({"lang": asked.column("lang"), "part": asked.column("part"), "times": pa.array(found, pa.int64())})


def mine_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, absorbed: int = ABSORBED) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase has 2 to ``longest`` words and occurs ``a`` >= ``least`` times. ``l`` and ``r`` count its two
    parts at the cut that makes it least surprising, ``n`` all words of the language, and ``score`` is the
    whole part of 1000 a n / (l r). A phrase goes if ``absorbed`` percent of its occurrences or more lie in one
    longer phrase. ``docs`` has ``text`` and ``lang`` and any other columns, which are not read. A null
    text is empty, a null language ``und``; repeated rows count each time; without rows there are no phrases.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = spread(docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")))
    ranges = RANGES * max(texts.rdd.getNumPartitions(), 1)
    automata = scratch.save(count_automata(texts, least, longest, ranges), "automata")
    runs = scratch.save(automata.mapInArrow(_spelled, "lang string, words array<string>, times long"), "runs")
    phrases = runs.where(F.size("words") > 1).withColumnRenamed("times", "a")

    inner = phrases.where(F.size("words") > 2).select(
        "lang", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "a")
    inner = inner.groupBy("lang", "words").agg(F.max("a").alias("within"))
    kept = phrases.join(inner, ["lang", "words"], "left").where(F.coalesce(100 * F.col("within") < absorbed * F.col("a"), F.lit(True))).drop("within")

    cuts = kept.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).withColumns({
        "first": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size(words))")})
    asked = cuts.select("lang", F.explode(F.array("first", "rest")).alias("part")).distinct()
    asked = asked.withColumn("range", _range_column("lang", "part", ranges))
    times = scratch.save(asked.groupBy("range").cogroup(automata.groupBy("range")).applyInArrow(_looked_up, "lang string, part array<string>, times long"), "parts")
    sizes = runs.where(F.size("words") == 0).select("lang", F.col("times").alias("n"))
    scored = (cuts.join(times.select("lang", F.col("part").alias("first"), F.col("times").alias("l")), ["lang", "first"])
              .join(times.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"]).join(sizes, "lang"))
    # 38 digits hold the products of any counts that fit the texts of a cluster.
    score = F.expr("(cast(1000 as decimal(38, 0)) * a * n) div (cast(l as decimal(38, 0)) * r)")
    lowest = scored.withColumn("score", score).groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    found = lowest.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _range_column(lang: str, words: str, ranges: int) -> Column:
    """The same as ``range_of``."""
    return (F.crc32(F.array_join(F.concat(F.array(lang), F.slice(words, 1, 2)), "\0").cast("binary")) % ranges).cast("int")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of all stored documents, by language."""
    return mine_phrases(spark.read.parquet(table_path(data_dir, "documents")))
