"""Score texts with an interpolated modified Kneser-Ney bigram model of the whole collection.

Spark counts words and word pairs and deals them out by the top bits of their hashes. Each shard
is stored as a sorted array of hashes beside an array of counts, in the shared folder. Scoring
tasks map these files into memory and look up a batch of words at a time, so a worker holds only
the pages it touches, however large the model is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from siterank.llm.hashing import NOT_WHITE_SPACE, mix, slices, word_hashes
from siterank.llm.language_id import fold
from siterank.llm.scratch import Scratch
from siterank.llm.warc import open_folder
from siterank.sources.tables import spread, table_path

START, END = np.uint64(0x5374617274), np.uint64(0x456E64)
WORDS, PAIRS, CONTEXTS, ENDINGS = range(4)
# What a counted row holds: its kind, its hash, and up to three counts.
ROW = "kind int, key long, a long, b long, c long"
# Texts that are tokenized at once; their arrays take some thirty times as much memory.
_SLICE = 1 << 22


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's tokens (its words, then one end), the token before each, and where texts start."""
    words, _, bounds = word_hashes(pc.ascii_lower(texts), NOT_WHITE_SPACE)
    tokens = np.insert(words, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.roll(tokens, 1)
    before[bounds[:-1]] = START
    return tokens, before, bounds


def _pair(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One key for a pair of words, from which ``_unpair`` gets half of either word's hash back."""
    return _scramble((before & np.uint64(0xFFFFFFFF)) << np.uint64(32) | tokens & np.uint64(0xFFFFFFFF))


def _scramble(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _unpair(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = keys * np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
    return x >> np.uint64(32), x & np.uint64(0xFFFFFFFF)


def _half(hashes: np.ndarray) -> np.ndarray:
    """The key of a word as a context or an ending: half of its hash, spread over all bits."""
    return mix(hashes & np.uint64(0xFFFFFFFF))


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, and the sums of their counts."""
    if not len(keys):
        return keys, *counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], *(np.add.reduceat(c[order], starts) for c in counts)


def _rows(kind: int, keys: np.ndarray, *counts: np.ndarray) -> pa.RecordBatch:
    counts = [*counts, *[np.zeros(len(keys), np.int64)] * (3 - len(counts))]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), *map(pa.array, counts)], ["kind", "key", "a", "b", "c"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and pairs of each slice of texts with their counts."""
    for batch in slices(batches, "text", _SLICE):
        tokens, before, _ = _tokens(batch.column("text"))
        one = np.ones(len(tokens), dtype=np.int64)
        yield _rows(WORDS, *_summed(tokens, one))
        yield _rows(PAIRS, *_summed(_pair(before, tokens), one))


def _types(counts: np.ndarray) -> list[np.ndarray]:
    return [(counts == 1).astype(np.int64), (counts == 2).astype(np.int64), (counts > 2).astype(np.int64)]


def count_bytes(*counts: np.ndarray) -> int:
    """How many bytes each count takes in a file: 4 for all but very large ones, then 8."""
    return 4 if all(c.max(initial=0) < 1 << 32 for c in counts) else 8


@dataclass
class Arrays:
    """Sorted hashes with their counts, in one file for each kind and shard.

    ``files`` has each file's name, how many hashes it holds, and how many bytes a count takes.
    """

    folder: str
    bits: int
    files: dict[tuple[int, int], tuple[str, int, int]]
    _open: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def _read(self, kind: int, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes, and their counts in one row or several."""
        if (kind, shard) not in self._open:
            name, size, width = self.files[kind, shard]
            store, path = open_folder(self.folder)
            if isinstance(store, fs.LocalFileSystem):
                data = np.memmap(f"{path}/{name}", dtype=np.uint8, mode="r")
            else:  # a store that cannot be mapped: hold one shard at a time
                self._open.clear()
                with store.open_input_file(f"{path}/{name}") as file:
                    data = np.frombuffer(file.read(), dtype=np.uint8)
            self._open[kind, shard] = data[: 8 * size].view(np.uint64), data[8 * size :].view(f"u{width}").reshape(-1, size)
        return self._open[kind, shard]

    def find(self, kind: int, keys: np.ndarray, columns: int = 1) -> np.ndarray:
        """The counts of each key, one row per count; 0 for a key that is not there."""
        distinct, where = np.unique(keys, return_inverse=True)
        out = np.zeros((columns, len(distinct)), dtype=np.int64)
        cuts = np.searchsorted(distinct >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        for shard, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if start < end and (kind, shard) in self.files:
                (hashes, counts), some = self._read(kind, shard), distinct[start:end]
                at = np.minimum(np.searchsorted(hashes, some), len(hashes) - 1)
                out[:, start:end] = np.where(hashes[at] == some, counts[:columns, at].astype(np.int64), 0)
        return out[:, where]


def _store(rows: DataFrame, folder: str, bits: int, derive: Callable[[int, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Sums the counts of equal keys, stores each kind and shard as arrays, and returns derived rows.

    Rows with a ``file`` tell which file holds which shard. Each attempt of a task writes files of
    its own, so a task that runs again does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        store, path = open_folder(folder)
        store.create_dir(path)
        kinds, keys = table.column("kind").to_numpy(), table.column("key").to_numpy().view(np.uint64)
        place = kinds.astype(np.int64) << bits | (keys >> np.uint64(64 - bits)).astype(np.int64)
        for at in np.unique(place):
            own = np.flatnonzero(place == at)
            kind, shard = int(at) >> bits, int(at) & (1 << bits) - 1
            summed = _summed(keys[own], *(table.column(c).to_numpy()[own] for c in "abc"[: 3 if kind == CONTEXTS else 1]))
            width = count_bytes(*summed[1:])
            name = f"{kind}-{shard}-{TaskContext.get().taskAttemptId()}.bin"
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(np.ascontiguousarray(summed[0]).tobytes())
                for counts in summed[1:]:
                    out.write(counts.astype(f"u{width}").tobytes())
            stored = _rows(kind, np.array([shard], np.uint64), np.array([len(summed[0])]), np.array([width]))
            yield stored.append_column("file", pa.array([name]))
            for batch in derive(kind, *summed[:2]):
                yield batch.append_column("file", pa.nulls(len(batch), pa.string()))

    shard = F.shiftrightunsigned("key", 64 - bits)
    return rows.repartition("kind", shard).mapInArrow(write, f"{ROW}, file string")


def _derive(kind: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """From pairs: how many kinds of words follow each word, by frequency, and come before each.

    From every kind: how many keys were counted once, twice, three times, four times; how many
    keys there are; and the sum of their counts. These have the negative kinds.
    """
    if kind == PAIRS:
        before, after = _unpair(keys)
        yield _rows(CONTEXTS, *_summed(mix(before), *_types(counts)))
        yield _rows(ENDINGS, *_summed(mix(after), np.ones(len(keys), dtype=np.int64)))
    if kind != CONTEXTS:
        numbers = np.array([*((counts == n).sum() for n in (1, 2, 3, 4)), len(counts), counts.sum()], dtype=np.int64)
        yield _rows(-1 - kind, np.arange(6, dtype=np.uint64), numbers)


def _discounts(numbers: np.ndarray) -> np.ndarray:
    """What is taken off counts of 1, 2 and 3 or more; 0 stays 0.

    These are Chen and Goodman's estimates. Where a small collection lacks one of the counts they need, it is 1/2.
    """
    n = numbers[:4].astype(float)
    if not n.all():
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    found = [k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)]
    return np.array([0, *(d if 0 < d < k + 1 else 0.5 for k, d in enumerate(found))])


@dataclass
class BigramModel:
    """The stored arrays and the numbers that hold for the whole collection."""

    arrays: Arrays
    words: np.ndarray
    pairs: np.ndarray
    endings: np.ndarray

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """For each text: tokens, known tokens, and log10 probability by single words and by the model."""
        tokens, before, bounds = _tokens(texts)
        find, (size, total) = self.arrays.find, self.words[4:]
        count = find(WORDS, tokens)[0]
        single = np.log10((count + 0.5) / (total + 0.5 * (size + 1)))
        by_pair, by_ending = _discounts(self.pairs), _discounts(self.endings)
        endings, kinds = find(ENDINGS, _half(tokens))[0], max(int(self.endings[5]), 1)
        # Endings seen once, twice and more often each gave up their discount to all words alike.
        seen = np.array([self.endings[0], self.endings[1], self.endings[4] - self.endings[0] - self.endings[1]])
        spare = float(seen @ by_ending[1:]) / kinds if self.endings[5] else 1.0
        lower = (endings - by_ending[np.minimum(endings, 3)]) / kinds + spare / (size + 1)
        follow = find(CONTEXTS, _half(before), 3)
        pair = find(PAIRS, _pair(before, tokens))[0]
        met = np.where(before == START, find(WORDS, np.array([END]))[0][0], find(WORDS, before)[0])
        known = (met > 0) & (follow.sum(axis=0) > 0)
        met = np.maximum(met, 1)
        full = (pair - by_pair[np.minimum(pair, 3)]) / met + by_pair[1:] @ follow / met * lower
        sums = lambda x: np.add.reduceat(x, bounds[:-1])
        return {"n_tokens": np.diff(bounds), "n_known": sums((count > 0).astype(np.int64)), "base_score": sums(single),
                "score": sums(np.log10(np.where(known, full, lower)))}


def fit_bigrams(docs: DataFrame, scratch: Scratch) -> BigramModel:
    """Counts the words and word pairs of ``text`` in all rows. A null text is empty: one end."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (partitions - 1).bit_length())
    folder = scratch.path("arrays")
    counted = scratch.save(_store(spread(docs.select("text")).mapInArrow(_count, ROW), folder, bits, _derive), "counted")
    derived = counted.where("file is null and kind >= 0").drop("file")
    ended = scratch.save(_store(derived, folder, bits, _derive), "ended")
    both = counted.unionByName(ended)
    files = {(r.kind, r.key): (r.file, r.a, r.b) for r in both.where("file is not null").collect()}
    numbers = np.zeros((4, 6), dtype=np.int64)
    for r in both.where("kind < 0").groupBy("kind", "key").agg(F.sum("a").alias("n")).collect():
        numbers[-1 - r.kind, r.key] = r.n
    scratch.drop("counted", "ended")
    return BigramModel(Arrays(folder, bits, files), numbers[WORDS], numbers[PAIRS], numbers[ENDINGS])


def score_texts(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Adds each text's ``n_tokens``, ``n_known``, ``base_score`` and ``score``; ``docs`` has ``doc_id`` and ``text``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            found = model.score(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | {k: pa.array(v) for k, v in found.items()})

    return spread(docs.select("doc_id", "text")).mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document's log10 probability, learned from four of five folds."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_bigrams(docs.where(fold(5) != 1), Scratch(spark, "bigrams"))
    return score_texts(docs, model).select(
        "doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(int(model.words[5])).cast("long").alias("train_tokens"), "base_score", "score")
