"""Score how well-written texts are, learned from labelled ones by kernel ridge regression.

A text is described by statistics of its characters, words and repetitions. Random Fourier features
of those stand in for a Gaussian kernel, so that the ridge regression needs only sums over the labelled
texts, which every partition adds up by itself. A monotone (isotonic) curve, fitted on labelled texts
that the regression has not seen, turns its result into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.llm.hashing import NOT_WHITE_SPACE, distinct_by_text, shingle_hashes, slices, text_bytes, word_spans
from siterank.llm.language_id import fold
from siterank.llm.scratch import Scratch
from siterank.sources.tables import spread, table_path

# Random features, the kernel's width in standard deviations of a statistic, and the ridge penalty per text.
FEATURES, WIDTH, RIDGE = 256, 4.0, 1e-4
# Score from which on a text counts as good.
GOOD = 0.3
# One labelled text in so many calibrates the scores; the others fit the regression.
CALIBRATE = 4

# Kinds of bytes whose shares describe a text: capitals, small letters, digits, sentence marks, other signs, parts of
# non-ASCII characters, spaces and tabs, line breaks.
_KINDS = 8


def _kind(b: int) -> int:
    c = chr(b)
    if b >= 128:
        return 5
    if c.isalpha():
        return 0 if c.isupper() else 1
    return 2 if c.isdigit() else 3 if c in ".,;:!?'\"-()" else 6 if c in " \t" else 7 if c.isspace() else 4


_KIND = np.array([_kind(b) for b in range(256)])


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of finite numbers for each text, from all of it; a null text counts as empty."""
    body, offsets = text_bytes(texts)
    n, length = len(texts), np.diff(offsets)
    row = np.repeat(np.arange(n), length)
    kinds = np.bincount(row * _KINDS + _KIND[body], minlength=n * _KINDS).reshape(n, _KINDS)
    starts, ends, hashes = word_spans(body, offsets, NOT_WHITE_SPACE)
    bounds = np.searchsorted(starts, offsets)
    word_row, size = np.repeat(np.arange(n), np.diff(bounds)), (ends - starts).astype(np.float64)
    words = np.diff(bounds)
    some = np.maximum(words, 1)
    mean = np.bincount(word_row, size, minlength=n) / some
    spread_out = np.sqrt(np.maximum(np.bincount(word_row, size**2, minlength=n) / some - mean**2, 0))
    odd = np.append(0, np.cumsum(_KIND[body] == 4))
    with_signs = np.bincount(word_row, odd[ends] > odd[starts], minlength=n) / some
    alone = np.bincount(word_row, (odd[ends] - odd[starts]) == size, minlength=n) / some
    columns = [np.log1p(words), np.log1p(mean), np.log1p(spread_out), with_signs, alone]
    for run in (1, 3, 8):
        own, cuts = shingle_hashes(hashes, bounds, run)
        columns.append(np.diff(distinct_by_text(own, cuts)[1]) / np.maximum(np.diff(cuts), 1))
    return np.column_stack([kinds / np.maximum(length, 1)[:, None], *columns])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``stats``, as well as a column of that name; other columns stay."""
    docs = docs.drop("stats")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 21):
            stats = statistics(batch.column("text"))
            at = pa.array(np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1])
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.ListArray.from_arrays(at, pa.array(stats.ravel()))], [*rest.schema.names, "stats"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.drop("text").schema)
    return spread(docs).mapInArrow(describe, f"{schema}stats array<double>")


class QualityModel:
    """Random Fourier features of the statistics, a weight for each, and the curve from their sum to a probability."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, features: int = FEATURES, width: float = WIDTH):
        random = np.random.default_rng(17)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.turns = random.normal(0, 1 / width, (len(mean), features))
        self.shifts = random.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.curve = np.array([[0.0], [0.5]])

    def features(self, stats: np.ndarray) -> np.ndarray:
        """The random features of each row, and a constant one."""
        waves = np.cos((stats - self.mean) / self.deviation @ self.turns + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([waves, np.ones(len(stats))])

    def margins(self, stats: np.ndarray) -> np.ndarray:
        """The regression's result, near 1 for good texts and near 0 for bad ones."""
        return self.features(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        return np.interp(self.margins(stats), *self.curve)


def _matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = batch.column("stats")
    return column.flatten().to_numpy().reshape(len(column), -1)


def _with_values(stats: DataFrame, name: str, values) -> DataFrame:
    """Replaces ``stats`` by the numbers that ``values`` makes of them."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rest = batch.drop_columns(["stats"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(values(_matrix(batch)))], [*rest.schema.names, name])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in stats.drop("stats").schema)
    return stats.mapInArrow(compute, f"{schema}`{name}` double")


def fit_quality(labelled: DataFrame, ridge: float = RIDGE) -> QualityModel | None:
    """A model of ``label`` (0 or 1) from the ``stats`` of all labelled texts; None without any.

    ``labelled`` also has ``part``: texts of part 0 calibrate, the others fit.
    """
    size = len(labelled.select("stats").first()[0]) if not labelled.isEmpty() else 0
    if not size:
        return None
    moments = labelled.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    model = QualityModel(np.array(moments[:size]), np.array(moments[size:]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.weights), len(model.weights) + 1))
        for batch in batches:
            z = model.features(_matrix(batch))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy().astype(np.float64)])
        yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(len(total), dtype=np.int32)), "sums": pa.array(list(total))})

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"at": rows.column("at")[:1], "sums": pa.array([np.sum(np.stack(rows.column("sums").to_numpy()), axis=0)])})

    schema = "at int, sums array<double>"
    rows = labelled.where("part != 0").select("stats", "label").mapInArrow(sums, schema).groupBy("at").applyInArrow(add, schema).toArrow().sort_by("at")
    total = np.stack(rows.column("sums").to_numpy())
    penalty = ridge * max(total[-1, -2], 1) * np.eye(len(total))
    penalty[-1, -1] = 1e-9  # the constant is free
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    margins = _with_values(labelled.select("label", "stats", "part"), "margin", model.margins)
    # Results are rounded, so their number is bounded. Without texts of part 0 the others calibrate.
    bins = margins.groupBy((F.col("part") == 0).alias("fresh"), F.round("margin", 3).alias("margin")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("n"))
    found = bins.toPandas()
    found = found[found.fresh] if found.fresh.any() else found
    curve = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="n").fit(labelled.sparkSession.createDataFrame(found))
    model.curve = np.array([curve.boundaries.toArray(), curve.predictions.toArray()])
    return model


def score_quality(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """Replaces ``stats`` by ``score``, from 0 to 1; without a model it is 0.5 for every text. An old ``score`` goes."""
    stats = stats.drop("score")
    if model is None:
        return stats.withColumn("score", F.lit(0.5)).drop("stats")
    shared = stats.sparkSession.sparkContext.broadcast(model)
    return _with_values(stats, "score", lambda x: shared.value.scores(x))


def labelled_texts(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``stats`` of documents with a ``quality`` of 0 or 1, as ``fit_quality`` takes them.

    Of a document's repeated labels the lowest counts.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"))
    return stats.select("doc_id", "stats").join(known, "doc_id").select("stats", "label", F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATE)).alias("part"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every stored document, learned from the labels of four of five folds."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    stats = Scratch(spark, "quality").save(text_statistics(docs), "stats")
    model = fit_quality(labelled_texts(stats.where(fold(5) != 0), spark.read.parquet(table_path(data_dir, "labels"))))
    return score_quality(stats, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
