"""Identify the language of texts by their shared character n-grams, with kernel ridge regression.

Two texts are as similar as the sets of their byte n-grams of one to three bytes overlap (a
blended-spectrum presence kernel). A few texts of each language serve as landmarks; the kernel
with those gives every text a short vector (Nystroem's method), on which one ridge regression per
language is fitted. Scoring a batch takes three matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siterank.llm.hashing import slices, text_bytes
from siterank.sources.tables import spread, table_path

UNKNOWN = "und"
# Labelled texts of each language that the model is fitted on, and those that are landmarks.
SAMPLE, LANDMARKS = 400, 40
RIDGE = 1e-2
# Any run of bytes that are not letters counts as spaces; upper-case ASCII letters as lower-case.
_PLAIN = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)
_BLOCK = 256


def _grams(text: np.ndarray) -> np.ndarray:
    """The codes of all n-grams of one, two and three bytes of a text."""
    one = _PLAIN[text]
    two = one[:-1] | one[1:] << np.uint32(8)
    return np.concatenate([one, two, two[:-1] | one[2:] << np.uint32(16)])


def _each(texts: pa.Array) -> Iterator[np.ndarray]:
    body, offsets = text_bytes(pc.utf8_lower(texts))
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield body[start:end]


class LanguageModel:
    """Landmark texts and one weight vector per language."""

    def __init__(self, texts: pa.Array, langs: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE):
        """Fits the model; the first ``landmarks`` texts of each language become landmarks."""
        self.langs = sorted(set(langs))
        seen: dict[str, int] = {}
        chosen = [i for i, lang in enumerate(langs) if seen.setdefault(lang, 0) < landmarks and not seen.update({lang: seen[lang] + 1})]
        self.codes = np.unique(np.concatenate([np.unique(_grams(t)) for t in _each(texts.take(pa.array(chosen)))]))
        self._table: np.ndarray | None = None
        marks = self.presence(list(_each(texts.take(pa.array(chosen)))))
        self.marks = marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))
        values, vectors = np.linalg.eigh((self.marks @ self.marks.T).astype(np.float64))
        kept = values > 1e-6 * values.max()
        self.turn = vectors[:, kept] / np.sqrt(values[kept])
        mapped = np.concatenate([self._map(block) for block in self._blocks(texts)])
        wanted = np.where(np.array(langs)[:, None] == np.array(self.langs)[None, :], 1.0, -1.0)
        self.weights = np.linalg.solve(mapped.T @ mapped + ridge * len(langs) * np.eye(mapped.shape[1]), mapped.T @ wanted)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_table": None}

    def presence(self, texts: list[np.ndarray]) -> np.ndarray:
        """One row per text: 1 for each landmark n-gram that it has."""
        if self._table is None:
            self._table = np.zeros(1 << 24, dtype=np.int32)
            self._table[self.codes] = np.arange(1, len(self.codes) + 1)
        out = np.zeros((len(texts), len(self.codes) + 1), dtype=np.float32)
        for row, text in zip(out, texts, strict=True):
            for at in range(0, len(text), 1 << 16):  # parts overlap by what an n-gram needs
                row[self._table[_grams(text[at : at + (1 << 16) + 2])]] = 1
        return out[:, 1:]

    def _blocks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), _BLOCK):
            yield self.presence(list(_each(texts.slice(at, _BLOCK))))

    def _map(self, block: np.ndarray) -> np.ndarray:
        return (block @ self.marks.T / np.sqrt(np.maximum(block.sum(axis=1, keepdims=True), 1))) @ self.turn

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The most likely language of each text, and how clearly it is that one, from 0 to 1."""
        margins = np.concatenate([self._map(block) @ self.weights for block in self._blocks(texts)])
        best = margins.argmax(axis=1)
        return [self.langs[i] for i in best], np.clip((margins[np.arange(len(best)), best] + 1) / 2, 0, 1)


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the languages in ``lang``, from at most ``sample`` texts of each; None without any.

    The sample is the same whenever the documents are: those that come first by a hash.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    keyed = labelled.select("lang", "text", F.xxhash64("doc_id", "text").alias("key"))
    # The texts are chosen by their keys alone; of repeated rows one is enough.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = keyed.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= sample)
    rows = keyed.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "place").agg(F.min("text").alias("text")).toArrow()
    rows = rows.sort_by([("lang", "ascending"), ("place", "ascending")])
    if not len(rows):
        return None
    return LanguageModel(rows.column("text").combine_chunks(), rows.column("lang").to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` (0 to 1) to the documents, replacing columns of these names.

    The prediction uses ``text`` alone, all of it. A text that is null or has no letter gets
    ``und`` and 0, as does every text without a model.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs, scores = (shared.value.predict(batch.column("text")) if shared.value else ([UNKNOWN] * len(batch), np.zeros(len(batch))))
            known = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False)
            columns = [pc.if_else(known, pa.array(langs, pa.string()), UNKNOWN), pc.if_else(known, pa.array(scores, pa.float64()), 0.0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "lang_score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return spread(docs).mapInArrow(predict, f"{schema}, lang_pred string, lang_score double")


def fold(parts: int) -> Column:
    """The fold of a document: crc32 of its doc_id as text, modulo ``parts``; -1 for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(-1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every stored document, learned from three of four folds."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_languages(docs.where(fold(4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
