"""The quality model on labelled texts that it has not seen, and on odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from siterank.llm.quality import document_quality, fit_quality, labelled_texts, score_quality, statistics, text_statistics


def made_up_text(seed: int, good: bool) -> str:
    """Invented words; in bad texts capitals, signs or repetitions take over."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
    if good:
        return " ".join(words) + "."
    return [" ".join(words).upper(), " $$$ ".join(words), " ".join(words[:2] * 30)][seed % 3]


def test_held_out_texts_get_the_label_of_their_kind(spark):
    rows = [(i, made_up_text(i, i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    # Repeated, null and other labels must do no harm.
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, 1), (2, None), (3, 7), (None, 0)], "doc_id long, quality int")
    stats = text_statistics(docs)
    model = fit_quality(labelled_texts(stats.where("doc_id < 400"), labels))
    got = {r.doc_id: r.score for r in score_quality(stats, model).where("doc_id >= 400").collect()}
    right = [(got[i] >= 0.5) == bool(label) for i, _, label in rows[400:]]
    assert len(right) == 200 and np.mean(right) > 0.95 and all(0 <= s <= 1 for s in got.values())


def test_odd_texts_have_finite_statistics():
    texts = [None, "", " ", "\n\n", "a", "é" * 9, "$" * 70, "word " * 50_000, "x" * 300_000]
    stats = statistics(pa.array(texts))
    assert np.isfinite(stats).all() and (stats[0] == stats[1]).all()
    assert (statistics(pa.array(texts[::-1]))[::-1] == stats).all()


def test_without_labels_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "a", 5.0), (1, "a", 5.0), (None, None, None)], "doc_id long, text string, label double")
    stats = text_statistics(docs)
    model = fit_quality(labelled_texts(stats, spark.createDataFrame([], "doc_id long, quality int")))
    assert [r.score for r in score_quality(stats, model).collect()] == [0.5] * 3
    assert text_statistics(docs.where("false")).count() == 0


def test_one_kind_of_label_gives_its_score(spark):
    docs = spark.createDataFrame([(i, made_up_text(i, True)) for i in range(20)], "doc_id long, text string")
    stats = text_statistics(docs)
    model = fit_quality(labelled_texts(stats, docs.select("doc_id", F.lit(1).alias("quality"))))
    assert all(r.score == pytest.approx(1) for r in score_quality(stats, model).collect())


def test_stored_documents_of_the_held_out_fold(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("quality is not null")
    rows = document_quality(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.9
