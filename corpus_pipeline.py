"""Turn stored documents into piece ids for training: filter, de-duplicate, mix and encode.

Each stage takes (spark, docs, data_dir), where ``docs`` has the columns of the documents table, and
works on all rows that the stage before it kept. ``run`` applies the stages in order and writes
each one's result, so a lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siterank.llm import language_id, line_dedup, ngram_join, pieces, source_mix
from siterank.llm.scratch import Scratch
from siterank.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in some language: those without a letter go. A missing ``lang`` is filled with the predicted one."""
    found = language_id.identify_languages(docs.select(*COLUMNS), language_id.fit_languages(docs))
    found = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with one occurrence of each recurring line; those of which nothing is left go."""
    found = line_dedup.drop_repeated_lines(docs.select(*COLUMNS))
    found = found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return found.withColumn("n_chars", length).select(*COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word n-grams overlap by 0.8 or more. Repeated rows become one."""
    key = F.xxhash64("doc_id", "text_key").alias("_key")
    kept = ngram_join.ngram_jaccard_join(docs).where("kept").select(key).distinct()
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", _text_key()).alias("_key")).join(kept.hint("merge"), "_key")
    place = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return keyed.withColumn("_place", place).where("_place = 1").select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them: never, once or twice."""
    mix = source_mix.mix_sources(docs)
    copies = mix.groupBy(F.xxhash64("doc_id", "source", "text_key").alias("_key")).agg(F.max("copies").alias("_copies"))
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", "source", _text_key()).alias("_key"))
    taken = keyed.join(copies.where("_copies > 0").hint("merge"), "_key")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document, with its language and source."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    return pieces.encode_texts(docs.select("doc_id", "lang", "source", "text"), path).drop("text")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language", with_language),
    ("line_dedup", without_repeated_lines),
    ("near_copies", without_near_copies),
    ("source_mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents, each written to the shared work folder and read again."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name)
    return docs
