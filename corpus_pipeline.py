"""Prepares a document table for training: languages, repeats, near duplicates, mixing, packing.

Every stage takes ``(spark, docs, source_dir)`` and works on all documents that the stage
before kept. ``run`` writes each stage's result and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import jaccard_join, language_id, line_dedup, mixing, packing
from retentio.llm.tables import documents, written


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those with an id in ``ids``, which are written first: a short list then goes to the texts, not they to it."""
    return docs.join(written(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents without a letter and those that fit no language of the table."""
    found = language_id.identify(docs, language_id.train(docs))
    return _without(docs, found.where("rejected"))


def fresh_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes repeated lines out of the texts, and documents that have nothing else."""
    lines = F.col("`repeated line numbers`")
    marked = line_dedup.with_repeated_lines(docs, "doc_id", "text", "repeated line numbers")
    return (marked.withColumn("text", line_dedup.text_without(F.col("text"), lines))
            .where(lines.isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    groups = jaccard_join.similar_documents(docs)
    return _without(docs, groups.where("doc_id != component_id"))


def target_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes documents at the rates that bring domains to their target shares."""
    rates = mixing.mixed_rates(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return _without(docs, rates.where("not kept"))


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places the tokens of what is left in training sequences."""
    return packing.packed(docs)


STAGES = [
    ("language ID", known_languages),
    ("line dedup", fresh_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing to target weights", target_mix),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents below ``source_dir``; returns the packed pieces."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, source_dir))
    return docs
