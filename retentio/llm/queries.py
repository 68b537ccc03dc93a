"""The corpus jobs: each applies one operator to the whole tables below ``source_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import (
    fingerprints, jaccard_join, language_id, lexical_search, line_dedup, mixing, packing, quality_classifier, quality_rules, secret_scan,
    token_alignment, toxicity)
from retentio.llm.tables import documents, written


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base counts of every document, and whether risk-controlled quality rules keep it."""
    return quality_rules.judged(documents(spark, source_dir), _labels(spark, source_dir))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line of the corpus repeats or nearly repeats."""
    return line_dedup.without_repeats(documents(spark, source_dir))


def toxic_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = documents(spark, source_dir)
    return toxicity.severity(docs, toxicity.train(docs, _labels(spark, source_dir)))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicate documents that every document belongs to."""
    return jaccard_join.similar_documents(documents(spark, source_dir))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.packed(documents(spark, source_dir))


def edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half rewritten text, and how alike they are."""
    return fingerprints.edited_likeness(documents(spark, source_dir))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = documents(spark, source_dir)
    model = language_id.train(docs.where(_fold(5) != 0))
    return language_id.identify(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates at which documents are taken so that domains reach their target shares of tokens."""
    return mixing.mixed_rates(documents(spark, source_dir), _labels(spark, source_dir))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that every document is good; a quarter of the documents is held out of training."""
    rows = written(quality_classifier.described(documents(spark, source_dir)))
    labels = _labels(spark, source_dir).where(_fold(4) != 2).select(F.col("doc_id").alias("id"), F.col("quality").alias("y"))
    model = quality_classifier.train(rows.join(labels, "id"))
    return quality_classifier.scored(rows, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual their pairs are."""
    return token_alignment.aligned(documents(spark, source_dir), summary=True)


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that come nearest to each benchmark item."""
    return lexical_search.ranked(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def found_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: how many of each fixed pattern, and where all of them stand."""
    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != secret_scan.LEARNED)
    return secret_scan.scanned(documents(spark, source_dir)).select(
        "doc_id", of("assign"), of("access"), of("hex"), F.sha2(secret_scan.as_text(fixed), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("spans")).alias("spans"))
