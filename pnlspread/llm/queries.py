"""Corpus jobs over a folder of tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlspread.llm import exact, hosts, language, leaks, lines, near, outliers, pieces, quality, suffixes, whitening
from pnlspread.llm.tables import read, stored


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to allow or block, by rules and by the trust that links carry."""
    return hosts.judge_pages(read(spark, folder, "pages"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as counts and digests."""
    return pieces.round_trip(read(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document stays for its text."""
    return exact.copy_groups(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text alone."""
    return language.identify_languages(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    measured = stored(quality.document_statistics(read(spark, folder, "documents")), "statistics")
    held_out = language.held_out(3, 1)
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    model = quality.Discriminant(quality.class_moments(measured.filter(~held_out).join(labels, "doc_id")))
    return quality.score_quality(measured, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near copies and whether it stays."""
    return near.near_copies(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it repeats passages of 400 bytes found elsewhere, and a digest of the rest."""
    left = suffixes.remove_repeats(read(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, word for word or nearly so."""
    return leaks.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its lines repeat earlier lines of the corpus."""
    return lines.repeated_lines(read(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, what the quality rules count in it and whether it stays among those of its language and source."""
    return outliers.judge_quality(read(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions of most variance, scaled to variance one."""
    return whitening.whiten(read(spark, folder, "embeddings"))
