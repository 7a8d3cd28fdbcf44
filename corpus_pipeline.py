"""From raw documents to training tokens, in stages that are each written as a table before the next begins.

Each stage takes (spark, docs, folder): the table that the stage before it left,
and the folder of the corpus, which also holds ``benchmark``.  All but the last
return whole rows of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pnlspread.llm import exact, language, leaks, near, pieces
from pnlspread.llm.tables import read, stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters or of no clear language go."""
    return language.in_known_languages(docs, language.train_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return exact.without_copies(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near copies."""
    return near.without_near_copies(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.without_leaks(docs, read(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of every document that is left, with digests of them and of the text that they decode to."""
    return pieces.round_trip(docs, keep_ids=True)


STAGES = [
    ("known languages", known_languages),
    ("distinct texts", distinct_texts),
    ("distinct documents", distinct_documents),
    ("unseen benchmarks", unseen_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
