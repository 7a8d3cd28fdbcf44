"""Exact duplicates, found by progressive refinement: length, then a hash of the beginning, then the full hash.

Texts are equal when identical after lower-casing A to Z only; null counts as
empty.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspread.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HEAD = 64
KEY = ["n_bytes", "head_hash", "text_sha256"]


def folded(text: Column) -> Column:
    """``text`` with A to Z in lower case and null as empty; the fast ``lower`` serves texts that are all ASCII."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Each document with the document that stays for its text.

    Columns: ``doc_id``, ``keep_id`` (largest doc_id among equal texts),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalised text).
    Each step compares only rows whose coarser key is shared.  Counts are
    combined before they are shuffled, and the text itself never is.
    A row without doc_id stays only if no equal text has one; repeated rows of
    one doc_id are marked alike.
    """
    text = F.col("text")
    rows = stored(
        docs.select(
            "doc_id",
            F.octet_length(F.coalesce(text, F.lit(""))).alias("n_bytes"),
            F.xxhash64(folded(F.substring(text, 1, HEAD))).alias("head_hash"),
            F.sha2(folded(text), 256).alias("text_sha256"),
        ),
        "copies",
    )
    alive = rows
    for keys in (KEY[:1], KEY[:2]):
        shared = alive.groupBy(*keys).count().filter("count > 1").select(*keys)
        alive = alive.join(shared, keys, "left_semi")
    groups = alive.groupBy(*KEY).agg(F.max("doc_id").alias("largest"), F.count("*").alias("copies")).filter("copies > 1")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("largest"))
    return rows.join(groups, KEY, "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text: the one with the largest doc_id, whole and unchanged."""
    own = "__text_and_id"
    tagged = F.concat_ws(":", "text_sha256", F.col("doc_id").cast("string"))
    stay = copy_groups(docs).filter("kept").select(tagged.alias(own)).distinct()
    marked = docs.withColumn(own, F.concat_ws(":", F.sha2(folded(F.col("text")), 256), F.col("doc_id").cast("string")))
    return marked.join(stay, own, "left_semi").dropDuplicates([own]).drop(own)
