"""Likely mistakes in uploads, each with the dataset or class that was probably meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspread.functions.sizing import sized_broadcast
from pnlspread.operators.checks import unallocated_lines
from pnlspread.operators.history import upload_history
from pnlspread.operators.reports import class_choices
from pnlspread.operators.shares import ACCOUNT
from pnlspread.schemas import DATASET, LINE_AMOUNT, TRANCHE_SHEET

# Classes that one row compares with a misspelt one; datasets with more take several rows.
CLASSES_PER_BLOCK = 1_000


def account_groups(listed: DataFrame) -> DataFrame:
    """(upload_id, account) pairs with one account for all that occur in exactly the same uploads.

    ``_accounts`` is how many it stands for.  Sheets are uploaded again with mostly
    the same accounts, so few are left.  The uploads of an account are told by 128 bits.
    """
    marks = [F.bit_xor(F.xxhash64("upload_id", F.lit(seed))).alias(f"_mark{seed}") for seed in (1, 2)]
    groups = listed.groupBy(ACCOUNT).agg(*marks).groupBy("_mark1", "_mark2").agg(
        F.min(ACCOUNT).alias(ACCOUNT), F.count("*").alias("_accounts")
    )
    return listed.join(groups.select(ACCOUNT, "_accounts"), ACCOUNT)


def misfiled_uploads(uploads: DataFrame, tranche_rows: DataFrame) -> DataFrame:
    """Every TrancheData upload's accounts: how many its dataset had before, and which other dataset had most.

    A sheet filed under the wrong fund knows few accounts of its own dataset and
    most of another's.  Only earlier uploads count, by upload time.
    """
    log = upload_history(uploads).where(F.col("sheet") == TRANCHE_SHEET).select(
        "upload_id", *DATASET, "version", "current", F.struct("uploaded_at", "upload_id").alias("_at")
    )
    listed = tranche_rows.where(F.col(ACCOUNT).isNotNull()).select("upload_id", ACCOUNT).distinct()
    held = account_groups(listed).join(sized_broadcast(log), "upload_id").persist()
    # an account is known to a dataset from its first upload there on
    known = held.groupBy(ACCOUNT, F.col("owner").alias("_owner"), F.col("fund").alias("_fund")).agg(F.min("_at").alias("_first"))
    shared = held.join(known, ACCOUNT).where("_first < _at").groupBy("upload_id", *DATASET, "_owner", "_fund").agg(
        F.sum("_accounts").alias("_shared")
    )
    own = (F.col("owner") == F.col("_owner")) & (F.col("fund") == F.col("_fund"))
    found = shared.groupBy("upload_id").agg(
        F.sum(F.when(own, F.col("_shared"))).alias("_known"),
        F.min(F.when(~own, F.struct((-F.col("_shared")).alias("less"), "_owner", "_fund"))).alias("_other"),
    )
    sizes = held.groupBy("upload_id", *DATASET, "version", "current").agg(F.sum("_accounts").alias("accounts"))
    return sizes.join(found, "upload_id", "left").select(
        "upload_id", *DATASET, "version", "current", "accounts",
        F.coalesce("_known", F.lit(0)).alias("known"),
        F.col("_other._owner").alias("other_owner"),
        F.col("_other._fund").alias("other_fund"),
        F.coalesce(-F.col("_other.less"), F.lit(0)).alias("other_known"),
    )


def plain_text(text: Column) -> Column:
    """Lower-cased, with single blanks for white space of any kind and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " "))


def suggested_classes(lines: DataFrame, tranche: DataFrame) -> DataFrame:
    """For each class of ``lines`` without accounts, the class of its dataset's ``tranche`` spelt most like it.

    ``distance`` counts the characters to insert, delete or replace.  ``same_code``
    tells whether lines of the suggested class carry one of the codes, too.
    """
    key = [*DATASET, "AllocationClass"]
    missing = unallocated_lines(lines, tranche).groupBy(*key).agg(
        F.count("*").alias("lines"), F.sum("Amount").cast(LINE_AMOUNT).alias("Amount"), F.collect_set("AllocationClassCode").alias("_codes")
    )
    block = F.floor((F.col("sort_order") - 1) / CLASSES_PER_BLOCK)
    blocks = class_choices(tranche).groupBy(*DATASET, block.alias("_block")).agg(
        F.collect_list(F.struct("AllocationClass", plain_text(F.col("AllocationClass")).alias("text"))).alias("_classes")
    )

    def closeness(known: Column) -> Column:
        return F.struct(F.levenshtein("_text", known["text"]).alias("distance"), known["AllocationClass"].alias("name"))

    nearest = F.array_min(F.transform("_classes", closeness))
    best = (
        missing.withColumn("_text", plain_text(F.col("AllocationClass")))
        .join(blocks, DATASET, "left")
        .groupBy(*key, "lines", "Amount", "_codes")
        .agg(F.min(nearest).alias("_best"))
        .select(*key, "lines", "Amount", "_codes", F.col("_best.name").alias("SuggestedClass"), F.col("_best.distance").alias("distance"))
    )
    codes = lines.groupBy(*DATASET, F.col("AllocationClass").alias("_class")).agg(F.collect_set("AllocationClassCode").alias("_theirs"))
    return best.withColumn("_class", F.lower("SuggestedClass")).join(codes, [*DATASET, "_class"], "left").select(
        *key, "lines", "Amount", "SuggestedClass", "distance",
        F.coalesce(F.arrays_overlap("_codes", "_theirs"), F.lit(False)).alias("same_code"),
    )
