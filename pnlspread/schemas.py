"""Fixed names, codes and types shared by every module."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Normalised sheet names (every space removed) that route rows to the two inputs.
TRANCHE_SHEET = "TrancheData"
PL_SHEET = "PL"

# Ledger account given to the single row of an account whose class has no PL line.
SENTINEL_LEDGER = "0"

# Scope codes stored in the alloc_type column.
MASTER = 0
ONSHORE = 1
OFFSHORE = 2

# Tranche tags of the scoped accounts.
TAG_ONSHORE = 1
TAG_OFFSHORE = 2

# Dataset key: one fund of one user.
DATASET = ["owner", "fund"]

GROSS = DecimalType(15, 2)  # one account row's capital, rounded to cents
GROSS_SUM = DecimalType(25, 2)  # summed capital of an account or a class
SHARE = DecimalType(38, 18)  # EP, an account's fraction of its class
RAW_AMOUNT = DecimalType(24, 12)  # PL amounts as landed
LINE_AMOUNT = DecimalType(38, 6)  # PL amount of one collapsed ledger line
MONEY = DecimalType(18, 2)  # allocated amounts
MONEY_SUM = DecimalType(28, 2)  # sums of allocated amounts
FINE = DecimalType(24, 12)  # earlier policy's unrounded allocated amounts
FINE_SUM = DecimalType(34, 12)

FUND_UPLOADS = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("owner", StringType()),
        StructField("fund", StringType()),
        StructField("file_name", StringType()),
        StructField("sheet_names", ArrayType(StringType())),
        StructField("uploaded_at", TimestampType()),
        StructField("landed_at", TimestampType()),
    ]
)

TRANCHE_ROWS = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("sheet_name", StringType()),
        StructField("row_no", IntegerType()),
        StructField("AllocationClass", StringType()),
        StructField("AccountSegmentID", LongType()),
        StructField("AdjustedBeginningGross", DecimalType(18, 4)),
        StructField("TrancheTag", IntegerType()),
    ]
)

PL_ROWS = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("sheet_name", StringType()),
        StructField("row_no", IntegerType()),
        StructField("AllocationClass", StringType()),
        StructField("AllocationClassCode", StringType()),
        StructField("LedgerAccount", StringType()),
        StructField("Amount", RAW_AMOUNT),
        StructField("Amount1", RAW_AMOUNT),
        StructField("Amount2", RAW_AMOUNT),
        StructField("Amount3", RAW_AMOUNT),
    ]
)

RUN_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("owner", StringType()),
        StructField("fund", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

REPORT_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("owner", StringType()),
        StructField("fund", StringType()),
        StructField("report", StringType()),
        StructField("pivot_type", StringType()),
        StructField("classes", ArrayType(StringType())),
        StructField("ledgers", ArrayType(StringType())),
        StructField("requested_at", TimestampType()),
    ]
)

# Columns of the current (clean) tranche and PL tables.
CURRENT_TRANCHE = StructType(
    [
        StructField("owner", StringType()),
        StructField("fund", StringType()),
        StructField("upload_id", LongType()),
        StructField("row_no", IntegerType()),
        StructField("AllocationClass", StringType()),
        StructField("AccountSegmentID", LongType()),
        StructField("AdjustedBeginningGross", GROSS),
        StructField("TrancheTag", IntegerType()),
    ]
)

CURRENT_PL = StructType(
    [
        StructField("owner", StringType()),
        StructField("fund", StringType()),
        StructField("upload_id", LongType()),
        StructField("row_no", IntegerType()),
        StructField("AllocationClass", StringType()),
        StructField("AllocationClassCode", StringType()),
        StructField("LedgerAccount", StringType()),
        StructField("Amount", RAW_AMOUNT),
        StructField("Amount1", RAW_AMOUNT),
        StructField("Amount2", RAW_AMOUNT),
        StructField("Amount3", RAW_AMOUNT),
    ]
)

ALLOCATION_COLUMNS = [
    "pool",
    "AllocationClass",
    "AllocationClassCode",
    "AccountSegmentID",
    "AdjustedBeginningGross",
    "EP",
    "LedgerAccount",
    "Actual",
    "AllocatedPLSUM",
    "LedgerAmount",
    "LedgerAmountDiff",
    "AllocatedPL",
]

BOOL = BooleanType()

# The written allocation results: keys, scope, then ALLOCATION_COLUMNS.
ALLOCATION_RESULTS = StructType(
    [
        StructField("owner", StringType()),
        StructField("fund", StringType()),
        StructField("alloc_type", IntegerType()),
        StructField("pool", StringType()),
        StructField("AllocationClass", StringType()),
        StructField("AllocationClassCode", StringType()),
        StructField("AccountSegmentID", LongType()),
        StructField("AdjustedBeginningGross", GROSS_SUM),
        StructField("EP", SHARE),
        StructField("LedgerAccount", StringType()),
        StructField("Actual", MONEY),
        StructField("AllocatedPLSUM", MONEY),
        StructField("LedgerAmount", MONEY),
        StructField("LedgerAmountDiff", MONEY),
        StructField("AllocatedPL", MONEY),
    ]
)
