"""Writing jobs: reruns replace whole datasets, restarts neither lose nor double rows."""

from __future__ import annotations

import csv
import glob
import os
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from pnlspread import schemas
from pnlspread.plans.inputs import Inputs
from pnlspread.sources import sinks


def upload(number, sheets, day, landed=None):
    at = datetime(2026, 1, day)
    return number, "o", " f ", "made up.xlsx", sheets, at, landed or at


def write_tables(spark, root, uploads, tranche, pl):
    for name, rows, schema in (("fund_uploads", uploads, schemas.FUND_UPLOADS), ("tranche_rows", tranche, schemas.TRANCHE_ROWS), ("pl_rows", pl, schemas.PL_ROWS)):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def account(number, row, pool, who, gross, tag=None):
    return number, "TrancheData", row, pool, who, Decimal(gross), tag


def line(number, row, pool, ledger, amount):
    return number, "PL", row, pool, None, ledger, Decimal(amount), None, None, None


def test_csv_of_a_request_that_no_longer_matches(spark, scratch_dir):
    out = os.path.join(scratch_dir, "csv")
    rows = spark.createDataFrame([(1, "a,b"), (2, "c")], "request_id bigint, Ledger string")
    sinks.write_csv(rows, out, ["request_id"], ["Ledger"])
    sinks.write_csv_headers(rows.columns, rows.where("request_id = 2").select("request_id"), out, "request_id")
    texts = {k: "".join(open(name, encoding="utf-8").read() for name in glob.glob(f"{out}/request_id={k}/*.csv")) for k in (1, 2)}
    assert texts == {1: 'Ledger\n"a,b"\n', 2: "Ledger\n"}
