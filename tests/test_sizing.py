"""Joins of many rows with a side that is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from pnlspread.functions import sizing
from pnlspread.session import sized_as_rows
from pnlspread.sources.sinks import stored
from tests.conftest import spark_rows


def test_large_class_is_dealt_to_several_tasks(spark, monkeypatch):
    accounts = spark.range(400).select(F.when(F.col("id") % 10 == 9, None).when(F.col("id") % 10 == 8, "idle").otherwise("hot").alias("class"), F.col("id").alias("account"))
    accounts = accounts.union(spark.createDataFrame([("rare", -1)], "class string, account long"))
    lines = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("hot", "c"), ("rare", "a")], "class string, line string")
    plain = {how: spark_rows(accounts.join(lines, "class", how)) for how in ("inner", "left")}
    monkeypatch.setattr(sizing, "MAX_BYTES", 0)
    monkeypatch.setattr(sizing, "CLASS_ROWS", 50)
    joined = sizing.beside(lines, ["class"], "account")
    for how, rows in plain.items():
        assert spark_rows(joined(accounts, how)) == rows
    tasks = joined(accounts, "inner").where("class = 'hot'").groupBy(F.spark_partition_id()).count()
    assert tasks.count() > 4
    assert tasks.agg(F.max("count")).first()[0] < 600


def joined_plan(rows, side, how="inner") -> str:
    return rows.join(side, "id", how)._jdf.queryExecution().sparkPlan().toString()


def test_side_too_large_to_broadcast_is_not_broadcast_for_its_small_files(spark, monkeypatch):
    rows, side = spark.range(100), spark.range(50).withColumn("name", F.lit("x" * 50))
    assert "BroadcastHashJoin" in joined_plan(rows, sizing.sized_broadcast(side))
    monkeypatch.setattr(sizing, "MAX_BYTES", 1000)
    for how in ("inner", "left", "left_semi"):
        assert "BroadcastHashJoin" not in joined_plan(rows, sizing.sized_broadcast(side), how)


def test_stored_steps_are_planned_by_the_size_of_their_rows(spark):
    """A million equal names take 4 MB in a file and 60 MB in memory."""
    table = stored(spark.range(1 << 20).withColumn("name", F.lit("x" * 40)), "names")
    files = spark.read.parquet(*table.inputFiles())
    assert "BroadcastHashJoin" in joined_plan(files, files.withColumnRenamed("name", "other"))
    with sized_as_rows(spark):
        files = spark.read.parquet(*table.inputFiles())
        assert "BroadcastHashJoin" not in joined_plan(files, files.withColumnRenamed("name", "other"))
