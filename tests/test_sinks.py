"""Stored steps: what they leave on disk."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pnlspread.llm import tables
from pnlspread.sources import sinks


def shuffles(spark) -> int:
    return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().size()


@pytest.mark.parametrize("stored", [sinks.stored, tables.stored], ids=["sheets", "corpus"])
def test_stored_steps_leave_no_shuffles(spark, stored):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, was = shuffles(spark), spark.conf.get(setting)
    counts = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    assert shuffles(spark) <= before
    assert spark.conf.get(setting) == was
    assert {tuple(r) for r in counts.collect()} == {(k, 100) for k in range(10)}


def test_written_partitions_leave_no_shuffles(spark, scratch_dir):
    before = shuffles(spark)
    sinks.write_partitions(spark.range(1000).withColumn("k", F.col("id") % 10), f"{scratch_dir}/results", ["k"])
    assert shuffles(spark) <= before
    assert spark.read.parquet(f"{scratch_dir}/results").groupBy("k").count().where("count = 100").count() == 10
