"""Reading a corpus folder, and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pnlspread.session import scratch_path, shuffles_removed


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the cluster's shared checkpoint folder and read back.

    Later steps neither repeat the work nor depend on an executor that may go.
    """
    path = scratch_path(frame.sparkSession, name)
    with shuffles_removed(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
