"""Result sinks: partitioned Parquet results and CSV report exports.

Results are written with dynamic partition overwrite, so a rerun replaces
exactly the partitions it writes and leaves every other partition alone.
Spark stages each partition and moves it into place when the job commits;
a job stopped part-way leaves the earlier results in place, and its rerun
writes the same partitions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from pnlspread.session import scratch_path, shuffles_removed, sized_as_rows


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the ``partition_by`` partitions present in ``df`` at ``path`` (Parquet).

    Rows are gathered by partition first, which keeps files few; adaptive
    execution splits partitions that are too large for one task.
    """
    gathered = df.hint("rebalance", *[F.col(c) for c in partition_by])
    # readers of the results would otherwise find them on disk twice
    with shuffles_removed(df.sparkSession), sized_as_rows(df.sparkSession):
        gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def write_in_order(df: DataFrame, path: str, partition_by: list[str], position: str) -> None:
    """:func:`write_partitions` for rows that already lie in ranges of ``position``: each file keeps them in that order."""
    ordered = df.sortWithinPartitions(*partition_by, position)
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into a folder of its own under the checkpoint folder, and read back from there.

    Plans built on the result start at its files.  Steps that use such a table
    several times would otherwise hold a copy of everything before it for each
    use, which multiplies from step to step until the plan fills the driver.
    """
    path = scratch_path(df.sparkSession, name)
    with shuffles_removed(df.sparkSession), sized_as_rows(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str, partition_by: list[str], order: list[str]) -> None:
    """CSV files with a header row, UTF-8, no index column, one folder per partition value; rows in ``order``."""
    ordered = df.orderBy(*partition_by, *order)
    writer = ordered.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).csv(path)


def write_csv_headers(columns: list[str], values: DataFrame, path: str, partition: str) -> None:
    """For each of ``values`` (one column, ``partition``) a CSV file that holds the header of ``columns`` alone."""
    names = [F.lit(c).alias(c) for c in columns if c != partition]
    writer = values.select(partition, *names).write.mode("overwrite").option("header", False).option("encoding", "UTF-8")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition).csv(path)
