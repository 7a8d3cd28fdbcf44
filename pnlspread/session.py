"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects; a cluster's own values win when already set.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "pnlspread", **conf: str) -> SparkSession:
    """Create a session with the settings the jobs expect.

    ``conf`` entries override :data:`JOB_CONF`; the web UI stays off.  An
    already running session is returned as it is.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Raises when neither the setting nor the context's checkpoint directory is
    known: jobs that cut lineage must write to storage every executor sees.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _set_meanwhile(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files behind.

    Otherwise Spark removes them when the driver next collects garbage, and jobs
    of many stored steps hold the shuffles of most steps on disk at once.
    """
    with _set_meanwhile(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


@contextmanager
def sized_as_rows(spark: SparkSession) -> Iterator[None]:
    """Queries planned inside take tables for as large as their rows are in memory.

    Spark goes by the size of the files, and sorted lines take 40 times as much
    unpacked: it would gather tables of hundreds of MB in the driver to broadcast them.
    """
    with _set_meanwhile(spark, "spark.sql.sources.fileCompressionFactor", "40"):
        yield
