"""Reusable stages: write a stage's table once, then read it back on later runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def stage_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed write (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(found))


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame] | DataFrame) -> DataFrame:
    """Return the table at ``path``, building and writing it first if it is not complete.

    Writing to the shared folder both cuts the lineage and lets a restarted job skip
    finished stages.
    """
    if not stage_exists(spark, path):
        df = build() if callable(build) else build
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller wrote in this run and needs no more."""
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(written, True)
