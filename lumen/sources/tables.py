"""Parquet tables: one file (or folder) per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumen.session import ship_package


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; column pruning and filters reach the scan."""
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    The table may be a file or a folder of part files. What is added later, as another part
    or under another name of the same pattern (``name*.parquet``), arrives as new micro-batches.
    """
    ship_package(spark)
    files = f"{tables_dir.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.format("parquet").schema(spark.read.parquet(files).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(files)
