"""From raw documents to packed training sequences, one written stage after another.

Each stage takes ``(spark, docs, tables_dir)``. All but the last return the columns of
``documents``; what a stage rejects or cuts is gone for those after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lumen.llm import decontamination, line_dedup, packing, quality_rules, simhash
from lumen.session import work_path
from lumen.sources.stages import discard
from lumen.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are too short, repetitive, or outliers of their language and source."""
    return quality_rules.keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the lines that many sites print; ``n_chars`` follows the text."""
    return line_dedup.clean_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=4, distance=4).select(*docs.columns)


def benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontamination.remove_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2,048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of ``documents``.

    Every stage is written to the shared folder and read again; it is deleted once the next is written.
    """
    docs = read_table(spark, tables_dir, "documents")
    root = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        if number:
            discard(spark, f"{root}/{number - 1}")
        docs = spark.read.parquet(path)
    return docs
