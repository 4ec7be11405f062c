"""Language jobs: texts that are in another language than stated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.operators import languages as la
from lumen.sources.tables import read_table


def document_language_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and stories in another language than stated, so that each is judged among texts of its own."""
    rows = lambda table, key: read_table(spark, tables_dir, table).select(F.lit(table).alias("origin"), F.col(key).alias("id"), "text", "lang")
    return la.language_mismatches(rows("documents", "doc_id").unionByName(rows("stories", "story_id")))
