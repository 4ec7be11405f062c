"""Keypoint jobs: cleaning, count quantiles, the visual-word codebook and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.paths import label_from_path
from lumen.operators import keypoints as kp
from lumen.session import input_fingerprint, work_path
from lumen.sources.stages import materialize, stage_exists
from lumen.sources.tables import read_table, table_path
from lumen.sources.text import write_lines

CODEBOOK_SIZE = 400
CODEBOOK_SEED = 1


def keypoint_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keypoint rows per item and outcome (ok, repeat, no_descriptor, bad_width, orphan)."""
    cleaned = kp.clean_keypoints(
        read_table(spark, tables_dir, "keypoints"), read_table(spark, tables_dir, "photos"), read_table(spark, tables_dir, "frames")
    )
    return kp.cleaning_counts(cleaned).select("item_id", "kind", "status", "rows")


def write_keypoint_cleaning(spark: SparkSession, tables_dir: str, ok_path: str, quarantine_path: str) -> None:
    cleaned = kp.clean_keypoints(
        read_table(spark, tables_dir, "keypoints"), read_table(spark, tables_dir, "photos"), read_table(spark, tables_dir, "frames")
    )
    kp.write_cleaned(cleaned, ok_path, quarantine_path)


def keypoint_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of keypoints per photo and per frame."""
    return kp.count_quantiles(
        read_table(spark, tables_dir, "keypoints"), read_table(spark, tables_dir, "photos"), read_table(spark, tables_dir, "frames")
    )


def _stage_dir(spark: SparkSession, tables_dir: str) -> str:
    key = input_fingerprint(
        spark, [table_path(tables_dir, "keypoints"), table_path(tables_dir, "photos")], "codebook-v1", CODEBOOK_SIZE, CODEBOOK_SEED
    )
    return work_path(spark, "visual_words", key)


def photo_words(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(codebook ``word_id, center``, descriptors with ``item_id, kp_id, word_id, sq_dist``).

    Both are written to the shared folder once and reused by every visual-word job.
    """
    base = _stage_dir(spark, tables_dir)
    if not (stage_exists(spark, base + "/codebook") and stage_exists(spark, base + "/assigned")):
        desc = kp.photo_descriptors(read_table(spark, tables_dir, "keypoints"), read_table(spark, tables_dir, "photos"))
        desc = materialize(spark, base + "/descriptors", desc)
        centers = kp.fit_codebook(desc, CODEBOOK_SIZE, 20, CODEBOOK_SEED)
        materialize(spark, base + "/codebook", kp.codebook_table(spark, centers))
        materialize(spark, base + "/assigned", kp.assign_words(desc, centers).drop("descriptor"))
    return spark.read.parquet(base + "/codebook"), spark.read.parquet(base + "/assigned")


def visual_word_codebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 400-word codebook with each word's size and the total cost."""
    codebook, assigned = photo_words(spark, tables_dir)
    return kp.codebook_report(assigned, codebook)


def codebook_centers(codebook: DataFrame) -> list[list[float]]:
    """The centres of a codebook table in word_id order (k rows, collected once)."""
    return [list(r["center"]) for r in codebook.orderBy("word_id").collect()]


def photo_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "photos").select(F.col("photo_id"), label_from_path("path").alias("label"))


def visual_word_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per photo visual-word histograms over the learned 400-word codebook."""
    codebook, assigned = photo_words(spark, tables_dir)
    k = codebook.count()
    hist = kp.word_histograms(assigned, k).withColumnRenamed("item_id", "photo_id")
    return hist.join(photo_labels(spark, tables_dir), "photo_id").select("photo_id", "label", "descriptors", "features")


def write_histograms(hist: DataFrame, path: str) -> None:
    """Write histograms as 'label,h1 … hk' text lines."""
    write_lines(hist, path, kp.histogram_line())


# ---------------------------------------------------------------- the answer in SQL (DuckDB), checked by the tests

KEYPOINT_CLEANING_SQL = """
WITH kinds AS (
  SELECT item_id, CASE WHEN bool_or(p) THEN 'photo' ELSE 'frame' END AS kind FROM (
    SELECT photo_id AS item_id, true AS p FROM photos UNION ALL SELECT frame_id, false FROM frames) GROUP BY item_id),
d AS (SELECT item_id, kp_id, any_value(descriptor) AS descriptor, count(*) AS copies FROM keypoints GROUP BY item_id, kp_id),
s AS (SELECT d.item_id, k.kind, copies,
        CASE WHEN descriptor IS NULL THEN 'no_descriptor' WHEN len(descriptor) <> 128 THEN 'bad_width'
             WHEN k.kind IS NULL THEN 'orphan' ELSE 'ok' END AS status
      FROM d LEFT JOIN kinds k USING (item_id)),
u AS (SELECT item_id, kind, status, 1 AS r FROM s UNION ALL
      SELECT item_id, kind, 'repeat', copies - 1 FROM s WHERE copies > 1)
SELECT item_id, kind, status, sum(r)::BIGINT AS rows FROM u GROUP BY ALL
"""
