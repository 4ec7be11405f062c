"""Keypoint descriptors: cleaning, per-item counts, visual-word codebooks and histograms."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from lumen.functions.draws import keep_with_probability
from lumen.functions.partitions import spread
from lumen.functions.vectors import nearest_rows

WIDTH = 128
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def item_kinds(photos: DataFrame, frames: DataFrame) -> DataFrame:
    """``item_id, kind``: 'photo' for photo ids, 'frame' for frame ids (a photo id wins)."""
    p = photos.select(F.col("photo_id").alias("item_id")).distinct().withColumn("_p", F.lit(1))
    f = frames.select(F.col("frame_id").alias("item_id")).distinct().withColumn("_f", F.lit(1))
    both = p.join(f, "item_id", "full")
    return both.select("item_id", F.when(F.col("_p") == 1, "photo").otherwise("frame").alias("kind"))


def dedupe(keypoints: DataFrame) -> DataFrame:
    """One row per (item_id, kp_id) with ``copies``; rows sharing that key are copies of each other.

    The count is a partial aggregate, so a photo holding a large share of all rows is
    reduced before the shuffle.
    """
    return keypoints.groupBy("item_id", "kp_id").agg(
        F.first("x").alias("x"), F.first("y").alias("y"), F.first("descriptor").alias("descriptor"), F.count("*").alias("copies")
    )


def valid_descriptor(width: int = WIDTH):
    return F.col("descriptor").isNotNull() & (F.size("descriptor") == width)


def clean_keypoints(keypoints: DataFrame, photos: DataFrame, frames: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each (item_id, kp_id) once with ``kind``, ``status`` (no_descriptor, bad_width, orphan, ok) and ``copies``."""
    kinds = item_kinds(photos, frames)
    d = dedupe(keypoints).join(kinds, "item_id", "left")
    status = (
        F.when(F.col("descriptor").isNull(), F.lit("no_descriptor"))
        .when(F.size("descriptor") != width, F.lit("bad_width"))
        .when(F.col("kind").isNull(), F.lit("orphan"))
        .otherwise(F.lit("ok"))
    )
    return d.withColumn("status", status)


def cleaning_counts(cleaned: DataFrame) -> DataFrame:
    """``item_id, kind, status, rows``: outcomes per item; repeats are every copy after the first."""
    firsts = cleaned.select("item_id", "kind", "status", F.lit(1).cast("long").alias("rows"))
    repeats = cleaned.where(F.col("copies") > 1).select(
        "item_id", "kind", F.lit("repeat").alias("status"), (F.col("copies") - 1).alias("rows")
    )
    return firsts.unionByName(repeats).groupBy("item_id", "kind", "status").agg(F.sum("rows").alias("rows"))


def write_cleaned(cleaned: DataFrame, ok_path: str, quarantine_path: str) -> None:
    """Write ok keypoints (once each) and quarantined ones as separate tables.

    The quarantine holds what a keypoint's row held, its status and how many rows were alike;
    the copies of a keypoint after the first have the status 'repeat'.
    """
    cleaned.where(F.col("status") == "ok").select("item_id", "kp_id", "x", "y", "descriptor").write.mode("overwrite").parquet(ok_path)
    columns = ["item_id", "kp_id", "x", "y", "descriptor", "kind", "status", F.col("copies").alias("rows")]
    firsts = cleaned.where(F.col("status") != "ok").withColumn("copies", F.lit(1).cast("long"))
    repeats = cleaned.where(F.col("copies") > 1).withColumns({"status": F.lit("repeat"), "copies": F.col("copies") - 1})
    firsts.select(*columns).unionByName(repeats.select(*columns)).write.mode("overwrite").parquet(quarantine_path)


def count_quantiles(keypoints: DataFrame, photos: DataFrame, frames: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per kind: items and approximate quartiles, 90th and 99th percentiles of keypoints per item.

    Counts use each (item_id, kp_id) once; the quantiles come from Greenwald–Khanna
    sketches merged across tasks, without a sort. Rank error is about 1 / accuracy.
    """
    per_item = keypoints.select("item_id", "kp_id").distinct().groupBy("item_id").agg(F.count("*").alias("c"))
    kinded = per_item.join(item_kinds(photos, frames), "item_id")
    q = F.percentile_approx("c", list(QUANTILES), accuracy)
    agg = kinded.groupBy("kind").agg(F.count("*").alias("items"), q.alias("_q"))
    names = ["p25", "p50", "p75", "p90", "p99"]
    return agg.select("kind", "items", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])


# ---------------------------------------------------------------- codebooks


def photo_descriptors(keypoints: DataFrame, photos: DataFrame, width: int = WIDTH) -> DataFrame:
    """``item_id, kp_id, descriptor``: valid descriptors of photos, each (item_id, kp_id) once.

    Repeats go before the join: grouping after it would reuse its partitioning by item, and
    a photo with very many keypoints would stay in one task.
    """
    ids = photos.select(F.col("photo_id").alias("item_id")).distinct()
    once = keypoints.where(valid_descriptor(width)).groupBy("item_id", "kp_id").agg(F.first("descriptor").alias("descriptor"))
    return once.join(ids, "item_id", "left_semi")


#: About how many descriptors the first centres are drawn from. Every iteration uses all of them.
START_FROM = 100_000


def fit_codebook(descriptors: DataFrame, k: int = 400, max_iter: int = 20, seed: int = 1) -> list[list[float]]:
    """k-means centres (k-means|| start, Lloyd iterations) of the descriptors.

    An iteration reads them once as they are stored. Its tasks add up the descriptors nearest to
    each centre, block by block with matrix products, so none has to be kept in memory.
    """
    share = START_FROM / max(1, descriptors.count())
    some = descriptors if share >= 1 else descriptors.where(keep_with_probability(share, seed, *descriptors.columns))
    vecs = some.select(array_to_vector(F.col("descriptor")).alias("features"))
    start = KMeans(k=k, maxIter=0, seed=seed, featuresCol="features", initSteps=2, solver="block").fit(vecs)
    centers, rows = np.array(start.clusterCenters(), dtype=np.float64), spread(descriptors.select("descriptor"))
    for _ in range(max_iter):
        near = rows.mapInArrow(_sums_by_center(centers), "word int, size long, total array<double>")
        total = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(centers.shape[1])])
        sums = near.groupBy("word").agg(F.sum("size").alias("size"), total.alias("total")).collect()
        moved = centers.copy()
        for r in sums:
            moved[r.word] = np.array(r.total) * (1.0 / r["size"])
        far = np.linalg.norm(moved - centers, axis=1).max()
        centers = moved
        if far <= 1e-4:
            break
    return centers.tolist()


def _sums_by_center(centers: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of each task's descriptors, how many are nearest to a centre, and their sum."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = np.zeros_like(centers), np.zeros(len(centers), dtype=np.int64)
        half = (centers**2).sum(axis=1) / 2
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                x = part["descriptor"].flatten().to_numpy().reshape(len(part), -1).astype(np.float64)
                word = np.argmin(half - x @ centers.T, axis=1)
                order = np.argsort(word, kind="stable")
                found, first = np.unique(word[order], return_index=True)
                total[found] += np.add.reduceat(x[order], first, axis=0)
                size += np.bincount(word, minlength=len(centers))
        used = np.flatnonzero(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(size[used]), pa.array(list(total[used]), pa.list_(pa.float64()))], names=["word", "size", "total"])

    return add_up


def assign_words(df: DataFrame, centers: list[list[float]], column: str = "descriptor") -> DataFrame:
    """Add ``word_id`` and ``sq_dist``: the nearest centre (lowest id on ties) by exact squared distance.

    The codebook (k × width doubles, bounded by k) ships with the task; each Arrow batch is
    assigned with one matrix product plus an exact re-check of near-ties.
    """
    C = np.asarray(centers, dtype=np.float64)
    schema = StructType([StructField("word_id", IntegerType()), StructField("sq_dist", DoubleType())])

    @F.pandas_udf(schema)
    def nearest(desc: pd.Series) -> pd.DataFrame:
        if len(desc) == 0:
            return pd.DataFrame({"word_id": pd.Series([], dtype="int32"), "sq_dist": pd.Series([], dtype="float64")})
        X = np.stack([np.asarray(v, dtype=np.float64) for v in desc])
        idx, dist = nearest_rows(X, C)
        return pd.DataFrame({"word_id": idx.astype("int32"), "sq_dist": dist})

    return spread(df).withColumn("_w", nearest(F.col(column))).withColumn("word_id", F.col("_w.word_id")).withColumn(
        "sq_dist", F.col("_w.sq_dist")
    ).drop("_w")


def codebook_table(spark, centers: list[list[float]]) -> DataFrame:
    return spark.createDataFrame([(i, c) for i, c in enumerate(centers)], "word_id int, center array<double>")


def codebook_report(assigned: DataFrame, codebook: DataFrame) -> DataFrame:
    """``word_id, center, size, cost``: descriptors per word and the total squared distance."""
    sizes = assigned.groupBy("word_id").agg(F.count("*").alias("size"))
    cost = assigned.agg(F.sum("sq_dist").alias("cost")).first()["cost"]
    return codebook.join(sizes, "word_id", "left").select(
        "word_id", "center", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.lit(cost).cast("double").alias("cost")
    )


def word_histograms(assigned: DataFrame, k: int, item: str = "item_id") -> DataFrame:
    """``item, descriptors, features``: per item the share of its descriptors on each of k words."""
    counts = assigned.groupBy(item, "word_id").agg(F.count("*").alias("n"))
    per_item = counts.groupBy(item).agg(
        F.map_from_entries(F.collect_list(F.struct("word_id", "n"))).alias("_m"), F.sum("n").alias("descriptors")
    )
    features = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0)).cast("double") / F.col("descriptors"),
    )
    return per_item.select(item, "descriptors", features.alias("features"))


def histogram_line(label: str = "label", features: str = "features"):
    """The text line 'label,h1 h2 … hk' of a histogram row."""
    return F.concat(F.col(label), F.lit(","), F.array_join(F.transform(features, lambda v: v.cast("string")), " "))
