"""Captions for photos that nobody has described, from what people wrote about photos like them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.sources.text import write_dictionary

#: The most words of a caption.
LONGEST = 19

#: Described photos to a cluster, and the most clusters (their centres travel with tasks).
PHOTOS_PER_CLUSTER = 8
MOST_CLUSTERS = 1024

#: Rows of ``photo_id, embedding`` in; ``photo_id, sentence, probability`` out.
Captioner = Callable[[DataFrame], DataFrame]

_CAPTIONS = "cluster int, sentence string, probability double"


def write_captioner(photos: DataFrame, captions: DataFrame, vocab: DataFrame, path: str, seed: int = 5) -> None:
    """Learn which captions fit an embedding, and write that and the vocabulary to ``path``.

    ``photos`` has ``photo_id, embedding``, ``captions`` has ``caption_id, image_id, tokens,
    token_ids``. Photos alike form a k-means cluster, in which a word is as likely as the share of
    photos described with it. Of the captions written about them, the cluster gets the one whose
    words are likeliest on average; its probability is the product over its words. Captions with
    unknown words, or more than ``LONGEST``, are left out.
    """
    words = F.size("tokens") - 2
    known = captions.where(words.between(1, LONGEST) & (F.array_max("token_ids") < vocab.count()))
    rows = photos.join(known.select(F.col("image_id").alias("photo_id")).distinct(), "photo_id", "left_semi")
    rows = rows.withColumn("_v", array_to_vector("embedding")).persist()
    write_dictionary(vocab, path + "/vocabulary")
    total = rows.count()
    if total < 2:
        rows.sparkSession.createDataFrame([], _CAPTIONS).write.mode("overwrite").parquet(path + "/captions")
        return
    k = min(MOST_CLUSTERS, max(2, total // PHOTOS_PER_CLUSTER))
    clusters = KMeans(k=k, seed=seed, featuresCol="_v", predictionCol="cluster", maxIter=30).fit(rows)
    clusters.write().overwrite().save(path + "/clusters")
    placed = known.join(clusters.transform(rows).select(F.col("photo_id").alias("image_id"), "cluster"), "image_id")
    spoken = placed.select("cluster", "caption_id", "image_id", F.explode(F.slice("tokens", 2, words)).alias("word"))
    sizes = placed.groupBy("cluster").agg(F.countDistinct("image_id").alias("size"))
    likely = spoken.groupBy("cluster", "word").agg(F.countDistinct("image_id").alias("n")).join(sizes, "cluster").select(
        "cluster", "word", (F.col("n") / F.col("size")).alias("p"))
    scored = spoken.join(likely, ["cluster", "word"]).groupBy("caption_id").agg(F.round(F.avg("p"), 9).alias("mean"), F.exp(F.sum(F.log("p"))).alias("probability"))
    fits = placed.join(scored, "caption_id").select("cluster", F.array_join(F.slice("tokens", 2, words), " ").alias("sentence"), "probability", "mean")
    best = fits.groupBy("cluster").agg(F.max_by(F.struct("sentence", "probability"), F.struct("mean", "sentence")).alias("b"))
    best.select("cluster", "b.*").write.mode("overwrite").parquet(path + "/captions")
    rows.unpersist()


def load_captioner(spark: SparkSession, path: str) -> Captioner:
    """The captioner written to ``path``; one that learned from fewer than two photos gives no rows."""
    captions = spark.read.schema(_CAPTIONS).parquet(path + "/captions")
    if not captions.take(1):
        return lambda asked: asked.select("photo_id", F.lit("").alias("sentence"), F.lit(0.0).alias("probability")).where("false")
    clusters = KMeansModel.load(path + "/clusters")
    # for a cluster that lost its last photo to others when the centres settled
    common = captions.orderBy(F.col("probability").desc(), "sentence").first()

    def give(asked: DataFrame) -> DataFrame:
        near = clusters.transform(asked.withColumn("_v", array_to_vector("embedding"))).select("photo_id", "cluster")
        return near.join(captions, "cluster", "left").select(
            "photo_id", F.coalesce("sentence", F.lit(common["sentence"])).alias("sentence"),
            F.coalesce("probability", F.lit(common["probability"])).alias("probability"))

    return give


def right_words(given: DataFrame, captions: DataFrame) -> DataFrame:
    """One row: ``photos, words, right_share, dealt_share`` of sentences given to photos that people described.

    A word is right if a caption of the photo holds it. ``dealt_share`` is the mean share of right
    words if the same sentences were dealt to these photos in every possible way.
    """
    said = given.select("photo_id", F.explode(F.split("sentence", " ")).alias("word"))
    own = captions.select(F.col("image_id").alias("photo_id"), F.explode("tokens").alias("word")).distinct().join(given.select("photo_id"), "photo_id", "left_semi")
    hits = said.join(own.withColumn("right", F.lit(1)), ["photo_id", "word"], "left").groupBy("word").agg(F.count("*").alias("n"), F.sum("right").alias("right"))
    per_word = hits.join(own.groupBy("word").agg(F.count("*").alias("holders")), "word", "left")
    photos = given.count()
    return per_word.agg(
        F.lit(photos).cast("long").alias("photos"), F.coalesce(F.sum("n"), F.lit(0)).alias("words"),
        (F.coalesce(F.sum("right"), F.lit(0)) / F.sum("n")).alias("right_share"),
        (F.coalesce(F.sum(F.col("n") * F.col("holders")), F.lit(0)) / F.sum("n") / F.lit(float(max(photos, 1)))).alias("dealt_share"))
