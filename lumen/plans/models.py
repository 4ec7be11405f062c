"""Model jobs: regression lines, clustering, classifiers on embeddings, pixels and visual words.

Fitted models are saved with their label tables under the shared folder; jobs that score
with a saved model load it once for the whole table.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.partitions import in_parts, spread
from lumen.functions.paths import label_from_path
from lumen.operators import embeddings as em
from lumen.operators import keypoints as kp
from lumen.operators import models as md
from lumen.operators import objects as ob
from lumen.operators import photos as ph
from lumen.operators import video as vd
from lumen.plans.embeddings import current_embeddings
from lumen.plans.keypoints import photo_labels, photo_words
from lumen.plans.video import clip_outlines
from lumen.session import input_fingerprint, work_path
from lumen.sources.stages import materialize, stage_exists
from lumen.sources.tables import read_table, table_path

SPLIT_SEED = 11
PIXEL_SIDE = 100
PIXEL_HOLDOUT = 0.15
PIXEL_SEED = 15
#: Photos whose histograms a task learns from.
PHOTOS_TO_A_TASK = 10_000


def _model_dir(spark: SparkSession, tables_dir: str, name: str, tables: list[str], *params: object) -> str:
    key = input_fingerprint(spark, [table_path(tables_dir, t) for t in tables], name, *params)
    return work_path(spark, "models", name, key)


# ---------------------------------------------------------------- braking distances


def stopping_distance_line(spark: SparkSession, tables_dir: str, first: int = 200) -> DataFrame:
    """Least-squares line of distance on speed over the first 200 tests, with errors per split."""
    tests = read_table(spark, tables_dir, "stop_tests")
    cut = tests.select("row_no").orderBy("row_no").limit(first).agg(F.max("row_no").alias("m")).first()["m"]
    split = F.when(F.col("row_no") <= F.lit(cut), F.lit("train")).otherwise(F.lit("test")) if cut is not None else F.lit("test")
    rows = tests.withColumn("split", split).where(F.col("speed").isNotNull() & F.col("dist").isNotNull())
    rows = rows.select("split", F.col("speed").cast("double").alias("x"), F.col("dist").cast("double").alias("y"))
    fit = rows.where(F.col("split") == "train").agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"), F.countDistinct("x").alias("xs")
    ).first()
    slope, intercept = (fit["slope"], fit["intercept"]) if fit["xs"] >= 2 else (None, None)
    if slope is None:
        resid2 = F.lit(None).cast("double")
    else:
        resid2 = F.pow(F.col("y") - (F.lit(slope) * F.col("x") + F.lit(intercept)), 2)
    errors = rows.groupBy("split").agg(F.count("*").alias("n"), F.sum(resid2).alias("sse"))
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    out = splits.join(errors, "split", "left").select("split", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "sse")
    ok = F.col("n") > 0
    return out.select(
        "split", "n",
        F.lit(slope).cast("double").alias("slope"), F.lit(intercept).cast("double").alias("intercept"),
        F.when(ok, F.col("sse") / F.col("n")).alias("mse"),
        F.when(ok, F.col("sse")).cast("double").alias("sse"),
        F.when(ok, F.col("sse") / (2 * F.col("n"))).alias("half_mse"),
    )


# ---------------------------------------------------------------- specimens


def _specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_table(spark, tables_dir, "specimens")
    return s.where(F.col("features").isNotNull() & (F.size("features") == 8))


def specimen_kmeans(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Two clusters of specimen features: centres, sizes and the total within-cluster cost; model saved."""
    rows = md.as_features(_specimens(spark, tables_dir), "features")
    model = md.fit_kmeans(rows, k, 20, seed)
    md.save_model(model, None, _model_dir(spark, tables_dir, "specimen_kmeans", ["specimens"], k, seed), spark)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    best = md.nearest_center(F.col("features"), centers)
    assigned = rows.select(best.alias("_b")).select(F.col("_b.i").alias("cluster"), F.col("_b.d").alias("d"))
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("size"))
    cost = assigned.agg(F.sum("d")).first()[0]
    table = spark.createDataFrame([(i, c) for i, c in enumerate(centers)], "cluster int, center array<double>")
    return table.join(sizes, "cluster", "left").select(
        "cluster", "center", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.lit(cost).cast("double").alias("cost")
    )


def specimen_linear_regression(spark: SparkSession, tables_dir: str, seed: int = 5) -> DataFrame:
    """No-intercept least squares of label on eight features over a random 95/5 split; model saved."""
    rows = _specimens(spark, tables_dir).where(F.col("label").isNotNull())
    rows = rows.withColumn("split", F.when(md.holdout(seed, 0.05, "specimen_id"), "test").otherwise("train"))
    rows = md.as_features(rows, "features")
    model = md.fit_least_squares(rows.where(F.col("split") == "train"))
    md.save_model(model, None, _model_dir(spark, tables_dir, "specimen_linear", ["specimens"], seed), spark)
    w = [float(x) for x in model.coefficients]
    pred = F.aggregate(F.zip_with(F.col("features"), F.array(*[F.lit(x) for x in w]), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    errs = md.regression_errors(rows, "label", pred, "split")
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    out = splits.join(errs, "split", "left")
    return out.select(
        "split", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mse", F.col("sse").cast("double").alias("sse"),
        F.array(*[F.lit(x) for x in w]).alias("weights"),
    )


# ---------------------------------------------------------------- softmax on cached embeddings


def _softmax_parts(spark: SparkSession, tables_dir: str):
    rows = current_embeddings(spark, tables_dir, in_photos=False)
    train = rows.where(F.col("split") == "training")
    labels = md.label_table(train)
    model = md.fit_softmax(md.as_features(md.index_labels(train, labels), "embedding"))
    md.save_model(model, labels, _model_dir(spark, tables_dir, "softmax_embedding", ["bottlenecks"]), spark)
    test = md.as_features(rows.where(F.col("split") == "testing"), "embedding")
    return md.score(model, test, labels), labels


def softmax_embedding_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions of a softmax classifier trained on cached embeddings."""
    pred, _ = _softmax_parts(spark, tables_dir)
    return pred.select("path", "label", "predicted", "probability")


def softmax_embedding_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy and mean cross-entropy of the softmax classifier."""
    pred, labels = _softmax_parts(spark, tables_dir)
    return md.classification_metrics(pred, labels=labels)


# ---------------------------------------------------------------- pixel classifier


def pixel_features(photos: DataFrame, side: int = PIXEL_SIDE) -> DataFrame:
    """Decodable photos with label and grey values resized to side × side."""
    return spread(photos.where(ph.decodable())).select(
        "photo_id", label_from_path("path").alias("label"),
        ph.grey_resized(side)("pixels", "width", "height", "channels").alias("features"),
    )


def pixel_model_dir(spark: SparkSession, tables_dir: str) -> str:
    return _model_dir(spark, tables_dir, "pixel_mlp", ["photos"], PIXEL_SIDE, PIXEL_HOLDOUT, PIXEL_SEED)


def pixel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos as :func:`pixel_features` gives them, with ``held_out``: true for those not learned from."""
    feats = pixel_features(read_table(spark, tables_dir, "photos"))
    return feats.withColumn("held_out", md.holdout(PIXEL_SEED, PIXEL_HOLDOUT, "photo_id"))


def fit_pixels(train: DataFrame, labels: list[str]):
    """A one-hidden-layer network on the ``features`` and ``label`` of photos or uploads."""
    return md.fit_mlp(md.as_features(md.index_labels(train, labels), "features"), PIXEL_SIDE * PIXEL_SIDE, len(labels), max_iter=50)


def _pixel_parts(spark: SparkSession, tables_dir: str):
    feats = pixel_rows(spark, tables_dir)
    train = feats.where(~F.col("held_out"))
    labels = md.label_table(train)
    path = pixel_model_dir(spark, tables_dir)
    if stage_exists(spark, path + "/labels"):
        model, labels = md.load_model(spark, path, "mlp")
    else:
        model = fit_pixels(train, labels)
        md.save_model(model, labels, path, spark)
    held = md.as_features(feats.where(F.col("held_out")), "features")
    return md.score(model, held, labels), labels


def pixel_neural_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of a one-hidden-layer network on grey 100 × 100 pixels."""
    pred, _ = _pixel_parts(spark, tables_dir)
    return pred.select("photo_id", "label", "predicted")


def pixel_neural_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred, labels = _pixel_parts(spark, tables_dir)
    return md.classification_metrics(pred, labels=labels)


# ---------------------------------------------------------------- transfer learning on the embedding cache


def transfer_model_dir(spark: SparkSession, tables_dir: str) -> str:
    return _model_dir(spark, tables_dir, "transfer_head", ["photos", "bottlenecks"])


def transfer_rows(spark: SparkSession, tables_dir: str, embedder=ph.ProjectionEmbedder) -> DataFrame:
    """Ok photos with label, split and a current embedding; cache gaps are embedded and appended first."""
    photos = read_table(spark, tables_dir, "photos")
    inventory = ph.photo_inventory(photos)
    ok = inventory.where(F.col("status") == "ok")
    if ok.select("label").distinct().count() < 2:
        raise ValueError("need at least two labels to retrain")
    raw = read_table(spark, tables_dir, "bottlenecks")
    added_path = transfer_model_dir(spark, tables_dir) + "/cache_added"
    cache = raw.unionByName(spark.read.parquet(added_path)) if stage_exists(spark, added_path) else raw
    usable = em.usable_cache(em.parse_cache(cache))
    missing = em.refresh_list(inventory, cache, usable)
    todo = photos.join(missing.select("path"), "path", "left_semi").join(ok.select("photo_id"), "photo_id", "left_semi")
    if not todo.isEmpty():
        new = ph.embed_images(todo, embedder).groupBy("path").agg(F.min_by("embedding", "photo_id").alias("embedding"))
        em.append_embeddings(added_path, new)
        cache = raw.unionByName(spark.read.parquet(added_path))
        usable = em.usable_cache(em.parse_cache(cache))
    current = em.labelled_current(usable).select("path", "split", "embedding")
    return ok.select("photo_id", "path", "label").join(current, "path")


def _transfer_parts(spark: SparkSession, tables_dir: str):
    rows = transfer_rows(spark, tables_dir)
    path = transfer_model_dir(spark, tables_dir)
    if stage_exists(spark, path + "/labels"):
        model, labels = md.load_model(spark, path, "logistic")
    else:
        train = rows.where(F.col("split") == "training")
        labels = md.label_table(train)
        counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count("*").alias("n")).collect()}
        total, k = sum(counts.values()), len(counts)
        weights = F.create_map(*[x for lbl, n in counts.items() for x in (F.lit(lbl), F.lit(total / (k * n)))])
        train = md.index_labels(train, labels).withColumn("weight", F.try_element_at(weights, F.col("label")))
        model = md.fit_softmax(md.as_features(train, "embedding"), weight="weight")
        md.save_model(model, labels, path, spark)
    scored = md.score(model, md.as_features(rows, "embedding"), labels)
    return scored, labels


def transfer_learning_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions of a class-weighted softmax head on cached photo embeddings."""
    scored, _ = _transfer_parts(spark, tables_dir)
    test = scored.where(F.col("split") == "testing")
    return test.select("photo_id", "path", "label", "predicted", (F.col("label") == F.col("predicted")).alias("correct"))


def transfer_learning_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and cross-entropy of the retrained head per split."""
    scored, labels = _transfer_parts(spark, tables_dir)
    parts = [md.classification_metrics(scored.where(F.col("split") == s), labels=labels).withColumn("split", F.lit(s))
             for s in ("training", "validation", "testing")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transfer_misclassified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test photos the retrained head gets wrong, with the predicted label."""
    return transfer_learning_retrain(spark, tables_dir).where(~F.col("correct"))


def label_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label ranked by the retrained head's probability for every cached photo."""
    path = transfer_model_dir(spark, tables_dir)
    if not stage_exists(spark, path + "/labels"):
        _transfer_parts(spark, tables_dir)
    model, labels = md.load_model(spark, path, "logistic")
    usable = em.usable_cache(em.parse_cache(read_table(spark, tables_dir, "bottlenecks")))
    current = usable.where(F.col("model_id") == em.CURRENT_MODEL).select("path", "embedding")
    first = read_table(spark, tables_dir, "photos").groupBy("path").agg(F.min("photo_id").alias("photo_id"))
    rows = current.join(first, "path")
    probs = model.transform(md.as_features(rows, "embedding")).select("photo_id", vector_to_array("probability").alias("p"))
    exploded = probs.select("photo_id", F.posexplode("p").alias("label_index", "score"))
    from pyspark.sql.window import Window

    w = Window.partitionBy("photo_id").orderBy(F.col("score").desc(), F.col("label_index"))
    return exploded.select(
        "photo_id", md.name_labels(F.col("label_index"), labels).alias("label"), "score",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def predicted_class_gallery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested flower class: how often it was asked for and the photos whose top label it is."""
    from lumen.operators import chat as ch
    from lumen.plans.chat import parsed_requests

    requests = parsed_requests(spark, tables_dir).where(ch.has_param("flowers"))
    asked = requests.select(
        "request_id", "session_id", "event_ts", ch.param("flowers").alias("_raw")
    ).withColumn("requested", F.trim(F.regexp_replace(F.lower(F.col("_raw")), "[^a-z0-9]+", " ")))
    asked = asked.where(F.col("requested").isNotNull() & (F.col("requested") != ""))
    counts = asked.groupBy("requested").agg(F.count("*").alias("requests"))
    top = label_ranking(spark, tables_dir).where(F.col("rank") == 1).groupBy(F.col("label").alias("requested")).agg(
        F.array_sort(F.collect_list("photo_id")).alias("photo_ids")
    )
    return counts.join(top, "requested", "left").select(
        "requested", "requests", F.coalesce("photo_ids", F.array().cast("array<bigint>")).alias("photo_ids")
    )


def gallery_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flower request: the gallery to push to its session's display."""
    from lumen.operators import chat as ch
    from lumen.plans.chat import parsed_requests

    requests = parsed_requests(spark, tables_dir).where(ch.has_param("flowers"))
    asked = requests.select(
        "session_id", "request_id", "event_ts",
        F.trim(F.regexp_replace(F.lower(ch.param("flowers")), "[^a-z0-9]+", " ")).alias("requested"),
    ).where(F.col("requested") != "")
    return asked.join(predicted_class_gallery(spark, tables_dir).select("requested", "photo_ids"), "requested")


# ---------------------------------------------------------------- visual-word classifiers


def bow_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled photo histograms over the shared 400-word codebook, with the 70/30 split (seed 11).

    They are written once and read by every classifier.
    """

    def build() -> DataFrame:
        codebook, assigned = photo_words(spark, tables_dir)
        return kp.word_histograms(assigned, codebook.count()).withColumnRenamed("item_id", "photo_id").join(photo_labels(spark, tables_dir), "photo_id")

    hist = in_parts(materialize(spark, _model_dir(spark, tables_dir, "histograms", ["photos", "keypoints"]), build), PHOTOS_TO_A_TASK)
    return hist.withColumn("split", F.when(md.holdout(SPLIT_SEED, 0.3, "photo_id"), "test").otherwise("train"))


def _tree_parts(spark: SparkSession, tables_dir: str):
    hist = md.as_features(bow_histograms(spark, tables_dir), "features")
    path = _model_dir(spark, tables_dir, "bow_tree", ["photos", "keypoints"])
    if not stage_exists(spark, path + "/grid"):
        train = hist.where(F.col("split") == "train")
        labels = md.label_table(train)
        model, tried = md.tune_tree(md.index_labels(train, labels), bins=100, seed=SPLIT_SEED)
        md.save_model(model, labels, path, spark)
        materialize(spark, path + "/grid", spark.createDataFrame(tried, "impurity string, depth int, validation_error double"))
    model, labels = md.load_model(spark, path, "tree")
    grid = spark.read.parquet(path + "/grid").orderBy(F.desc("impurity"), "depth")  # as they were tried
    pred = md.score(model, hist.where(F.col("split") == "test"), labels)
    return pred, labels, grid


def bow_tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions of a decision tree tuned over impurity and depth on visual-word histograms."""
    pred, _, _ = _tree_parts(spark, tables_dir)
    return pred.select("photo_id", "label", "predicted")


def bow_tree_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tried tree settings with their validation error."""
    _, _, grid = _tree_parts(spark, tables_dir)
    return grid


def bow_tree_evaluation(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(accuracy and error rate, confusion matrix) of the tuned tree on test photos."""
    pred, labels, _ = _tree_parts(spark, tables_dir)
    return md.classification_metrics(pred, probabilities=None), md.confusion(pred, labels)


def _bayes_parts(spark: SparkSession, tables_dir: str):
    hist = md.as_features(bow_histograms(spark, tables_dir), "features")
    train = hist.where(F.col("split") == "train")
    labels = md.label_table(train)
    model = md.fit_bayes(md.index_labels(train, labels), 1.0)
    md.save_model(model, labels, _model_dir(spark, tables_dir, "bow_bayes", ["photos", "keypoints"]), spark)
    return md.score(model, hist.where(F.col("split") == "test"), labels), labels


def bow_naive_bayes_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions of multinomial naive Bayes on visual-word histograms."""
    pred, _ = _bayes_parts(spark, tables_dir)
    return pred.select("photo_id", "label", "predicted", "probability")


def bow_naive_bayes_evaluation(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pred, labels = _bayes_parts(spark, tables_dir)
    return md.classification_metrics(pred, labels=labels), md.confusion(pred, labels)


def bow_forest_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every photo with a histogram scored by a saved 7-tree random forest, loaded once."""
    hist = md.as_features(bow_histograms(spark, tables_dir), "features")
    path = _model_dir(spark, tables_dir, "bow_forest", ["photos", "keypoints"], SPLIT_SEED)
    if not stage_exists(spark, path + "/labels"):
        train = hist.where(F.col("split") == "train")
        labels = md.label_table(train)
        md.save_model(md.fit_forest(md.index_labels(train, labels), 7, 5, 32, seed=SPLIT_SEED), labels, path, spark)
    model, labels = md.load_model(spark, path, "forest")
    return md.score(model, hist, labels).select("photo_id", "label", "predicted", "probabilities")


# ---------------------------------------------------------------- descriptor vote


def _vote_parts(spark: SparkSession, tables_dir: str):
    desc = kp.photo_descriptors(read_table(spark, tables_dir, "keypoints"), read_table(spark, tables_dir, "photos"))
    desc = desc.withColumnRenamed("item_id", "photo_id").join(photo_labels(spark, tables_dir), "photo_id")
    labels = md.label_table(desc)
    desc = md.index_labels(desc, labels).withColumn(
        "split", F.when(md.holdout(SPLIT_SEED, 0.3, "photo_id"), "test").otherwise("train")
    )
    desc = md.as_features(desc, "descriptor")
    model = md.fit_tree(desc.where(F.col("split") == "train"), "gini", 5, 32)
    test = model.transform(desc.where(F.col("split") == "test")).select("photo_id", "label", F.col("prediction").cast("int").alias("c"))
    voted = md.vote_shares(test, ["photo_id", "label"], len(labels))
    voted = voted.withColumn("winner", md.name_labels(F.col("winner_index"), labels))
    return voted.select("photo_id", "label", "shares", "winner"), labels


def descriptor_vote_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test photo: class shares of its descriptors' tree predictions and the winning class."""
    voted, _ = _vote_parts(spark, tables_dir)
    return voted


def descriptor_vote_evaluation(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    voted, labels = _vote_parts(spark, tables_dir)
    return md.classification_metrics(voted, predicted="winner", probabilities=None), md.confusion(voted, labels, predicted="winner")


# ---------------------------------------------------------------- choosing a photo classifier

COMPARED = ("softmax", "tree", "bayes", "forest", "pixels")


def _common_photos(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """The photos that every compared model can judge: ``photo_id, label, split, embedding, histogram``.

    The codebook behind the histograms is learned from training photos alone.
    """
    photos = read_table(spark, tables_dir, "photos")
    ok = ph.photo_inventory(photos).where("status = 'ok'").select("photo_id")
    cache = em.usable_cache(em.parse_cache(read_table(spark, tables_dir, "bottlenecks"))).where(F.col("model_id") == em.CURRENT_MODEL)
    rows = ph.photo_hash_split(photos).join(ok, "photo_id").join(cache.select("path", "embedding"), "path")
    desc = kp.photo_descriptors(read_table(spark, tables_dir, "keypoints"), rows).withColumnRenamed("item_id", "photo_id")
    desc = materialize(spark, path + "/descriptors", desc)
    learned = desc.join(rows.where("split = 'training'").select("photo_id"), "photo_id", "left_semi")
    if learned.isEmpty():
        return rows.join(desc, "photo_id", "left_semi").select("photo_id", "label", "split", "embedding", F.array().cast("array<double>").alias("histogram"))
    centers = kp.fit_codebook(learned, 400, 20, SPLIT_SEED)
    materialize(spark, path + "/codebook", kp.codebook_table(spark, centers))
    words = kp.word_histograms(kp.assign_words(desc, centers), len(centers), "photo_id").select("photo_id", F.col("features").alias("histogram"))
    return rows.join(words, "photo_id").select("photo_id", "label", "split", "embedding", "histogram")


def photo_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five photo classifiers learned from the same photos: test accuracy, and which one to serve.

    The most accurate on validation photos is chosen, the earlier named on ties, and saved with
    its label table under ``chosen_model_dir``; the codebook lies beside it. With fewer than two
    labels to learn there is nothing to fit, and every model gives the only one.
    """
    path = chosen_model_dir(spark, tables_dir)
    rows = in_parts(materialize(spark, path + "/photos", lambda: _common_photos(spark, tables_dir, path)), PHOTOS_TO_A_TASK)
    labels = md.label_table(rows.where("split = 'training'"))
    grey = pixel_features(read_table(spark, tables_dir, "photos")).select("photo_id", F.col("features").alias("grey"))
    fits = {
        "softmax": ("embedding", md.fit_softmax), "tree": ("histogram", lambda t: md.tune_tree(t, seed=SPLIT_SEED)[0]), "bayes": ("histogram", md.fit_bayes),
        "forest": ("histogram", md.fit_forest), "pixels": ("grey", lambda t: md.fit_mlp(t, PIXEL_SIDE * PIXEL_SIDE, len(labels), max_iter=50)),
    }
    models, found = {}, []
    for name in COMPARED:
        column, fit = fits[name]
        if len(labels) < 2:
            scored = rows.withColumn("predicted", F.lit(labels[0] if labels else None).cast("string"))
        else:
            seen = md.as_features(rows.join(grey, "photo_id") if column == "grey" else rows, column)
            models[name] = fit(md.index_labels(seen.where("split = 'training'"), labels))
            scored = md.score(models[name], seen.where("split <> 'training'"), labels)
        hit = lambda split: F.count_if((F.col("split") == split) & (F.col("label") == F.col("predicted")))
        found.append((name, *scored.agg(hit("testing"), hit("validation")).first()))
    best = max(found, key=lambda x: x[2])[0]
    if models:
        md.save_model(models[best], labels, f"{path}/{best}", spark)
    tested = rows.where("split = 'testing'").count()
    out = [(name, tested, right, right / tested if tested else None, name == best) for name, right, _ in found]
    return spark.createDataFrame(out, "model string, test_photos long, correct long, accuracy double, chosen boolean")


def chosen_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the comparison keeps its codebook and, under its name, the chosen model."""
    return _model_dir(spark, tables_dir, "photo_comparison", ["photos", "bottlenecks", "keypoints"])


# ---------------------------------------------------------------- objects in clips


def clip_keypoints_in_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clip keypoints inside each located outline, with its photo and label: rows to train on."""
    points = vd.frame_keypoints(read_table(spark, tables_dir, "clip_keypoints").withColumnRenamed("frame_id", "item_id")).withColumnRenamed("item_id", "frame_id")
    outlines = clip_outlines(spark, tables_dir).select("video_id", "frame_no", "frame_id", "photo_id", "label", "outline")
    return ob.label_points_in_regions(points, outlines).select("video_id", "frame_no", "frame_id", "photo_id", "label", "kp_id", "x", "y", "descriptor")


def write_clip_training_rows(spark: SparkSession, tables_dir: str, path: str) -> None:
    clip_keypoints_in_outlines(spark, tables_dir).write.mode("overwrite").parquet(path)


def _clip_votes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    inside = clip_keypoints_in_outlines(spark, tables_dir)
    shown = clip_outlines(spark, tables_dir).select("photo_id").distinct()
    photos = ph.photo_inventory(read_table(spark, tables_dir, "photos")).where("status = 'ok'").join(shown, "photo_id", "left_anti").select("photo_id", "label")
    desc = kp.photo_descriptors(read_table(spark, tables_dir, "keypoints"), photos).withColumnRenamed("item_id", "photo_id").join(photos, "photo_id")
    labels = md.label_table(desc)
    named = inside.select("video_id", "photo_id", "label", "descriptor")
    if len(labels) < 2:
        judged = named.withColumn("c", F.lit(0))
    else:
        tree = md.fit_tree(md.as_features(md.index_labels(desc, labels), "descriptor"), "gini", 5, 32)
        judged = tree.transform(md.as_features(named, "descriptor")).withColumn("c", F.col("prediction").cast("int"))
    keys = ["video_id", "photo_id", "label"]
    votes = md.vote_shares(judged, keys, max(1, len(labels))).join(judged.groupBy(*keys).agg(F.count("*").alias("keypoints")), keys)
    return votes.select(*keys, "keypoints", "shares", md.name_labels(F.col("winner_index"), labels or [None]).alias("winner")), labels


def clip_object_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a tree learned from the other photos' keypoints makes of each object that shows in a clip."""
    return _clip_votes(spark, tables_dir)[0]


def clip_object_evaluation(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(accuracy, confusion matrix) of the winners."""
    votes, labels = _clip_votes(spark, tables_dir)
    return md.classification_metrics(votes, predicted="winner", probabilities=None), md.confusion(votes, labels, predicted="winner")


# ---------------------------------------------------------------- the answer in SQL (DuckDB), checked by the tests

STOPPING_DISTANCE_LINE_SQL = """
WITH t AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY row_no) <= 200 THEN 'train' ELSE 'test' END AS split FROM stop_tests),
v AS (SELECT split, speed::DOUBLE AS x, dist::DOUBLE AS y FROM t WHERE speed IS NOT NULL AND dist IS NOT NULL),
f AS (SELECT CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
             CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept FROM v WHERE split = 'train'),
e AS (SELECT split, count(*) AS n, sum((y - (slope * x + intercept)) ^ 2) AS sse FROM v, f GROUP BY split),
s AS (SELECT * FROM (VALUES ('train'), ('test')) s(split))
SELECT s.split, coalesce(e.n, 0) AS n, f.slope, f.intercept,
  CASE WHEN e.n > 0 THEN e.sse / e.n END AS mse, CASE WHEN e.n > 0 THEN e.sse END AS sse,
  CASE WHEN e.n > 0 THEN e.sse / (2 * e.n) END AS half_mse
FROM s LEFT JOIN e USING (split), f
"""
