"""Cached embeddings: parsing and quarantine, refresh lists, coverage, summaries, samples, centroids."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lumen.functions.draws import uniform
from lumen.functions.ordering import with_positions
from lumen.functions.paths import hash_key, hash_split, label_from_path

CURRENT_MODEL = "bneck_v3"
WIDTH = 128
DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# a nearest-centroid model is collected to the driver; more labels than this is an error
MAX_CENTROIDS = 100_000


def _finite(x: Column) -> Column:
    v = x.cast("double")
    return ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


def parse_cache(bottlenecks: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every cache row with ``status`` (ok, empty, short, bad) and, when ok, ``embedding array<float>``.

    The text is trimmed and loses one trailing comma; a row is ok with exactly ``width``
    finite decimal fields.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("vector_text"), r"^\s+|\s+$", ""), ",$", "")
    fields = F.split(text, ",")
    numeric = F.forall(fields, lambda x: x.rlike(DECIMAL))
    finite = F.forall(fields, lambda x: _finite(F.trim(x)))
    status = (
        F.when(F.col("vector_text").isNull() | (text == ""), F.lit("empty"))
        .when((F.size(fields) == width) & numeric & finite, F.lit("ok"))
        .when((F.size(fields) < width) & numeric, F.lit("short"))
        .otherwise(F.lit("bad"))
    )
    parsed = bottlenecks.withColumn("status", status)
    return parsed.withColumn(
        "embedding",
        F.when(F.col("status") == "ok", F.transform(fields, lambda x: F.trim(x).cast("float"))),
    )


def usable_cache(parsed: DataFrame) -> DataFrame:
    """``path, model_id, cached_at, embedding``: the newest usable row per (path, model_id).

    On equal cached_at the smallest text wins. min_by is a partial aggregate, so a path
    cached many times is reduced map-side.
    """
    ok = parsed.where(F.col("status") == "ok")
    order = F.struct((-F.unix_micros("cached_at")).alias("t"), F.col("vector_text").alias("v"))
    picked = ok.groupBy("path", "model_id").agg(F.min_by(F.struct("cached_at", "embedding"), order).alias("_r"))
    return picked.select("path", "model_id", F.col("_r.cached_at").alias("cached_at"), F.col("_r.embedding").alias("embedding"))


def cache_quarantine(parsed: DataFrame) -> DataFrame:
    """Unusable cache rows with their status."""
    return parsed.where(F.col("status") != "ok").select("path", "model_id", "cached_at", "vector_text", "status")


def refresh_list(inventory: DataFrame, bottlenecks: DataFrame, usable: DataFrame, model: str = CURRENT_MODEL) -> DataFrame:
    """``path, photo_id, reason``: paths of ok or repeat photos with no usable ``model`` embedding."""
    paths = inventory.where(F.col("status").isin("ok", "repeat")).groupBy("path").agg(F.min("photo_id").alias("photo_id"))
    have = usable.where(F.col("model_id") == model).select("path")
    listed = bottlenecks.where(F.col("model_id") == model).select("path").distinct().withColumn("_listed", F.lit(True))
    missing = paths.join(have, "path", "left_anti").join(listed, "path", "left")
    reason = F.when(F.col("_listed").isNull(), F.lit("missing")).otherwise(F.lit("unusable"))
    return missing.select("path", "photo_id", reason.alias("reason"))


def append_embeddings(cache_path: str, computed: DataFrame, model: str = CURRENT_MODEL) -> None:
    """Append newly computed embeddings to a cache table in its own text format; usable rows stay."""
    rows = computed.select(
        "path",
        F.lit(model).alias("model_id"),
        F.array_join(F.transform("embedding", lambda v: F.format_string("%.6f", v.cast("double"))), ",").alias("vector_text"),
        F.current_timestamp().alias("cached_at"),
    )
    rows.write.mode("append").parquet(cache_path)


def coverage(inventory: DataFrame, usable: DataFrame, model: str = CURRENT_MODEL) -> DataFrame:
    """Per label: ok photos with a current cached embedding, a stale one only, or none."""
    ok = inventory.where(F.col("status") == "ok").select("path", "label")
    flags = usable.groupBy("path").agg(
        F.max((F.col("model_id") == model).cast("int")).alias("_cur"),
        F.max((F.col("model_id") != model).cast("int")).alias("_old"),
    )
    j = ok.join(flags, "path", "left")
    state = F.when(F.col("_cur") == 1, "current").when(F.col("_old") == 1, "stale").otherwise("none")
    j = j.withColumn("_s", state)
    return j.groupBy("label").agg(
        F.count("*").alias("photos"),
        F.sum((F.col("_s") == "current").cast("long")).alias("current"),
        F.sum((F.col("_s") == "stale").cast("long")).alias("stale"),
        F.sum((F.col("_s") == "none").cast("long")).alias("none"),
    )


def labelled_current(usable: DataFrame, model: str = CURRENT_MODEL) -> DataFrame:
    """Current-model embeddings with label (normalised folder) and hash split of their path."""
    key = hash_key("path")
    return usable.where(F.col("model_id") == model).select(
        "path", label_from_path("path").alias("label"), hash_split(key).alias("split"), "embedding"
    )


def value_summary(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Per label, all values of all vectors pooled: count, mean, population deviation, extremes,
    and a ``bins``-bin histogram from min to max (max in the last bin).

    Both passes explode the vectors inside the scan stage and shuffle only partial
    aggregates per label.
    """
    values = rows.select("label", F.explode("embedding").alias("v")).withColumn("v", F.col("v").cast("double"))
    stats = rows.groupBy("label").agg(F.count("*").alias("vectors")).join(
        values.groupBy("label").agg(
            F.avg("v").alias("mean"), F.stddev_pop("v").alias("stddev"), F.min("v").alias("min_value"), F.max("v").alias("max_value")
        ),
        "label",
    )
    span = F.col("max_value") - F.col("min_value")
    b = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("min_value")) * (F.lit(float(bins)) / span)), F.lit(bins - 1))
    )
    binned = values.join(stats.select("label", "min_value", "max_value"), "label").select("label", b.cast("int").alias("bin"))
    counts = binned.groupBy("label", "bin").agg(F.count("*").alias("n"))
    hist = counts.groupBy("label").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_m")).select(
        "label",
        F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0)).cast("long")).alias("histogram"),
    )
    return stats.join(hist, "label").select("label", "vectors", "mean", "stddev", "min_value", "max_value", "histogram")


def balanced_sample(rows: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """``draw, path, label``: n draws with replacement, a label uniformly, then a path uniformly in it.

    Draws are hashed from (seed, draw), so they repeat for the same seed and input.
    A negative n returns every path once, numbered by path order.
    """
    spark = rows.sparkSession
    paths = rows.select("path", "label").distinct()
    if n < 0:
        return with_positions(paths, [F.col("path")], name="draw").select("draw", "path", "label")
    placed = with_positions(paths, [F.col("path")], by=["label"], name="_pos")
    per_label = sorted((r["label"], r["_n"]) for r in placed.groupBy("label").agg(F.count("*").alias("_n")).collect())
    if not per_label:
        return spark.createDataFrame([], "draw bigint, path string, label string")
    labels = F.array(*[F.lit(lbl) for lbl, _ in per_label])
    sizes = F.array(*[F.lit(int(c)) for _, c in per_label])
    k = len(per_label)
    draws = spark.range(n).withColumnRenamed("id", "draw")
    li = F.least(F.floor(uniform(seed, "draw", F.lit(1)) * k).cast("int"), F.lit(k - 1))
    draws = draws.withColumn("label", F.get(labels, li)).withColumn("_size", F.get(sizes, li))
    draws = draws.withColumn("_pos", F.least(F.floor(uniform(seed, "draw", F.lit(2)) * F.col("_size")), F.col("_size") - 1).cast("long"))
    return draws.join(placed, ["label", "_pos"]).select("draw", "path", "label")


def sq_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length arrays (summed in index order)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x.cast("double") - y) * (x.cast("double") - y)), F.lit(0.0), lambda s, x: s + x)


def class_centroids(train: DataFrame) -> list[tuple[str, list[float]]]:
    """Mean vector per label, computed distributed and collected (one row per label)."""
    exploded = train.select("label", F.posexplode("embedding").alias("i", "v"))
    means = exploded.groupBy("label", "i").agg(F.avg(F.col("v").cast("double")).alias("m"))
    rows = means.groupBy("label").agg(F.array_sort(F.collect_list(F.struct("i", "m"))).alias("_c")).select(
        "label", F.transform("_c", lambda s: s["m"]).alias("center")
    )
    if rows.count() > MAX_CENTROIDS:
        raise ValueError("too many labels for a nearest-centroid model")
    return sorted((r["label"], list(r["center"])) for r in rows.collect())


def nearest_centroid(rows: DataFrame, centroids: list[tuple[str, list[float]]]) -> DataFrame:
    """Add ``predicted`` and ``distance``: the centroid with the smallest squared distance,
    the alphabetically first label on ties."""
    if not centroids:
        return rows.withColumn("predicted", F.lit(None).cast("string")).withColumn("distance", F.lit(None).cast("double"))
    model = F.array(*[F.struct(F.lit(lbl).alias("label"), F.array(*[F.lit(float(x)) for x in c]).alias("center")) for lbl, c in centroids])
    scored = F.transform(model, lambda m: F.struct(sq_distance(F.col("embedding"), m["center"]).alias("d"), m["label"].alias("l")))
    best = F.array_min(scored)
    return rows.withColumn("_best", best).withColumn("predicted", F.col("_best.l")).withColumn("distance", F.col("_best.d")).drop("_best")


def confusion_counts(pred: DataFrame, labels: list[str], actual: str = "label", predicted: str = "predicted") -> DataFrame:
    """``label, predicted, n, accuracy`` over the grid of ``labels`` (zero cells included)."""
    from lumen.operators.models import label_grid

    grid = label_grid(pred.sparkSession, labels, actual, predicted)
    inside = pred.where(F.col(actual).isin(*labels)) if labels else pred.limit(0)
    counts = inside.groupBy(actual, predicted).agg(F.count("*").alias("n"))
    totals = inside.agg(F.count("*").alias("_all"), F.sum((F.col(actual) == F.col(predicted)).cast("long")).alias("_hit"))
    acc = totals.select(F.when(F.col("_all") > 0, F.col("_hit") / F.col("_all")).alias("accuracy"))
    cells = grid.join(counts, [actual, predicted], "left").select(actual, predicted, F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return cells.withColumn("accuracy", F.lit(acc.first()["accuracy"]).cast("double"))


# ---------------------------------------------------------------- approximate nearest neighbours


def approx_neighbors(rows: DataFrame, k: int = 5, tables: int = 8, chunk: int = 256, seed: int = 0,
                     key: str = "path", vector: str = "embedding") -> DataFrame:
    """Approximate k nearest other rows by Euclidean distance: ``key, rank, neighbor, distance``.

    For each of ``tables`` random hyperplane hashes the rows fall into buckets of about
    ``chunk`` rows; inside a bucket they are ordered along one more random direction and
    cut into groups of at most ``chunk`` consecutive rows. Exact distances are computed
    inside each group in one numpy batch, so no pair is ever a row and no group exceeds
    ``chunk``. Candidates from all tables are merged and the k closest kept; every
    returned distance is exact.
    """
    spark = rows.sparkSession
    n = rows.count()
    width = len(rows.select(vector).first()[0]) if n else 0
    if n < 2 or width == 0:
        return spark.createDataFrame([], f"{key} string, rank int, neighbor string, distance double")
    bits = max(0, math.ceil(math.log2(max(n / chunk, 1.0))))
    rng = np.random.default_rng(seed)
    planes = rng.normal(size=(tables, bits + 1, width))
    means = rows.select(F.posexplode(vector).alias("_i", "_x")).groupBy("_i").agg(F.avg("_x").alias("m")).orderBy("_i").collect()
    centre = np.array([r.m for r in means])  # one number for each place of a vector

    @F.pandas_udf("array<struct<t:int,b:long,p:double>>")
    def hashes(vecs: pd.Series) -> pd.Series:
        X = np.stack([np.asarray(v, dtype=np.float64) for v in vecs]) if len(vecs) else np.zeros((0, width))
        X = X - centre  # planes through the middle of the data split it evenly
        proj = np.einsum("td,nd->nt", planes.reshape(-1, width), X).reshape(len(vecs), tables, bits + 1)
        weights = (1 << np.arange(bits)).astype(np.int64)
        buckets = ((proj[:, :, :bits] > 0).astype(np.int64) * weights).sum(axis=2) if bits else np.zeros((len(vecs), tables), dtype=np.int64)
        return pd.Series([[{"t": t, "b": int(buckets[i, t]), "p": float(proj[i, t, bits])} for t in range(tables)] for i in range(len(vecs))])

    hashed = rows.select(key, vector, F.explode(hashes(F.col(vector))).alias("_h")).select(
        key, vector, F.col("_h.t").alias("_t"), F.col("_h.b").alias("_b"), F.col("_h.p").alias("_p")
    )
    placed = with_positions(hashed, [F.col("_p"), F.col(key)], by=["_t", "_b"], name="_pos")
    grouped = placed.withColumn("_c", F.floor(F.col("_pos") / chunk))

    out_schema = f"{key} string, neighbor string, distance double"

    def knn(g: pd.DataFrame) -> pd.DataFrame:
        if len(g) < 2:
            return pd.DataFrame({key: pd.Series([], dtype=object), "neighbor": pd.Series([], dtype=object), "distance": pd.Series([], dtype="float64")})
        X = np.stack([np.asarray(v, dtype=np.float64) for v in g[vector]])
        d = X[:, None, :] - X[None, :, :]
        dist = np.sqrt(np.einsum("ijk,ijk->ij", d, d))
        np.fill_diagonal(dist, np.inf)
        m = min(k, len(g) - 1)
        idx = np.argsort(dist, axis=1, kind="stable")[:, :m]
        names = g[key].to_numpy()
        rows_i = np.repeat(np.arange(len(g)), m)
        cols_i = idx.ravel()
        return pd.DataFrame({key: names[rows_i], "neighbor": names[cols_i], "distance": dist[rows_i, cols_i]})

    cands = grouped.groupBy("_t", "_b", "_c").applyInPandas(knn, out_schema)
    best = cands.groupBy(key, "neighbor").agg(F.min("distance").alias("distance"))
    w = Window.partitionBy(key).orderBy("distance", "neighbor")
    return best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(key, "rank", "neighbor", "distance")
