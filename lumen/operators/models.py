"""Model fitting, scoring and evaluation with ``pyspark.ml``, with label tables kept beside models."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.draws import uniform
from lumen.functions.partitions import spread
from lumen.sources.stages import path_exists

MODEL_TYPES = {
    "logistic": LogisticRegressionModel,
    "tree": DecisionTreeClassificationModel,
    "forest": RandomForestClassificationModel,
    "bayes": NaiveBayesModel,
    "mlp": MultilayerPerceptronClassificationModel,
    "kmeans": KMeansModel,
    "linear": LinearRegressionModel,
}

# a label table is collected to the driver; more classes than this is an error
MAX_CLASSES = 100_000


# ---------------------------------------------------------------- labels and splits


def label_table(df: DataFrame, label: str = "label") -> list[str]:
    """Distinct non-null labels in ascending order; position = class index."""
    labels = df.where(F.col(label).isNotNull()).select(label).distinct()
    if labels.count() > MAX_CLASSES:
        raise ValueError("too many classes")
    return sorted(r[0] for r in labels.collect())


def index_labels(df: DataFrame, labels: list[str], label: str = "label", out: str = "label_index") -> DataFrame:
    """Add the 0-based position of the label in ``labels`` (−1 when unknown) as a double."""
    arr = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    return df.withColumn(out, (F.array_position(arr, F.col(label)) - 1).cast("double"))


def name_labels(index: Column, labels: list[str]) -> Column:
    """The label name at a class index."""
    return F.get(F.array(*[F.lit(x) for x in labels]), index.cast("int"))


def holdout(seed: int, share: float, *keys: str) -> Column:
    """True for about ``share`` of rows, chosen by a hash of (seed, keys): repeatable on any layout."""
    return uniform(seed, *keys) < F.lit(float(share))


def as_features(df: DataFrame, column: str, out: str = "features_vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(column)))


# ---------------------------------------------------------------- persistence


def save_model(model: Model, labels: list[str] | None, path: str, spark: SparkSession) -> None:
    """Write the model and its label table (one label per line, in class order)."""
    model.write().overwrite().save(path + "/model")
    if labels is not None:
        spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "label_index int, label string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(path + "/labels")
        spark.createDataFrame([(x,) for x in labels], "value string").coalesce(1).write.mode("overwrite").text(path + "/labels_text")


def load_model(spark: SparkSession, path: str, kind: str) -> tuple[Model, list[str] | None]:
    """Load a model saved by :func:`save_model` once, with its label table."""
    model = MODEL_TYPES[kind].load(path + "/model")
    if not path_exists(spark, path + "/labels"):
        return model, None
    return model, [r["label"] for r in spark.read.parquet(path + "/labels").orderBy("label_index").collect()]


# ---------------------------------------------------------------- fitting


def fit_softmax(train: DataFrame, features: str = "features_vec", label: str = "label_index", weight: str | None = None,
                max_iter: int = 100, reg: float = 0.0) -> LogisticRegressionModel:
    lr = LogisticRegression(featuresCol=features, labelCol=label, family="multinomial", maxIter=max_iter, regParam=reg)
    if weight:
        lr = lr.setWeightCol(weight)
    return lr.fit(train)


def fit_mlp(train: DataFrame, n_in: int, n_classes: int, hidden: int = 32, features: str = "features_vec",
            label: str = "label_index", max_iter: int = 100, seed: int = 7) -> MultilayerPerceptronClassificationModel:
    mlp = MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=[n_in, hidden, n_classes],
                                         maxIter=max_iter, seed=seed, blockSize=128)
    # the features come from Python batches; the optimiser keeps its own blocks of them in memory
    data = spread(train.select(features, label)).persist(StorageLevel.DISK_ONLY)
    try:
        return mlp.fit(data)
    finally:
        data.unpersist()


def fit_tree(train: DataFrame, impurity: str = "gini", depth: int = 5, bins: int = 32, features: str = "features_vec",
             label: str = "label_index", seed: int = 7) -> DecisionTreeClassificationModel:
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity=impurity, maxDepth=depth, maxBins=bins,
                                  seed=seed).fit(train)


def tune_tree(train: DataFrame, features: str = "features_vec", label: str = "label_index", bins: int = 100,
              seed: int = 11, train_ratio: float = 0.7) -> tuple[DecisionTreeClassificationModel, list[tuple[str, int, float]]]:
    """Grid {gini, entropy} × depth 3..6 on a validation split of ``train``; the lowest error wins,
    the earlier setting on ties; the winner is refitted on all of ``train``.

    Returns (model, [(impurity, depth, validation error), ...] in grid order).
    """
    dt = DecisionTreeClassifier(featuresCol=features, labelCol=label, maxBins=bins, seed=seed)
    grid = ParamGridBuilder().addGrid(dt.impurity, ["gini", "entropy"]).addGrid(dt.maxDepth, [3, 4, 5, 6]).build()
    evaluator = MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy")
    tvs = TrainValidationSplit(estimator=dt, estimatorParamMaps=grid, evaluator=evaluator, trainRatio=train_ratio, seed=seed,
                               parallelism=4)
    fitted = tvs.fit(train)
    report = [(pm[dt.impurity], int(pm[dt.maxDepth]), 1.0 - float(m)) for pm, m in zip(grid, fitted.validationMetrics)]
    return fitted.bestModel, report


def fit_bayes(train: DataFrame, smoothing: float = 1.0, features: str = "features_vec", label: str = "label_index") -> NaiveBayesModel:
    return NaiveBayes(featuresCol=features, labelCol=label, smoothing=smoothing, modelType="multinomial").fit(train)


def fit_forest(train: DataFrame, trees: int = 7, depth: int = 5, bins: int = 32, features: str = "features_vec",
               label: str = "label_index", seed: int = 11) -> RandomForestClassificationModel:
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth, maxBins=bins,
                                  impurity="gini", featureSubsetStrategy="auto", seed=seed).fit(train)


def fit_kmeans(df: DataFrame, k: int, max_iter: int = 20, seed: int = 1, features: str = "features_vec") -> KMeansModel:
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features).fit(df)


def fit_least_squares(train: DataFrame, features: str = "features_vec", label: str = "label") -> LinearRegressionModel:
    """Exact least squares without intercept (normal equations, no regularisation)."""
    return LinearRegression(featuresCol=features, labelCol=label, fitIntercept=False, solver="normal", regParam=0.0,
                            standardization=False).fit(train)


# ---------------------------------------------------------------- scoring and evaluation


def score(model: Model, df: DataFrame, labels: list[str], features: str = "features_vec") -> DataFrame:
    """Add ``predicted`` (label name), ``probabilities`` (array in label-table order) and ``probability``
    (that of the predicted class). The prediction is the largest probability, lowest index on ties."""
    out = model.transform(df)
    probs = vector_to_array(F.col("probability")) if "probability" in out.columns else F.lit(None)
    out = out.withColumn("probabilities", probs)
    best = F.array_position(F.col("probabilities"), F.array_max("probabilities")) - 1
    out = out.withColumn("_best", best.cast("int"))
    return out.withColumn("predicted", name_labels(F.col("_best"), labels)).withColumn(
        "probability", F.get(F.col("probabilities"), F.col("_best"))
    ).drop("_best", "rawPrediction", "prediction", "probability_vec")


def classification_metrics(pred: DataFrame, label: str = "label", predicted: str = "predicted",
                           probabilities: str | None = "probabilities", labels: list[str] | None = None) -> DataFrame:
    """One row: rows, accuracy, error rate and, given probabilities, mean cross-entropy of the true class."""
    aggs = [
        F.count("*").alias("rows"),
        F.avg((F.col(label) == F.col(predicted)).cast("double")).alias("accuracy"),
    ]
    if probabilities and labels is not None:
        idx = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label))
        p = F.when(idx > 0, F.get(F.col(probabilities), (idx - 1).cast("int")))
        aggs.append(F.avg(-F.log(F.greatest(p, F.lit(1e-15)))).alias("cross_entropy"))
    m = pred.agg(*aggs)
    return m.withColumn("error_rate", 1.0 - F.col("accuracy"))


def label_grid(spark: SparkSession, labels: list[str], first: str = "label", second: str = "predicted") -> DataFrame:
    """Every (label, label) pair, generated by the executors from one index range."""
    k = len(labels)
    names = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    cells = spark.range(k * k)
    return cells.select(
        F.get(names, (F.col("id") / k).cast("int")).alias(first), F.get(names, F.pmod(F.col("id"), F.lit(k)).cast("int")).alias(second)
    )


def confusion(pred: DataFrame, labels: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Counts by actual and predicted label over the label grid, zero cells included."""
    grid = label_grid(pred.sparkSession, labels, label, predicted)
    counts = pred.groupBy(label, predicted).agg(F.count("*").alias("n"))
    return grid.join(counts, [label, predicted], "left").select(label, predicted, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def nearest_center(features: Column, centers: list[list[float]]) -> Column:
    """Index of the nearest centre by squared distance (lowest index on ties) and that distance."""
    def sq(c):
        return F.aggregate(
            F.zip_with(features, F.array(*[F.lit(float(v)) for v in c]), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x
        )

    return F.array_min(F.array(*[F.struct(sq(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centers)]))


# ---------------------------------------------------------------- column maths


def one_hot(index: Column, k: int) -> Column:
    """A length-k indicator array with 1.0 at ``index`` (all zeros when out of range)."""
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.when(i == index, 1.0).otherwise(0.0))


def linear_scores(features: Column, weights: list[list[float]], bias: list[float] | None = None, softmax: bool = False) -> Column:
    """``x·W + b`` per class as an array (W is width × classes), optionally turned into
    probabilities with a softmax (the maximum is subtracted first)."""
    classes = len(weights[0]) if weights else 0
    cols = []
    for c in range(classes):
        w = F.array(*[F.lit(float(row[c])) for row in weights])
        dot = F.aggregate(F.zip_with(features, w, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
        cols.append(dot + F.lit(float(bias[c])) if bias else dot)
    scores = F.array(*cols)
    if not softmax:
        return scores
    shifted = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    total = F.aggregate(shifted, F.lit(0.0), lambda a, x: a + x)
    return F.transform(shifted, lambda e: e / total)


def argmax(scores: Column) -> Column:
    """Index of the largest value, the lowest index on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def label_with_score(label: Column, score: Column) -> Column:
    """The display text 'label (score)' with five decimals."""
    return F.format_string("%s (%.5f)", label, score)


# ---------------------------------------------------------------- grouped evaluations


def regression_errors(df: DataFrame, label: str, prediction: Column, by: str = "split") -> DataFrame:
    """Per group: ``n``, ``sse`` (sum of squared residuals), ``mse`` and ``half_mse`` (sse / 2n)."""
    r2 = F.pow(F.col(label) - prediction, 2)
    agg = df.groupBy(by).agg(F.count("*").alias("n"), F.sum(r2).alias("sse"))
    return agg.select(
        by, "n", "sse", F.when(F.col("n") > 0, F.col("sse") / F.col("n")).alias("mse"),
        F.when(F.col("n") > 0, F.col("sse") / (2 * F.col("n"))).alias("half_mse"),
    )


def vote_shares(pred: DataFrame, group: list[str], k: int, cls: str = "c") -> DataFrame:
    """Per group: ``shares`` (percent of rows predicted as each of k classes, zeros included) and
    ``winner_index`` (the largest share, the highest class index on ties).

    Counts per (group, class) are combined map-side, so a group with most rows is cheap.
    """
    counts = pred.groupBy(*group, cls).agg(F.count("*").alias("_n"))
    per = counts.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct(cls, "_n"))).alias("_m"), F.sum("_n").alias("_t"))
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.coalesce(F.try_element_at(F.col("_m"), i), F.lit(0)) * 100.0 / F.col("_t")
    )
    voted = per.withColumn("shares", shares)
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.struct(F.get(F.col("shares"), i).alias("s"), i.alias("i"))))
    return voted.select(*group, "shares", best["i"].alias("winner_index"))
