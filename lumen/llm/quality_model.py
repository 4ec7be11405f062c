"""A learned quality score: a factorisation machine over words and structure.

The machine scores single features and, through a short factor vector for each, all pairs
of them; by the sum-of-squares identity the pairs cost no more than the features. Features
are hashed words, structure statistics and the length class that the table states.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.llm.tables import cut

WORD_FEATURES = 1 << 12
#: Labelled documents that the machine is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 6_000


def features(docs: DataFrame) -> DataFrame:
    """``docs`` with a vector of what their ``text`` and ``n_chars`` show; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    df = docs.withColumn("_words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).withColumn("_distinct", F.array_distinct("_words"))
    words, length = F.greatest(F.size("_words"), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.least(F.lit(1.0), F.regexp_count(text, F.lit(pattern)) / words)
    stated = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    structure = {
        "bias": F.lit(1.0), "symbols": share(r"[#*$%&|<>]++"), "capitals": share(r"\p{Lu}{2,}+"), "digits": share("[0-9]++"),
        "distinct": F.size("_distinct") / words, "word_length": F.least(F.lit(1.0), length / words / 20),
        "line_length": F.least(F.lit(1.0), words / F.size(F.split(text, "\n")) / 100),
        "size": F.least(F.lit(1.0), F.log1p(F.size("_words")) / 12), "stated_size": F.least(F.lit(1.0), F.log1p(F.greatest(F.coalesce(stated, F.lit(0.0)), F.lit(0.0))) / 14),
    }
    names = {f"_is_{k}": v.cast("double") for k, v in structure.items()}
    df = HashingTF(numFeatures=WORD_FEATURES, binary=True, inputCol="_distinct", outputCol="_hashed").transform(df.withColumns(names))
    df = Normalizer(inputCol="_hashed", outputCol="_scaled").transform(df)
    df = VectorAssembler(inputCols=["_scaled", *names], outputCol="features").transform(df)
    return df.drop("_words", "_distinct", "_hashed", "_scaled", *names)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FMClassificationModel:
    """A machine fitted on the texts of at most ``rows`` of ``labels(doc_id, label)``.

    The labels are chosen before any text is read, so few enough travel to the texts.
    """
    chosen = cut(labels.where("label in (0, 1)").select("doc_id", "label").orderBy(F.xxhash64("doc_id")).limit(rows))
    some = docs.select([c for c in docs.columns if c != "label"]).join(F.broadcast(chosen), "doc_id")
    points = features(some).select(F.col("label").cast("double"), "features")
    return FMClassifier(factorSize=4, maxIter=50, stepSize=0.1, regParam=1e-5, seed=5).fit(cut(points.repartition(docs.sparkSession.sparkContext.defaultParallelism)))


def scored(docs: DataFrame, model: FMClassificationModel) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1."""
    return model.transform(features(docs)).withColumn("score", vector_to_array("probability")[1]).select(*[c for c in docs.columns if c != "score"], "score")
