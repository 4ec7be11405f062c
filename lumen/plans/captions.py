"""Caption jobs: word counts, tokens, the caption dataset and what is built on it.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The caption dataset
(split, vocabulary, token ids, shards) is written once to the shared folder and reused
by the jobs that read it.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lumen.functions.paths import label_from_path
from lumen.operators import captioner as cr
from lumen.operators import captions as cap
from lumen.plans.embeddings import embedded_photos
from lumen.session import input_fingerprint, work_path
from lumen.sources.stages import materialize, stage_exists
from lumen.sources.tables import read_table, table_path
from lumen.sources.text import count_line, read_dictionary, write_dictionary, write_lines


def first_letter_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caption words counted by first character: ``initial, n``."""
    captions = read_table(spark, tables_dir, "captions").select(F.col("raw").alias("text"))
    return cap.initial_counts(captions, "text")


def write_first_letter_counts(counts: DataFrame, path: str) -> None:
    """Write one ``(initial,n)`` line per row."""
    write_lines(counts, path, count_line("initial", "n"))


def caption_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased caption tokens wrapped in start and end markers."""
    return cap.caption_tokens(read_table(spark, tables_dir, "captions"))


# ---------------------------------------------------------------- the caption dataset


def _dataset_dir(spark: SparkSession, tables_dir: str) -> str:
    key = input_fingerprint(spark, [table_path(tables_dir, "captions"), table_path(tables_dir, "photos")], "caption-dataset-v1")
    return work_path(spark, "caption_dataset", key)


def caption_dataset(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The caption dataset and its vocabulary, built once and read back from the shared folder."""
    base = _dataset_dir(spark, tables_dir)
    if not (stage_exists(spark, base + "/rows") and stage_exists(spark, base + "/vocabulary") and stage_exists(spark, base + "/vocabulary_text")):
        captions = read_table(spark, tables_dir, "captions")
        photos = read_table(spark, tables_dir, "photos")
        dataset, vocab = cap.build_caption_dataset(captions, photos)
        vocab = materialize(spark, base + "/vocabulary", vocab)
        write_dictionary(vocab, base + "/vocabulary_text")
        materialize(spark, base + "/rows", dataset)
    return spark.read.parquet(base + "/rows"), spark.read.parquet(base + "/vocabulary")


def vocabulary_file(spark: SparkSession, tables_dir: str) -> str:
    """The path of the ``word count`` vocabulary file written with the dataset."""
    caption_dataset(spark, tables_dir)
    return _dataset_dir(spark, tables_dir) + "/vocabulary_text"


def caption_dataset_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captions tokenised, split 85/5/10 by image in file order, encoded and sharded."""
    dataset, _ = caption_dataset(spark, tables_dir)
    return dataset


def write_caption_shards(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write each split's records into its shards (``split=…/shard=…`` folders), each record
    carrying its photo's pixel bytes."""
    dataset, _ = caption_dataset(spark, tables_dir)
    cap.write_shards(dataset, read_table(spark, tables_dir, "photos"), path)


def read_caption_shards(spark: SparkSession, patterns: str) -> DataFrame:
    """Read shards back from comma-separated paths or globs: ``image_id, token_ids`` (no match is an error)."""
    paths = [p.strip() for p in patterns.split(",") if p.strip()]
    if not paths:
        raise ValueError("no shard paths given")
    return spark.read.option("basePath", paths[0].split("/split=")[0]).parquet(*paths).select("image_id", "token_ids")


def caption_dataset_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captions left out of the dataset, with the reason: 'no_text' or 'no_photo'."""
    captions = read_table(spark, tables_dir, "captions")
    photos = read_table(spark, tables_dir, "photos").select(F.col("photo_id").alias("image_id"), F.lit(True).alias("_p"))
    joined = captions.join(photos, "image_id", "left")
    reason = F.when(F.col("raw").isNull(), F.lit("no_text")).when(F.col("_p").isNull(), F.lit("no_photo"))
    return joined.select("caption_id", "image_id", "filename", reason.alias("reason")).where(F.col("reason").isNotNull())


def caption_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of training captions seen at least twice: ``word, n, word_id``."""
    _, vocab = caption_dataset(spark, tables_dir)
    return vocab


def caption_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: images, captions and caption length in tokens."""
    dataset, _ = caption_dataset(spark, tables_dir)
    return cap.caption_statistics(dataset)


def caption_training_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded batches of 32 training captions in caption_id order."""
    dataset, _ = caption_dataset(spark, tables_dir)
    return cap.training_batches(dataset, 32)


def _photo_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    photos = read_table(spark, tables_dir, "photos")
    return photos.select(F.col("photo_id").alias("image_id"), label_from_path("path").alias("label"))


def next_token_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-token probabilities per photo label from adjacent id pairs of training captions."""
    dataset, _ = caption_dataset(spark, tables_dir)
    train = dataset.where(F.col("split") == "train").join(_photo_labels(spark, tables_dir), "image_id")
    return cap.next_token_model(train, by=["label"]).select("label", "prev_id", "next_id", "n", "p")


def caption_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of validation captions under an add-one bigram model of training captions."""
    dataset, vocab = caption_dataset(spark, tables_dir)
    size = vocab.count()
    train = dataset.where(F.col("split") == "train")
    val = dataset.where(F.col("split") == "val")
    return cap.perplexity(train, val, size).select(F.lit("val").alias("split"), "tokens", "perplexity")


def caption_words_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each photo label's ten most frequent caption words (markers and symbols excluded)."""
    tokens = caption_tokens(spark, tables_dir)
    labelled = tokens.join(_photo_labels(spark, tables_dir), "image_id")
    words = labelled.select("label", F.explode("tokens").alias("word")).where(
        ~F.col("word").isin(cap.START, cap.END) & F.col("word").rlike(r"[\p{L}\p{N}]")
    )
    counts = words.groupBy("label", "word").agg(F.count("*").alias("n"))
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("word"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 10)


def caption_beam_search(spark: SparkSession, tables_dir: str, beam: int = 3, max_len: int = 20) -> DataFrame:
    """Best captions for every test image by beam search over its label's next-token model.

    The search runs once for each label, since images of a label share its model and so its captions.
    """
    dataset, built = caption_dataset(spark, tables_dir)
    if built.where(F.col("word").isin(cap.START, cap.END)).count() < 2:  # hardly any training captions
        return spark.createDataFrame([], "image_id bigint, rank int, token_ids array<bigint>, sentence string, probability double")
    vocab = _loaded_vocabulary(spark, tables_dir)
    ids = {r["word"]: r["word_id"] for r in vocab.where(F.col("word").isin(cap.START, cap.END)).collect()}
    model = next_token_model(spark, tables_dir)
    labels = _photo_labels(spark, tables_dir)
    images = (
        dataset.where(F.col("split") == "test")
        .select("image_id")
        .distinct()
        .join(labels, "image_id")
        .join(model.select("label").distinct(), "label", "left_semi")
        .select("image_id", "label")
    )
    searched = images.select("label", F.col("label").alias("item_id")).distinct()
    beams = cap.beam_search(searched, model, ids[cap.START], ids[cap.END], beam=beam, max_len=max_len, key="label")
    decoded = cap.decode_tokens(beams, vocab, key=["item_id", "rank"], drop_ids=[ids[cap.START], ids[cap.END]])
    return images.join(decoded.withColumnRenamed("item_id", "label"), "label").select(
        "image_id", "rank", "token_ids", "sentence", F.exp("logprob").alias("probability")
    )


def _compared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each test image's best generated caption shares with the captions that people wrote."""
    best = caption_beam_search(spark, tables_dir).where("rank = 1")
    words = F.filter(F.split("sentence", " "), lambda w: w != "")
    dataset, _ = caption_dataset(spark, tables_dir)
    written = F.filter("tokens", lambda w: ~w.isin(cap.START, cap.END))
    return cap.overlap(best.select("image_id", words.alias("words")), dataset.select("image_id", written.alias("words")))


def caption_bleu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BLEU of the generated captions of test images, by photo label."""
    return cap.bleu(_compared(spark, tables_dir).join(_photo_labels(spark, tables_dir), "image_id"), ["label"])


def caption_bleu_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same figures for all test images together: one row."""
    return cap.bleu(_compared(spark, tables_dir), [])


def caption_batch_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How badly the next-token model of their labels fits each batch of training captions."""
    dataset, _ = caption_dataset(spark, tables_dir)
    labels = dataset.select("caption_id", "image_id").join(_photo_labels(spark, tables_dir), "image_id").select("caption_id", "label")
    return cap.batch_losses(caption_training_batches(spark, tables_dir).join(labels, "caption_id"), next_token_model(spark, tables_dir))


def captioner(spark: SparkSession, tables_dir: str) -> cr.Captioner:
    """The captioner learned from photos with training captions, written once with its vocabulary."""
    tables = [table_path(tables_dir, name) for name in ("photos", "bottlenecks", "captions")]
    path = work_path(spark, "captioner", input_fingerprint(spark, tables))
    if not stage_exists(spark, path + "/captions"):
        dataset, vocab = caption_dataset(spark, tables_dir)
        cr.write_captioner(embedded_photos(spark, tables_dir), dataset.where("split = 'train'"), vocab, path)
    return cr.load_captioner(spark, path)


def photo_auto_captions(spark: SparkSession, tables_dir: str, generator: cr.Captioner | None = None) -> DataFrame:
    """A caption for each photo that nobody has described. Another ``generator`` may be passed."""
    dataset, _ = caption_dataset(spark, tables_dir)
    described = dataset.select(F.col("image_id").alias("photo_id")).distinct()
    return (generator or captioner(spark, tables_dir))(embedded_photos(spark, tables_dir).join(described, "photo_id", "left_anti"))


def photo_caption_quality(spark: SparkSession, tables_dir: str, generator: cr.Captioner | None = None) -> DataFrame:
    """How many words of the captions given to test photos people used too, beside dealing the same captions at random."""
    test = caption_dataset(spark, tables_dir)[0].where("split = 'test'")
    asked = embedded_photos(spark, tables_dir).join(test.select(F.col("image_id").alias("photo_id")), "photo_id", "left_semi")
    return cr.right_words((generator or captioner(spark, tables_dir))(asked), test)


def _loaded_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dictionary(spark, vocabulary_file(spark, tables_dir), "vocabulary")


def vocabulary_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caption words that the saved vocabulary lacks, and how often they occur."""
    dataset, _ = caption_dataset(spark, tables_dir)
    return cap.missing_words(dataset, _loaded_vocabulary(spark, tables_dir))


def unknown_token_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split, the share of caption tokens that the saved vocabulary lacks."""
    dataset, _ = caption_dataset(spark, tables_dir)
    return cap.unknown_share(dataset, _loaded_vocabulary(spark, tables_dir))


def caption_token_vectors(spark: SparkSession, tables_dir: str, size: int = 32, seed: int = 7) -> DataFrame:
    """Each caption's tokens replaced by learned word vectors, in token order.

    Vectors are learned by Word2Vec on training captions with the vocabulary's minimum
    count, so every vocabulary word has one; unknown words get a zero vector.
    Returns ``caption_id, split, token_ids, vectors array<array<double>>``.
    """
    dataset, _ = caption_dataset(spark, tables_dir)
    train = dataset.where(F.col("split") == "train").select("tokens")
    parts = max(1, spark.sparkContext.defaultParallelism)
    model = Word2Vec(vectorSize=size, minCount=2, seed=seed, inputCol="tokens", outputCol="_v", maxIter=1,
                     numPartitions=parts).fit(train)
    vectors = model.getVectors().select("word", vector_to_array(F.col("vector")).alias("vec"))
    exploded = dataset.select("caption_id", F.posexplode("tokens").alias("_pos", "word"))
    zero = F.array_repeat(F.lit(0.0), size)
    joined = exploded.join(vectors, "word", "left").select("caption_id", "_pos", F.coalesce("vec", zero).alias("vec"))
    grouped = joined.groupBy("caption_id").agg(F.array_sort(F.collect_list(F.struct("_pos", "vec"))).alias("_pv"))
    return dataset.select("caption_id", "split", "token_ids").join(
        grouped.select("caption_id", F.transform("_pv", lambda s: s["vec"]).alias("vectors")), "caption_id"
    )


# ---------------------------------------------------------------- the answer in SQL (DuckDB), checked by the tests

# whitespace as Java's Unicode \s sees it, for the DuckDB regex
_SPACE = r"\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_TOKENS_SQL = (
    "list_concat(['<S>'], regexp_extract_all(lower(replace(raw, chr(65279), '')), "
    "'[\\pL\\pN\\pM]+|[^" + _SPACE + "\\pL\\pN\\pM]'), ['</S>'])"
)

FIRST_LETTER_COUNTS_SQL = """
SELECT substring(w, 1, 1) AS initial, count(*) AS n
FROM (SELECT unnest(string_split_regex(raw, '[ \\r\\n]')) AS w FROM captions WHERE raw IS NOT NULL)
WHERE w <> ''
GROUP BY 1
"""

CAPTION_TOKENS_SQL = f"""
SELECT caption_id, image_id, {_TOKENS_SQL} AS tokens FROM captions WHERE raw IS NOT NULL
"""

# the dataset rows without shards, and the vocabulary, as common table expressions
_DATASET_CTES = f"""
c AS (
  SELECT caption_id, image_id, {_TOKENS_SQL} AS tokens FROM captions
  WHERE raw IS NOT NULL AND image_id IN (SELECT photo_id FROM photos)),
img AS (SELECT image_id, row_number() OVER (ORDER BY min(caption_id)) - 1 AS pos FROM c GROUP BY image_id),
cnt AS (SELECT count(*) AS n FROM img),
sp AS (
  SELECT image_id, CASE WHEN pos < floor(0.85::DOUBLE * n) THEN 'train'
                        WHEN pos < floor(0.90::DOUBLE * n) THEN 'val' ELSE 'test' END AS split
  FROM img, cnt),
ds AS (SELECT c.*, sp.split FROM c JOIN sp USING (image_id)),
vocab AS (
  SELECT word, n, (row_number() OVER (ORDER BY n DESC, word) - 1)::INT AS word_id FROM (
    SELECT word, count(*) AS n FROM (SELECT unnest(tokens) AS word FROM ds WHERE split = 'train')
    GROUP BY word HAVING count(*) >= 2)),
vsize AS (SELECT count(*) AS v FROM vocab),
tok AS (SELECT caption_id, unnest(tokens) AS word, unnest(generate_series(1, len(tokens))) AS pos FROM ds),
ids AS (
  SELECT tok.caption_id, list(coalesce(vocab.word_id, vsize.v)::BIGINT ORDER BY tok.pos) AS token_ids
  FROM tok LEFT JOIN vocab USING (word), vsize GROUP BY tok.caption_id),
enc AS (SELECT ds.*, ids.token_ids FROM ds JOIN ids USING (caption_id))
"""

CAPTION_VOCABULARY_SQL = f"WITH {_DATASET_CTES} SELECT word, n, word_id FROM vocab"

CAPTION_STATISTICS_SQL = f"""
WITH {_DATASET_CTES}
SELECT split, count(DISTINCT image_id) AS images, count(*) AS captions,
       min(len(tokens))::INT AS min_len, max(len(tokens))::INT AS max_len, avg(len(tokens))::DOUBLE AS mean_len
FROM ds GROUP BY split
"""

CAPTION_TRAINING_BATCHES_SQL = f"""
WITH {_DATASET_CTES},
t AS (SELECT caption_id, token_ids, (row_number() OVER (ORDER BY caption_id) - 1) // 32 AS batch
      FROM enc WHERE split = 'train'),
m AS (SELECT batch, max(len(token_ids) - 1) AS l FROM t GROUP BY batch)
SELECT caption_id, batch::BIGINT AS batch,
  list_resize(token_ids[1:len(token_ids) - 1], l, 0::BIGINT) AS input_ids,
  list_resize(token_ids[2:], l, 0::BIGINT) AS target_ids,
  list_resize(list_resize([]::INT[], len(token_ids) - 1, 1), l, 0) AS mask
FROM t JOIN m USING (batch)
"""

_LABEL_SQL = "trim(regexp_replace(lower(string_split(path, '/')[-2]), '[^a-z0-9]+', ' ', 'g'))"

NEXT_TOKEN_MODEL_SQL = f"""
WITH {_DATASET_CTES},
lab AS (SELECT photo_id AS image_id, {_LABEL_SQL} AS label FROM photos),
pairs AS (
  SELECT label, token_ids[i] AS prev_id, token_ids[i + 1] AS next_id
  FROM (SELECT lab.label, enc.token_ids, unnest(generate_series(1, len(enc.token_ids) - 1)) AS i
        FROM enc JOIN lab USING (image_id) WHERE split = 'train')),
cnt2 AS (SELECT label, prev_id, next_id, count(*) AS n FROM pairs GROUP BY ALL)
SELECT label, prev_id, next_id, n, n / sum(n) OVER (PARTITION BY label, prev_id) AS p FROM cnt2
"""

CAPTION_PERPLEXITY_SQL = f"""
WITH {_DATASET_CTES},
pairs AS (
  SELECT split, token_ids[i] AS a, token_ids[i + 1] AS b
  FROM (SELECT split, token_ids, unnest(generate_series(1, len(token_ids) - 1)) AS i FROM enc)),
ab AS (SELECT a, b, count(*) AS n FROM pairs WHERE split = 'train' GROUP BY a, b),
a1 AS (SELECT a, count(*) AS n FROM pairs WHERE split = 'train' GROUP BY a),
scored AS (
  SELECT -ln((coalesce(ab.n, 0) + 1.0) / (coalesce(a1.n, 0) + (SELECT v FROM vsize) + 1.0)) AS loss
  FROM pairs p LEFT JOIN ab ON p.a = ab.a AND p.b = ab.b LEFT JOIN a1 ON p.a = a1.a WHERE p.split = 'val')
SELECT 'val' AS split, count(*) AS tokens, CASE WHEN count(*) > 0 THEN exp(sum(loss) / count(*)) END AS perplexity
FROM scored
"""

CAPTION_WORDS_BY_CLASS_SQL = f"""
WITH t AS (SELECT image_id, {_TOKENS_SQL} AS tokens FROM captions WHERE raw IS NOT NULL),
lab AS (SELECT photo_id AS image_id, {_LABEL_SQL} AS label FROM photos),
w AS (SELECT label, unnest(tokens) AS word FROM t JOIN lab USING (image_id)),
c AS (SELECT label, word, count(*) AS n FROM w
      WHERE word NOT IN ('<S>', '</S>') AND regexp_matches(word, '[\\pL\\pN]') GROUP BY label, word),
r AS (SELECT label, word, n, row_number() OVER (PARTITION BY label ORDER BY n DESC, word)::INT AS rank FROM c)
SELECT label, word, n, rank FROM r WHERE rank <= 10
"""
