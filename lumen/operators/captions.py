"""Caption operators: tokens, vocabularies, dataset splits, batches, next-token models and beams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lumen.functions.ordering import with_positions

START = "<S>"
END = "</S>"
UNKNOWN = "<UNK>"

# a token: a run of letters, digits or marks, or one other non-space character
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}\p{M}]+|[^\s\p{L}\p{N}\p{M}]"

# shards per split, and the seed of the shard shuffle
SHARDS = {"train": 256, "val": 4, "test": 8}
SHARD_SEED = 12345


# ---------------------------------------------------------------- words and initials


def split_words(df: DataFrame, text: str = "text", out: str = "word") -> DataFrame:
    """One row per token split on space, CR and LF; empty tokens dropped; case and punctuation kept."""
    words = F.filter(F.split(F.col(text), "[ \r\n]"), lambda w: w != F.lit(""))
    return df.where(F.col(text).isNotNull()).select(F.explode(words).alias(out))


def initial_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Tokens counted by their first character (one code point, case kept): ``initial, n``.

    The explode, the substring and the partial count run in one codegen stage; only one
    partial count per initial and task is shuffled.
    """
    words = split_words(df, text)
    return words.groupBy(F.substring("word", 1, 1).alias("initial")).agg(F.count("*").alias("n"))


# ---------------------------------------------------------------- tokens


def tokenize(text: str | Column) -> Column:
    """Lower-cased tokens wrapped in start and end markers; U+FEFF removed."""
    c = F.col(text) if isinstance(text, str) else text
    body = F.lower(F.regexp_replace(c, "\ufeff", ""))
    found = F.regexp_extract_all(body, F.lit(TOKEN_PATTERN), 0)
    return F.concat(F.array(F.lit(START)), found, F.array(F.lit(END)))


def caption_tokens(captions: DataFrame) -> DataFrame:
    """``caption_id, image_id, tokens`` for every caption with non-null text."""
    return captions.where(F.col("raw").isNotNull()).select("caption_id", "image_id", tokenize("raw").alias("tokens"))


# ---------------------------------------------------------------- vocabulary and encoding


def build_vocabulary(tokens: DataFrame, column: str = "tokens", min_count: int = 2) -> DataFrame:
    """``word, n, word_id``: words seen at least ``min_count`` times, id by falling count then word.

    The count is a partial + final aggregate; the numbering runs on the reduced table.
    """
    counts = (
        tokens.select(F.explode(column).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    ranked = with_positions(counts, [F.col("n").desc(), F.col("word")], name="word_id")
    return ranked.select("word", "n", F.col("word_id").cast("int").alias("word_id"))


def encode_tokens(df: DataFrame, vocab: DataFrame, column: str = "tokens", out: str = "token_ids", key: str = "caption_id") -> DataFrame:
    """Map each token to its word_id, or to the vocabulary size when unknown; order kept."""
    size = vocab.count()
    exploded = df.select(key, F.posexplode(column).alias("_pos", "word"))
    joined = exploded.join(vocab.select("word", "word_id"), "word", "left").select(
        key, "_pos", F.coalesce(F.col("word_id"), F.lit(size)).cast("long").alias("_id")
    )
    regrouped = joined.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_pos", "_id"))).alias("_pairs"))
    return df.join(regrouped.select(key, F.transform("_pairs", lambda p: p["_id"]).alias(out)), key, "left").withColumn(
        out, F.coalesce(F.col(out), F.array().cast("array<bigint>"))
    )


# ---------------------------------------------------------------- dataset build


def ordered_split(images: DataFrame, order: str, cuts: tuple[float, float] = (0.85, 0.90)) -> DataFrame:
    """'train', 'val', 'test' by position in ``order``: the first int(cuts[0]·n), up to int(cuts[1]·n), the rest."""
    n = images.count()
    first, second = int(cuts[0] * n), int(cuts[1] * n)
    placed = with_positions(images, [F.col(order)], name="_img_pos")
    split = (
        F.when(F.col("_img_pos") < first, F.lit("train"))
        .when(F.col("_img_pos") < second, F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return placed.withColumn("split", split).drop("_img_pos")


def shard_rows(df: DataFrame, key: str, shards: dict[str, int] = SHARDS, seed: int = SHARD_SEED) -> DataFrame:
    """A repeatable shuffle into near-equal shards per split.

    Rows are ordered by a SHA-1 of (seed, key); the k-th row of a split goes to shard
    k mod shards, so shard sizes in a split differ by at most one.
    """
    shuffled = df.withColumn("_shuffle", F.sha1(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string"))))
    placed = with_positions(shuffled, [F.col("_shuffle"), F.col(key)], by=["split"], name="_spos")
    count_of = F.create_map(*[x for k, v in shards.items() for x in (F.lit(k), F.lit(v))])
    return placed.withColumn("shard", F.pmod(F.col("_spos"), F.try_element_at(count_of, F.col("split"))).cast("int")).drop(
        "_shuffle", "_spos"
    )


def build_caption_dataset(captions: DataFrame, photos: DataFrame, min_count: int = 2) -> tuple[DataFrame, DataFrame]:
    """Tokenise, split images 85/5/10 in file order, build the train vocabulary, encode and shard.

    Returns ``(dataset, vocabulary)``. The dataset has ``caption_id, image_id, split,
    tokens, token_ids, shard``; captions of images without a photo are dropped.
    """
    known = captions.where(F.col("raw").isNotNull()).join(
        photos.select(F.col("photo_id").alias("image_id")), "image_id", "left_semi"
    )
    tokens = caption_tokens(known)
    images = tokens.groupBy("image_id").agg(F.min("caption_id").alias("first_caption"))
    splits = ordered_split(images, "first_caption").select("image_id", "split")
    labelled = tokens.join(splits, "image_id")
    vocab = build_vocabulary(labelled.where(F.col("split") == "train"), "tokens", min_count)
    encoded = encode_tokens(labelled, vocab)
    sharded = shard_rows(encoded, "caption_id")
    return sharded.select("caption_id", "image_id", "split", "tokens", "token_ids", "shard"), vocab


def write_shards(dataset: DataFrame, photos: DataFrame, path: str) -> None:
    """Write each split's records into its shards, each record carrying its photo's pixel bytes."""
    records = dataset.join(
        photos.select(F.col("photo_id").alias("image_id"), F.col("pixels").alias("image_data")), "image_id", "left"
    )
    (
        records.repartition("split", "shard")
        .sortWithinPartitions("split", "shard", "caption_id")
        .write.mode("overwrite")
        .partitionBy("split", "shard")
        .parquet(path)
    )


# ---------------------------------------------------------------- statistics and batches


def caption_statistics(dataset: DataFrame) -> DataFrame:
    """Per split: distinct images, captions, and min / max / mean length in tokens (markers included)."""
    length = F.size("tokens")
    return dataset.groupBy("split").agg(
        F.countDistinct("image_id").alias("images"),
        F.count("*").alias("captions"),
        F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"),
        F.avg(length.cast("double")).alias("mean_len"),
    )


def shift_sequences(ids: str | Column) -> tuple[Column, Column, Column]:
    """Input (all but the last id), target (all but the first) and a mask of ones."""
    c = F.col(ids) if isinstance(ids, str) else ids
    n = F.size(c) - 1
    inputs = F.when(n > 0, F.slice(c, 1, n)).otherwise(F.array().cast("array<bigint>"))
    targets = F.when(n > 0, F.slice(c, 2, n)).otherwise(F.array().cast("array<bigint>"))
    mask = F.array_repeat(F.lit(1), F.greatest(n, F.lit(0)))
    return inputs, targets, mask


def pad_to(arr: Column, length: Column, zero: Column) -> Column:
    return F.concat(arr, F.array_repeat(zero, F.greatest(length - F.size(arr), F.lit(0))))


def training_batches(dataset: DataFrame, batch_size: int = 32, order: str = "caption_id") -> DataFrame:
    """Padded batches of ``train`` captions in ``order``: batch b holds positions b·size .. b·size + size − 1."""
    train = dataset.where(F.col("split") == "train").select(order, "token_ids")
    placed = with_positions(train, [F.col(order)], name="_p").withColumn("batch", F.floor(F.col("_p") / batch_size).cast("long"))
    inputs, targets, mask = shift_sequences("token_ids")
    rows = placed.select(order, "batch", inputs.alias("i"), targets.alias("t"), mask.alias("m"))
    longest = F.max(F.size("i")).over(Window.partitionBy("batch"))
    rows = rows.withColumn("_len", longest)
    return rows.select(
        order,
        "batch",
        pad_to(F.col("i"), F.col("_len"), F.lit(0).cast("long")).alias("input_ids"),
        pad_to(F.col("t"), F.col("_len"), F.lit(0).cast("long")).alias("target_ids"),
        pad_to(F.col("m"), F.col("_len"), F.lit(0)).alias("mask"),
    )


# ---------------------------------------------------------------- next-token models


def adjacent_pairs(df: DataFrame, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """One row per adjacent id pair ``(prev_id, next_id)`` of each sequence."""
    keep = keep or []
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(ids) - 1, F.lit(1))),
        lambda i: F.struct(F.element_at(F.col(ids), i).alias("prev_id"), F.element_at(F.col(ids), i + 1).alias("next_id")),
    )
    return (
        df.where(F.size(ids) >= 2)
        .select(*keep, F.explode(pairs).alias("_pair"))
        .select(*keep, F.col("_pair.prev_id").alias("prev_id"), F.col("_pair.next_id").alias("next_id"))
    )


def next_token_model(sequences: DataFrame, by: list[str] | None = None, ids: str = "token_ids") -> DataFrame:
    """``by…, prev_id, next_id, n, p``: counts of adjacent pairs and p = n / pairs starting with prev_id."""
    by = by or []
    pairs = adjacent_pairs(sequences, ids, by)
    counts = pairs.groupBy(*by, "prev_id", "next_id").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by, "prev_id"))
    return counts.withColumn("p", F.col("n") / total)


def perplexity(train: DataFrame, scored: DataFrame, vocab_size: int, ids: str = "token_ids") -> DataFrame:
    """Add-one smoothed bigram perplexity of ``scored`` under counts from ``train``.

    P(b | a) = (count(a, b) + 1) / (count(a) + V), V = vocab_size + 1. One total over all
    pairs: ``tokens`` (pairs scored) and ``perplexity``.
    """
    v = float(vocab_size + 1)
    train_pairs = adjacent_pairs(train, ids)
    pair_n = train_pairs.groupBy("prev_id", "next_id").agg(F.count("*").alias("n_ab"))
    prev_n = train_pairs.groupBy("prev_id").agg(F.count("*").alias("n_a"))
    test_pairs = adjacent_pairs(scored, ids)
    joined = test_pairs.join(pair_n, ["prev_id", "next_id"], "left").join(prev_n, "prev_id", "left")
    prob = (F.coalesce(F.col("n_ab"), F.lit(0)) + 1.0) / (F.coalesce(F.col("n_a"), F.lit(0)) + F.lit(v))
    return joined.agg(F.count("*").alias("tokens"), F.sum(-F.log(prob)).alias("_loss")).select(
        "tokens", F.when(F.col("tokens") > 0, F.exp(F.col("_loss") / F.col("tokens"))).alias("perplexity")
    )


def batch_losses(batches: DataFrame, model: DataFrame) -> DataFrame:
    """Mask-weighted cross-entropy of padded batches: ``batch, captions, tokens, loss``.

    ``batches`` holds ``batch, label, input_ids, target_ids, mask``, ``model`` the probability
    ``p`` of each ``label, prev_id, next_id``. Equal steps of a batch are counted before they
    meet the model.
    """
    step = F.arrays_zip(F.col("input_ids").alias("prev_id"), F.col("target_ids").alias("next_id"), F.col("mask").alias("weight"))
    steps = batches.select("batch", "label", F.explode(step).alias("s")).select("batch", "label", "s.*").where("weight > 0")
    counted = steps.groupBy("batch", "label", "prev_id", "next_id").agg(F.sum("weight").cast("double").alias("w"))
    losses = counted.join(model.select("label", "prev_id", "next_id", "p"), ["label", "prev_id", "next_id"]).groupBy("batch").agg(
        F.sum("w").cast("long").alias("tokens"), (F.sum(-F.log("p") * F.col("w")) / F.sum("w")).alias("loss"))
    return batches.groupBy("batch").agg(F.count("*").alias("captions")).join(losses, "batch").select("batch", "captions", "tokens", "loss")


# ---------------------------------------------------------------- comparison with references


def ngrams(words: str | Column, longest: int = 4) -> Column:
    """Every run of 1 to ``longest`` words of an array, each as an array."""
    w = F.col(words) if isinstance(words, str) else words

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (n - 1), F.lit(1)))
        return F.when(F.size(w) >= n, F.transform(starts, lambda i: F.slice(w, i, n))).otherwise(F.array().cast("array<array<string>>"))

    return F.concat(*map(runs, range(1, longest + 1)))


def overlap(sentences: DataFrame, references: DataFrame) -> DataFrame:
    """How much of each sentence its references hold: ``image_id, length, closest, grams, hits``.

    ``sentences`` has ``image_id, words``, one a row; ``references`` any number an image.
    ``grams`` and ``hits`` count the runs of 1 to 4 words. A run is hit at most as often as the
    reference that holds it most often has it. ``closest`` is the length of the reference
    nearest in length, the shorter on ties; 0 without a reference.
    """
    counts = lambda df, by: df.select(*by, F.explode(ngrams("words")).alias("gram")).groupBy(*by, "gram").agg(F.count("*").alias("n"))
    numbered = references.distinct().withColumn("reference", F.xxhash64("words"))
    most = counts(numbered, ["image_id", "reference"]).groupBy("image_id", "gram").agg(F.max("n").alias("most"))
    hits = counts(sentences, ["image_id"]).join(most, ["image_id", "gram"], "left").groupBy("image_id").agg(
        *[F.sum(F.when(F.size("gram") == n, F.least("n", F.coalesce("most", F.lit(0))))).alias(f"_h{n}") for n in range(1, 5)])
    length = F.size("words")
    near = sentences.select("image_id", length.alias("length")).join(references.select("image_id", length.alias("theirs")), "image_id").groupBy(
        "image_id").agg(F.min_by("theirs", F.struct(F.abs(F.col("theirs") - F.col("length")), "theirs")).alias("closest"))
    grams = F.array(*[F.greatest(length - (n - 1), F.lit(0)) for n in range(1, 5)])
    return sentences.join(hits, "image_id", "left").join(near, "image_id", "left").select(
        "image_id", length.alias("length"), F.coalesce("closest", F.lit(0)).alias("closest"), grams.alias("grams"),
        F.array(*[F.coalesce(f"_h{n}", F.lit(0)) for n in range(1, 5)]).alias("hits"),
    )


def bleu(overlaps: DataFrame, by: list[str]) -> DataFrame:
    """BLEU of all sentences of a group: ``by…, images, p1, p2, p3, p4, brevity, bleu``."""
    total = overlaps.groupBy(*by).agg(
        F.count("*").alias("images"), F.sum("length").alias("c"), F.sum("closest").alias("r"),
        *[F.sum(F.col(a)[n - 1]).alias(f"{a}{n}") for n in range(1, 5) for a in ("grams", "hits")],
    ).where("images > 0")
    share = [F.when(F.col(f"grams{n}") > 0, F.col(f"hits{n}") / F.col(f"grams{n}")).otherwise(0.0) for n in range(1, 5)]
    short = F.when(F.col("c") == 0, 0.0).when(F.col("c") >= F.col("r"), 1.0).otherwise(F.exp(1 - F.col("r") / F.col("c")))
    scored = total.select(*by, "images", *[s.alias(f"p{n}") for n, s in enumerate(share, 1)], short.alias("brevity"))
    return scored.withColumn("bleu", F.col("brevity") * F.pow(F.col("p1") * F.col("p2") * F.col("p3") * F.col("p4"), 0.25))


def missing_words(dataset: DataFrame, vocab: DataFrame) -> DataFrame:
    """The caption tokens that a vocabulary lacks: ``word, n, images, in_training``."""
    tokens = dataset.select("image_id", (F.col("split") == "train").alias("train"), F.explode("tokens").alias("word"))
    lacking = tokens.join(vocab.select("word"), "word", "left_anti")
    return lacking.groupBy("word").agg(F.count("*").alias("n"), F.countDistinct("image_id").alias("images"), F.max("train").alias("in_training"))


def unknown_share(dataset: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per split, the share of tokens that a vocabulary lacks: ``split, tokens, unknown, share``."""
    tokens = dataset.select("split", F.explode("tokens").alias("word")).join(vocab.select("word", F.lit(0).alias("lacks")), "word", "left")
    return tokens.groupBy("split").agg(F.count("*").alias("tokens"), F.sum(F.coalesce("lacks", F.lit(1))).alias("unknown")).withColumn(
        "share", F.col("unknown") / F.col("tokens"))


# ---------------------------------------------------------------- beam search


def _top_per(df: DataFrame, part: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def beam_search(
    items: DataFrame,
    transitions: DataFrame,
    start_id: int,
    end_id: int,
    beam: int = 3,
    max_len: int = 20,
    alpha: float = 0.0,
    key: str | None = None,
    checkpoint_every: int = 4,
) -> DataFrame:
    """Best sequences for every item at once, by beam search over a transition table.

    ``items`` has ``item_id`` (and ``key`` when given); ``transitions`` has ``prev_id,
    next_id, p`` (and ``key``), so each item is decoded under its own model. Each step
    extends every partial sequence by its ``beam`` likeliest next ids (lowest id on
    ties; p < 1e-12 skipped). Sequences reaching ``end_id`` are complete and scored
    ``logprob / len^alpha`` when alpha > 0. The best ``beam`` complete and the best
    ``beam`` partial sequences are kept separately (on equal scores the one found first
    stays: the earlier step, then the better-ranked parent, then the likelier token); the search stops when no partial is
    left or after ``max_len − 1`` steps. Partials are returned only for items with no
    complete sequence. Returns ``item_id, rank, token_ids, logprob, score, complete``.
    """
    keys = [key] if key else []
    ranked_next = Window.partitionBy(*keys, "prev_id").orderBy(F.col("p").desc(), F.col("next_id"))
    top_next = (
        transitions.where(F.col("p") >= 1e-12)
        .select(*keys, "prev_id", "next_id", "p")
        .withColumn("_nrank", F.row_number().over(ranked_next))
        .where(F.col("_nrank") <= beam)
        .withColumn("_lp", F.log("p"))
        .checkpoint(eager=True)
    )
    # one state table: partial and complete sequences of every item, flagged
    state = items.select(
        "item_id", *keys, F.array(F.lit(start_id).cast("long")).alias("token_ids"),
        F.lit(0.0).alias("logprob"), F.lit(0.0).alias("score"), F.lit(False).alias("complete"),
        F.lit(-1).alias("_step"), F.lit(1).alias("_rank"), F.lit(0).alias("_nrank"),
    )
    held: list[DataFrame] = []
    for step in range(max_len - 1):
        partial = state.where(~F.col("complete"))
        grown = (
            partial.withColumn("prev_id", F.element_at("token_ids", -1))
            .join(top_next.withColumnRenamed("_nrank", "_n"), [*keys, "prev_id"])
            .select(
                "item_id", *keys,
                F.concat("token_ids", F.array(F.col("next_id").cast("long"))).alias("token_ids"),
                (F.col("logprob") + F.col("_lp")).alias("logprob"),
                (F.col("next_id") == end_id).alias("complete"),
                F.lit(step).alias("_step"), F.col("_rank").alias("_rank"), F.col("_n").alias("_nrank"),
            )
        )
        length = F.size("token_ids").cast("double")
        score = F.col("logprob") / F.pow(length, F.lit(alpha)) if alpha > 0 else F.col("logprob")
        grown = grown.withColumn("score", F.when(F.col("complete"), score).otherwise(F.col("logprob")))
        kept = state.where(F.col("complete")).unionByName(grown)
        # on equal scores the sequence found first stays: earlier step, better parent, likelier token
        w = Window.partitionBy("item_id", "complete").orderBy(F.col("score").desc(), "_step", "_rank", "_nrank")
        ranked = kept.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= beam)
        nxt = ranked.withColumn("_rank", F.when(F.col("complete"), F.col("_rank")).otherwise(F.col("_pos"))).drop("_pos")
        # one job per step: materialise the state and count what is still partial; every
        # few steps the state is checkpointed to the shared folder to cut the lineage
        if (step + 1) % checkpoint_every == 0:
            nxt = nxt.checkpoint(eager=True)
        else:
            nxt = nxt.persist()
        # every other step (and at checkpoints) one job materialises the state and checks
        # whether partial sequences remain; in between the state is built inside the next job
        if step % 2 == 1 or not nxt.is_cached:
            counts = {r["complete"]: r["n"] for r in nxt.groupBy("complete").agg(F.count("*").alias("n")).collect()}
            for old in held:
                old.unpersist()
            held = []
            if not counts.get(False):
                state = nxt
                break
        if nxt.is_cached:
            held.append(nxt)
        state = nxt
    done_items = state.where(F.col("complete")).select("item_id").distinct()
    result = state.where(F.col("complete")).unionByName(
        state.where(~F.col("complete")).join(done_items, "item_id", "left_anti")
    )
    w = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("token_ids"))
    return result.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "item_id", "rank", "token_ids", "logprob", "score", "complete"
    )


def decode_tokens(df: DataFrame, vocab: DataFrame, ids: str = "token_ids", key: list[str] | None = None, drop_ids: list[int] | None = None) -> DataFrame:
    """Add ``sentence``: the words of the ids joined by one space, markers dropped, unknown ids '<UNK>'."""
    key = key or ["item_id", "rank"]
    drop_ids = drop_ids or []
    exploded = df.select(*key, F.posexplode(ids).alias("_pos", "word_id"))
    if drop_ids:
        exploded = exploded.where(~F.col("word_id").isin(*drop_ids))
    named = exploded.join(vocab.select(F.col("word_id").cast("long").alias("word_id"), "word"), "word_id", "left")
    words = named.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("word", F.lit(UNKNOWN)).alias("w")))).alias("_ws"))
    sentence = F.array_join(F.transform("_ws", lambda s: s["w"]), " ")
    return df.join(words.select(*key, sentence.alias("sentence")), key, "left").withColumn(
        "sentence", F.coalesce(F.col("sentence"), F.lit(""))
    )
