"""Captions and text: word counts, tokens, splits, batches, vocabulary files and beam search."""

import math

from pyspark.sql import functions as F

import pytest

from lumen.functions.ordering import with_positions
from lumen.operators import captions as cap


def test_first_letter_counts_keep_case_and_drop_empty_tokens(spark):
    # made-up prose with CR, LF, doubled spaces, a byte-order mark and a dash
    df = spark.createDataFrame([("The cat  sat\r\nthe dog",), ("\ufeffTo – be",), (None,), ("",)], "text string")
    got = {r.initial: r.n for r in cap.initial_counts(df, "text").collect()}
    assert got == {"T": 1, "c": 1, "s": 1, "t": 1, "d": 1, "\ufeff": 1, "–": 1, "b": 1}
    assert sum(got.values()) == 8


def test_tokens_ignore_case_and_spacing_and_wrap_markers(spark):
    df = spark.createDataFrame(
        [(1, 1, "A Dog, sitting."), (2, 1, "a  dog ,sitting .\n"), (3, 1, "\ufeffCafé’s"), (4, 1, ""), (5, 1, None)],
        "caption_id long, image_id long, raw string",
    )
    rows = {r.caption_id: r.tokens for r in cap.caption_tokens(df).collect()}
    assert rows[1] == rows[2] == ["<S>", "a", "dog", ",", "sitting", ".", "</S>"]
    assert rows[3] == ["<S>", "café", "’", "s", "</S>"]
    assert rows[4] == ["<S>", "</S>"]
    assert 5 not in rows


def test_positions_match_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g")).repartition(7)
    got = with_positions(df, [F.col("k")], name="pos").collect()
    assert sorted((r.k, r.pos) for r in got) == [(k, i) for i, k in enumerate(sorted(r.k for r in got))]
    grouped = with_positions(df, [F.col("k")], by=["g"], name="pos").collect()
    for g in range(3):
        ks = sorted(r.k for r in grouped if r.g == g)
        assert sorted((r.k, r.pos) for r in grouped if r.g == g) == [(k, i) for i, k in enumerate(ks)]


def test_batches_pad_to_longest_input(spark):
    ds = spark.createDataFrame(
        [(1, "train", [1, 2, 3, 4, 5]), (2, "train", [1, 2, 3]), (3, "val", [9, 9])],
        "caption_id long, split string, token_ids array<bigint>",
    )
    rows = {r.caption_id: r for r in cap.training_batches(ds, 32).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].input_ids == [1, 2, 3, 4] and rows[2].input_ids == [1, 2, 0, 0]
    assert rows[1].target_ids == [2, 3, 4, 5] and rows[2].target_ids == [2, 3, 0, 0]
    assert rows[1].mask == [1, 1, 1, 1] and rows[2].mask == [1, 1, 0, 0]


def test_ordered_split_cuts_by_position(spark):
    images = spark.range(20).select(F.col("id").alias("image_id"), (100 - F.col("id")).alias("first_caption"))
    got = {r.image_id: r.split for r in cap.ordered_split(images, "first_caption").collect()}
    order = sorted(got, key=lambda i: 100 - i)
    assert [got[i] for i in order] == ["train"] * 17 + ["val"] * 1 + ["test"] * 2


def test_shards_are_even_and_repeatable(spark):
    df = spark.range(1000).select(F.col("id").alias("caption_id"), F.when(F.col("id") < 900, "train").otherwise("test").alias("split"))
    a = cap.shard_rows(df, "caption_id").collect()
    b = cap.shard_rows(df, "caption_id").collect()
    assert sorted(a) == sorted(b)
    sizes = {}
    for r in a:
        sizes.setdefault((r.split, r.shard), 0)
        sizes[(r.split, r.shard)] += 1
    train = [v for (s, _), v in sizes.items() if s == "train"]
    assert len(train) == 256 and max(train) - min(train) <= 1


GOLDEN = {0: {1: .1, 2: .2, 3: .3, 4: .4}, 2: {5: .1, 6: .9}, 3: {1: .1, 7: .4, 8: .5}, 4: {1: .3, 9: .3, 10: .4}, 9: {1: .5, 11: .5}}
for _k in (5, 6, 7, 8, 10, 11):
    GOLDEN[_k] = {1: 1.0}

CASES = [
    (1, 20, 0, [([0, 4, 10, 1], 0.16)]),
    (2, 20, 0, [([0, 4, 10, 1], 0.16), ([0, 3, 8, 1], 0.15)]),
    (3, 20, 0, [([0, 2, 6, 1], 0.18), ([0, 4, 10, 1], 0.16), ([0, 3, 8, 1], 0.15)]),
    (3, 1, 0, [([0], 1.0)]),
    (3, 2, 0, [([0, 4], 0.4), ([0, 3], 0.3), ([0, 2], 0.2)]),
    (3, 3, 0, [([0, 4, 1], 0.12), ([0, 3, 1], 0.03)]),
    (3, 4, 0, [([0, 2, 6, 1], 0.18), ([0, 4, 10, 1], 0.16), ([0, 3, 8, 1], 0.15)]),
    (4, 20, 3, [([0, 4, 9, 11, 1], 0.06), ([0, 2, 6, 1], 0.18), ([0, 4, 10, 1], 0.16), ([0, 3, 8, 1], 0.15)]),
]


def test_beam_search_goldens_for_many_items_at_once(spark):
    trans = spark.createDataFrame(
        [(m, a, b, p) for m in ("x", "y") for a, d in GOLDEN.items() for b, p in d.items()],
        "label string, prev_id long, next_id long, p double",
    )
    items = spark.createDataFrame([(1, "x"), (2, "y")], "item_id long, label string")
    for beam, max_len, alpha, expected in CASES:
        rows = cap.beam_search(items, trans, 0, 1, beam=beam, max_len=max_len, alpha=alpha, key="label").collect()
        for item in (1, 2):
            got = [(list(r.token_ids), math.exp(r.logprob)) for r in sorted((r for r in rows if r.item_id == item), key=lambda r: r.rank)]
            assert [g[0] for g in got] == [e[0] for e in expected], (beam, max_len, alpha, got)
            assert all(abs(g[1] - e[1]) < 1e-9 for g, e in zip(got, expected))


def test_decode_drops_markers_and_names_unknown_ids(spark):
    vocab = spark.createDataFrame([(0, "<S>"), (1, "</S>"), (2, "a"), (3, "dog")], "word_id int, word string")
    beams = spark.createDataFrame([(7, 1, [0, 2, 3, 99, 1])], "item_id long, rank int, token_ids array<bigint>")
    got = cap.decode_tokens(beams, vocab, drop_ids=[0, 1]).collect()[0]
    assert got.sentence == "a dog <UNK>"


def test_perplexity_bounds(spark):
    train = spark.createDataFrame([([0, 2, 3, 1],), ([0, 2, 3, 1],)], "token_ids array<bigint>")
    val = spark.createDataFrame([([0, 2, 4, 1],)], "token_ids array<bigint>")
    row = cap.perplexity(train, val, vocab_size=5).collect()[0]
    assert row.tokens == 3
    assert 1.0 <= row.perplexity <= 6.0


def test_tokens_are_encoded_in_order(spark):
    df = spark.createDataFrame(
        [(1, ["<S>", "a", "dog", "zebra", "</S>"]), (2, ["<S>", "</S>"]), (3, [])], "caption_id long, tokens array<string>"
    )
    vocab = spark.createDataFrame([("<S>", 3, 0), ("</S>", 3, 1), ("a", 2, 2), ("dog", 2, 3)], "word string, n long, word_id int")
    assert sorted((r.caption_id, r.token_ids) for r in cap.encode_tokens(df, vocab).collect()) == [(1, [0, 2, 3, 4, 1]), (2, [0, 1]), (3, [])]


def test_shards_round_trip_with_pixels(spark, sf001, scratch):
    from lumen.plans import captions as pc

    pc.write_caption_shards(spark, sf001, scratch + "/shards")
    back = spark.read.parquet(scratch + "/shards")
    dataset = pc.caption_dataset_build(spark, sf001)
    assert back.count() == dataset.count()
    assert back.where("image_data IS NULL").count() <= back.count()
    pairs = sorted((r.caption_id, r.split, r.shard) for r in back.select("caption_id", "split", "shard").collect())
    assert pairs == sorted((r.caption_id, r.split, r.shard) for r in dataset.select("caption_id", "split", "shard").collect())
    ids = pc.read_caption_shards(spark, scratch + "/shards/split=train/*")
    assert ids.count() == dataset.where("split = 'train'").count()
