"""Captions for photos nobody described, questions nobody answered, and the update of the upload classifier."""

import datetime as dt

from lumen.operators import captioner as cr
from lumen.operators import chat as ch
from lumen.plans import captions


def test_photos_get_the_caption_of_photos_like_them(spark, scratch):
    near = lambda x, i: [x + i / 1000, 1.0 - x]
    photos = spark.createDataFrame([(i, near(0.0, i)) for i in range(8)] + [(10 + i, near(5.0, i)) for i in range(8)], "photo_id long, embedding array<double>")
    vocab = spark.createDataFrame([(i, w, 9) for i, w in enumerate(["<S>", "</S>", "a", "red", "rose", "big", "truck"])], "word_id int, word string, n long")
    ids = {r["word"]: r["word_id"] for r in vocab.collect()}
    said = {**{i: "a red rose" if i else "a big rose" for i in range(7)}, **{10 + i: "a truck" if i else "a yellow truck" for i in range(7)}}
    rows = []
    for i, text in said.items():
        tokens = ["<S>", *text.split(), "</S>"]
        rows.append((i, i, tokens, [ids.get(w, len(ids)) for w in tokens]))
    learned = spark.createDataFrame(rows, "caption_id long, image_id long, tokens array<string>, token_ids array<long>")
    cr.write_captioner(photos, learned, vocab, scratch + "/captioner")
    given = {r["photo_id"]: r for r in cr.load_captioner(spark, scratch + "/captioner")(photos.where("photo_id in (7, 17)")).collect()}
    assert given[7]["sentence"] == "a red rose" and abs(given[7]["probability"] - 6 / 7) < 1e-9
    assert given[17]["sentence"] == "a truck" and given[17]["probability"] == 1.0
    figures = cr.right_words(spark.createDataFrame([(1, "a red rose"), (2, "a truck")], "photo_id long, sentence string"),
                             spark.createDataFrame([(1, ["<S>", "a", "red", "hat"]), (2, ["a", "truck"])], "image_id long, tokens array<string>")).first()
    # right: a, red; a, truck. Dealt at random: "a" twice on both photos, "red" and "truck" on one of two each
    assert (figures["photos"], figures["words"], figures["right_share"], figures["dealt_share"]) == (2, 5, 0.8, 0.6)
    cr.write_captioner(photos, learned.where("false"), vocab, scratch + "/nothing")
    assert cr.load_captioner(spark, scratch + "/nothing")(photos).count() == 0


def test_only_undescribed_photos_are_captioned_in_known_words(spark, sf001):
    given = captions.photo_auto_captions(spark, sf001).collect()
    dataset, vocab = captions.caption_dataset(spark, sf001)
    described = {r[0] for r in dataset.select("image_id").distinct().collect()}
    words = {r["word"] for r in vocab.collect()}
    assert given and not described & {r["photo_id"] for r in given}
    assert all(0 < r["probability"] <= 1 and 1 <= len(r["sentence"].split(" ")) <= cr.LONGEST and set(r["sentence"].split(" ")) <= words for r in given)


def test_questions_differ_by_their_words_alone(spark):
    at = lambda minute: dt.datetime(2026, 3, 1, 10, minute)
    asked = spark.createDataFrame(
        [("r1", "s1", at(1), "Where is  it? "), ("r2", "s1", at(2), "where\tis it?"), ("r3", "s2", at(3), "WHERE IS IT?"), ("r4", "s3", at(4), "who?"),
         ("r5", "s3", at(5), " \n"), ("r6", "s3", at(6), None)], "request_id string, session_id string, received_at timestamp, query string")
    answered = spark.createDataFrame([("r3",), ("r4",), ("r4",)], "request_id string")
    assert [tuple(r) for r in ch.unanswered_questions(asked, answered).collect()] == [("where is it?", 3, 2, 1, at(2))]
