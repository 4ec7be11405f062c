"""Generated captions against what people wrote, and how well a model fits its batches. All rows are made up."""

import math
import random
from collections import Counter

import pytest

from lumen.operators import captions as cap


def plain_bleu(items):
    """``items``: (sentence, references) of each image."""
    hits, grams, c, r = [0] * 4, [0] * 4, 0, 0
    for words, references in items:
        count = lambda w, n: Counter(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
        for n in range(1, 5):
            ours, theirs = count(words, n), [count(ref, n) for ref in references]
            grams[n - 1] += sum(ours.values())
            hits[n - 1] += sum(min(k, max((t[g] for t in theirs), default=0)) for g, k in ours.items())
        c += len(words)
        r += min((abs(len(x) - len(words)), len(x)) for x in references)[1] if references else 0
    p = [h / g if g else 0.0 for h, g in zip(hits, grams)]
    brevity = 0.0 if not c else 1.0 if c >= r else math.exp(1 - r / c)
    return (len(items), *p, brevity, brevity * math.prod(p) ** 0.25)


def test_bleu_equals_the_plain_version(spark):
    draw = random.Random(6)
    text = lambda: [draw.choice("a b c d".split()) for _ in range(draw.randrange(12))]
    items = {i: (text(), [text() for _ in range(1 + draw.randrange(4))]) for i in range(40)}
    items[3] = ([], items[3][1])
    items[4] = (["a"] * 9, [["a", "a"], ["b", "a", "b", "a", "a"]])
    sentences = spark.createDataFrame([(i, s) for i, (s, _) in items.items()], "image_id int, words array<string>")
    references = spark.createDataFrame([(i, r) for i, (_, refs) in items.items() for r in refs + refs[:1]], sentences.schema)
    overlaps = cap.overlap(sentences, references).selectExpr("*", "image_id % 3 as label").persist()
    found = {r.label: tuple(r)[1:] for r in cap.bleu(overlaps, ["label"]).collect()}
    for label in range(3):
        assert found[label] == pytest.approx(plain_bleu([x for i, x in items.items() if i % 3 == label]))
    assert tuple(cap.bleu(overlaps, []).first()) == pytest.approx(plain_bleu(list(items.values())))
    assert cap.bleu(overlaps.limit(0), []).count() == 0


def test_batch_loss_ignores_padding(spark):
    model = spark.createDataFrame([("x", 1, 2, 0.5), ("x", 2, 3, 0.25), ("y", 1, 2, 1.0), ("x", 0, 0, 0.1)], "label string, prev_id long, next_id long, p double")
    rows = [(0, "x", [1, 2], [2, 3], [1, 1]), (0, "y", [1, 0], [2, 0], [1, 0]), (1, "x", [1, 0, 0], [2, 0, 0], [1, 0, 0])]
    batches = spark.createDataFrame(rows, "batch long, label string, input_ids array<long>, target_ids array<long>, mask array<int>")
    found = sorted(tuple(r) for r in cap.batch_losses(batches, model).collect())
    assert found == [(0, 2, 3, pytest.approx(-math.log(0.125) / 3)), (1, 1, 1, pytest.approx(-math.log(0.5)))]


def test_gaps_leave_out_what_the_vocabulary_has(spark):
    dataset = spark.createDataFrame(
        [(1, "train", ["<S>", "odd", "cat", "</S>"]), (1, "val", ["odd", "odd"]), (2, "test", ["new"])], "image_id int, split string, tokens array<string>")
    vocab = spark.createDataFrame([("<S>",), ("</S>",), ("cat",)], "word string")
    assert sorted(tuple(r) for r in cap.missing_words(dataset, vocab).collect()) == [("new", 1, 1, False), ("odd", 3, 1, True)]
    assert {r.split: r.share for r in cap.unknown_share(dataset, vocab).collect()} == {"train": 0.25, "val": 1.0, "test": 1.0}
