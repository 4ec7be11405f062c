"""File sources and sinks: round trips through files the tests write themselves."""

import json
import os

import numpy as np

from lumen.operators import models as md
from lumen.sources import files
from lumen.sources.stages import materialize, stage_exists


def test_vector_lines_round_trip(spark, scratch):
    df = spark.createDataFrame([(1.0, [0.5, 2.0, -1.0]), (0.0, [3.0, 0.0, 1e-4])], "label double, features array<double>")
    files.write_vectors(df, scratch + "/labelled", label="label")
    back = sorted((r.label, r.features) for r in files.read_labeled_vectors(spark, scratch + "/labelled").collect())
    assert back == [(0.0, [3.0, 0.0, 1e-4]), (1.0, [0.5, 2.0, -1.0])]
    with open(scratch + "/plain.txt", "w") as f:
        f.write("0.1 0.1 0.1 \n9 9.1 9.2\n")
    vecs = [r.features for r in files.read_vectors(spark, scratch + "/plain.txt").orderBy("line_no").collect()]
    assert vecs == [[0.1, 0.1, 0.1], [9.0, 9.1, 9.2]]


def test_caption_json_with_bom(spark, scratch):
    doc = {"images": [{"imgid": 7, "filename": "a.jpg", "sentences": [{"raw": "A dog."}, {"raw": "Two dogs"}]},
                      {"imgid": 8, "filename": "b.jpg", "sentences": []}]}
    with open(scratch + "/cap.json", "w", encoding="utf-8") as f:
        f.write("\ufeff" + json.dumps(doc))
    rows = sorted((r.image_id, r.caption_no, r.raw) for r in files.read_captions(spark, scratch + "/cap.json").collect())
    assert rows == [(7, 0, "A dog."), (7, 1, "Two dogs")]


def test_materialize_reuses_a_written_stage(spark, scratch):
    path = scratch + "/stage"
    first = materialize(spark, path, lambda: spark.range(5))
    assert stage_exists(spark, path) and first.count() == 5
    again = materialize(spark, path, lambda: spark.range(50))
    assert again.count() == 5


def test_column_maths(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([0.0, 0.0],)], "x array<double>")
    W = [[1.0, 0.0, 1.0], [0.0, 1.0, 1.0]]
    rows = df.select(
        md.linear_scores(df.x, W, [0.0, 0.0, 0.5]).alias("s"),
        md.linear_scores(df.x, W, None, softmax=True).alias("p"),
        md.one_hot(md.argmax(md.linear_scores(df.x, W)), 3).alias("h"),
        md.label_with_score(md.name_labels(md.argmax(md.linear_scores(df.x, W)), ["a", "b", "c"]), md.argmax(md.linear_scores(df.x, W)).cast("double")).alias("t"),
    ).collect()
    assert rows[0].s == [1.0, 2.0, 3.5]
    assert abs(sum(rows[0].p) - 1) < 1e-12 and rows[0].p[2] == max(rows[0].p)
    assert rows[0].h == [0.0, 0.0, 1.0] and rows[1].h == [1.0, 0.0, 0.0]
    assert rows[0].t == "c (2.00000)"
