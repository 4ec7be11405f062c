"""Odd payloads, odd request bodies, large batches of photos and shared models. All inputs are made up."""

import json

from pyspark.sql import functions as F

from lumen.operators import chat, photos


def test_request_bodies_are_judged_whole_and_read_by_path(spark):
    good = {"timestamp": "2026-01-05T10:00:00.000Z", "result": {"metadata": "odd", "resolvedQuery": "q", "parameters": {"a": "b"}}}
    bodies = [json.dumps(good), json.dumps(good) + " and more", json.dumps(good)[:-4], json.dumps({"result": {"parameters": "text"}}), "7"]
    rows = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "request_id string, body string")
    found = {r.request_id: r for r in chat.parse_bodies(rows).collect()}
    assert [found[str(i)].reason for i in range(5)] == [None, "invalid_json", "invalid_json", "no_parameters", "no_parameters"]
    assert found["0"].parameters == {"a": "b"} and found["0"].query == "q" and found["0"].intent is None


def _photos(spark, n):
    pixels = bytearray(range(48))
    return spark.range(0, n, 1, 1).select(
        F.col("id").alias("photo_id"), F.lit("gallery/daisy/1.jpg").alias("path"), F.lit(pixels).alias("pixels"),
        F.lit(4).alias("width"), F.lit(4).alias("height"), F.lit(3).alias("channels"),
    )


def test_many_photos_in_one_partition_are_prepared(spark):
    sizes = photos.prepare_images(_photos(spark, 2400)).select(F.length("tensor").alias("n")).groupBy("n").count().collect()
    assert [(r.n, r["count"]) for r in sizes] == [(299 * 299 * 3 * 4, 2400)]


def test_models_are_remembered_by_what_makes_them():
    made = []

    def one():
        made.append(1)
        return "one"

    def two():
        return "two"

    assert [photos.loaded_model(f, "v1") for f in (one, one, two)] == ["one", "one", "two"]
    assert made == [1]


def test_request_bodies_are_judged_strictly(spark):
    """Bodies made up for the test; only the first three are usable."""
    bodies = [
        '{"result":{"parameters":{"a":"b","n":1.50,"o":{"x":[1]}}}}', '{"result":{"parameters":{}},"other":[1,"x"]}', ' {"result":{"parameters":{"a":null}}} ',
        "{'result':{'parameters':{'a':'b'}}}", '{"result":{"parameters":{"a":"b\tc"}}}', '{"result":{"parameters":"{\\"a\\":\\"b\\"}"}}',
        '{"result":{"parameters":["a"]}}', '{"result":{"parameters":{"a":"b"}}', '{"result":{"parameters":{"a":"b"}}} {}', '{"result":{"parameters":{"a":NaN}}}',
        '{"result":{"parameters":null}}', '{"result":[]}', "[]", "", None, '{"result":{"parameters":{"a":"b"}}}, "x":1',
    ]
    rows = spark.createDataFrame([(f"r{i:02}", "s", i, b) for i, b in enumerate(bodies)], "request_id string, session_id string, received_at int, body string")
    found = {r.request_id: r for r in chat.parse_bodies(rows).collect()}
    reasons = [found[k].reason for k in sorted(found)]
    assert reasons[:3] == [None] * 3
    assert reasons[3:] == ["invalid_json"] * 2 + ["no_parameters"] * 2 + ["invalid_json"] * 3 + ["no_parameters"] * 3 + ["invalid_json"] * 3
    assert found["r00"].parameters == {"a": "b", "n": "1.50", "o": '{"x":[1]}'} or found["r00"].parameters == {"a": "b", "n": "1.5", "o": '{"x":[1]}'}
