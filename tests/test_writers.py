"""What jobs write beside their answers, and the figures they report, over the small tables."""

import pytest
from pyspark.sql import functions as F

from lumen.operators import chat as ch
from lumen.plans import captions, keypoints, models
from lumen.sources.tables import read_table


def test_cleaned_keypoints_and_their_quarantine_add_up(spark, sf001, scratch):
    keypoints.write_keypoint_cleaning(spark, sf001, scratch + "/ok", scratch + "/bad")
    bad = spark.read.parquet(scratch + "/bad")
    assert spark.read.parquet(scratch + "/ok").count() + bad.agg(F.sum("rows")).first()[0] == read_table(spark, sf001, "keypoints").count()
    states = {r.status for r in bad.select("status").distinct().collect()}
    assert "repeat" in states and "ok" not in states
    assert bad.where("status = 'repeat' and descriptor is not null").count() > 0


def test_first_letter_counts_are_lines(spark, sf001, scratch):
    captions.write_first_letter_counts(captions.first_letter_word_counts(spark, sf001), scratch + "/n")
    lines = sorted(r.value for r in spark.read.text(scratch + "/n").collect())
    assert lines == sorted(f"({r.initial},{r.n})" for r in captions.first_letter_word_counts(spark, sf001).collect())


def test_replies_are_json(spark):
    replies = spark.createDataFrame([("r", "Hi \"you\"", "shown", "db")], "request_id string, speech string, display_text string, source string")
    assert ch.reply_json(replies).first().reply == '{"speech":"Hi \\"you\\"","displayText":"shown","source":"db"}'


def test_histograms_and_figures_of_the_photo_classifiers(spark, sf001, scratch):
    hist = models.bow_histograms(spark, sf001)
    keypoints.write_histograms(hist, scratch + "/h")
    line = spark.read.text(scratch + "/h").first().value
    values = [float(x) for x in line.split(",", 1)[1].split(" ")]
    assert sum(values) == pytest.approx(1) and len(spark.read.text(scratch + "/h").collect()) == hist.count()
    tested = hist.where("split = 'test'").count()
    for metrics, confusion in (models.bow_tree_evaluation(spark, sf001), models.bow_naive_bayes_evaluation(spark, sf001)):
        row = metrics.first()
        assert row.rows == tested and row.accuracy + row.error_rate == pytest.approx(1)
        right = confusion.where("label = predicted").agg(F.sum("n")).first()[0]
        assert right / tested == pytest.approx(row.accuracy) or confusion.agg(F.sum("n")).first()[0] < tested
    assert models.bow_tree_grid(spark, sf001).count() == 8


def test_retrained_head_reports_its_mistakes(spark, sf001):
    tested = models.transfer_learning_retrain(spark, sf001)
    wrong = models.transfer_misclassified(spark, sf001)
    assert wrong.count() == tested.where("label <> predicted").count()
    metrics = {r.split: r for r in models.transfer_learning_metrics(spark, sf001).collect()}
    assert metrics["testing"].rows == tested.count() and metrics["training"].accuracy > 0.8
    pushes = models.gallery_pushes(spark, sf001)
    assert pushes.where("requested is null or requested = ''").count() == 0
    assert models.softmax_embedding_metrics(spark, sf001).first().accuracy > 0.5


def test_compared_models_share_their_test_photos(spark, sf001):
    rows = models.photo_model_comparison(spark, sf001).collect()
    assert [r.model for r in rows] == list(models.COMPARED) and len({r.test_photos for r in rows}) == 1
    (chosen,) = [r.model for r in rows if r.chosen]
    from lumen.operators.models import load_model

    kind = {"softmax": "logistic", "pixels": "mlp"}.get(chosen, chosen)
    model, labels = load_model(spark, f"{models.chosen_model_dir(spark, sf001)}/{chosen}", kind)
    assert model.numClasses == len(labels) > 1
