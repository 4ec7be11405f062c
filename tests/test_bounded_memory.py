"""What a worker holds at once doesn't grow with the table."""

import numpy as np
import pandas as pd

from lumen.operators import keypoints as kp


def test_codebook_learns_from_every_descriptor_whatever_it_starts_from(spark, monkeypatch):
    """Three groups of descriptors made up for the test; the centres start from about a tenth of them."""
    values = np.random.default_rng(0).integers(0, 9, size=(600, 4)) + np.repeat([[0], [100], [200]], 200, axis=0)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values.astype(float).tolist())], "kp_id int, descriptor array<float>")
    monkeypatch.setattr(kp, "START_FROM", 60)
    centers = sorted(kp.fit_codebook(rows, 3))
    assert np.allclose(centers, values.reshape(3, 200, 4).mean(axis=1))


def test_network_keeps_its_rows_in_memory_only_once(spark, monkeypatch):
    from lumen.operators import models as md

    levels = []
    monkeypatch.setattr(md.MultilayerPerceptronClassifier, "fit", lambda self, data: levels.append(data.storageLevel))
    rows = spark.createDataFrame([([0.0, 1.0], 0.0), ([1.0, 0.0], 1.0)], "features array<double>, label_index double")
    md.fit_mlp(md.as_features(rows, "features"), 2, 2)
    assert levels[0].useDisk and not levels[0].useMemory  # the optimiser holds blocks of them itself


def test_histograms_are_dealt_to_tasks_by_number(spark, sf001, monkeypatch):
    from lumen.plans import models

    whole = models.bow_histograms(spark, sf001)
    monkeypatch.setattr(models, "PHOTOS_TO_A_TASK", 5)
    dealt = models.bow_histograms(spark, sf001)
    assert dealt.rdd.getNumPartitions() >= dealt.count() / 5 > whole.rdd.getNumPartitions()
    assert sorted(dealt.collect()) == sorted(whole.collect())
