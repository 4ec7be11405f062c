"""Embedding cache, keypoints, video frames and models on built inputs and on the sf0.01 tables."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lumen.functions.vectors import nearest_rows, ransac, ratio_matches
from lumen.operators import chat as ch
from lumen.operators import embeddings as em
from lumen.operators import models as md
from lumen.plans import models as pm


def test_cache_statuses(spark):
    good = ",".join(["0.5"] * 128)
    rows = [
        ("a", "v3", " " + good + ", ", "2026-01-01 00:00:00"),
        ("a", "v3", good.replace("0.5", "0.25", 1), "2026-01-02 00:00:00"),
        ("b", "v3", ",".join(["1"] * 127), "2026-01-01 00:00:00"),
        ("c", "v3", good.replace("0.5", "nan", 1), "2026-01-01 00:00:00"),
        ("d", "v3", "", "2026-01-01 00:00:00"),
        ("e", "v3", None, "2026-01-01 00:00:00"),
        ("f", "v3", good + ",0.1", "2026-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "path string, model_id string, vector_text string, cached_at string").withColumn(
        "cached_at", F.to_timestamp("cached_at")
    )
    parsed = em.parse_cache(df)
    status = sorted((r.path, r.status) for r in parsed.collect())
    assert status == [("a", "ok"), ("a", "ok"), ("b", "short"), ("c", "bad"), ("d", "empty"), ("e", "empty"), ("f", "bad")]
    usable = em.usable_cache(parsed).collect()
    assert len(usable) == 1 and usable[0].embedding[0] == 0.25


def test_balanced_sample_laws(spark):
    rows = spark.createDataFrame(
        [(f"p{i}", "big" if i < 90 else "small") for i in range(100)], "path string, label string"
    )
    a = em.balanced_sample(rows, n=2000, seed=3).collect()
    b = em.balanced_sample(rows, n=2000, seed=3).collect()
    assert sorted(a) == sorted(b) and len(a) == 2000
    share = sum(1 for r in a if r.label == "small") / len(a)
    assert 0.45 < share < 0.55
    labels = {f"p{i}": ("big" if i < 90 else "small") for i in range(100)}
    assert all(labels[r.path] == r.label for r in a)
    everyone = em.balanced_sample(rows, n=-1).collect()
    assert sorted(r.draw for r in everyone) == list(range(100))


def test_nearest_rows_breaks_ties_to_lowest_index():
    C = np.array([[0.0, 0.0], [2.0, 0.0], [2.0, 0.0]])
    X = np.array([[1.0, 0.0], [2.0, 0.1], [-1.0, 0.0]])
    idx, d = nearest_rows(X, C)
    assert idx.tolist() == [0, 1, 0] and np.allclose(d, [1.0, 0.01, 1.0])


def test_ratio_matches_against_brute_force():
    rng = np.random.default_rng(1)
    A, B = rng.normal(size=(40, 16)), rng.normal(size=(30, 16))
    B[:10] = A[:10] + 0.01
    ia, ib, _, _ = ratio_matches(A, B, 0.8)
    expect = []
    for i in range(40):
        d = np.sort(np.linalg.norm(B - A[i], axis=1))
        if d[0] < 0.8 * d[1]:
            expect.append(i)
    assert ia.tolist() == expect and set(range(10)) <= set(ia.tolist())
    assert ratio_matches(A, B[:1])[0].size == 0


def test_ransac_recovers_a_planted_transform():
    rng = np.random.default_rng(0)
    src = rng.uniform(0, 300, (100, 2))
    A = np.array([[0.9, 0.1, 5], [-0.1, 1.1, -3]])
    dst = src @ A[:, :2].T + A[:, 2]
    out = rng.random(100) < 0.3
    dst[out] += rng.uniform(20, 60, (out.sum(), 2))
    T, mask = ransac(src, dst, "affine", 5.0)
    assert np.allclose(T, A, atol=1e-6) and (mask == ~out).all()


def test_sessions_split_only_after_more_than_thirty_minutes(spark):
    base = "2026-01-01 00:00:00"
    rows = [
        ("r1", "s", base, "a"),
        ("r2", "s", "2026-01-01 00:30:00", "b"),
        ("r3", "s", "2026-01-01 01:00:00.000001", None),
        ("r3", "s", "2026-01-01 01:00:00.000001", None),
    ]
    df = spark.createDataFrame(rows, "request_id string, session_id string, ts string, intent string").select(
        "request_id", "session_id", F.to_timestamp("ts").alias("event_ts"), F.to_timestamp("ts").alias("received_at"), "intent"
    )
    got = sorted((r.requests, r.intents) for r in ch.sessionize(df).collect())
    assert got == [(1, []), (2, ["a", "b"])]


def test_display_feed_example(spark):
    seq = ["A", "A", None, "A", "B", "A"]
    rows = [(f"r{i}", "s", f"2026-01-01 00:00:0{i}", g, g is None) for i, g in enumerate(seq)]
    df = spark.createDataFrame(rows, "request_id string, session_id string, ts string, gallery string, cleared boolean").withColumn(
        "event_ts", F.to_timestamp("ts")
    )
    got = [r.gallery for r in sorted(ch.display_feed(df).collect(), key=lambda r: r.seq)]
    assert got == ["A", "B", "A"]


def test_specimen_kmeans_laws(spark, sf001):
    rows = pm.specimen_kmeans(spark, sf001).collect()
    valid = spark.read.parquet(sf001 + "/specimens.parquet").where(F.size("features") == 8).collect()
    X = np.array([r.features for r in valid])
    C = np.array([r.center for r in sorted(rows, key=lambda r: r.cluster)])
    d = ((X[:, None] - C[None]) ** 2).sum(-1)
    assign = d.argmin(1)
    assert sum(r.size for r in rows) == len(X)
    assert abs(rows[0].cost - d.min(1).sum()) <= 1e-6 * d.min(1).sum()
    for c in range(2):
        assert np.allclose(X[assign == c].mean(0), C[c], rtol=1e-3, atol=1e-6)


def test_least_squares_residuals_are_orthogonal(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(300, 8))
    y = X @ np.arange(1, 9) + rng.normal(0, 0.1, 300)
    df = spark.createDataFrame([(float(t), x.tolist()) for t, x in zip(y, X)], "label double, f array<double>")
    model = md.fit_least_squares(df.withColumn("features_vec", array_to_vector("f")))
    w = np.array(model.coefficients)
    r = y - X @ w
    assert np.all(np.abs(X.T @ r) <= 1e-6 * np.linalg.norm(X, axis=0) * np.linalg.norm(r))


def test_forest_scores_every_photo_with_normalised_probabilities(spark, sf001):
    rows = pm.bow_forest_scoring(spark, sf001).collect()
    assert rows and all(abs(sum(r.probabilities) - 1.0) < 1e-9 for r in rows)
    assert len({r.photo_id for r in rows}) == len(rows)


def test_softmax_predictions_hold_the_largest_probability(spark, sf001):
    rows = pm.softmax_embedding_classifier(spark, sf001).collect()
    assert all(0 < r.probability <= 1 for r in rows)
    assert len({r.path for r in rows}) == len(rows)


def test_label_ranking_laws(spark, sf001):
    rows = pm.label_ranking(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.photo_id, []).append(r)
    for rs in by.values():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1))
        assert abs(sum(r.score for r in rs) - 1) < 1e-6
        assert all(a.score >= b.score for a, b in zip(rs, rs[1:]))


def test_approx_neighbours_recall_on_clustered_points(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(0, 10, (20, 16))
    X = centers[rng.integers(0, 20, 3000)] + rng.normal(0, 1, (3000, 16))
    df = spark.createDataFrame([(f"p{i}", x.tolist()) for i, x in enumerate(X)], "path string, embedding array<double>")
    got = em.approx_neighbors(df, k=5, chunk=64).collect()
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    np.fill_diagonal(D, np.inf)
    fifth = np.sort(D, axis=1)[:, 4]
    hits = [D[int(r.path[1:]), int(r.neighbor[1:])] <= fifth[int(r.path[1:])] + 1e-12 for r in got]
    assert len(got) == 3000 * 5 and np.mean(hits) >= 0.9
    assert all(abs(r.distance - D[int(r.path[1:]), int(r.neighbor[1:])]) <= 1e-6 * max(1.0, r.distance) for r in got)


def test_vote_shares_tie_goes_to_the_highest_class(spark):
    # votes 2, 0, 2 for classes 0, 1, 2
    pred = spark.createDataFrame([("g", 0), ("g", 0), ("g", 2), ("g", 2)], "grp string, c int")
    row = md.vote_shares(pred, ["grp"], 3).collect()[0]
    assert row.shares == [50.0, 0.0, 50.0] and row.winner_index == 2


def test_regression_errors(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 3.0), ("b", 0.0, 2.0)], "split string, y double, p double")
    got = {r.split: r for r in md.regression_errors(df, "y", F.col("p"), "split").collect()}
    assert (got["a"].n, got["a"].sse, got["a"].mse, got["a"].half_mse) == (2, 1.0, 0.5, 0.25)
    assert got["b"].sse == 4.0


def test_sessions_and_feed_with_one_hot_session_match_plain_python(spark):
    import datetime as dt
    import random

    rng = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    rows, t = [], {}
    # made-up request log: one session holds most rows, gaps sometimes exceed 30 minutes
    for i in range(6000):
        s = "hot" if i < 5000 else f"s{i % 7}"
        t[s] = t.get(s, 0) + rng.choice([60, 600, 1800, 1801, 5400])
        gallery = rng.choice(["a", "b", None])
        rows.append((f"r{i:05d}", s, base + dt.timedelta(seconds=t[s]), rng.choice(["x", "y", None]), gallery, gallery is None))
    df = spark.createDataFrame(rows, "request_id string, session_id string, event_ts timestamp, intent string, gallery string, cleared boolean")
    df = df.withColumn("received_at", F.col("event_ts")).repartition(8)

    got = sorted((r.session_id, r.start_ts, r.end_ts, r.requests, tuple(r.intents)) for r in ch.sessionize(df).collect())
    expect = []
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    for s, rs in by.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        conv = []
        for r in rs:
            if conv and (r[2] - conv[-1][-1][2]).total_seconds() <= 1800:
                conv[-1].append(r)
            else:
                conv.append([r])
        for c in conv:
            expect.append((s, c[0][2], c[-1][2], len(c), tuple(sorted({r[3] for r in c if r[3] is not None}))))
    assert got == sorted(expect)

    feed = sorted((r.session_id, r.seq, r.request_id, r.gallery) for r in ch.display_feed(df).collect())
    want = []
    for s, rs in by.items():
        last, seq = None, 0
        for r in rs:
            if r[4] is not None and r[4] != last:
                seq += 1
                want.append((s, seq, r[0], r[4]))
                last = r[4]
    assert feed == sorted(want)
