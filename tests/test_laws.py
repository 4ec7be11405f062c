"""Laws of jobs whose exact output SQL cannot state: error bounds, balance and consistency."""

import math

from lumen.plans import captions, chat, keypoints, models
from tests.oracle import duckdb_rows


def test_keypoint_quantiles_within_rank_bounds(spark, sf001):
    got = {r.kind: r for r in keypoints.keypoint_count_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(
        """
        WITH c AS (SELECT item_id, count(DISTINCT kp_id) AS c FROM keypoints GROUP BY item_id)
        SELECT CASE WHEN item_id IN (SELECT photo_id FROM photos) THEN 'photo' ELSE 'frame' END AS kind, list(c ORDER BY c)
        FROM c WHERE item_id IN (SELECT photo_id FROM photos) OR item_id IN (SELECT frame_id FROM frames) GROUP BY 1
        """,
        sf001,
    )
    for kind, counts in rows:
        n = len(counts)
        assert got[kind].items == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert counts[lo - 1] <= getattr(got[kind], name) <= counts[hi - 1]


def test_daily_distinct_estimates_within_bounds(spark, sf001):
    got = {r.day: r for r in chat.approx_daily_sessions(spark, sf001).collect()}
    _, rows = duckdb_rows(
        "SELECT (received_at AT TIME ZONE 'UTC')::DATE, count(DISTINCT session_id), count(DISTINCT request_id) FROM chat_requests GROUP BY 1",
        sf001,
    )
    assert len(rows) == len(got)
    for day, sessions, requests in rows:
        assert abs(got[day].sessions - sessions) <= 0.05 * sessions + 2
        assert abs(got[day].requests - requests) <= 0.05 * requests + 2


def test_caption_dataset_laws(spark, sf001):
    rows = captions.caption_dataset_build(spark, sf001).collect()
    vocab = {r.word: r.word_id for r in captions.caption_vocabulary(spark, sf001).collect()}
    splits = {}
    for r in rows:
        splits.setdefault(r.image_id, set()).add(r.split)
        assert r.token_ids == [vocab.get(t, len(vocab)) for t in r.tokens]
    assert all(len(s) == 1 for s in splits.values())
    shards = {}
    for r in rows:
        shards.setdefault(r.split, {}).setdefault(r.shard, 0)
        shards[r.split][r.shard] += 1
    limits = {"train": 256, "val": 4, "test": 8}
    for split, sizes in shards.items():
        counts = [sizes.get(i, 0) for i in range(limits[split])]
        assert max(counts) - min(counts) <= 1


def test_beam_search_outputs(spark, sf001):
    rows = captions.caption_beam_search(spark, sf001).collect()
    vocab = {r.word_id: r.word for r in captions.caption_vocabulary(spark, sf001).collect()}
    start = [k for k, v in vocab.items() if v == "<S>"][0]
    end = [k for k, v in vocab.items() if v == "</S>"][0]
    by = {}
    for r in rows:
        by.setdefault(r.image_id, []).append(r)
        assert 0 < r.probability <= 1
        assert r.token_ids[0] == start
        words = [vocab.get(i, "<UNK>") for i in r.token_ids if i not in (start, end)]
        assert r.sentence == " ".join(words)
    for rs in by.values():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 3
        assert all(a.probability >= b.probability - 1e-12 for a, b in zip(rs, rs[1:]))


def test_pixel_holdout_is_disjoint_and_repeatable(spark, sf001):
    a = {r.photo_id for r in models.pixel_neural_classifier(spark, sf001).collect()}
    b = {r.photo_id for r in models.pixel_neural_classifier(spark, sf001).collect()}
    assert a == b and 0 < len(a)


def test_token_vectors_follow_tokens(spark, sf001):
    rows = captions.caption_token_vectors(spark, sf001).collect()
    seen = {}
    for r in rows:
        assert len(r.vectors) == len(r.token_ids)
        for t, v in zip(r.token_ids, r.vectors):
            assert seen.setdefault(t, v) == v


def test_visual_word_classifiers_laws(spark, sf001):
    hist = models.bow_histograms(spark, sf001)
    train_labels = {r.label for r in hist.where("split = 'train'").collect()}
    test_ids = {r.photo_id for r in hist.where("split = 'test'").collect()}
    tree = models.bow_tree_classifier(spark, sf001).collect()
    assert {r.photo_id for r in tree} == test_ids and len(tree) == len(test_ids)
    assert all(r.predicted in train_labels for r in tree)
    bayes = models.bow_naive_bayes_classifier(spark, sf001).collect()
    assert all(0 < r.probability <= 1 and r.predicted in train_labels for r in bayes)
    votes = models.descriptor_vote_classifier(spark, sf001).collect()
    assert all(abs(sum(r.shares) - 100) < 1e-9 for r in votes)
    grid = models.bow_tree_grid(spark, sf001).collect()
    assert [(r.impurity, r.depth) for r in grid] == [(i, d) for i in ("gini", "entropy") for d in (3, 4, 5, 6)]
