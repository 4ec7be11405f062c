"""Photos and uploads: inventory statuses, hash split, grey vectors, PNG decoding, duplicates."""

import base64

import numpy as np
import pytest
from lumen.operators import photos as ph

SCHEMA = "photo_id long, path string, width int, height int, channels int, pixels binary"


def _img(h, w, c, seed):
    return np.random.default_rng(seed).integers(0, 256, size=(h, w, c), dtype=np.uint8)


def _photos(spark):
    rows = [
        (1, "gallery/Daisy/a.jpg", 3, 2, 3, _img(2, 3, 3, 1).tobytes()),
        (2, "gallery/daisy/b.PNG", 2, 2, 1, _img(2, 2, 1, 2).tobytes()),
        (3, "gallery/Aircraft-Side/c.jpeg", 2, 2, 4, _img(2, 2, 4, 3).tobytes()),
        (4, "gallery/daisy/d.gif", 2, 2, 1, _img(2, 2, 1, 4).tobytes()),
        (5, "gallery/Daisy/a.jpg", 3, 2, 3, _img(2, 3, 3, 1).tobytes()),
        (6, "gallery/daisy/e.jpg", 2, 2, 3, b"\x00\x01"),
        (7, "gallery/daisy/f.jpg", 2, 2, 3, None),
        (8, "gallery/daisy/noext", 2, 2, 1, _img(2, 2, 1, 8).tobytes()),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_inventory_statuses_and_labels(spark):
    got = {r.photo_id: r for r in ph.photo_inventory(_photos(spark)).collect()}
    assert {k: v.status for k, v in got.items()} == {
        1: "ok", 2: "ok", 3: "ok", 4: "bad_type", 5: "repeat", 6: "truncated", 7: "no_pixels", 8: "bad_type"
    }
    assert got[1].label == got[2].label == "daisy"
    assert got[3].label == "aircraft side" and got[2].ext == "png" and got[8].ext is None


def test_class_audit_fails_below_two_labels(spark):
    one = spark.createDataFrame([(1, "g/a/x.jpg", "a", "jpg", "ok")], "photo_id long, path string, label string, ext string, status string")
    with pytest.raises(ValueError):
        ph.class_audit(one)


def test_hash_split_example_and_nohash_copies(spark):
    df = spark.createDataFrame(
        [(1, "data/roses/0.jpg"), (2, "data/roses/1.jpg"), (3, "g/x/img_nohash_1.jpg"), (4, "g/x/img_nohash_2.jpg")], "photo_id long, path string"
    )
    got = {r.photo_id: r for r in ph.photo_hash_split(df).collect()}
    assert got[1].hash_mod == 32621041 and got[1].split == "training"
    assert got[2].hash_mod == 66248208 and got[2].split == "training"
    assert got[3].split == got[4].split and got[3].hash_mod == got[4].hash_mod


def test_grey_vectors_match_numpy(spark):
    rows = {r.photo_id: r for r in ph.grey_pixel_vectors(_photos(spark)).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 8}
    rgb = _img(2, 3, 3, 1).astype(float)
    expect = ((0.299 * rgb[..., 0] + 0.587 * rgb[..., 1] + 0.114 * rgb[..., 2]) / 255).ravel()
    assert np.allclose(rows[1].features, expect, atol=1e-12)
    assert np.allclose(rows[2].features, _img(2, 2, 1, 2).ravel() / 255.0)
    rgba = _img(2, 2, 4, 3).astype(float)
    assert np.allclose(rows[3].features, ((0.299 * rgba[..., 0] + 0.587 * rgba[..., 1] + 0.114 * rgba[..., 2]) / 255).ravel())
    assert all(0 <= v <= 1 for r in rows.values() for v in r.features)


def test_duplicates_need_equal_bytes_and_size(spark):
    px = _img(2, 2, 1, 9).tobytes()
    df = spark.createDataFrame(
        [(1, "a/x/1.jpg", 2, 2, 1, px), (2, "a/y/2.jpg", 2, 2, 1, px), (3, "a/y/3.jpg", 4, 1, 1, px), (4, "a/z/4.jpg", 2, 2, 1, None)],
        SCHEMA,
    )
    rows = ph.duplicate_photos(df).collect()
    assert [(r.first_photo_id, r.photo_ids, r.n, r.paths) for r in rows] == [(1, [1, 2], 2, ["a/x/1.jpg", "a/y/2.jpg"])]


def test_prepared_images_have_the_network_shape_and_range(spark):
    rows = ph.prepare_images(_photos(spark)).collect()
    assert len(rows) == 6
    for r in rows:
        x = np.frombuffer(r.tensor, dtype="<f4")
        assert x.size == 299 * 299 * 3 and x.min() >= -1.0 and x.max() <= 1.0


def test_augmentations_repeat_by_seed_and_stay_in_range(spark):
    photos = _photos(spark)
    a = sorted((r.photo_id, r.copy, tuple(r.pixels)) for r in ph.augment_geometry(photos, copies=2, seed=4).collect())
    b = sorted((r.photo_id, r.copy, tuple(r.pixels)) for r in ph.augment_geometry(photos, copies=2, seed=4).collect())
    c = sorted((r.photo_id, r.copy, tuple(r.pixels)) for r in ph.augment_geometry(photos, copies=2, seed=5).collect())
    assert a == b and a != c and len(a) == 12
    assert all(0.0 <= v <= 1.0 for _, _, px in a for v in px)
    colour = ph.augment_color(photos, seed=1).collect()
    assert all(0.0 <= v <= 1.0 for r in colour for v in r.pixels)
    assert all(len(r.pixels) == r.height * r.width * 3 for r in colour)


def test_descriptors_and_embeddings_have_fixed_widths(spark):
    big = spark.createDataFrame([(9, "g/daisy/x.jpg", 32, 24, 3, _img(24, 32, 3, 11).tobytes())], SCHEMA)
    kps = ph.extract_descriptors(big).collect()
    assert kps and all(len(r.descriptor) == 128 and 0 <= min(r.descriptor) and max(r.descriptor) <= 255 for r in kps)
    assert [r.kp_id for r in kps] == list(range(len(kps)))
    emb = ph.embed_images(big).collect()
    assert len(emb) == 1 and len(emb[0].embedding) == 128
