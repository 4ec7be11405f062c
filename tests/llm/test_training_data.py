"""Fill-in-the-middle texts, web archives and hard negatives against plain versions, on small rows made up for the tests."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from lumen.llm import fill_middle, hard_negatives, warc

DOCS = "doc_id long, text string, lang string, n long, form string, key string"


def plain_form(doc_id, text):
    text = text or ""
    n, digest = len(text), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_the_plain_version(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choice("ab é漢\U0001f600\n<") for _ in range(draw.randrange(40))) for _ in range(300)]
    texts += [None, "", "a", "has a <S> in it", "x" * 200_000 + "é" * 100_000, "<P", "M>S>"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (5, "same id, other text"), (None, "no id"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", 1, "x", "y") for i, t in rows], DOCS)
    expected = sorted((str(i), *map(str, plain_form(i, t)[:4]), hashlib.sha256(plain_form(i, t)[4].encode()).hexdigest(),
                       hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert sorted(tuple(map(str, r)) for r in fill_middle.digests(docs).collect()) == expected
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}
    joined = sorted((str(r.doc_id), r.text) for r in fill_middle.rearranged(docs).collect())
    assert joined == sorted((str(i), plain_form(i, t)[4]) for i, t in rows)
    assert fill_middle.digests(docs.limit(0)).count() == 0


PAGES = "page_id long, url string, html string, digest string, kept long"


def test_archives_give_back_every_payload(spark, scratch):
    long, other = "<p>ü</p>" * 200, "<p>b</p>" * 150_000
    rows = [(i, f"http://site/{i}", f"<html>{i}</html>" * (i * 3)) for i in range(200)]
    rows += [(201, "u", long), (900, "u", long), (300, None, long), (None, "", long), (301, "a\r\n b", other), (302, "c", other)]
    rows += [(303, "s", "short"), (304, "s", "short"), (305, None, None), (306, "x", ""), (307, "x", "\r\n\r\nWARC/1.1\r\n"), (308, "r", "r" * 2000), (308, "r", "r" * 2000)]
    index = warc.write_archives(spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES).repartition(5), scratch)
    found = warc.read_records(index, scratch).collect()
    refers = {long: 900, other: 302}
    expected = []
    for page_id, _, html in rows:
        payload, kept = (html or "").encode(), refers.get(html)
        kept = None if kept == page_id else kept
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if kept is None else "revisit", kept, payload if kept is None else b""))
    by_text = lambda rows: sorted(rows, key=repr)
    assert by_text((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in found) == by_text(expected)
    assert {r.page_id: r.url for r in found}[301] == "a b"
    few = warc.read_records(index.where("page_id % 50 = 3"), scratch).collect()
    assert sorted(r.page_id for r in few) == [3, 53, 103, 153, 303]
    assert warc.read_records(warc.write_archives(spark.createDataFrame([], PAGES), scratch + "/none"), scratch + "/none").count() == 0


def test_near_records_are_read_together():
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 15 + warc.GAP, 5), ("a", 21 + 2 * warc.GAP, 5), ("b", 0, warc.READ), ("b", warc.READ, 1)]
    assert [(f, s, e, len(r)) for f, s, e, r in warc._ranges(iter(rows))] == [
        ("a", 0, 20 + warc.GAP, 3), ("a", 21 + 2 * warc.GAP, 26 + 2 * warc.GAP, 1), ("b", 0, warc.READ, 1), ("b", warc.READ, warc.READ + 1, 1)]


def test_curve_visits_neighbouring_cells():
    for dims, bits in ((2, 3), (3, 2), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        places = [p.tobytes() for p in hard_negatives.curve_places(cells, bits)]
        assert len(set(places)) == len(cells)
        walk = cells[sorted(range(len(cells)), key=places.__getitem__)]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def mined(rows, anchor):
    """Brute force over all pairs."""
    rows = [(i, l, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, l, v in rows if i is not None and l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, label, v in rows:
        if a % anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, l, w in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            out += [(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(4, 6))
    rows = [(i, int(draw.integers(0, 4)), (centres[draw.integers(0, 4)] + draw.normal(size=6) / 2).tolist()) for i in range(600)]
    rows += [(i, i % 2, [1.0] * 6) for i in range(600, 700)]  # copies, so scores tie
    rows += [(700, None, [1.0] * 6), (701, 1, None), (702, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (703, 1, [float("nan")] * 6), (710, 1, [float("inf")] * 6),
             (720, 1, []), (730, 2, [2.0, 1.0]), (740, 9, [1.0] * 6), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, place string")
    find = lambda df: sorted(tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    assert find(table) == mined(rows, 10)
    assert find(table.limit(0)) == []
    large = [(i, l, [x * 2e5 for x in v]) for i, l, v in rows[:300]]  # products beyond 2^53
    assert find(spark.createDataFrame([(*r, "x") for r in large], table.schema)) == mined(large, 10)


def test_blocks_out_of_reach_are_not_read(tmp_path):
    """Three blocks of one label each, far apart: an anchor of the first needs only that one for its positives."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.float64()))])
    (tmp_path / "zones").mkdir()
    with pq.ParquetWriter(tmp_path / "a", schema) as out:
        for b in range(3):
            out.write_table(pa.table([[10 * b + i for i in range(9)], [0] * 9, [[100.0 - 60 * b + i, 1.0] for i in range(9)]], schema=schema))
    pq.write_table(pa.table({"file": ["a"] * 3, "block": [0, 1, 2], "labels": [[0, 0]] * 3, "low": [[100.0 - 60 * b, 1.0] for b in range(3)],
                             "high": [[108.0 - 60 * b, 1.0] for b in range(3)]}), tmp_path / "zones" / "z.parquet")
    blocks = hard_negatives.Blocks(str(tmp_path), 2)
    everything = np.full(1, -np.inf), np.full(1, np.inf)
    (found,) = blocks.search(np.array([[104.0, 1.0]]), np.array([0]), np.array([4]), [everything], True, 5)
    assert found.ids.tolist() == [8, 7, 6, 5, 3] and blocks.read == 1
