"""Line removal, decontamination and the pipeline's stages on texts made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lumen.llm import decontamination, line_dedup, simhash, substring_dedup, tables
from tests.llm.test_documents import ODD, prose, table


def article(copies=12, lines=8):
    shared = [prose(9, 700 + i) for i in range(lines)]
    return [[f"Published by paper {s}", *shared] for s in range(copies)]


@pytest.mark.parametrize("most", [10**6, 0])
def test_syndicated_articles_stay_and_menus_go(spark, monkeypatch, most):
    menu = ["Home", "News and weather", "All rights reserved."]
    copies = article()
    for s, lines in enumerate(copies):
        lines[3 + s % 2] += f" said {s}" if s % 4 == 0 else ""  # some papers change a line
    pages = [[*menu, prose(60, s)] for s in range(14)] + [[*menu, *lines] for lines in copies] + [[*menu, "soon"]]
    texts = ["\n".join(x) for x in pages] + ODD
    monkeypatch.setattr(tables, "BROADCAST_VALUES", most)
    rows = line_dedup.remove_widespread_lines(table(spark, texts, 12)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["\n".join(x[3:]) for x in pages] + ODD
    assert [r.lines_removed for r in rows] == [3] * len(pages) + [0] * len(ODD)


def test_widespread_lines_equal_counting_in_python(spark):
    draw = random.Random(5)
    common = [prose(4, s) for s in range(30)]
    texts = ["\n".join([*draw.sample(common, draw.randrange(6)), prose(40, 1000 + s)]) for s in range(150)]
    sites, pages = defaultdict(set), defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            sites[line].add(i % 20)
            pages[line].add(text)
    gone = {line for line in sites if len(sites[line]) >= 12 and len(pages[line]) >= 12}
    assert 5 < len(gone) < 30
    rows = line_dedup.remove_widespread_lines(table(spark, texts, 20), min_sites=12).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["\n".join(x for x in t.split("\n") if x not in gone) for t in texts]


def test_leaks_equal_comparing_every_window(spark):
    draw = random.Random(8)
    items = [prose(n, 50 + n) for n in (2, 4, 5, 8, 9, 10, 11, 12, 13, 14, 30)]
    texts = [items[0], items[1], items[1] + " more"]
    for item in items * 6:
        words = item.split()
        for at in draw.sample(range(len(words)), min(draw.randrange(3), len(words))):
            words[at] = "other"
        start = draw.randrange(max(1, len(words) - 14)) if len(words) > 14 else 0
        texts.append(" ".join([prose(draw.randrange(1, 9), len(texts)), *words[start : start + 14], *([prose(3, 5)] if draw.random() < 0.5 else [])]))
    expected = set()
    for i, text in enumerate(texts):
        ours = text.split()
        for j, item in enumerate(items):
            theirs, alike = item.split(), False
            size = min(13, len(theirs))
            for a in range(len(ours) - size + 1):
                for b in range(len(theirs) - size + 1):
                    equal = sum(x == y for x, y in zip(ours[a : a + size], theirs[b : b + size]))
                    alike |= equal >= 0.8 * size if size >= 9 else equal == size and (size >= 5 or len(ours) == size)
            if alike:
                expected.add((i, j))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(table(spark, texts), benchmark).collect()}
    assert found <= expected
    assert all(9 <= len(items[j].split()) <= 12 for _, j in expected - found) and len(found) >= 0.85 * len(expected)
    exact = {(i, j) for i, j in expected if items[j] in texts[i]}
    assert exact <= found and (0, 0) in found and (2, 1) not in found


def test_few_random_words_pass_the_filter(spark):
    hashes = spark.range(600_000).select(F.xxhash64("id").alias("hash"))
    filter_table, bits = decontamination._bit_table(hashes)
    own = np.array([r.hash for r in hashes.limit(1000).collect()]).view(np.uint64)
    other = np.random.default_rng(1).integers(0, 1 << 63, 300_000, np.uint64)

    def passing(values):
        for i in range(decontamination.PROBES):
            place = decontamination._probe(values, i, bits)
            values = values[(filter_table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
        return len(values)

    assert passing(own) == 1000 and passing(other) < 0.003 * len(other)


def test_fingerprints_equal_their_definition(spark):
    texts = [prose(n, n) for n in (1, 3, 4, 5, 50, 400)] + ODD
    rows = simhash.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        bits = [2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes) for b in range(64)]
        assert row.fingerprint & (1 << 64) - 1 == sum(1 << b for b, x in enumerate(bits) if x)


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["stats", "n", "kept", "distance", "base_failed", "lines_removed", "_key", "_rest", "document", "fingerprint", "component_id"]
    texts = [f"Home page\nAll rights reserved.\n{prose(100 + s, s)}" for s in range(60)] + [prose(20, 97), *ODD] + ["\n".join(x) + "\n" + prose(60, 7) for x in article()]
    docs = table(spark, texts, 12).withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in names})
    spark.createDataFrame([(1, prose(30, 3))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
    rows = left.collect()
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)
    kept = {r.doc_id: r for r in rows}
    assert set(range(60)) - set(kept) <= {3} and all("rights" not in r.text and r.n_chars == len(r.text) for r in rows)
    copies = [i for i in kept if i >= len(texts) - 12]
    assert copies and all(prose(9, 700) in kept[i].text for i in copies)


def test_repeats_are_found_over_any_number_of_ranges(spark, monkeypatch):
    texts = [f"{prose(20, s)} {prose(15, 70)} {prose(20, 40 + s)}" for s in range(20)] + ODD
    found = lambda: sorted((r.doc_id, bytes(r.kept)) for r in substring_dedup.remove_repeats(table(spark, texts)).collect())
    few = found()
    monkeypatch.setattr(substring_dedup, "RANGE_BYTES", 16)
    assert found() == few
