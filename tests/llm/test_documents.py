"""The document operators against brute-force versions, on small texts made up for the tests."""

import os
import random
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumen.llm import decontamination, html_text, line_dedup, packing, pii, quality_model, quality_rules, sharding, simhash, substring_dedup, tables
from lumen.llm.components import components

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty kelp larch maple north ocean pearl quartz river stone tidal upland vale willow yarrow".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


def table(spark, texts, sources=3):
    return spark.createDataFrame([(i, t, "en", f"s{i % sources}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "ünïcödé 漢字 \U0001f600 text", "x" * 70_000, "a b " * 9_000]


def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 9), (9, 8), (8, 8), (None, 3), (50, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 7: 7, 8: 7, 9: 7, 50: 7}
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_every_pair_within_four_bits_shares_a_key():
    rng = np.random.default_rng(3)
    ours = rng.integers(0, 1 << 63, 500, np.uint64)
    theirs = ours.copy()
    for i in range(500):
        for bit in rng.choice(64, 4, replace=False):
            theirs[i] ^= np.uint64(1 << int(bit))
    keys = lambda x: set(zip(*(a.tolist() for a in simhash.segment_keys(x))))
    assert {row for row, _ in keys(ours) & keys(theirs)} == set(range(500))


def test_near_duplicates_equal_comparing_all_pairs(spark):
    base = prose(300, 1)
    texts = [base, base, *(base.replace(w, "changed", 1) for w in base.split()[:40]), *(prose(120, s) for s in range(2, 30)), *ODD, "", None]
    rows = simhash.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    prints = np.array([r.fingerprint for r in rows]).view(np.uint64)
    groups = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if int(prints[i] ^ prints[j]).bit_count() <= 4 and groups[i] != groups[j]:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    assert [r.component_id for r in rows] == groups
    assert rows[-1].fingerprint == 0
    kept = simhash.keep_one_of_each(table(spark, texts)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(groups))


def test_statistics_equal_counting_in_python(spark):
    texts = [prose(80, 1), "a b c a b c a b c", "x x x x", "one\none\n\n \ntwo\none", "A#B ** | <b>", *ODD]
    for text, row in zip(texts, quality_rules.with_statistics(table(spark, texts)).orderBy("doc_id").collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = {w: windows.count(w) for w in set(windows)}
        covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(row.stats)[:5] == expected


def test_outliers_are_rejected_and_ordinary_documents_kept(spark):
    good = [prose(100 + s, s) for s in range(60)]
    bad = [" ".join(w + "###" for w in prose(90, 99).split()), prose(90, 98).upper(), prose(20, 97), "same words again " * 40]
    rows = quality_rules.document_quality(table(spark, good + bad)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 60 + [False] * 4
    docs = table(spark, good + bad + ODD).withColumn("stats", F.lit(1)).drop("stats")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == set(range(60))
    assert quality_rules.document_quality(docs.limit(0)).count() == 0


def test_alike_outliers_are_rejected_up_to_nearly_half_of_a_source(spark):
    good = [prose(100 + s, s) for s in range(120)]
    bad = [" ".join(w + "###" for w in prose(100 + s, 200 + s).split()) for s in range(80)]
    rows = quality_rules.document_quality(table(spark, good + bad, 1)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 120 + [False] * 80


def test_lines_on_many_sites_go_and_copied_pages_stay_whole(spark):
    shared, local = "this line stands on every site", "this line stands on few sites"
    texts = [f"{shared}\n{prose(30, s)}\n{local if s % 12 < 9 else 'short'}" for s in range(24)]
    copies = [prose(40, 500)] * 12
    rows = line_dedup.remove_widespread_lines(table(spark, texts + copies + [None, ""], 12)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t.split("\n", 1)[1] for t in texts] + copies + [None, ""]
    assert [r.lines_removed for r in rows] == [1] * 24 + [0] * 14


def test_lines_of_short_pages_go_too(spark):
    menu = "home news contact about this site and its many makers"
    texts = [f"{menu}\nentry {s}" for s in range(12)] + [menu]
    rows = line_dedup.remove_widespread_lines(table(spark, texts, 12)).orderBy("doc_id").collect()
    assert [(r.text, r.lines_removed) for r in rows] == [(f"entry {s}", 1) for s in range(12)] + [("", 1)]


def test_short_lines_on_many_sites_go_too(spark):
    texts = [f"{prose(30, s)}\nRights reserved.\nTop" for s in range(12)]
    rows = line_dedup.remove_widespread_lines(table(spark, texts, 12)).orderBy("doc_id").collect()
    assert [(r.text, r.lines_removed) for r in rows] == [(prose(30, s), 2) for s in range(12)]


def test_benchmark_passages_are_found_with_changed_words(spark):
    items = [prose(30, 900), prose(13, 901), "too short", None, ""]
    changed = items[0].split()
    changed[8] = changed[17] = "other"
    texts = [f"{prose(40, 1)} {items[0].upper()}. {prose(5, 2)}", " ".join([prose(9, 3), *changed]), items[1], prose(200, 4), "too short", " ".join(items[0].split()[:9]), *ODD]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(table(spark, texts), benchmark).collect()}
    assert found == {(0, 0), (1, 0), (2, 1), (4, 2)}  # the short item is the whole text
    kept = decontamination.remove_leaking(table(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == {3, *range(5, len(texts))}
    assert decontamination.leaks(table(spark, texts), benchmark.limit(0)).count() == 0


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = lambda t: [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 0]
    texts = [prose(20 + 7 * s, s) for s in range(40)] + ["It's A.B, 'll <|endoftext|> Σ x!?..", *ODD[:5], prose(1500, 3)]
    rows = packing.pack(table(spark, texts), path, length=256, group_size=20).collect()
    pieces = {(r.doc_id, r.start): r for r in rows}
    for i, text in enumerate(texts):
        ids = np.array(encode(text), "<u4")
        for start in range(0, len(ids), 256):
            part, row = ids[start : start + 256], pieces.pop((i, start))
            assert (row.length, row.ids_crc32, row.piece) == (len(part), zlib.crc32(part.tobytes()), start // 256)
    assert not pieces
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.1 * sum(ends.values()) / 256 + 1


def test_repeated_bytes_go_from_all_but_the_first_document(spark):
    passage = prose(15, 70)
    texts = [f"{prose(9, 1)} {passage} {prose(9, 2)}", f"é {passage} tail", passage[:49], passage[:50], passage * 2, *ODD, "x" * 60, prose(40, 5), prose(40, 5)]
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = bytearray(len(data))
        for j, window in enumerate(windows):
            if window in seen:
                gone[j : j + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(1 for x in bytes(gone).split(b"\0") if x)
        assert (rows[i].kept, rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (kept, len(data), sum(gone), spans)


def test_confirmed_spans_equal_plain_patterns(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    texts = ["a@b.c_d@e.f-g x@y a.b@c.d.e. 1.2.3.4.5.6.7.8 300.1.1.1 004.0255.1.2", "ü +1 (212) 555-0187 4111 1111 1111 1111, 4111111111111112", *ODD]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind, value):
        digits = re.sub("[^0-9]", "", value)
        check = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else 0, "card": 13 <= len(digits) <= 19 and check, "phone": 9 <= len(digits) <= 15}[kind]

    for text, row in zip(texts, pii.personal_data(table(spark, texts)).orderBy("doc_id").collect()):
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, (text or "")[:5000]) if right(k, m.group())]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.base] == expected


def test_shards_keep_to_their_limit(spark):
    docs = table(spark, [prose(20, s) for s in range(300)] + [None, "y" * 9000])
    docs = docs.unionByName(spark.range(200).select(F.lit(5).cast("long").alias("doc_id"), F.repeat(F.lit("z"), 100).alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"), F.lit(100).cast("long").alias("n_chars")))
    rows = sharding.shards(docs, 4000).collect()
    assert len(rows) == 502
    sizes = {}
    for r in rows:
        sizes.setdefault(r.shard, []).append(r.n_bytes)
    assert all(sum(x) <= 4000 or len(x) == 1 for x in sizes.values())
    names = sorted(x for x in sizes if "+" not in x)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.shards(docs.limit(0)).count() == 0


def test_quality_model_tells_held_out_documents_apart(spark):
    docs = table(spark, [prose(60, s) if s % 2 else prose(60, s).replace(" ", "### ") for s in range(200)] + ODD)
    labels = docs.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    rows = quality_model.scored(docs, quality_model.fit(docs, labels)).collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in rows if 100 <= r.doc_id < 200)
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("<title>no</title><h1>Hi  there</h1><p>One<p>Two <b>bold</b>", "Hi there\n\nOne\n\nTwo bold"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>after", "- a\n- b\n  1. c\n\nafter"),
        ("<table><tr><th>Name<th>N<tr><td>long name<td>1</table>", "Name      | N\nlong name | 1"),
        ("a<div style='display: none'>no</div><script>if (a<b) no</script><span hidden>no</span> &amp; b", "a & b"),
        ("<pre> x\n  y</pre>", " x\n  y"),
        ("<div>" * 3000 + "deep", "deep"),
    ],
)
def test_pages_are_laid_out(html, text):
    assert html_text.visible_text(html) == text


def test_words_encoded_together_give_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    parts = [" ", "  ", "\n", "\t", "\r\n", "Word", "größe", "É", "É", "İ", "K", "don't", "'s", "x1", "1,000.5", "..", "a.b,", "日本", " ", "́", "<|endoftext|>", "\x00"]
    draw = random.Random(3)
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        expected = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert packing.token_ids(text, path) == expected, text


def test_words_are_forgotten_when_another_step_uses_the_worker(spark):
    packing.token_ids("amber birch", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert tables.remembered(packing.__name__)
    in_worker = tables.in_arrow(SimpleNamespace(sparkSession=spark, mapInArrow=lambda function, schema: function), iter, "")
    assert list(in_worker([])) == [] and not tables.remembered(packing.__name__)
