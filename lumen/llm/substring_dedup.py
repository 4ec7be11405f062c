"""Exact removal of byte strings that an earlier document holds too.

A suffix array would sort every position of the corpus. Bucket-pointer refinement sorts by
a short prefix first and then refines buckets by what follows, and here a bucket is refined
only while it can still matter:

1. Each run of windows (strings of 50 bytes) is represented by its anchor, the 24-byte gram
   with the least hash in them. Equal windows have equal anchors, so a bucket of anchors
   that only one document holds is done.
2. The rest are refined by a hash of all bytes that the anchor's windows cover. A bucket
   that holds one such context, as with copied passages, is decided by its smallest doc_id.
3. Buckets with several contexts are refined to single windows, for one document of each.

Texts stay where they are, in blocks of about two megabytes. A block sends the hashes it
asks about to the tasks that gather a range of hashes, and gets one small answer for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.llm.tables import cut, in_arrow

WINDOW = 50
GRAM = 24
BLOCK_BYTES = 2 << 20
#: Hashes are dealt over 2^10 ranges at least, and over so many that none answers for more than about this much text.
LEAST_RANGE_BITS, MOST_RANGE_BITS = 10, 24
RANGE_BYTES = 32 << 20
_LAST = np.iinfo(np.int64).max
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
#: The 40 bits after the range tell anchors apart well enough; a chance match is only refined for nothing.
_ANCHOR_KEY = np.dtype([("low", "<u4"), ("high", "u1")])
_WINDOW_KEY = np.dtype([("key", "<u8"), ("doc", "<i8")])
_CONTEXT_KEY = np.dtype([("key", "<u8"), ("context", "<u8"), ("doc", "<i8")])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts rows by ``columns``, and where each group of equal rows starts in it."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[order[1:]] != c[order[:-1]]
    return order, np.flatnonzero(new)


def _least(docs: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(docs[order], starts) if len(starts) else docs[:0]


class Block:
    """Some documents' bytes and what is known of their windows.

    Each ``ask_*`` returns sorted records; its answer has one byte for each of them.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, data: bytes):
        self.ids, self.ends, self.data = ids, np.cumsum(lengths), data
        self.starts = self.ends - lengths
        n = len(data)
        powers = np.full(n + 1, _STEP, np.uint64)
        back = np.full(n + 1, _STEP_BACK, np.uint64)
        powers[0] = back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * np.cumprod(powers)[:-1], out=self.sums[1:])
        self._anchor()

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def _anchor(self) -> None:
        """``first`` to ``last``: the runs of window starts with the same anchor; its ``key`` and document."""
        n = len(self.data)
        inside = np.zeros(n + 1, np.int8)
        long = self.ends - self.starts >= WINDOW
        np.add.at(inside, self.starts[long], 1)
        np.add.at(inside, self.ends[long] - WINDOW + 1, -1)
        valid = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
        self.first = self.last = self.key = self.doc = np.zeros(0, np.int64)
        if not len(valid):
            self.key = self.key.view(np.uint64)
            return
        grams = _mixed((self.sums[GRAM:] - self.sums[:-GRAM]) * self.back[:-GRAM])
        bits = np.uint64(int(n).bit_length())
        least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
        width, wanted = 1, WINDOW - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least[valid] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        self.first, self.last = valid[new], valid[np.r_[new[1:], len(valid)] - 1]
        self.key = grams[place[new]]
        self.doc = self.ids[np.searchsorted(self.ends, self.first, "right")]

    def ask_anchors(self) -> np.ndarray:
        self.order, self.begin = _groups(self.key)
        return self.key[self.order][self.begin]

    def ask_contexts(self, elsewhere: np.ndarray) -> np.ndarray:
        """``elsewhere``: whether another block has the anchor."""
        self.ask_anchors()
        docs = self.doc[self.order]
        several = np.maximum.reduceat(docs, self.begin) != np.minimum.reduceat(docs, self.begin) if len(self.begin) else np.zeros(0, bool)
        shared = np.repeat(several | (elsewhere > 0), np.diff(np.r_[self.begin, len(docs)]))
        self.rows = np.sort(self.order[shared])
        context = self.hashes(self.first[self.rows], self.last[self.rows] + WINDOW)
        order, begin = _groups(self.key[self.rows], context)
        out = np.zeros(len(begin), _CONTEXT_KEY)
        out["key"], out["context"] = self.key[self.rows][order][begin], context[order][begin]
        out["doc"] = _least(self.doc[self.rows], order, begin)
        self.entry = np.zeros(len(order), np.int64)
        self.entry[order] = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(order)]))
        self.contexts = out
        return out

    def ask_windows(self, elsewhere: np.ndarray, state: np.ndarray) -> np.ndarray:
        """``state`` of each context: 1 if a smaller document has it, 2 if its windows must be looked up."""
        self.ask_contexts(elsewhere)
        later = self.doc[self.rows] > self.contexts["doc"][self.entry]
        known = later | (state[self.entry] == 1)
        self.copied = self.rows[known]
        open_rows = self.rows[~known & (state[self.entry] == 2)]
        count = self.last[open_rows] - self.first[open_rows] + 1
        self.windows = np.repeat(self.first[open_rows] - np.cumsum(count) + count, count) + np.arange(count.sum())
        self.window_doc = np.repeat(self.doc[open_rows], count)
        key = self.hashes(self.windows, self.windows + WINDOW)
        order, begin = _groups(key)
        out = np.zeros(len(begin), _WINDOW_KEY)
        out["key"], out["doc"] = key[order][begin], _least(self.window_doc, order, begin)
        self.entry = np.zeros(len(order), np.int64)
        self.entry[order] = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(order)]))
        self.asked = out
        return out

    def removed(self, elsewhere: np.ndarray, state: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Which bytes are covered by a window that a smaller document has too."""
        self.ask_windows(elsewhere, state)
        found = self.windows[(self.window_doc > self.asked["doc"][self.entry]) | (earlier[self.entry] == 1)]
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, np.r_[self.first[self.copied], found], 1)
        np.add.at(change, np.r_[self.last[self.copied], found] + WINDOW, -1)
        return np.cumsum(change[:-1]) > 0


def _answer_anchors(asked: np.ndarray) -> np.ndarray:
    order, begin = _groups(asked["high"], asked["low"])
    many = np.diff(np.r_[begin, len(order)])
    out = np.zeros(len(asked), np.uint8)
    out[order] = np.repeat(many > 1, many)
    return out


def _answer_contexts(asked: np.ndarray) -> np.ndarray:
    order, begin = _groups(asked["key"], asked["context"])
    sizes = np.diff(np.r_[begin, len(order)])
    least = np.repeat(_least(asked["doc"], order, begin), sizes)
    _, at, contexts = np.unique(asked["key"][order][begin], return_inverse=True, return_counts=True)
    several = np.repeat(contexts[at] > 1, sizes)
    out = np.zeros(len(asked), np.uint8)
    out[order] = np.where(least < asked["doc"][order], 1, 2 * several)
    return out


def _answer_windows(asked: np.ndarray) -> np.ndarray:
    order, begin = _groups(asked["key"])
    out = np.zeros(len(asked), np.uint8)
    out[order] = np.repeat(_least(asked["doc"], order, begin), np.diff(np.r_[begin, len(order)])) < asked["doc"][order]
    return out


def _blocks(docs: DataFrame) -> DataFrame:
    """``block, ids, lengths, data``: documents joined to compressed blocks, in order of reading."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            lengths, data = [len(t) for t in texts], b"".join(texts)
            return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())), pa.array([pa.compress(data, "zstd", asbytes=True)])], ["ids", "lengths", "data"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                if texts and size + len(text) > BLOCK_BYTES:
                    yield row()
                    ids, texts, size = [], [], 0
                ids.append(doc)
                texts.append(text)
                size += len(text)
        if texts:
            yield row()

    spark = docs.sparkSession
    blocks = in_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), join, "ids array<long>, lengths array<long>, data binary")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.withColumn("block", F.monotonically_increasing_id()).repartition(parts, "block")
    # Planned without adaptive changes, the written table is known to be dealt by block, so that
    # joining answers to it moves the answers only.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return cut(blocks)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def _loaded(batch: pa.RecordBatch, row: int) -> tuple[Block, list[np.ndarray]]:
    """A row's block and the answers that it has so far, each in the order of its questions."""
    value = lambda name: batch.column(name)[row].as_py()
    ids = np.array([_LAST if i is None else i for i in value("ids")], np.int64)
    lengths = np.array(value("lengths"), np.int64)
    data = pa.decompress(value("data"), int(lengths.sum()), "zstd", asbytes=True) if lengths.sum() else b""
    answers = [np.frombuffer(b"".join(x["answer"] for x in value(name) or []), np.uint8) for name in batch.schema.names if name.startswith("answers")]
    return Block(ids, lengths, data), answers


def _asked(blocks: DataFrame, number: int, ask: Callable, kind: np.dtype, answer: Callable, range_bits: int) -> DataFrame:
    """``blocks`` with a column of answers to what each asks."""

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, answers = _loaded(batch, row)
                asked = ask(block, *answers)
                keys = asked["key"] if asked.dtype.names else asked
                at = np.searchsorted(keys >> np.uint64(64 - range_bits), np.arange((1 << range_bits) + 1, dtype=np.uint64))
                if kind is _ANCHOR_KEY:
                    bits, asked = keys >> np.uint64(24 - range_bits), np.zeros(len(keys), kind)
                    asked["low"], asked["high"] = bits & np.uint64(0xFFFFFFFF), bits >> np.uint64(32) & np.uint64(0xFF)
                ranges = np.flatnonzero(np.diff(at))
                bodies = [asked[at[r] : at[r + 1]].tobytes() for r in ranges]
                yield pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), pa.array(np.full(len(ranges), batch.column("block")[row].as_py(), np.int64)), pa.array(bodies, pa.binary())], ["range", "block", "body"])

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, asked in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = answer(np.frombuffer(b"".join(x["body"] for x in asked), kind))
                cuts = np.cumsum([len(x["body"]) // kind.itemsize for x in asked])[:-1]
                yield pa.RecordBatch.from_arrays([pa.array([x["block"] for x in asked], pa.int64()), pa.array([number] * len(asked), pa.int32()), pa.array([a.tobytes() for a in np.split(found, cuts)], pa.binary())], ["block", "range", "answer"])

    asked = in_arrow(blocks, questions, "range int, block long, body binary").groupBy("range").agg(F.collect_list(F.struct("block", "body")).alias("asked"))
    told = in_arrow(asked, answers, "block long, range int, answer binary").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("range", "answer"))).alias(f"answers{number}"))
    return blocks.join(cut(told), "block", "left")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (binary) of every row of ``docs(doc_id, text)``.

    A byte is removed if it lies in a 50-byte string that also starts in a document with a
    smaller doc_id, judged on the texts as they come. Rows with the same doc_id don't precede
    one another; rows without one come after all others. Null counts as empty.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = min(MOST_RANGE_BITS, max(LEAST_RANGE_BITS, (size // RANGE_BYTES).bit_length()))
    blocks = _asked(_blocks(docs), 1, Block.ask_anchors, _ANCHOR_KEY, _answer_anchors, bits)
    blocks = _asked(blocks, 2, Block.ask_contexts, _CONTEXT_KEY, _answer_contexts, bits)
    blocks = _asked(blocks, 3, Block.ask_windows, _WINDOW_KEY, _answer_windows, bits)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, answers = _loaded(batch, row)
                gone, data = block.removed(*answers), np.frombuffer(block.data, np.uint8)
                found = []
                for start, end in zip(block.starts, block.ends):
                    own = gone[start:end]
                    spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[:1].sum())
                    found.append((end - start, int(np.count_nonzero(own)), spans, data[start:end][~own].tobytes()))
                columns = list(zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(batch.column("ids")[row].as_py(), pa.int64()), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return in_arrow(blocks, strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
