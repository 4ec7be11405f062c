"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint holds 64 majority bits over the hashes of a text's word shingles. Two
documents are linked if few bits differ. To find such pairs without comparing all of
them, a fingerprint is cut into three segments, each read as a word of the binary Golay
code: every 23-bit word lies within three bits of exactly one code word. The keys of a
segment are the code words within four bits of it (one or six). Two segments that differ
in at most two bits lie within one bit of a word between them, whose code word is among
the keys of both. With at most four differing bits in three segments, two segments differ
in at most two bits each, so some pair of segment keys is shared. Fingerprints that share
one are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.llm.components import components
from lumen.llm.tables import cut, in_arrow

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The widest bit distance for which the segment keys find every pair.
MAX_DISTANCE = 4
SEED = 42
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """XXH64 of each run of ``width`` words; of the whole sequence if it is shorter."""
    import xxhash

    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[s:e], SEED) for s, e in zip(starts, ends[width - 1 :])]


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit word whose bits are set in over half of ``hashes``."""
    counts = np.zeros((8, 8), np.int64)
    blocks = np.arange(0, len(hashes), 255)  # a byte lane holds a sum of up to 255 bits
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, blocks)
        counts[:, k] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``docs(doc_id, text)``; the bits are read as a signed long.

    Only A-Z are lower-cased, and words end at ASCII white space. A text without words,
    null included, has fingerprint 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, np.uint64)
            for i, text in enumerate(batch.column(1)):
                hashes = shingle_hashes(text.as_py() or b"", shingle)
                if hashes:
                    found[i] = majority_bits(np.array(hashes, np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return in_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), compute, "doc_id long, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial: 0 for code words."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return words


def _code_offsets() -> np.ndarray:
    """For each remainder, the up to six patterns of at most four bits that lead to a code word; -1 fills up."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    table, used = np.full((2048, 6), -1), np.zeros(2048, int)
    for pattern, rest in zip(patterns, _remainder(patterns)):
        table[rest, used[rest]] = pattern
        used[rest] += 1
    return table


def segment_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, key): each fingerprint's keys, one for each pair of code words of two segments."""
    offsets = _code_offsets()
    codes = []
    for start, length in SEGMENTS:
        words = (fingerprints >> np.uint64(start)).astype(np.int64) & ((1 << length) - 1)
        near = offsets[_remainder(words)]
        codes.append(np.where(near < 0, -1, (words[:, None] ^ near) >> 11))  # twelve bits name a code word
    rows, keys = [], []
    for n, (a, b) in enumerate(combinations(codes, 2)):
        both = (a[:, :, None] >= 0) & (b[:, None, :] >= 0)
        key = (n << 24) | (a[:, :, None] << 12) | b[:, None, :]
        rows.append(np.nonzero(both)[0])
        keys.append(key[both])
    return np.concatenate(rows), np.concatenate(keys)


def _reach(values: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join whatever is connected among ``values``, without listing all pairs.

    Each value reached is compared with those not reached yet, so a dense group costs
    little more than one pass.
    """
    links, rest = [], np.arange(len(values))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(values[rest] ^ values[at]) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append((np.full(len(found), at), found))
                queue.extend(found)
    return links


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node it is linked to over any path."""
    label = np.arange(n)
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label


def links_by_key(keys: np.ndarray, values: np.ndarray, distance: int, pairwise: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values which share a key and differ in at most ``distance`` bits."""
    order = np.lexsort((values, keys))
    keys, (nodes, at) = keys[order], np.unique(values[order], return_inverse=True)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    few = np.repeat(sizes <= pairwise, sizes)
    for step in range(1, min(pairwise, int(sizes.max(initial=1)))):
        i = np.flatnonzero(few[:-step] & (keys[:-step] == keys[step:]))
        i = i[np.bitwise_count(nodes[at[i]] ^ nodes[at[i + step]]) <= distance]
        left.append(at[i])
        right.append(at[i + step])
    for start, size in zip(starts[sizes > pairwise], sizes[sizes > pairwise]):
        own = at[start : start + size]
        for a, b in _reach(nodes[own], distance):
            left.append(own[a])
            right.append(own[b])
    label = _smallest_linked(len(nodes), np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def fingerprint_links(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """``a, b``: links that connect all of ``distinct(fingerprint)`` within ``distance`` bits.

    They are a skeleton: whatever a chain of close fingerprints joins is joined by them,
    but not every close pair has a row.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find pairs of up to {MAX_DISTANCE} differing bits, not {distance}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for i in range(0, len(values), 4096):
                part = values[i : i + 4096]
                rows, keys = segment_keys(part)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(part[rows].view(np.int64))], ["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64)) for b in batches if b.num_rows]
        if parts:
            a, b = links_by_key(np.concatenate([k for k, _ in parts]), np.concatenate([v for _, v in parts]), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return in_arrow(in_arrow(distinct.select("fingerprint"), keyed, "key int, fingerprint long").repartition("key"), compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that a chain of fingerprints at most ``distance``
    bits apart leads to. Texts without words share fingerprint 0. Copies count once in the
    search, so a text that a third of all rows repeat costs no more than any other. A row
    without doc_id gets its group's smallest id, or null if nobody in the group has one.
    """
    found = cut(fingerprints(docs, shingle))
    distinct = cut(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = components(fingerprint_links(distinct, distance), "a", "b")
    rooted = cut(distinct.join(groups, distinct.fingerprint == groups.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return found.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows that repeat a doc_id count as one document. A row without doc_id can't be told from
    others by id, so it stays.
    """
    groups = near_duplicates(docs, shingle, distance)
    gone = cut(groups.where("doc_id is not null and doc_id <> component_id").select("doc_id").distinct())
    repeated = cut(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = docs.join(gone, "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)
