"""Benchmark decontamination: find benchmark passages in documents, changed words included.

Spaced seeds look at some word positions of a short span and ignore the others, so a
changed word on an ignored position doesn't hide a copied passage. Each seed hashes every
position of the benchmark and of the documents. A bit table of the benchmark's hashes, sized
by their number, lets tasks drop nearly all document positions at once; the rest are joined
on the exact hash, and the words around each hit are compared. Items too short for a seed
are hashed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.llm.tables import cut, in_arrow, side, text_key, unused

#: The word positions that each seed looks at.
SEEDS = ((0, 1, 2, 4, 7, 8), (0, 2, 3, 5, 6, 9), (0, 1, 4, 5, 8, 10))
#: A leak has this many words in a row, compared position by position, ...
WINDOW = 13
#: ... of which this share are equal.
SIMILARITY = 0.8
#: Items of fewer words than the shortest seed spans must be there word for word, ...
SHORT = 9
#: ... and those of fewer than so many must be the whole text, since anybody writes them.
PHRASE = 5
#: Bits in the table for each hash, and bits that each sets: a random hash passes once in 4,096 times. The largest table takes 512 MB.
BITS_PER_HASH = 32
PROBES = 4
MOST_TABLE_BITS = 32
_REACH = WINDOW - 1
_AROUND = 2 * _REACH + 1
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
#: ASCII letters in lower case, ASCII punctuation as white space.
_PLAIN = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def word_codes(text: bytes) -> np.ndarray:
    """A number for each word; case and ASCII punctuation don't matter."""
    return np.fromiter(map(crc32, text.translate(_PLAIN).split()), np.uint64)


def _hashes(codes: np.ndarray, seed: tuple[int, ...], number: int) -> np.ndarray:
    """The hash of the seed's words at each position where its span fits."""
    n = max(0, len(codes) - seed[-1])
    total = np.full(n, number, np.uint64)
    for place, factor in zip(seed, np.resize(_FACTORS, len(seed))):
        total += codes[place : place + n]
        total *= factor
        total ^= total >> np.uint64(29)
    return total


def seed_hashes(codes: np.ndarray, phrases: list[int]) -> Iterator[tuple[np.ndarray, int]]:
    """For each seed, the hashes at all its positions, and its span.

    ``phrases`` are the lengths of the short items, which are hashed whole.
    """
    for number, seed in enumerate(SEEDS):
        yield _hashes(codes, seed, number + 1), seed[-1] + 1
    for length in phrases:
        if length >= PHRASE or length == len(codes):
            yield _hashes(codes, tuple(range(length)), 100 + length), length


def _around(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The words within reach of each place; 0 beyond the ends."""
    padded = np.concatenate([np.zeros(_REACH, np.uint64), codes, np.zeros(_REACH, np.uint64)])
    return padded[places[:, None] + np.arange(_AROUND)].astype(np.int64)


def _probe(hashes: np.ndarray, number: int, bits: int) -> np.ndarray:
    """A place of each hash in a table of 2^bits bits."""
    return (hashes ^ (hashes >> np.uint64(31))) * _FACTORS[number] >> np.uint64(64 - bits)


def _listed(codes: np.ndarray, phrases: list[int] | None, table: np.ndarray | None, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashes, places and span of each seed; of an item (no ``phrases``) its own length counts."""
    own = [len(codes)] if 0 < len(codes) < SHORT else []
    for found, span in seed_hashes(codes, own if phrases is None else phrases):
        at = np.arange(len(found))
        if table is not None:
            for probe in range(PROBES):
                place = _probe(found[at], probe, bits)
                at = at[(table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
        if len(at):
            yield found[at], at, span


def _hits(phrases: list[int] | None = None, table: np.ndarray | None = None, bits: int = 0):
    """A task that lists the seed hashes of its texts, those only that may be in ``table``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, places, ends, words = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                codes = word_codes(text.as_py() or b"")
                for found, at, span in _listed(codes, phrases, table, bits):
                    ids.append(np.full(len(at), row))
                    hashes.append(found.view(np.int64))
                    places.append(at)
                    ends.append(at + span - 1)
                    words.append(_around(codes, at))
            if ids:
                around = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(words).ravel()), _AROUND).cast(pa.list_(pa.int64()))
                columns = [batch.column(0).take(pa.array(np.concatenate(ids))), *(pa.array(np.concatenate(x)) for x in (hashes, places, ends)), around]
                yield pa.RecordBatch.from_arrays(columns, ["id", "hash", "place", "end", "around"])

    return run


_HITS = "id long, hash long, place long, end long, around array<long>"
#: log2 of the bits in a part of the table, as tasks make it.
_PART = 19


def _bit_table(hashes: DataFrame) -> tuple[np.ndarray, int]:
    """The table of the hashes' bits, and log2 of their number. Tasks make its parts, each of 64 KB."""
    count = hashes.select("hash").distinct().count()
    bits = min(MOST_TABLE_BITS, max(_PART, int(count * BITS_PER_HASH).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([_probe(batch.column(0).to_numpy().view(np.uint64), i, bits) for i in range(PROBES)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found >> _PART), pa.array(found & ((1 << _PART) - 1))], ["part", "bit"])

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(1 << _PART, np.uint8)
        part[rows["bit"].to_numpy()] = 1
        return pd.DataFrame({"part": [key[0]], "bytes": [np.packbits(part, bitorder="little").tobytes()]})

    table = np.zeros(1 << (bits - 3), np.uint8)
    made = in_arrow(hashes.select("hash"), places, "part long, bit long").distinct().groupBy("part").applyInPandas(packed, "part long, bytes binary")
    for row in made.toLocalIterator():
        table[row.part << (_PART - 3) : (row.part + 1) << (_PART - 3)] = np.frombuffer(row.bytes, np.uint8)
    return table, bits


def _best_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the hits around which some window, or the whole of a shorter item, is alike, with the share of equal words."""
    for batch in batches:
        ours, theirs = (batch.column(i).flatten().to_numpy().reshape(-1, _AROUND) for i in (4, 5))
        equal = (ours == theirs) & (ours != 0)
        length = (theirs != 0).sum(axis=1)  # less than a window only if that is all of the item
        summed = np.cumsum(np.pad(equal, ((0, 0), (1, 0))), axis=1)
        share = (summed[:, WINDOW:] - summed[:, :-WINDOW]).max(axis=1, initial=0) / WINDOW
        share = np.where(length < WINDOW, equal.sum(axis=1) / np.maximum(length, 1), share)
        keep = pa.array(np.flatnonzero(share >= np.where(length < SHORT, 1, SIMILARITY)))
        yield pa.RecordBatch.from_arrays([*(batch.column(i).take(keep) for i in range(4)), pa.array(share).take(keep)], ["id", "item_id", "place", "end", "similarity"])


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``<key>, item_id, first_word, last_word, similarity``: which documents hold which benchmark items.

    A leak is a window of 13 words, in which at least 80 % are equal in place, around a seed
    hit. Of an item of 9 to 12 words 80 % must be there, of a shorter one every word, and one
    of fewer than 5 words must be the whole text. The places are those of the first and last
    hit, counted in words. Some copies of items of 9 to 12 words escape the seeds if words are
    changed; exact ones never do. Documents without a leak have no row; null and empty texts
    match nothing. Rows without a key are reported together, under null.
    """
    items = cut(in_arrow(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary")), _hits(), _HITS))
    length = F.size(F.filter("around", lambda x: x != 0))
    phrases = sorted(r.n for r in items.select(length.alias("n")).where(F.col("n") < SHORT).distinct().collect())
    hits = in_arrow(docs.select(F.col(key).cast("long"), F.col("text").cast("binary")), _hits(phrases, *_bit_table(items)), _HITS)
    theirs = side(items.select("hash", F.col("id").alias("item_id"), F.col("around").alias("theirs")).distinct(), F.lit(_AROUND + 2))
    pairs = hits.join(theirs, "hash").select("id", "item_id", "place", "end", "around", "theirs")
    alike = in_arrow(pairs, _best_window, "id long, item_id long, place long, end long, similarity double")
    return alike.groupBy(F.col("id").alias(key), "item_id").agg(
        F.min("place").alias("first_word"), F.max("end").alias("last_word"), F.max("similarity").alias("similarity")
    )


def remove_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, told by their texts."""
    key = unused(docs, "_key")
    found = leaks(docs.select(text_key().alias(key), "text"), benchmark, key)
    return docs.withColumn(key, text_key()).join(side(cut(found.select(key).distinct())), key, "left_anti").select(*docs.columns)
