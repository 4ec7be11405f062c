"""Packing of tokenised documents into sequences of fixed length.

Only documents longer than a sequence are cut. The pieces are dealt at random into groups
of about two thousand, and each group is packed by a grouping genetic algorithm on a few
islands: a solution is a list of bins, a child takes whole well-filled bins from one parent
and the other parent's bins that don't clash with them, and best fit places what is left.
After each epoch every island hands its best solution to the next one.
"""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.llm.tables import cut, in_arrow, remembered

LENGTH = 2048
SEPARATOR = 0
GROUP = 2000
ISLANDS = 2
EPOCHS = 2
CHILDREN = 12
POPULATION = 4
MOST_TASKS = 20_000
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Western letters in lower case, then ASCII punctuation but for the apostrophe, which may belong to a word.
_LETTERS_AND_STOPS = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordIds(dict):
    """Token ids (little-endian bytes) of runs of text without spaces, as a tokenizer gives them.

    The tokenizer drops white space and never joins what it separates, so a text's ids are
    those of its words in a row. Texts repeat most words, and a word is encoded only once.
    Letters are encoded apart from the stops after them, as the tokenizer does too, and all
    new runs of letters in a text go to it in one call.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_letters(self, runs: list[str]) -> Iterator[bytes]:
        found = self.tokenizer.encode(" ".join(runs), add_special_tokens=False)
        ids, run = np.array(found.ids, "<u4").tobytes(), np.array(found.word_ids)
        ends = [0, *(4 * (np.flatnonzero(run[1:] != run[:-1]) + 1)).tolist(), len(ids)]
        return (ids[start:end] for start, end in pairwise(ends))

    def learn(self, words: list[str]) -> None:
        """Adds those of ``words`` that are new."""
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        new = {word: _LETTERS_AND_STOPS.fullmatch(word.lower()) for word in words if word not in self}
        runs = [run for run in {parts[1] for parts in new.values() if parts} if run not in self]
        if runs:
            self.update(zip(runs, self.encode_letters(runs), strict=True))
        for word, parts in new.items():
            if parts is None:
                self[word] = self.encode(word)
            elif parts[2]:
                if parts[2] not in self:
                    self[parts[2]] = self.encode(parts[2])
                self[word] = self[parts[1]] + self[parts[2]]
            else:
                self[word] = self[parts[1]]


def token_ids(text: str, path: str) -> bytes:
    """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
    held = remembered(__name__)
    if path not in held:
        held[path] = WordIds(path)
    known = held[path]
    words = text.replace("\n", " ").split(" ")
    found = list(map(known.get, words))  # one lookup a word
    new = [place for place, ids in enumerate(found) if ids is None]
    if new:
        known.learn([words[place] for place in new])
        for place in new:
            found[place] = known[words[place]]
    return b"".join(found)


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every row of ``docs(doc_id, text)``.

    Each document's ids end with a separator, so a null or empty text has one id.
    """

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                ids = token_ids(text.as_py() or "", tokenizer) + SEPARATOR.to_bytes(4, "little")
                for n, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start : start + 4 * length]
                    rows.append(row)
                    found.append((n, start // 4, len(part) // 4, crc32(part)))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)), *(pa.array(c) for c in columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return in_arrow(docs.select(F.col("doc_id").cast("long"), "text"), cut_up, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], items: list[int], bins: list[list[int]], room: list[int], length: int) -> None:
    """Adds ``items`` to ``bins``, the largest first, each where it leaves the least room."""
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    free = 0  # bit r is set if some bin has room r
    for b, r in enumerate(room):
        by_room[r].append(b)
        free |= 1 << r
    for item in sorted(items, key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = free >> size
        if fitting:
            old = size + (fitting & -fitting).bit_length() - 1
            b = by_room[old].pop()
            if not by_room[old]:
                free ^= 1 << old
        else:
            old, b = length, len(bins)
            bins.append([])
            room.append(length)
        bins[b].append(item)
        room[b] = old - size
        by_room[old - size].append(b)
        free |= 1 << (old - size)


def fitness(room: list[int], length: int) -> float:
    """Higher for fewer and more unevenly filled bins, whose emptiest can then be dissolved."""
    return sum((1 - r / length) ** 2 for r in room) / max(len(room), 1)


def crossover(sizes: list[int], giver: list[list[int]], taker: list[list[int]], length: int, draw: random.Random) -> list[list[int]]:
    """A child with some of the giver's best-filled bins and the taker's bins that share no item with them."""
    fill = lambda b: sum(sizes[i] for i in b)
    best = sorted(giver, key=fill, reverse=True)[: max(1, len(giver) // 2)]
    bins = [list(b) for b in draw.sample(best, max(1, len(best) // 2))] if best else []
    placed = {i for b in bins for i in b}
    rest = [b for b in taker if placed.isdisjoint(b)]
    loose = {min(range(len(rest)), key=lambda n: fill(rest[n]))} if rest else set()  # the emptiest bin is dissolved
    bins += [list(b) for n, b in enumerate(rest) if n not in loose]
    placed = {i for b in bins for i in b}
    best_fit(sizes, [i for i in range(len(sizes)) if i not in placed], bins, room := [length - fill(b) for b in bins], length)
    return bins


def evolve(sizes: list[int], population: list[list[list[int]]], length: int, seed: int) -> list[list[list[int]]]:
    """The best solutions, best first, after some children. An empty population starts from best fit."""
    draw = random.Random(seed)
    score = lambda bins: fitness([length - sum(sizes[i] for i in b) for b in bins], length)
    if not population:
        population = [[]]
        best_fit(sizes, list(range(len(sizes))), population[0], [], length)
    while len(population) < POPULATION:  # the others start from a random half
        bins: list[list[int]] = []
        half = draw.sample(range(len(sizes)), len(sizes) // 2)
        best_fit(sizes, half, bins, room := [], length)
        placed = set(half)
        best_fit(sizes, [i for i in range(len(sizes)) if i not in placed], bins, room, length)
        population.append(bins)
    ranked = sorted(((score(b), b) for b in population), key=lambda x: -x[0])[:POPULATION]
    least = -(-sum(sizes) // length)
    for _ in range(CHILDREN):
        if len(ranked[0][1]) <= least:
            break
        giver, taker = draw.sample(ranked, 2)
        child = crossover(sizes, giver[1], taker[1], length, draw)
        ranked = sorted([*ranked, (score(child), child)], key=lambda x: -x[0])[:POPULATION]
    return [bins for _, bins in ranked]


def _numbers(bins: list[list[int]], n: int) -> list[int]:
    """The bin number of each item."""
    out = [0] * n
    for b, items in enumerate(bins):
        for i in items:
            out[i] = b
    return out


def _bins(numbers: list[int]) -> list[list[int]]:
    out: list[list[int]] = [[] for _ in range(max(numbers, default=-1) + 1)]
    for i, b in enumerate(numbers):
        out[b].append(i)
    return out


def _packed(items: DataFrame, length: int, group_size: int) -> DataFrame:
    """``place, bin, offset`` and ``room`` (left in the bin) of each of ``items(place, length)``."""
    groups = max(1, items.count() // group_size)
    dealt = items.groupBy(F.pmod(F.xxhash64("place"), F.lit(groups)).alias("group")).agg(F.sort_array(F.collect_list(F.struct("place", "length"))).alias("items"))
    dealt = cut(dealt.select("group", F.col("items.place").alias("places"), F.col("items.length").alias("sizes")))

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for row in batch.to_pylist():
                    population = [_bins(x) for x in row["solutions"]]
                    best = evolve(row["sizes"], population, length, hash((row["group"], row["island"], number)))
                    found.append([_numbers(b, len(row["sizes"])) for b in best])
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("group", "island", "sizes")), pa.array(found, pa.list_(pa.list_(pa.int32())))], ["group", "island", "sizes", "solutions"])

        return run

    schema = "group long, island int, sizes array<long>, solutions array<array<int>>"
    state = dealt.select("group", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "sizes", F.array().cast("array<array<int>>").alias("solutions"))
    tasks = min(groups * ISLANDS, MOST_TASKS)  # a number, so that Spark doesn't merge small rows that take long
    for number in range(EPOCHS):
        if number:
            guests = state.select("group", ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice("solutions", 1, 1).alias("guest"))
            state = state.join(guests, ["group", "island"]).select("group", "island", "sizes", F.concat("guest", "solutions").alias("solutions"))
        state = cut(in_arrow(state.repartition(tasks, "group", "island"), epoch(number), schema))
    best = state.groupBy("group").agg(F.min_by(F.col("solutions")[0], F.struct(F.array_max(F.col("solutions")[0]), "island")).alias("bins"))
    flat = dealt.join(best, "group").select("group", F.explode(F.arrays_zip("places", "sizes", "bins")).alias("x"))
    bins = flat.groupBy("group", F.col("x.bins").alias("bin")).agg(F.sort_array(F.collect_list(F.struct(F.col("x.places").alias("place"), F.col("x.sizes").alias("length")))).alias("own"))
    total = lambda items: F.aggregate(items, F.lit(0).cast("long"), lambda s, x: s + x["length"])
    offsets = F.transform("own", lambda x, i: F.struct(x["place"].alias("place"), x["length"].alias("length"), total(F.slice("own", 1, i)).alias("offset")))
    return bins.select((F.col("group") * (1 << 20) + F.col("bin")).alias("bin"), (length - total(F.col("own"))).alias("room"), F.explode(offsets).alias("x")).select("x.*", "bin", "room")


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, group_size: int = GROUP) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: where each piece of each document goes.

    ``tokenizer`` is the path of a tokenizer file; by default word_bpe_49k.json in the folder
    that TOKENIZER_DIR names. Every row is packed, rows that repeat an id too. Sequences that
    the first round leaves a twentieth empty are dissolved and packed again together.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = cut(pieces(docs, tokenizer, length).withColumn("place", F.monotonically_increasing_id()))
    first = cut(_packed(found.where(F.col("length") < length).select("place", "length"), length, group_size))
    loose = F.col("room") > length // 20
    second = _packed(first.where(loose).select("place", "length"), length, group_size)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    numbered = first.where(~loose).withColumn("sequence_id", 3 * F.col("bin")).unionByName(second.withColumn("sequence_id", 3 * F.col("bin") + 1)).select("place", "sequence_id", "offset")
    whole = found.where(F.col("length") == length).withColumns({"sequence_id": 3 * F.col("place") + 2, "offset": F.lit(0).cast("long")})
    return found.where(F.col("length") < length).join(numbered, "place").select(*columns).unionByName(whole.select(*columns))
