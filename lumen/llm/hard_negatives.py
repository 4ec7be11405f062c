"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

Rows are ordered by label and along a Hilbert curve and written as Parquet row groups of a
few thousand rows. A table of zone maps says for each of these blocks which labels it holds
and between which values every component lies. From them interval arithmetic gives the least
and greatest inner product that an anchor can have with any row of a block. Tasks take the
anchors in groups, go through the blocks from the highest bound down, and read only those
that can still change an anchor's result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.llm.files import opened, own_name
from lumen.llm.tables import cut, in_arrow
from lumen.session import work_path

#: Rows in a block, blocks in a file, and anchors that a task compares with a block at once.
BLOCK = 4096
BLOCKS_PER_FILE = 32
ANCHORS = 256
#: Zone maps that a task looks at together.
ZONES = 4096
#: Bits for each component in a place on the curve.
BITS = 2
#: Up to here doubles hold every integer.
_EXACT = 2.0**53

_ROW = "vec_id long, label long, vector array<double>"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` in whole numbers: every component x becomes floor(256 x).

    Rows with a null id, label, vector or component, or one that isn't finite, are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def curve_places(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Each row's place on the Hilbert curve through a grid of 2^bits cells a side, as bytes that sort alike.

    Works on any number of dimensions, by undoing the curve's turns from the coarsest bit down.
    """
    x = cells.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for d in range(x.shape[1]):
            high = (x[:, d] & bit) > 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, d]) & below)
            x[:, 0] ^= np.where(high, below, swap)
            x[:, d] ^= swap
    for d in range(1, x.shape[1]):
        x[:, d] ^= x[:, d - 1]
    turned = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[:, -1] & (1 << level), (1 << level) - 1, 0)
    x ^= turned[:, None]
    levels = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(levels, axis=1).astype(np.uint8), axis=1)


def _on_curve(rows: DataFrame, width: int, low: float, high: float) -> DataFrame:
    """The rows with ``place``, their place on the curve between the least and greatest component."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = (_matrix(batch.column("vector"), width) - low) / max(high - low, 1.0)
            places = curve_places(np.minimum(scaled * 2**BITS, 2**BITS - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([p.tobytes() for p in places], pa.binary())], names=[*batch.schema.names, "place"])

    return in_arrow(rows, add, f"{_ROW}, place binary")


def write_blocks(placed: DataFrame, count: int, width: int, folder: str) -> DataFrame:
    """Writes the rows as blocks along the curve; returns their zone maps, kept in ``folder``/zones.

    ``file, block, labels`` (least and greatest) and ``low``, ``high``: each component's bounds.
    """
    files = -(-count // (BLOCK * BLOCKS_PER_FILE)) or 1
    order = ["label", "place", "vec_id"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = schema.empty_table()
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_arrays(batch.columns, schema=schema)])
            while len(held) >= BLOCK:
                yield held.slice(0, BLOCK).combine_chunks()
                held = held.slice(BLOCK)
        if len(held):
            yield held.combine_chunks()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(found := blocks(batches), None)
        if first is None:
            return
        store, path = opened(folder)
        store.create_dir(path, recursive=True)
        name, zones = own_name(".parquet"), []
        with pq.ParquetWriter(f"{path}/{name}", schema, filesystem=store, compression="zstd") as out:
            for number, block in enumerate(chain([first], found)):
                out.write_table(block, row_group_size=BLOCK)
                rows, labels = _matrix(block["vector"].chunk(0), width), block["label"].to_numpy()
                zones.append((name, number, [labels.min(), labels.max()], rows.min(0), rows.max(0)))
        kinds = [pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*zones), kinds)], names=["file", "block", "labels", "low", "high"])

    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.float64()))])
    laid = placed.repartitionByRange(files, *order).sortWithinPartitions(*order).select("vec_id", "label", "vector")
    zones = in_arrow(laid, write, "file string, block int, labels array<long>, low array<double>, high array<double>")
    zones.write.parquet(f"{folder}/zones")
    return placed.sparkSession.read.parquet(f"{folder}/zones")


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``, by block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products, in long doubles where doubles don't hold every integer."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < _EXACT:
        return a @ b.T
    return a.astype(np.longdouble) @ b.T.astype(np.longdouble)


class Best:
    """The best ``k`` rows of each query so far: highest score first, then smallest id."""

    def __init__(self, queries: int, k: int):
        self.k, self.queries = k, queries
        self.query, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.scores = np.zeros(0)
        self.least = np.full(queries, -np.inf, np.longdouble)

    def add(self, queries: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Offers each of ``queries`` the rows that ``fits`` marks in its line of ``scores``."""
        fits = fits & (scores >= self.least[queries, None].astype(scores.dtype))
        if scores.shape[1] > self.k:
            offered = np.where(fits, scores, -np.inf)
            fits &= scores >= np.partition(offered, -self.k, axis=1)[:, -self.k, None]
        line, column = np.nonzero(fits)
        if not len(line):
            return
        query = np.concatenate([self.query, queries[line]])
        found, ids = np.concatenate([self.scores, scores[line, column]]), np.concatenate([self.ids, ids[column]])
        order = np.lexsort((ids, -found, query))
        query, found, ids = query[order], found[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.scores, self.ids = query[kept], found[kept], ids[kept]
        full = rank[kept] == self.k - 1
        self.least[self.query[full]] = self.scores[full]


class Blocks:
    """The blocks of a folder, as a task reads them."""

    def __init__(self, folder: str, width: int):
        self.store, self.path = opened(folder)
        self.width, self.name, self.file = width, None, None
        self.read = 0

    def zones(self) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The zone maps, some thousand at a time."""
        import pyarrow.dataset as ds

        for batch in ds.dataset(f"{self.path}/zones", filesystem=self.store, format="parquet").to_batches(batch_size=ZONES):
            if len(batch):
                labels = _matrix(batch["labels"], 2).astype(np.int64)
                yield batch["file"].to_pylist(), batch["block"].to_numpy(), labels, _matrix(batch["low"], self.width), _matrix(batch["high"], self.width)

    def rows(self, name: str, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if name != self.name:
            self.name, self.file = name, pq.ParquetFile(self.store.open_input_file(f"{self.path}/{name}"))
        self.read += 1
        table = self.file.read_row_group(int(block)).combine_chunks()
        return table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"].chunk(0), self.width)

    def search(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray, windows: list[tuple[np.ndarray, np.ndarray]], same: bool, k: int) -> list[Best]:
        """For each window the best ``k`` rows of every anchor whose score lies in it.

        The rows are of the anchor's label (``same``) but not itself, or of any other.
        """
        best = [Best(len(vectors), k) for _ in windows]
        for names, numbers, held, low, high in self.zones():
            least, most = score_bounds(vectors, low, high)
            only = (held[:, 0] == held[:, 1]) & (held[:, 0] == labels[:, None])
            among = (held[:, 0] <= labels[:, None]) & (labels[:, None] <= held[:, 1]) if same else ~only
            slack = 1e-9 * np.maximum(np.abs(least), np.abs(most)) + 0.5  # bounds are rounded, scores are whole
            least, most = least - slack, most + slack
            for i in np.argsort(-np.where(among, most, -np.inf).max(0), kind="stable"):
                wanted = [among[:, i] & (most[:, i] >= np.maximum(a, b.least)) & (least[:, i] <= z) for (a, z), b in zip(windows, best)]
                if not (asked := np.flatnonzero(np.any(wanted, axis=0))).size:
                    continue
                their_ids, their_labels, theirs = self.rows(names[i], numbers[i])
                scores = _products(vectors[asked], theirs)
                allowed = their_labels == labels[asked, None]
                allowed = allowed & (their_ids != ids[asked, None]) if same else ~allowed
                for want, window, b in zip(wanted, windows, best):
                    now = want[asked]
                    mine = scores[now]
                    a, z = (edge[asked[now], None].astype(scores.dtype) for edge in window)
                    b.add(asked[now], mine, allowed[now] & (mine >= a) & (mine <= z), their_ids)
        return best


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its nearest ``positives`` of the same label, the best ``negatives`` of other labels.

    ``vectors`` holds ``vec_id, label, embedding``; ``anchors`` says which rows to
    search for. Scores are inner products of the rows in whole numbers (see ``usable``), and a
    negative's lies between ``low`` and ``high`` per cent of the positive's. Higher scores come
    first, then smaller ids. Shorter vectors count as ending in zeros. Anchors without a
    positive, and positives without a negative in that range, have no row.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    seen = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    ).first()
    count, width, least, most = seen[0], max(seen[1] or 0, 1), seen[2] or 0.0, seen[3] or 0.0
    if not count:
        return spark.createDataFrame([], FOUND)
    folder = work_path(spark, "hard-negatives", uuid.uuid4().hex)
    placed = _on_curve(rows, width, least, most)
    write_blocks(placed, count, width, folder)
    asked = cut(placed.where(anchors))
    tasks = max(1, min(-(-asked.count() // ANCHORS), count) * 4)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(folder, width)
        for batch in batches:
            for at in range(0, len(batch), ANCHORS):
                group = batch.slice(at, ANCHORS)
                yield _mined(blocks, group, positives, negatives, low, high)

    grouped = asked.repartitionByRange(tasks, "label", "place", "vec_id").sortWithinPartitions("label", "place", "vec_id")
    return in_arrow(grouped, mine, FOUND)


def _mined(blocks: Blocks, group: pa.RecordBatch, positives: int, negatives: int, low: int, high: int) -> pa.RecordBatch:
    """The result rows of one group of anchors."""
    ids, labels, vectors = group["vec_id"].to_numpy(), group["label"].to_numpy(), _matrix(group["vector"], blocks.width)
    n = len(ids)
    everything = np.full(n, -np.inf), np.full(n, np.inf)
    (near,) = blocks.search(vectors, labels, ids, [everything], True, positives)
    rank = np.arange(len(near.query)) - np.searchsorted(near.query, near.query)
    windows, chosen = [], []
    for r in range(positives):
        at = np.flatnonzero(rank == r)
        a, z, positive = np.full(n, np.inf, np.longdouble), np.full(n, -np.inf, np.longdouble), np.full(n, -1)
        for i in at:
            score = int(near.scores[i])
            a[near.query[i]], z[near.query[i]] = -(-low * score // 100), high * score // 100
        positive[near.query[at]] = at
        windows.append((a, z))
        chosen.append(positive)
    out = []
    for found, positive in zip(blocks.search(vectors, labels, ids, windows, False, negatives), chosen):
        at = positive[found.query]
        places = np.arange(len(at)) - np.searchsorted(found.query, found.query) + 1
        out.append([ids[found.query], near.ids[at], places, found.ids, near.scores[at], found.scores])
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    names = [x.split()[0] for x in FOUND.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)).cast(k) for c, k in zip(zip(*out), kinds)], names=names)
