"""Fill-in-the-middle training texts: a document's parts in another order, behind markers.

Every text is cut in three at two places drawn from its doc_id, and written out prefix,
suffix, middle (``psm``) or suffix, prefix, middle (``spm``); some stay ``plain``. Tasks emit
pieces of bounded size, keyed by document and place in the output. One shuffle brings a
document's pieces together in order, and they are read as a stream, so the longest text
takes no more memory than the shortest. To check the result, the pieces are sorted back
within their partition by what the markers say, and both orders are digested as they pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.llm.tables import in_arrow

#: What stands before the prefix, the suffix and the middle.
MARKERS = {"<P>": 0, "<S>": 2, "<M>": 1}
#: Code points in a piece, and those that a task holds back before it sends a batch.
PIECE = 1 << 16
BATCH = 1 << 22
PLAIN_PERCENT = 10
SPM_PERCENT = 20

_PLAN = "n long, form string, prefix_chars long, middle_chars long"


def plan(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n, form, prefix_chars, middle_chars``: how each text is cut, in code points.

    The draws are the first four numbers in the SHA-256 of ``1:`` and the doc_id. Null texts
    count as empty; empty texts and those that hold a marker stay plain.
    """
    text, doc_id = F.coalesce("text", F.lit("")), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    drawn = F.sha2(F.concat(F.lit("1:"), doc_id).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring(drawn, 8 * i - 7, 8), 16, 10).cast("long")
    cut = lambda i: draw(i) % (F.col("n") + 1)
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | F.contains("text", F.lit(marker))
    plain = (F.col("n") == 0) | marked | (draw(3) % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(draw(4) % 100 < SPM_PERCENT, "spm").otherwise("psm")
    cuts = {"prefix_chars": F.least(cut(1), cut(2)), "middle_chars": F.greatest(cut(1), cut(2)) - F.least(cut(1), cut(2))}
    sized = docs.select("doc_id", text.alias("text")).withColumn("n", F.char_length("text").cast("long")).withColumn("form", form)
    return sized.select("doc_id", "text", "n", "form", *[F.when(F.col("form") != "plain", x).alias(c) for c, x in cuts.items()])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches; column ``size`` holds the texts that fill one."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 64 + len(row[size] or "")
        if chars > BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


def _cut_up(rows: Iterator[tuple]) -> Iterator[tuple]:
    """A document's key and plan with each piece of its output, numbered by place."""
    for doc_id, key, n, form, prefix, middle, text in rows:
        if form == "plain":
            parts = [("", 0, n)]
        else:
            before, rest = ("<P>", 0, prefix), ("<S>", prefix + middle, n)
            parts = [before, rest] if form == "psm" else [rest, before]
            parts.append(("<M>", prefix, prefix + middle))
        place = 0
        for marker, start, end in parts:
            for at in range(start, max(end, start + 1), PIECE):
                yield doc_id, key, n, form, prefix, middle, place, (marker if at == start else "") + text[at : min(at + PIECE, end)]
                place += 1


def pieces(docs: DataFrame) -> DataFrame:
    """``doc_id, key, n, form, prefix_chars, middle_chars, place, piece`` in order of place within each document.

    ``key`` tells apart documents that share a doc_id; it comes from the text.
    """
    planned = plan(docs).select("doc_id", F.xxhash64("text").alias("key"), "n", "form", "prefix_chars", "middle_chars", "text")
    kind = planned.schema["doc_id"].dataType.simpleString()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [*batch.schema][:-1]
            schema = pa.schema([*kinds, ("place", pa.int32()), ("piece", pa.string())])
            yield from _batches(_cut_up(_rows([batch])), schema, -1)

    cut = in_arrow(planned, emit, f"doc_id {kind}, key long, {_PLAN}, place int, piece string")
    return cut.repartition("doc_id", "key").sortWithinPartitions("doc_id", "key", "place")


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    return groupby(_rows(batches), key=lambda row: row[:6])


def rearranged(docs: DataFrame) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, text``: every document as a training text.

    A row that is there twice is returned twice.
    """
    found = pieces(docs)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            for (doc_id, _, *planned), group in _by_document(batches):
                parts, copies, last = [], 0, -1
                for *_, place, piece in group:
                    copies += place == 0
                    if place != last:
                        parts.append(piece)
                        last = place
                for _ in range(copies):
                    yield doc_id, *planned, "".join(parts)

        yield from _batches(texts(), schema, -1)

    kind = found.schema["doc_id"].dataType
    out = f"doc_id {kind.simpleString()}, {_PLAN}, text string"
    schema = _arrow(found, ["doc_id", "n", "form", "prefix_chars", "middle_chars"], text=pa.string())
    return in_arrow(found, join, out)


def _arrow(df: DataFrame, columns: list[str], **more: pa.DataType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.schema([*((c, to_arrow_type(df.schema[c].dataType)) for c in columns), *more.items()])


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256`` of every document.

    The second digest is that of the text rebuilt from the output: the markers found in it
    say where each piece belongs, and a sort within the partition puts them back. It equals
    the digest of the document's own text. A row that is there twice is returned twice.
    """
    found = pieces(docs)
    keys = ["doc_id", "key", "n", "form", "prefix_chars", "middle_chars"]
    kind = found.schema["doc_id"].dataType.simpleString()
    parted = _arrow(found, keys, part=pa.int32(), place=pa.int32(), piece=pa.string(), copies=pa.int32())
    digested = _arrow(found, [k for k in keys if k != "key"], output_sha256=pa.string(), restored_sha256=pa.string())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digests the output, and says of each piece to which part of the text it belongs."""

        def parts() -> Iterator[tuple]:
            for document, group in _by_document(batches):
                whole, part, copies, last = sha256(), 0, 0, -1
                for *_, place, piece in group:
                    copies += place == 0
                    if place == last:
                        continue
                    last = place
                    whole.update(piece.encode())
                    if document[3] != "plain" and piece[:3] in MARKERS:
                        part, piece = MARKERS[piece[:3]], piece[3:]
                    yield *document, part, place, piece, None
                yield *document, len(MARKERS), 0, whole.hexdigest(), copies

        yield from _batches(parts(), parted, -2)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digests the pieces in the order of the text; the digest of the output comes last."""

        def documents() -> Iterator[tuple]:
            for (doc_id, _, *planned), group in _by_document(batches):
                text = sha256()
                for *_, piece, copies in group:
                    if copies is None:
                        text.update(piece.encode())
                for _ in range(copies):
                    yield doc_id, *planned, piece, text.hexdigest()

        yield from _batches(documents(), digested, -1)

    sent_back = in_arrow(found, read, f"doc_id {kind}, key long, {_PLAN}, part int, place int, piece string, copies int")
    ordered = sent_back.sortWithinPartitions("doc_id", "key", "part", "place")
    return in_arrow(ordered, restore, f"doc_id {kind}, {_PLAN}, output_sha256 string, restored_sha256 string")
