"""Web archives (WARC) written by many tasks at once, and read back through their index.

Each task writes a file of its own, one gzip member a record, and notes every record's
offset, length, address and digest in an index table. Whoever wants records selects them in
that table: sorted by file and offset, near ranges are fetched in one read, and nothing else
of the archives is opened. A payload found on several pages is stored once; the others
revisit it.
"""

from __future__ import annotations

import gzip
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.files import opened, own_name
from lumen.llm.tables import cut, in_arrow, side

#: Payloads of fewer bytes are stored each time.
SHARED_BYTES = 1000
#: Records at most so far apart are fetched together, in reads of at most so many bytes.
GAP = 1 << 16
READ = 1 << 23
_DATE = "1970-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, url string, payload_digest string, payload_bytes long, record_type string, refers_to long, file string, offset long, length long"
RECORD = "page_id long, url string, payload_digest string, payload_bytes long, record_type string, refers_to long, payload binary"


def _record_id(page_id: int | None) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'page:{page_id}').urn}>"


def _packed(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps its page's digest and length, but not the payload."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": _DATE,
        "WARC-Target-URI": " ".join((url or "").split()) or None,
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode(),
        "Page-ID": page_id,
        "Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _record_id(refers_to), "Refers-To-Page-ID": refers_to}
        payload = b""
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(payload)}).items() if v is not None)
    return gzip.compress(b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", payload, b"\r\n\r\n"]), 3, mtime=0)


def _unpacked(member: bytes) -> tuple:
    """``page_id, url, digest, bytes, type, refers_to, payload`` of a record; it must hold what its header says."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])]
    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    number = lambda name: int(fields[name]) if name in fields else None
    if fields["WARC-Type"] == "response" and (sha1(payload).digest() != digest or rest[len(payload) :] != b"\r\n\r\n"):
        raise ValueError(f"record of page {number('Page-ID')} is damaged")
    return (number("Page-ID"), fields.get("WARC-Target-URI"), b16encode(digest).decode().lower(), number("Payload-Length"),
            fields["WARC-Type"], number("Refers-To-Page-ID"), payload)


def _columns(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


_TEXT, _LONG = pa.string(), pa.int64()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for each row of ``page_id, url, html`` and returns the index, kept in ``folder``/index.

    Among equal payloads of ``SHARED_BYTES`` or more, the one with the largest page_id is
    stored and the others refer to it. Null html is an empty payload. A null page_id never
    has others refer to it; rows that repeat a page_id are stored like the first. White space in an
    address is written as one space, and an empty one not at all.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    long = F.octet_length("html") >= SHARED_BYTES
    shared = rows.where(long).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.join(side(cut(shared)), "digest", "left")
    refers_to = F.when(F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        store, path = opened(folder)
        store.create_dir(path, recursive=True)
        name, offset, names = own_name(".warc.gz"), 0, [x.split()[0] for x in INDEX.split(", ")]
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in chain([first], batches):
                index = []
                for page_id, url, html, digest, kept in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = html.encode()
                    record = _packed(page_id, url, payload, digest, kept)
                    out.write(record)
                    index.append((page_id, url, digest, len(payload), "response" if kept is None else "revisit", kept, name, offset, len(record)))
                    offset += len(record)
                if index:
                    yield _columns(index, [_LONG, _TEXT, _TEXT, _LONG, _TEXT, _LONG, _TEXT, _LONG, _LONG], names)

    written = in_arrow(marked.select("page_id", "url", "html", "digest", refers_to.alias("kept")), write, INDEX)
    written.write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the archives in ``folder``: one row a record."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Joins sorted records to ranges ``file, start, end, records`` that one read fetches."""
    now = None
    for file, offset, length in rows:
        if now and now[0] == file and offset <= now[2] + GAP and offset + length <= now[1] + READ:
            now[2] = max(now[2], offset + length)
            now[3].append((offset, length))
            continue
        if now:
            yield tuple(now)
        now = [file, offset, offset + length, [(offset, length)]]
    if now:
        yield tuple(now)


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that ``selected`` rows of the index point at, each checked against its digest."""
    places = selected.select("file", "offset", "length")
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // READ  # the rows are small, what they point at is not
    places = places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        names, current, source = [x.split()[0] for x in RECORD.split(", ")], None, None
        for file, start, end, records in _ranges(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            if file != current:
                if source:
                    source.close()
                current, source = file, store.open_input_file(f"{path}/{file}")
            block = source.read_at(end - start, start)
            found = [_unpacked(block[at - start : at - start + length]) for at, length in records]
            yield _columns(found, [_LONG, _TEXT, _TEXT, _LONG, _TEXT, _LONG, pa.binary()], names)
        if source:
            source.close()

    return in_arrow(places, read, RECORD)
