"""Convert legacy ARC archives to WARC, and read WARC archives back.

An ARC file opens with a version block whose last line names the fields of all
header lines that follow: five in version 1, ten in version 2. Every header
line ends in the length of the document after it. WARC needs more than ARC
knows, so identifiers, time stamps, record types and digests are derived from
the record itself and come out alike on every run.

Archives are gzip files written and read by Spark, so they may lie in any store
that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from abode.llm.common import store

# Documents to a batch, by size.
_BATCH_BYTES = 4 << 20
_BREAK = b"\r\n"
_CAPTURES = ("response", "resource", "revisit")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class _Reader:
    """Reads a gzip file held in memory, a piece at a time."""

    def __init__(self, data: bytes) -> None:
        self.rest, self.unzip, self.ready, self.at = data, zlib.decompressobj(31), b"", 0

    def _more(self) -> bool:
        if self.unzip.eof and self.unzip.unused_data:
            self.rest, self.unzip = self.unzip.unused_data, zlib.decompressobj(31)
        new = self.unzip.decompress(self.rest, 1 << 20)
        self.rest = self.unzip.unconsumed_tail
        self.ready, self.at = self.ready[self.at :] + new, 0
        return bool(new)

    def line(self) -> bytes | None:
        """The next line with its break, or None at the end."""
        while (end := self.ready.find(b"\n", self.at)) < 0:
            if not self._more():
                return None
        line, self.at = self.ready[self.at : end + 1], end + 1
        return line

    def take(self, n: int) -> bytes:
        while len(self.ready) - self.at < n:
            if not self._more():
                raise ValueError("an archive record is shorter than its declared length")
        data, self.at = self.ready[self.at : self.at + n], self.at + n
        return data


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and document of each record of a gzipped ARC file."""
    reader, fields = _Reader(data), []
    while (line := reader.line()) is not None:
        line = line.strip()
        if not line:
            continue
        if line.startswith(b"filedesc://"):
            block = reader.take(int(line.rsplit(b" ", 1)[1])).decode()
            fields = block.strip().splitlines()[-1].split(" ")
            continue
        # Addresses of old captures may hold blanks, so fields count from the end.
        header = dict(zip(fields, line.decode(errors="replace").rsplit(" ", len(fields) - 1)))
        yield header, reader.take(int(header["Archive-length"]))


def payload_start(document: bytes) -> int:
    """Where the payload begins: after the HTTP header, if there is one."""
    if not document.startswith(b"HTTP/"):
        return 0
    end = document.find(_BREAK * 2)
    return end + 4 if end >= 0 else len(document)


def payload_digest(payload: bytes) -> str:
    """Base-32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_date(date: str) -> str:
    """An ARC date of up to 14 digits as a WARC time stamp in UTC."""
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def record_id(uri: str, date: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {digest}').urn}>"


def warc_record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    """A WARC record without the two line breaks that end it."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _BREAK * 2 + block


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and block of each record of a gzipped WARC file."""
    reader = _Reader(data)
    while (line := reader.line()) is not None:
        if not line.strip():
            continue
        fields = {}
        while line := reader.line().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.strip()] = value.strip()
        yield fields, reader.take(int(fields["Content-Length"]))


def _table(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of bounded size."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row) + 200
        if total > _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def read_arc(spark: SparkSession, path: str, documents: bool = True) -> DataFrame:
    """The records of all gzipped ARC files in a folder: ``uri``, ``date``,
    ``mime``, ``digest`` and ``payload_length``, and unless ``documents`` is
    off, the ``document`` with its HTTP header."""
    names = ["uri", "date", "mime", "digest", "payload_length"]
    schema = pa.schema([(n, pa.int64() if n == "payload_length" else pa.string()) for n in names] + [("document", pa.binary())] * documents)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            for data in b["content"]:
                for header, document in arc_records(data.as_py()):
                    payload = document[payload_start(document) :]
                    row = header["URL"], warc_date(header["Archive-date"]), header["Content-type"], payload_digest(payload), len(payload)
                    yield row + (document,) * documents

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    shape = "uri string, date string, mime string, digest string, payload_length long" + ", document binary" * documents
    return files.mapInArrow(lambda b: _table(rows(b), schema, lambda r: len(r[5]) if documents else 0), shape)


def write_archive(records: DataFrame, path: str, end: str) -> None:
    """Write the single binary column of ``records`` as gzip files, ``end``
    after each record."""
    records.select(F.col(records.columns[0]).cast("string").alias("value")).write.option("lineSep", end).option("compression", "gzip").text(path)


def arc_to_warc(spark: SparkSession, arc_path: str, warc_path: str, newest: Column | None = None, min_bytes: int = 0) -> None:
    """Convert the ARC files of one folder into WARC files in a new one.

    Of captures with equal payloads of at least ``min_bytes``, the one with the
    greatest ``newest``, an expression over ``uri`` and ``date``, keeps the
    payload as a response; the others become revisits that refer to it and hold
    only their HTTP header. The default is the latest capture. Ties go to the
    later date and then the greater address; captures equal in all of that
    stay responses. Documents without an HTTP header become resources.
    """
    rank = F.struct((F.col("date") if newest is None else newest).alias("newest"), "date", "uri")
    narrow = read_arc(spark, arc_path, documents=False).where(F.col("payload_length") >= min_bytes)
    kept = store(narrow.groupBy("digest").agg(F.max(rank).alias("kept")), "kept-payloads")
    captures = read_arc(spark, arc_path).withColumn("rank", rank).join(kept, "digest", "left")
    revisit = (F.col("payload_length") >= min_bytes) & (F.col("rank") != F.col("kept"))
    to = lambda name: F.when(revisit, F.col("kept")[name]).alias(f"to_{name}")
    rows = captures.select("uri", "date", "mime", "digest", "payload_length", "document", to("uri"), to("date"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes]]:
        yield (warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"),)
        for b in batches:
            for uri, date, mime, digest, length, document, to_uri, to_date in zip(*(c.to_pylist() for c in b.columns)):
                start, http = payload_start(document), document.startswith(b"HTTP/")
                fields = {
                    "WARC-Type": "revisit" if to_uri is not None else "response" if http else "resource",
                    "WARC-Record-ID": record_id(uri, date, digest), "WARC-Target-URI": uri, "WARC-Date": date,
                    "WARC-Payload-Digest": f"sha1:{digest}", "Payload-Length": length,
                    "Content-Type": "application/http; msgtype=response" if http else mime,
                }
                if to_uri is not None:
                    document = document[:start]
                    fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": record_id(to_uri, to_date, digest), "WARC-Refers-To-Target-URI": to_uri, "WARC-Refers-To-Date": to_date}
                yield (warc_record(fields, document),)

    schema = pa.schema([("record", pa.binary())])
    write_archive(rows.mapInArrow(lambda b: _table(records(b), schema, lambda r: len(r[0])), "record binary"), warc_path, "\r\n\r\n")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all gzipped WARC files of a folder: ``record_type``,
    ``uri``, ``date``, ``digest`` and ``payload_length`` of the full payload,
    ``refers_to``, the address of the capture that a revisit refers to, and
    ``block``, the record's own content.

    Archives of any writer will do. Where a record doesn't state its payload's
    digest or length, they are taken from the block; the length of a revisit,
    whose payload lies elsewhere, is then null. Records that capture nothing,
    such as requests and metadata, are passed over."""
    schema = pa.schema([(n, pa.string()) for n in ("record_type", "uri", "date", "digest")] + [("payload_length", pa.int64()), ("refers_to", pa.string()), ("block", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            for data in b["content"]:
                for f, block in warc_records(data.as_py()):
                    if f["WARC-Type"] in _CAPTURES:
                        payload, length, stated = block[payload_start(block) :], f.get("Payload-Length"), f.get("WARC-Payload-Digest")
                        if length is None and f["WARC-Type"] != "revisit":
                            length = len(payload)
                        digest = stated.removeprefix("sha1:") if stated else payload_digest(payload)
                        yield (f["WARC-Type"], f.get("WARC-Target-URI", "").strip("<>"), f["WARC-Date"], digest,
                               None if length is None else int(length), f.get("WARC-Refers-To-Target-URI"), block)

    shape = "record_type string, uri string, date string, digest string, payload_length long, refers_to string, block binary"
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(lambda b: _table(rows(b), schema, lambda r: len(r[6])), shape)
