"""Drop lines that an earlier document already has.

Line keys are hashed and range-partitioned with a secondary sort by document
and line number, so each task streams its keys in order and sees a key's first
document first. A key that spans partitions is settled by a table of at most
two rows a partition. What comes back is a compressed bitmap per document of
the lines to keep; texts are not moved until the bitmaps are applied.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.llm.common import keyed, read_table, store, with_text

MIN_CHARS = 10
_BLANK = " \t\n\x0b\x0c\r"
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_DROP, _HEAD, _LAST = 0, 1, 2


def line_key(line: str) -> str:
    """A line without ASCII white space at its ends and with A-Z lower-cased."""
    return line.strip(_BLANK).translate(_LOWER)


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            digests, rows, numbers = [], [], []
            for i, text in enumerate(b["text"].to_pylist()):
                for n, line in enumerate((text or "").split("\n")):
                    key = line_key(line)
                    if len(key) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(key.encode()))
                        rows.append(i)
                        numbers.append(n)
            h = np.frombuffer(b"".join(digests), ">i8").reshape(-1, 2).astype(np.int64)
            at = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(h[:, 0]), pa.array(h[:, 1]), b["row_id"].take(at), b["row_text"].take(at), pa.array(numbers, pa.int32())],
                ["h1", "h2", "row_id", "row_text", "line"],
            )

    return run


def _stream_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lines sorted by key, document and number: the lines to drop, all
    lines of the partition's first key (an earlier partition may hold its first
    document), and one row for its last key."""
    head = last = None
    names = ["kind", "h1", "h2", "row_id", "row_text", "line"]
    for b in batches:
        if not b.num_rows:
            continue
        c = {n: b.column(n).to_numpy() for n in b.schema.names}
        key = (int(c["h1"][0]), int(c["h2"][0]))
        head = head or key
        new = np.ones(b.num_rows, bool)
        new[1:] = (c["h1"][1:] != c["h1"][:-1]) | (c["h2"][1:] != c["h2"][:-1])
        start = np.maximum.accumulate(np.where(new, np.arange(b.num_rows), 0))
        first = c["row_id"][start]
        if last and last[:2] == key:
            first[start == 0] = last[2]
        last = (int(c["h1"][-1]), int(c["h2"][-1]), int(first[-1]))
        open_ = (c["h1"] == head[0]) & (c["h2"] == head[1])
        keep = np.flatnonzero(open_ | (c["row_id"] > first))
        kind = np.where(open_[keep], _HEAD, _DROP).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(kind), *(pa.array(c[n][keep]) for n in names[1:])], names)
    if last:
        row = [pa.array([_LAST], pa.int32()), *(pa.array([x], pa.int64()) for x in (*last, 0)), pa.array([0], pa.int32())]
        yield pa.RecordBatch.from_arrays(row, names)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        dropped, maps = [], []
        for n, drop in zip(b["n_lines"].to_pylist(), b["drop"]):
            keep = np.ones(n, bool)
            if drop.is_valid:
                keep[drop.values.to_numpy()] = False
            dropped.append(n - int(keep.sum()))
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays(
            [b["row_id"], b["row_text"], b["n_lines"], pa.array(dropped, pa.int64()), pa.array(maps, pa.binary())],
            ["row_id", "row_text", "n_lines", "n_dropped", "keep"],
        )


def line_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Which lines of each document to keep.

    A line whose key has at least ``min_chars`` code points and occurs in two
    or more documents is dropped everywhere but in the smallest ``doc_id`` that
    has it; there, all its occurrences stay. Shorter lines always stay.

    Returns one row per distinct document: ``row_id`` and ``row_text`` (see
    ``keyed``), ``n_lines``, ``n_dropped`` and ``keep``, a zlib-compressed bit
    per line. A null or empty text is one empty line. Rows that share a
    ``doc_id`` count as one document, and so do rows without one, which come
    first. An empty table gives no rows.
    """
    order = ["h1", "h2", "row_id", "row_text", "line"]
    # Range partitioning reads its input twice, once to find the ranges.
    hashed = store(keyed(docs, "text").mapInArrow(_hash_lines(min_chars), "h1 long, h2 long, row_id long, row_text long, line int"), "line-keys")
    seen = store(
        hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _stream_firsts, "kind int, h1 long, h2 long, row_id long, row_text long, line int"
        ),
        "line-firsts",
    )
    # At most two keys a partition, so this table is small enough to broadcast.
    firsts = seen.where(F.col("kind") != _DROP).groupBy("h1", "h2").agg(F.min("row_id").alias("first"))
    open_ = seen.where(F.col("kind") == _HEAD).join(F.broadcast(firsts), ["h1", "h2"]).where("row_id > first")
    drops = (
        seen.where(F.col("kind") == _DROP).select("row_id", "row_text", "line")
        .union(open_.select("row_id", "row_text", "line"))
        .groupBy("row_id", "row_text").agg(F.collect_list("line").alias("drop"))
    )
    breaks = F.expr(r"coalesce(octet_length(text) - octet_length(replace(text, '\n', '')), 0)")
    sizes = keyed(docs, (1 + breaks).cast("long").alias("n_lines")).distinct()
    return sizes.join(drops, ["row_id", "row_text"], "left").mapInArrow(
        _bitmaps, "row_id long, row_text long, n_lines long, n_dropped long, keep binary"
    )


def kept_lines(text: str | None, keep: bytes) -> str:
    """The lines of ``text`` whose bit is set in a ``keep`` bitmap, joined by line breaks."""
    lines = (text or "").split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return "\n".join([x for x, k in zip(lines, bits.tolist()) if k])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document of the ``documents`` table before and
    after line deduplication, and the SHA-256 of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept = [kept_lines(t.as_py(), k.as_py()) for t, k in zip(b["text"], b["keep"])]
            sha = pa.array([hashlib.sha256(t.encode()).hexdigest() for t in kept], pa.string())
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["n_lines"], b["n_dropped"], sha], ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    joined = keyed(docs, "doc_id", "text").join(store(line_keep_bitmaps(docs), "keep-bitmaps"), ["row_id", "row_text"])
    return joined.select("doc_id", "text", "n_lines", "n_dropped", "keep").mapInArrow(
        digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string"
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text`` and ``n_chars``, where
    there is one, set to the new length. Texts that lose nothing stay as they
    are, null ones included."""

    @F.pandas_udf("string")
    def cut(text, keep):
        return text.combine(keep, lambda t, k: t if k is None else kept_lines(t, k))

    changed = store(line_keep_bitmaps(docs), "keep-bitmaps").where("n_dropped > 0").select("row_id", "row_text", "keep")
    rows = keyed(docs, F.struct("*").alias("row")).join(changed, ["row_id", "row_text"], "left")
    return with_text(rows, docs.columns, cut("row.text", "keep"))
