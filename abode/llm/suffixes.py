"""Remove long passages that occur more than once, byte for byte.

Every string of ``length`` bytes is named by where it starts, as in a suffix
array. Indexing every start of a large corpus would cost many times its size,
so starts are first gathered into runs:

1. Each string is tied to an anchor: the seed of ``SEED_BYTES`` bytes inside it
   with the smallest hash, the leftmost on ties. Neighbouring strings mostly
   share their anchor, so a run covers some 85 starts. Equal strings have equal
   anchors, so strings whose anchor's seed occurs once in the corpus are unique
   and need no index.
2. The runs that remain go to tasks by the seed of their anchor. A task keeps a
   family of suffix arrays whose sizes grow geometrically: each new batch gets
   its own array, is scanned against the existing levels for matches, and
   levels of like size are merged. Suffixes are ordered by a 64-bit hash of
   their first ``length`` bytes instead of alphabetically; matches of that
   length are neighbours either way.
3. The matched starts are joined back to all documents that hold the run, and
   the bytes they cover are cut.

Exact copies of a run are indexed once with their number. A seed with very many
occurrences is split over tasks by the hashes of its strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.llm.common import keyed, read_table, row_shape, slices, store, with_text
from abode.session import stored_for

LENGTH = 200
SEED_BYTES = 32
# Anchors with more occurrences than this are split over several tasks.
SPLIT_AT = 20_000
_PIECE = 1 << 19
_ODD = 0x9E3779B97F4A7C15
_POSITION = np.uint64((1 << 21) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


_BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def window_hashes(text: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, the hash of every string of so many bytes.

    Polynomial hashes of strings whose length is a power of two are made by
    doubling; other lengths are put together from those.
    """
    powers = [_BYTE_VALUES[text]]
    while 2 ** len(powers) <= max(lengths):
        half, n = powers[-1], 2 ** (len(powers) - 1)
        powers.append(half[: max(0, len(half) - n)] * np.uint64(pow(_ODD, n, 1 << 64)) + half[n:])
    out = []
    for length in lengths:
        starts, at = max(0, len(text) - length + 1), 0
        total = np.zeros(starts, np.uint64)
        for k in reversed(range(length.bit_length())):
            if length >> k & 1:
                total = total * np.uint64(pow(_ODD, 1 << k, 1 << 64)) + powers[k][at : at + starts]
                at += 1 << k
        out.append(_mixed(total))
    return out


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n, w = len(values) - width + 1, 1
    while 2 * w <= width:
        values, w = np.minimum(values[:-w], values[w:]), 2 * w
    return np.minimum(values[:n], values[width - w : width - w + n])


def anchored_runs(text: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one anchor in a buffer of joined texts.

    ``ends`` are the texts' ends in the buffer; strings across them are left
    out. Returns each run's text number ``doc``, its first start ``lo`` in the
    buffer, its number of starts ``n``, the ``seed`` hash of its anchor and
    ``run``, a hash of all its bytes.
    """
    if len(text) < length:
        return {k: np.zeros(0, np.int64) for k in ("doc", "lo", "n", "seed", "run")}
    seeds, strings = window_hashes(text, SEED_BYTES, length)
    packed = (seeds & ~_POSITION) | np.arange(len(seeds), dtype=np.uint64)
    anchor = (_least(packed, length - SEED_BYTES + 1) & _POSITION).astype(np.int64)
    starts = np.arange(len(anchor))
    doc = np.searchsorted(ends, starts, "right")
    inside = starts + length <= ends[doc]
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    lo = np.flatnonzero(new)
    stop = inside.copy()
    stop[:-1] &= new[1:] | ~inside[1:]
    n = np.flatnonzero(stop) - lo + 1
    # At most length - SEED_BYTES + 1 starts: the first and last string hold all bytes.
    run = _mixed(strings[lo] * np.uint64(3) + strings[lo + n - 1] + n.astype(np.uint64) * np.uint64(_ODD))
    return {"doc": doc[lo], "lo": lo, "n": n, "seed": seeds[anchor[lo]].view(np.int64), "run": run.view(np.int64)}


def _buffer(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, their starts and their ends."""
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), ends - [len(t) for t in texts], ends


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[int, int, bytes]]:
    """Number, offset and bytes of pieces that a buffer can index. Pieces of a
    very long text overlap so that every string lies in exactly one."""
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), _PIECE):
            yield i, at, text[at : at + _PIECE + length - 1]


def _runs(length: int):
    names = ["row_id", "row_text", "lo", "n", "seed", "run"]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", _PIECE):
            texts = [(t or "").encode() for t in b["text"].to_pylist()]
            pieces = [p for p in _pieces(texts, length) if len(p[2]) >= length]
            for a in range(0, len(pieces), 256):
                some = pieces[a : a + 256]
                if sum(len(p[2]) for p in some) > int(_POSITION):
                    groups = [[p] for p in some]
                else:
                    groups = [some]
                for group in groups:
                    text, begins, ends = _buffer([p[2] for p in group])
                    r = anchored_runs(text, ends, length)
                    row = np.array([p[0] for p in group])[r["doc"]]
                    lo = r["lo"] - begins[r["doc"]] + np.array([p[1] for p in group])[r["doc"]]
                    take = pa.array(row)
                    yield pa.RecordBatch.from_arrays(
                        [b["row_id"].take(take), b["row_text"].take(take), pa.array(lo), pa.array(r["n"].astype(np.int32)), pa.array(r["seed"]), pa.array(r["run"])], names
                    )

    return make


def _suffixes(length: int):
    """For the runs listed with each text, the hashes of their strings."""
    names = ["seed", "run", "part", "copies", "starts", "hashes"]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 8 * _PIECE):
            out: list[list] = [[] for _ in names]
            for text, runs in zip(b["text"].to_pylist(), b["runs"]):
                r = {k: runs.values.field(k).to_numpy() for k in ("lo", "n", "seed", "run", "copies", "parts")}
                data = np.frombuffer(text.encode(), np.uint8)
                order = np.argsort(r["lo"])
                lo, n = r["lo"][order], r["n"][order]
                for a in range(0, len(order), 512):
                    begin, end = int(lo[a]), int((lo + n)[a : a + 512].max()) + length - 1
                    (strings,) = window_hashes(data[begin:end], length)
                    for i, at, size in zip(order[a : a + 512].tolist(), (lo[a : a + 512] - begin).tolist(), n[a : a + 512].tolist()):
                        hashes, parts = strings[at : at + size], int(r["parts"][i])
                        part = hashes % np.uint64(parts) if parts > 1 else np.zeros(size, np.uint64)
                        for p in np.unique(part).tolist() if parts > 1 else [0]:
                            mine = np.flatnonzero(part == p).astype(np.uint8)
                            for column, x in zip(out, (r["seed"][i], r["run"][i], p, r["copies"][i], mine.tobytes(), hashes[mine].tobytes())):
                                column.append(x)
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in out[:4]), *(pa.array(x, pa.binary()) for x in out[4:])], names)

    return make


class SuffixLevels:
    """Sorted suffix arrays of geometrically growing size.

    ``add`` takes a batch of suffixes, as hashes of their leading bytes with a
    reference each, and returns the references of those that match another
    suffix, in the batch or in an earlier one; an earlier suffix is returned
    when it is first matched or again later. Only the first of equal suffixes
    is kept, so a passage that recurs without end takes no room.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, refs: np.ndarray) -> np.ndarray:
        order = np.argsort(keys, kind="stable")
        keys, refs = keys[order], refs[order]
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        matched = ~first
        matched[:-1] |= ~first[1:]
        fresh, found = first.copy(), []
        for level_keys, level_refs in self.levels:
            at = np.minimum(np.searchsorted(level_keys, keys), len(level_keys) - 1)
            hit = level_keys[at] == keys
            matched |= hit
            fresh &= ~hit
            found.append(level_refs[at[hit & first]])
        if fresh.any():
            self.levels.append((keys[fresh], refs[fresh]))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) > len(self.levels[-2][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            both = np.concatenate([b, a])
            order = np.argsort(both, kind="stable")
            self.levels.append((both[order], np.concatenate([y, x])[order]))
        return np.concatenate([refs[matched], *found])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matched starts of each run, as ranges."""
    index, seeds, runs, known = SuffixLevels(), [], [], 0
    for b in batches:
        if not b.num_rows:
            continue
        seeds.append(b["seed"].to_numpy())
        runs.append(b["run"].to_numpy())
        starts = np.frombuffer(b"".join(b["starts"].to_pylist()), np.uint8).astype(np.int64)
        hashes = np.frombuffer(b"".join(b["hashes"].to_pylist()), np.uint64)
        sizes = np.array([len(x) for x in b["starts"].to_pylist()])
        refs = np.repeat(np.arange(known, known + b.num_rows), sizes) * 256 + starts
        known += b.num_rows
        copied = np.repeat(b["copies"].to_numpy() > 1, sizes)
        hits = np.unique(np.concatenate([index.add(hashes, refs), refs[copied]]))
        if not len(hits):
            continue
        new = np.ones(len(hits), bool)
        new[1:] = hits[1:] != hits[:-1] + 1
        a = hits[new]
        z = hits[np.append(np.flatnonzero(new)[1:] - 1, len(hits) - 1)]
        seeds, runs = [np.concatenate(seeds)], [np.concatenate(runs)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(seeds[0][a // 256]), pa.array(runs[0][a // 256]), pa.array((a % 256).astype(np.int32)), pa.array((z % 256 + 1).astype(np.int32))],
            ["seed", "run", "a", "b"],
        )


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where each text holds strings of ``length`` bytes that also start elsewhere.

    Returns ``row_id`` and ``row_text`` (see ``keyed``) and ``spans``, an array
    of ``(a, b)``: every string that starts from byte ``a`` up to, not
    including, ``b`` recurs, in the same document or another one. Texts
    without such strings, null and short ones included, have no row.
    ``length`` must lie between 33 and 287.
    """
    shape = "row_id long, row_text long, lo long, n int, seed long, run long"
    with stored_for(keyed(docs, F.col("text").cast("string").alias("text")).mapInArrow(_runs(length), shape), "anchored-runs") as found:
        seeds = store(found.groupBy("seed").agg(F.count("*").alias("seen")).where("seen > 1"), "repeated-seeds")
        runs = store(found.join(seeds, "seed"), "repeated-runs")
    place = F.struct("row_id", "row_text", "lo", "n")
    distinct = runs.groupBy("seed", "run").agg(
        F.count("*").alias("copies"), F.min(place).alias("at"), F.ceil(F.first("seen") / SPLIT_AT).alias("parts")
    )
    listed = distinct.groupBy("at.row_id", "at.row_text").agg(
        F.collect_list(F.struct("at.lo", "at.n", "seed", "run", "copies", "parts")).alias("runs")
    )
    texts = keyed(docs, F.col("text").cast("string").alias("text")).dropDuplicates(["row_id", "row_text"])
    suffixes = texts.join(listed, ["row_id", "row_text"]).select("text", "runs").mapInArrow(
        _suffixes(length), "seed long, run long, part long, copies long, starts binary, hashes binary"
    )
    matches = store(suffixes.repartition("seed", "part").mapInArrow(_match, "seed long, run long, a int, b int"), "matches")
    found = runs.join(matches, ["seed", "run"]).select(
        "row_id", "row_text", F.struct((F.col("lo") + F.col("a")).alias("a"), (F.col("lo") + F.col("b")).alias("b")).alias("span")
    )
    return found.groupBy("row_id", "row_text").agg(F.collect_list("span").alias("spans"))


def cut_spans(text: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the given byte ranges, which may overlap, and the
    number of separate ranges that were cut."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(begins), bool)
    new[1:] = begins[1:] > ends[:-1]
    begins, ends = begins[new].tolist(), ends[np.append(new[1:], True)].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])), len(begins)


def _cut(text: str | None, spans: pa.Scalar, length: int) -> tuple[bytes, int, int]:
    data = (text or "").encode()
    if not spans.is_valid:
        return data, len(data), 0
    values = spans.values
    kept, n = cut_spans(data, values.field("a").to_numpy(), values.field("b").to_numpy() + length - 1)
    return kept, len(data), n


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each text of ``documents`` once every string of 200 bytes
    that occurs twice is cut: byte counts, cut ranges and the SHA-256 of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = store(repeated_spans(docs), "spans")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cuts = [_cut(t.as_py(), s, LENGTH) for t, s in zip(b["text"], b["spans"])]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array([c[1] for c in cuts], pa.int64()), pa.array([c[1] - len(c[0]) for c in cuts], pa.int64()),
                 pa.array([c[2] for c in cuts], pa.int64()), pa.array([hashlib.sha256(c[0]).hexdigest() for c in cuts], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    rows = keyed(docs, "doc_id", "text").join(spans, ["row_id", "row_text"], "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated string of 200 bytes cut from ``text``.

    A character that a cut splits goes too. ``n_chars`` follows the text; texts
    that lose nothing stay as they are, null ones included.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            new = [_cut(t.as_py(), s, LENGTH)[0].decode(errors="ignore") if s.is_valid else t.as_py() for t, s in zip(b["row"].field("text"), b["spans"])]
            yield pa.RecordBatch.from_arrays([b["row"], pa.array(new, pa.string())], ["row", "new"])

    spans = store(repeated_spans(docs), "spans")
    rows = keyed(docs, F.struct("*").alias("row")).join(spans, ["row_id", "row_text"], "left").select("row", "spans")
    return with_text(rows.mapInArrow(cut, row_shape(docs, "new string")), docs.columns, F.col("new"))
