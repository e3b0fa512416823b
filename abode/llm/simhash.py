"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A document's fingerprint takes, for each of 64 bits, the majority over the
hashes of its word shingles, so similar documents differ in few bits.

Two fingerprints within ``r`` bits agree on at least one of any ``r + 1`` bit
ranges. Fingerprints are therefore compared only where they share a range,
which loses no link. Inside such a group they are sorted by population count
and compared tile against tile with exclusive-or and bit counts; tiles whose
population counts differ by more than ``r`` cannot hold a link and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.llm.common import key_runs, keyed, read_table, store
from abode.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# A larger group is dealt out as pairs of blocks of about this many fingerprints.
BLOCK = 32_768
TILE = 512


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, unsigned.

    A-Z is lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle is hashed whole; one without words gives 0.
    """
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    grams = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    n = max(1, len(w) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), ">u8", n)
    ones = np.zeros(64, np.int64)
    for a in range(0, n, 8192):
        ones += np.unpackbits(hashes[a : a + 8192].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The integer columns ``ids`` and ``fp``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), words) for t in b["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([*(b[c] for c in ids), pa.array(fps.view(np.int64))], [*ids, "fp"])

    whole = [F.col(c).cast("long") for c in ids]
    return docs.select(*whole, F.col("text").cast("string")).mapInArrow(run, ", ".join(f"{c} long" for c in [*ids, "fp"]))


def linked(fps: np.ndarray, radius: int) -> np.ndarray:
    """Which of these distinct fingerprints, sorted by population count, lie
    within ``radius`` bits of another one."""
    counts = np.bitwise_count(fps).astype(np.int16)
    hit = np.zeros(len(fps), bool)
    for a in range(0, len(fps), TILE):
        left = fps[a : a + TILE]
        end = np.searchsorted(counts, counts[min(a + TILE, len(fps)) - 1] + radius, "right")
        for b in range(a, end, TILE):
            near = np.bitwise_count(left[:, None] ^ fps[b : min(b + TILE, end)]) <= radius
            if a == b:
                np.fill_diagonal(near, False)
            if near.any():
                hit[a : a + TILE] |= near.any(axis=1)
                hit[b : b + near.shape[1]] |= near.any(axis=0)
    return hit


def links_of(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of links that connect whatever the links within ``radius``
    connect: for every component one member and each of the others. A group of
    n near copies gives n - 1 links, not n squared."""
    order = np.argsort(np.bitwise_count(fps), kind="stable")
    order = order[linked(fps[order], radius)]
    rest, heads, members = order, [], []
    while len(rest):
        head, frontier, rest = rest[0], rest[:1], rest[1:]
        while len(frontier):
            found = np.zeros(len(rest), bool)
            for a in range(0, len(frontier), 64):
                found |= (np.bitwise_count(fps[frontier[a : a + 64], None] ^ fps[rest]) <= radius).any(axis=0)
            frontier, rest = rest[found], rest[~found]
            heads.append(np.full(len(frontier), head))
            members.append(frontier)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *heads]), np.concatenate([none, *members])


def near_links(distinct: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links between distinct fingerprints at most ``radius`` bits apart.

    ``distinct`` has ``fp`` and ``rep``, the document that stands for it.
    Returns ``a`` and ``b``, pairs of ``rep`` with the same components as all
    links. Groups above ``BLOCK`` are dealt out as pairs of blocks, so no task
    holds more than two blocks however many fingerprints share a bit range.
    """
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    ranges = F.array(*[
        F.struct(F.lit(i).alias("range"), F.shiftrightunsigned("fp", a).bitwiseAND((1 << (b - a)) - 1).alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ])
    rows = distinct.select("fp", "rep", F.explode(ranges).alias("r")).select("fp", "rep", "r.*")
    sizes = rows.groupBy("range", "bits").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("fp"), "blocks")
    pairs = (
        rows.join(sizes, ["range", "bits"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("range", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp", "rep")
    )
    key = ["range", "bits", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, n = [], [], 0
        for group in key_runs(batches, key):
            head, member = links_of(group["fp"].view(np.uint64), radius)
            a.append(group["rep"][head])
            b.append(group["rep"][member])
            n += len(head)
            if n > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
                a, b, n = [], [], 0
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return pairs.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in a chain.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` of the group, for every row of ``docs``. Texts
    without words, null ones included, have fingerprint zero and are linked
    like any other. Rows without a ``doc_id`` get the component of their
    fingerprint, null if no other row shares it. An empty table gives no rows.
    """
    fps = store(fingerprints(docs, words), "fingerprints")
    reps = store(fps.groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints")
    groups = connected_components(near_links(reps.where("rep is not null"), radius))
    named = store(
        reps.join(groups, reps.rep == groups.node, "left").select("fp", F.coalesce("component", "rep").alias("component_id")),
        "fingerprint-groups",
    )
    return fps.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row of each near-duplicate group, the one with the
    smallest ``doc_id``; a row without one comes first.

    Rows are told apart by id and text (see ``keyed``), so copies that share an
    id or have none are dropped too, and different texts under one id stay.
    """
    key = ["row_id", "row_text"]
    prints = fingerprints(keyed(docs, "text"), ids=tuple(key))
    distinct = store(prints.groupBy("fp").agg(F.min(F.struct(*key)).alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fp", F.col("fp").alias("rep"))))
    named = distinct.join(groups, distinct.fp == groups.node, "left").select(F.coalesce("component", "fp").alias("group"), "first")
    kept = store(named.groupBy("group").agg(F.min("first").alias("first")).select("first.*"), "kept-rows")
    return keyed(docs, F.struct("*").alias("row")).dropDuplicates(key).join(kept, key).select("row.*")
