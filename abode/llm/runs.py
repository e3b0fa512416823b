"""Runs of words that repeat with a period, such as "a b a b a b a b".

A run that repeats r times matches itself, moved by one period q, over at least
(r - 1) * q words. Periods are taken in classes that double. For each, the words
are indexed by k-grams as long as the least overlap its runs must have. Such a
k-gram at the start of a run next occurs one period later, so only neighbouring
occurrences within a document are compared, however often a k-gram occurs. A
pair is extended word by word along its lag, unless an earlier extension of that
lag got past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from abode.llm.common import row_shape, slices

MIN_REPEATS = 4
MIN_WORDS = 6
_RUNS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _joined_names(names: np.ndarray, step: int) -> np.ndarray:
    """Names of the grams made of one at each place and one ``step`` further on.
    Equal grams have equal names; -1 stands where either is missing."""
    at = np.flatnonzero((names[:-step] >= 0) & (names[step:] >= 0)) if step < len(names) else np.zeros(0, np.int64)
    out = np.full(len(names), -1, np.int64)
    out[at] = np.unique(names[at] * (names.max(initial=0) + 1) + names[at + step], return_inverse=True)[1]
    return out


def _neighbours(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each place whose gram occurs again in its document, and where it next does."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    same = (names[at[1:]] == names[at[:-1]]) & (owner[at[1:]] == owner[at[:-1]])
    return at[:-1][same], at[1:][same]


def _match_end(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on whose word differs from that ``lag`` further on."""
    size = 64
    while at + lag < len(words):
        end = min(at + size, len(words) - lag)
        differs = words[at:end] != words[at + lag : end + lag]
        if differs.any():
            return at + int(differs.argmax())
        at, size = end, 2 * size
    return at


def find_runs(words: np.ndarray, owner: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, sorted.

    ``words`` are word numbers from 0 of one document after another, each closed
    by a number of its own, and ``owner`` is the document of each. ``min_repeats``
    is at least 3: below that, a k-gram can recur before the period is over.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")
    found, names, size = [], words.astype(np.int64), 1
    longest = int(np.bincount(owner).max(initial=0)) if len(owner) else 0
    periods = [1 << k for k in range((longest // min_repeats).bit_length())]
    overlaps = [max((min_repeats - 1) * p, min_words - 2 * p + 1) for p in periods]
    # No class may need shorter grams than the one before it.
    for period, overlap in zip(periods, np.minimum.accumulate(overlaps[::-1])[::-1].tolist()):
        while size < overlap:
            names = _joined_names(names, min(size, overlap - size))
            size = min(2 * size, overlap)
        first, again = _neighbours(names, owner)
        # Only grams that recur can be part of longer ones that do.
        kept = np.full(len(names), -1, np.int64)
        for places in (first, again):
            kept[places] = names[places]
        names = kept
        lags = again - first
        seeds = np.flatnonzero((lags >= period) & (lags < 2 * period))
        seeds = seeds[np.argsort(first[seeds])]
        furthest: dict[int, int] = {}
        for start, lag in zip(first[seeds].tolist(), lags[seeds].tolist()):
            if start >= furthest.get(lag, 0):
                furthest[lag] = end = _match_end(words, start, lag)
                length = end + lag - start
                if length >= max(min_words, min_repeats * lag):
                    found.append((start, length, lag))
        if not len(first):
            break
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``row``, all columns of ``docs``, with the periodic runs of its ``text``.

    Words are parted by ASCII white space and numbered from 0. ``runs`` lists
    ``start``, ``length`` and smallest ``period``, in words, of every run of at
    least ``min_words`` words and ``min_repeats`` periods that cannot be made
    longer, by start and then period. ``collapsed`` is the text without the
    words that any run repeats, joined by single spaces, and ``n_words`` counts
    the words before that. Null, empty and blank texts have no words, no runs and
    an empty ``collapsed``. Repeated rows are handled one by one.
    """

    def search(texts: list[str | None]) -> Iterator[tuple[int, list[dict], str]]:
        split = [t.encode().split() if t else [] for t in texts]
        numbers: dict[bytes, int] = {}
        coded = [numbers.setdefault(w, len(numbers)) for words in split for w in words]
        sizes = np.array([len(words) for words in split], np.int64)
        begins = np.cumsum(sizes + 1) - sizes - 1
        ends = begins + sizes
        words = np.empty(len(coded) + len(split), np.int64)
        inside = np.ones(len(words), bool)
        inside[ends] = False
        words[inside], words[ends] = coded, len(numbers) + np.arange(len(split))
        owner = np.repeat(np.arange(len(split)), sizes + 1)
        runs: list[list[dict]] = [[] for _ in split]
        kept = inside
        for start, length, period in find_runs(words, owner, min_words, min_repeats):
            k = owner[start]
            runs[k].append({"start": start - int(begins[k]), "length": length, "period": period})
            kept[start + period : start + length] = False
        for k, own in enumerate(split):
            left = own if not runs[k] else [own[i] for i in np.flatnonzero(kept[begins[k] : ends[k]]).tolist()]
            yield len(own), runs[k], b" ".join(left).decode()

    shape = row_shape(docs, _RUNS)
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1 << 20):
            counts, runs, collapsed = zip(*search(b["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [b["row"], pa.array(counts, pa.int64()), pa.array(runs, run_type), pa.array(collapsed, pa.string())],
                ["row", "n_words", "runs", "collapsed"])

    return docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text")).mapInArrow(run, shape)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its ``doc_id``, the number of runs, the run repeated
    most often (ties: the earliest, then the shortest period) and digests of all
    runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text"))
    # Quotients of such small whole numbers differ as doubles wherever they do.
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("by"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select("row.doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
