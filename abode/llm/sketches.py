"""Document fingerprints that keep every shingle hash below a fixed threshold.

The threshold is a share of the hash range and the same for all texts, so a
sketch grows with its text. The sketch of a union is the union of sketches, and
the share of a short text contained in a long one can be read off directly.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

SHINGLE_WORDS = 5
SHARE = 0.25
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashes of a text's word shingles, in order. A-Z is
    lower-cased; a text with fewer words is one shingle, one without has none."""
    w = np.array([xxhash.xxh3_64_intdigest(x) for x in (text or "").encode().lower().split()], np.uint64)
    n = min(words, len(w))
    if not n:
        return w
    total = np.full(len(w) - n + 1, n, np.uint64)
    for i in range(n):
        total = (total ^ (total >> np.uint64(32))) * _STEP + w[i : len(w) - n + 1 + i]
    total = (total ^ (total >> np.uint64(32))) * _STEP
    return np.unique(total ^ (total >> np.uint64(29)))


def fingerprint(text: str | None, share: float = SHARE) -> str:
    """The base64 text of a sketch: a checksum of all shingles, which tells
    very short texts apart, and then the shingle hashes below the threshold."""
    hashes = shingle_hashes(text)
    checksum = np.bitwise_xor.reduce(hashes, initial=np.uint64(0))
    kept = hashes[hashes < np.uint64(int(share * 2**64) - 1)]
    return base64.b64encode(np.append(checksum, kept).astype("<u8").tobytes()).decode()


def _sketch(text: str) -> tuple[int, np.ndarray]:
    values = np.frombuffer(base64.b64decode(text), "<u8")
    return int(values[0]), values[1:]


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def resemblance(one: str, other: str) -> float:
    """Estimated share of common shingles among all shingles of two texts."""
    (check_a, a), (check_b, b) = _sketch(one), _sketch(other)
    if check_a == check_b:
        return 1.0
    both = _shared(a, b)
    return both / max(1, len(a) + len(b) - both)


def containment(part: str, whole: str) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    (check_a, a), (check_b, b) = _sketch(part), _sketch(whole)
    return 1.0 if check_a == check_b else _shared(a, b) / max(1, len(a))


def merged(one: str, other: str) -> str:
    """The sketch of both texts' shingles together. Its checksum is that of the
    kept hashes, so only merged sketches compare equal by it."""
    both = np.union1d(_sketch(one)[1], _sketch(other)[1])
    return base64.b64encode(np.append(np.bitwise_xor.reduce(both, initial=np.uint64(0)), both).astype("<u8").tobytes()).decode()


def add_fingerprints(docs: DataFrame, columns: dict[str, str], alike: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with the fingerprints of text columns; ``columns`` maps each to
    the name of its fingerprint. ``alike`` names further columns for the
    ``resemblance`` of two of these fingerprints. A null text is like an empty
    one. The text columns themselves are dropped."""
    rest, alike = [c for c in docs.columns if c not in columns], alike or {}
    shape = docs.select(*rest, *[F.lit("").alias(c) for c in columns.values()], *[F.lit(0.0).alias(c) for c in alike]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                b = batch.slice(at, 1000)
                made = {name: [fingerprint(t.as_py()) for t in b[c]] for c, name in columns.items()}
                near = [pa.array(map(resemblance, made[x], made[y]), pa.float64()) for x, y in alike.values()]
                yield pa.RecordBatch.from_arrays([*(b[c] for c in rest), *(pa.array(m, pa.string()) for m in made.values()), *near], names=shape.names)

    return docs.mapInArrow(run, shape)
