"""Pack tokenised documents into training sequences of even cost.

Attention over a piece of n tokens costs a linear and a quadratic part. Pieces
are taken from the longest down, and each goes to the sequence of lowest cost
that still has room for it. A piece is cut only where no sequence can take it
whole, so sequences come out full. What is left at the end of a partition fills
sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.llm.common import crc32_ids, read_table, slices

SEQUENCE = 1024
END_ID = 0
# Cost of a token, and of a pair of tokens that attend to each other.
TOKEN_COST, PAIR_COST = 1.0, 1 / 512
# Sequences that are filled side by side.
BLOCK = 128
VOCABULARY = "byte_bpe_50k.tiktoken"
# Contractions, then runs of letters, digits or signs with the space before
# them, then white space.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Looking ahead after white space takes a step back for each character, and
# tiktoken fails above a million of them. Runs this long are encoded apart.
# Unlike Python, the pattern does not count \x1c to \x1f as white space.
_LONG_BLANK = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")


@lru_cache(maxsize=4)
def tokenizer(path: str, pattern: str = _PATTERN) -> tiktoken.Encoding:
    """The byte-level BPE encoding of a rank file. Special tokens' names in a
    text are ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, path: str) -> list[int]:
    """The token ids of a text of any length, by the rank file ``path``."""
    encoding, ids, start = tokenizer(path), [], 0
    for run in _LONG_BLANK.finditer(text) if len(text) >= 100_000 else ():
        # The last blank before other text goes with that text.
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[start : run.start()])
        ids += tokenizer(path, r"\s+").encode_ordinary(text[run.start() : end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])


def cost(tokens):
    """Estimated training cost of one piece."""
    return TOKEN_COST * tokens + PAIR_COST * tokens * tokens


def assign(lengths: list[int], rooms: list[int]) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int]]]:
    """Deal pieces out to sequences with ``rooms`` tokens each.

    Returns ``(piece, start, length, sequence)`` for every part placed and
    ``(piece, start)`` for what found no room. As long as pieces are left, no
    room is.
    """
    room, spent = np.array(rooms, np.int64), np.zeros(len(rooms))
    placed, over = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, left = 0, lengths[i]
        while left:
            fits = room >= left
            if not fits.any():
                fits = room > 0
                if not fits.any():
                    over.append((i, start))
                    break
            k = int(np.where(fits, spent, np.inf).argmin())
            n = min(left, int(room[k]))
            placed.append((i, start, n, k))
            room[k] -= n
            spent[k] += cost(n)
            start, left = start + n, left - n
    return placed, over


class Packer:
    """Packs a stream of documents. Holds one block of sequences at a time."""

    def __init__(self, size: int, first_sequence: int) -> None:
        self.size, self.next, self.waiting, self.tokens = size, first_sequence, [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield doc_id, start, ids[start : start + self.size], len(ids), self.next, 0
            self.next += 1
        if whole < len(ids):
            self.waiting.append((doc_id, whole, ids[whole:], len(ids)))
            self.tokens += len(ids) - whole
        if self.tokens >= (BLOCK + 1) * self.size:
            yield from self._fill([self.size] * BLOCK)

    def finish(self) -> Iterator[tuple]:
        full, rest = divmod(self.tokens, self.size)
        powers = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
        yield from self._fill([self.size] * full + powers)

    def _fill(self, rooms: list[int]) -> Iterator[tuple]:
        placed, over = assign([len(w[2]) for w in self.waiting], rooms)
        offsets = [0] * len(rooms)
        for i, start, n, k in placed:
            doc_id, before, ids, total = self.waiting[i]
            yield doc_id, before + start, ids[start : start + n], total, self.next + k, offsets[k]
            offsets[k] += n
        self.waiting = [(w[0], w[1] + start, w[2][start:], w[3]) for w, start in ((self.waiting[i], start) for i, start in over)]
        self.tokens, self.next = sum(len(w[2]) for w in self.waiting), self.next + len(rooms)


def pack_documents(docs: DataFrame, size: int = SEQUENCE, vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``size`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` in the document's ids,
    ``length``, ``ids_crc32`` of its ids, ``doc_tokens`` of the whole document
    with its end id, ``sequence_id``, ``offset`` in that sequence, and, unless
    ``with_ids`` is off, the ``ids``. A null or empty text is just an end id.
    ``vocabulary`` is a rank file, by default the one in ``$TOKENIZER_DIR``.

    Each partition is packed on its own, without a shuffle, and a rerun of a
    task packs alike as long as its input comes in the same order; read the
    documents from files for that.
    """
    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    names = [f.split()[0] for f in fields.split(", ")] + ["ids"] * with_ids
    types = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids

    def batch(pieces: list[tuple]) -> pa.RecordBatch:
        rows = [(d, s, len(i), crc32_ids(i), n, q, o) + ((i.astype(np.int32),) if with_ids else ()) for d, s, i, n, q, o in pieces]
        columns = list(zip(*rows)) or [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        packer, pieces = Packer(size, TaskContext.get().partitionId() << 32), []
        for b in slices(batches, "text", 1 << 20):
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()):
                ids = np.array([*encode(text or "", path), END_ID], np.uint32)
                pieces += packer.add(doc_id, ids)
            yield batch(pieces)
            pieces = []
        yield batch(list(packer.finish()))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, fields + ", ids array<int>" * with_ids)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of ``documents`` lies in the packed sequences."""
    return pack_documents(read_table(spark, folder, "documents"), with_ids=False)
