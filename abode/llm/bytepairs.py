"""Byte-level BPE encoding in linear time, and decoding.

A trie of the vocabulary finds the longest token that starts at a byte. Such
tokens are laid end to end. Two may stand side by side only if merging their
bytes leaves them apart; where no token fits, the last one gives way to a
shorter one. Only one row of such tokens exists, the one that merging byte pairs
by rank ends with.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.llm.common import read_table, slices

VOCABULARY = "byte_bpe_50k.tiktoken"
# Contractions, then runs of letters, digits or signs with the space before
# them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces up to this long are remembered, and so many of them.
_SHORT, _REMEMBERED_PIECES = 64, 400_000


def tokens_of(ranks: dict[bytes, int]) -> list[bytes | None]:
    """The bytes of each token id."""
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class PieceCodec(dict):
    """Maps pieces of text to their token ids, as little-endian unsigned 32-bit
    integers. Short pieces are remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.tokens = ranks, tokens_of(ranks)
        self.finder = ahocorasick.Automaton()
        # For every beginning of a token, the longest token it starts with.
        self.heads: dict[str, int] = {}
        for token in ranks:
            text, head = token.decode("latin-1"), -1
            self.finder.add_word(text, True)
            for n in range(1, len(text) + 1):
                head = ranks.get(token[:n], head)
                self.heads[text[:n]] = head
        self.reach = max(map(len, ranks))
        self.shorter = {rank: self.heads.get(token[:-1].decode("latin-1"), -1) for token, rank in ranks.items()}
        self.apart = Neighbours(self)
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            data = piece.encode()
            # A piece that is a token needs no merges.
            ids = [self.ranks[data]] if data in self.ranks else self.backtrack(data)
            packed = np.array(ids, "<u4").tobytes()
        if len(piece) <= _SHORT:
            if len(self) >= _REMEMBERED_PIECES:
                # Pieces in use move on from the older half; the rest are forgotten.
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def backtrack(self, data: bytes) -> list[int]:
        """The token ids of a piece that is not itself a token."""
        text, length, tokens, shorter, apart = data.decode("latin-1"), len(data), self.tokens, self.shorter, self.apart
        # The longest token yet to be tried at each byte reached; -1 where none is
        # left. That holds for good, so each token is tried once at each place.
        best: dict[int, int] = {}
        ids, at, last = [], 0, -1
        while at < length:
            token = best.get(at)
            if token is None:
                ahead = text[at : at + self.reach]
                token = self.heads.get(ahead[: self.finder.longest_prefix(ahead)], -1)
            while token >= 0:
                end = at + len(tokens[token])
                if best.get(end, 0) >= 0 and (last < 0 or apart[last, token]):
                    break
                token = shorter[token]
            best[at] = token
            if token >= 0:
                ids.append(token)
                at, last = end, token
            elif ids:
                at -= len(tokens[ids.pop()])
                last = ids[-1] if ids else -1
            else:
                raise ValueError("the vocabulary lacks single bytes")
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Merge neighbours by rank until none can be, the leftmost of equals first."""
        parts, none = [data[i : i + 1] for i in range(len(data))], float("inf")
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            first = min(ranked)
            if first == none:
                break
            i = ranked.index(first)
            parts[i : i + 2] = [self.tokens[first]]
        return [self.ranks[p] for p in parts]


class Neighbours(dict):
    """Remembers of two tokens whether merging their bytes gives back these two."""

    def __init__(self, codec: PieceCodec) -> None:
        self.codec = codec

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= 4 * _REMEMBERED_PIECES:
            self.clear()
        left, right = pair
        self[pair] = apart = self.codec.merge(self.codec.tokens[left] + self.codec.tokens[right]) == [left, right]
        return apart


class Splitter:
    """Cuts texts by ``PATTERN``, with letters and digits as the vocabulary's own
    library knows them. The ``regex`` module follows a later Unicode version."""

    def __init__(self) -> None:
        every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
        exact, self.disputed = PATTERN, set()
        for name in (r"\p{L}", r"\p{N}"):
            found = tiktoken.Encoding("class", pat_str=name + "+", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
            known = found.decode(found.encode_ordinary(every))
            self.disputed |= set(known) ^ set(regex.findall(name, every))
            # Runs of neighbouring code points, written as ranges.
            points = np.array([ord(c) for c in known])
            cuts = np.flatnonzero(np.diff(points) > 1)
            ranges = zip(points[np.append(0, cuts + 1)], points[np.append(cuts, -1)])
            exact = exact.replace(name, "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in ranges).join("[]"))
        self.plain, self.exact = regex.compile(PATTERN), regex.compile(exact, regex.V1)
        # The built-in module is faster, and enough for ASCII texts.
        ascii_only = PATTERN.replace(r"[^\s\p{L}\p{N}]", r"[^\t-\r A-Za-z0-9]").replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]")
        self.ascii = re.compile(ascii_only.replace(r"\s", r"[\t-\r ]").replace(r"\S", r"[^\t-\r ]"))

    def __call__(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii.findall(text)
        return (self.plain if self.disputed.isdisjoint(text) else self.exact).findall(text)


@lru_cache(maxsize=1)
def _splitter() -> Splitter:
    return Splitter()


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: lines of a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    return PieceCodec(read_ranks(path))


@lru_cache(maxsize=1)
def _tokens(path: str) -> list[bytes | None]:
    return tokens_of(read_ranks(path))


def _path(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_bytes(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` for every row of ``docs``: the token ids of its
    whole text, packed as little-endian unsigned 32-bit integers (read them with
    ``numpy.frombuffer(ids, "<u4")``).

    Null and empty texts have no ids; null doc_ids and repeated rows are kept as
    they are. Names of special tokens are ordinary text. ``vocabulary`` is a
    rank file, by default the one in ``$TOKENIZER_DIR``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = _splitter(), codec(_path(vocabulary))
        for b in slices(batches, "text", 1 << 20):
            ids = [b"".join(map(known.__getitem__, split(t))) if t else b"" for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


def decode_bytes(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for. Null
    ids stay null; an id that the vocabulary lacks is an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(_path(vocabulary)).__getitem__
        for b in slices(batches, "ids", 1 << 20):
            texts = [None if i is None else b"".join(map(tokens, np.frombuffer(i, "<u4").tolist())) for i in b["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["ids"], pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of the
    bytes they decode to."""
    coded = decode_bytes(encode_bytes(read_table(spark, folder, "documents")))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
