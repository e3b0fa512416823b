"""SentencePiece encoding by Viterbi search over a trie of words, and decoding.

The vocabulary was made for merging pieces by score. So the search takes a step
only if merging would leave the new piece and the one before it apart, and of
all ways to cut a word only the one that merging ends with is left.

No piece of such a vocabulary crosses from a word into the space after it, so a
text can be encoded word by word. The distinct words of a batch, each marked
with the space before it, are sorted; that order is a depth-first walk of their
trie. Best scores up to a shared prefix are kept from one word to the next, and
only the rest of each word is searched.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.llm.common import read_table, slices

VOCABULARY = "piece_bpe_32k.model"
_MARK = "▁"
_WORD = re.compile(f"{_MARK}+[^{_MARK}]*")
# An unknown character scores this much below the worst piece.
_UNKNOWN_PENALTY = 10.0
_REMEMBERED_WORDS = 300_000


class Neighbours(dict):
    """Remembers of two pieces, by id, whether merging their characters gives back
    these two. The best-scoring neighbours merge first, the leftmost of equals."""

    def __init__(self, pieces: dict[str, tuple[float, int]]) -> None:
        self.pieces, self.names = pieces, {i: piece for piece, (_, i) in pieces.items()}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= 4 * _REMEMBERED_WORDS:
            self.clear()
        left, right = self.names[pair[0]], self.names[pair[1]]
        parts, none = list(left + right), (-math.inf, -1)
        while len(parts) > 1:
            scores = [self.pieces.get(a + b, none)[0] for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == none[0]:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        self[pair] = apart = parts == [left, right]
        return apart


class PieceModel:
    """Pieces and scores of a vocabulary file, with the encodings found so far."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): (model.get_score(i), i) for i in plain}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.unknown_id = model.unk_id()
        # Every ending of a piece; a search leftwards stops where none matches.
        self.endings = {piece[i:]: None for piece in self.pieces for i in range(len(piece))} | self.pieces
        self.unknown_score = min(s for s, _ in self.pieces.values()) - _UNKNOWN_PENALTY
        self.surface = [b""] * len(ids)
        for piece, (_, i) in self.pieces.items():
            self.surface[i] = piece.replace(_MARK, " ").encode()
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        self.surface[self.unknown_id] = "⁇".encode()
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.apart = Neighbours(self.pieces)

    def _unknown(self, char: str) -> list[int]:
        """Ids of a character without a piece: its bytes, if the vocabulary has them."""
        return [self.bytes.get(b, self.unknown_id) for b in char.encode()] if self.bytes else [self.unknown_id]

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """The pieces of each distinct word, in sorted order."""
        get, apart = self.endings.get, self.apart
        score, back, before = [0.0], [(0, -1)], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del score[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # Where no piece ends, a character is unknown.
                best, step = score[end - 1] + self.unknown_score, (end - 1, -1)
                for begin in range(end - 1, -1, -1):
                    found = get(word[begin:end], 0)
                    if found:
                        last = back[begin][1]
                        if last < 0 or apart[last, found[1]]:
                            # Merging ends one way only, so no other piece can end here.
                            best, step = score[begin] + found[0], (begin, found[1])
                            break
                    elif found == 0:
                        break
                score.append(best)
                back.append(step)
            ids, end = [], len(word)
            while end:
                begin, i = back[end]
                if i >= 0:
                    ids.append(i)
                else:
                    ids += reversed(self._unknown(word[begin]))
                end = begin
            ids.reverse()
            before = word
            yield word, ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        split = [_WORD.findall((_MARK + t).replace(" ", _MARK)) if t else [] for t in texts]
        if len(self.words) > _REMEMBERED_WORDS:
            # Words in use move on from the older half; the rest are forgotten.
            self.older, self.words = self.words, {}
        coded = [list(map(self.words.get, words)) for words in split]
        missing = [[i for i, ids in enumerate(c) if ids is None] for c in coded]
        new = {words[i] for words, places in zip(split, missing) for i in places}
        for word in new & self.older.keys():
            self.words[word] = self.older[word]
        for word, ids in self.encode_words(new.difference(self.older)):
            self.words[word] = array("i", ids).tobytes()
        for words, ids, places in zip(split, coded, missing):
            for i in places:
                ids[i] = self.words[words[i]]
        return [np.frombuffer(b"".join(ids), np.int32) for ids in coded]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        return b"".join([self.surface[i] for i in ids.tolist()])[1:].decode(errors="replace")


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def _path(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of every text. Null and empty
    texts have no ids. ``vocabulary`` is a SentencePiece model file, by default
    the one in ``$TOKENIZER_DIR``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(_path(vocabulary))
        for b in slices(batches, "text", 1 << 22):
            ids = model.encode(b["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids``. White-space marks in an
    original text come back as spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(_path(vocabulary))
        for b in batches:
            texts = [model.decode(i.values.to_numpy()) if i.is_valid else None for i in b["ids"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and the SHA-256 of the text they decode to."""
    encoded = encode_pieces(read_table(spark, folder, "documents"))
    return decode_pieces(encoded).select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
