"""Toxicity scores from a bidirectional recurrent network with attention.

Each word enters as the sum of a word vector and the mean of its character
trigram vectors, so a misspelt or unseen word still resembles known ones. The
network reads windows of words in both directions, attention pools each
window's states, and a document scores as its most toxic window. Windows
overlap by half and cover the whole text. The network is trained in numpy on a
bounded sample of the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.llm import recurrent
from abode.llm.common import held_out, read_table, slices
from abode.llm.language import picks, sample

STATE = 8
WIDTH = 12
WINDOW = 32
STRIDE = 16
WORD_ROWS = 1 << 16
# Rarer words in the sample get no vector of their own, only their trigrams'.
MIN_TEXTS = 5
TRIGRAM_ROWS = 1 << 12
# The training sample: documents a label. Each is read whole, since a single
# insult anywhere makes a long text toxic.
SAMPLE_DOCS = 3_000
STEPS = 400
# Words lean this much to a label by chance alone, in standard deviations.
CHANCE = 3.0
# Word and trigram vectors learn this much slower than the network. At full
# speed they memorise the texts of a small sample.
VECTOR_RATE = 0.2

# ASCII letters in lower case, and digits; other ASCII characters part words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


@dataclass
class ToxicityModel:
    """Trained arrays by name."""

    params: dict[str, np.ndarray]


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Word numbers of all texts in a row, the words in each text, and the
    distinct words."""
    joined = pa.array([(t or "").encode().translate(_WORD_BYTES).decode() for t in texts], pa.string())
    split = pc.ascii_split_whitespace(joined)
    flat = pc.drop_null(pc.list_flatten(split))
    flat = flat.filter(pc.not_equal(flat, ""))
    counts = np.array([len(x) for x in _nonempty(split)], np.int64)
    coded = flat.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), counts, [w.encode() for w in coded.dictionary.to_pylist()]


def _nonempty(split: pa.Array) -> list[np.ndarray]:
    values = pc.not_equal(split.values, "").to_numpy(zero_copy_only=False)
    offsets = split.offsets.to_numpy()
    return [np.flatnonzero(values[a:b]) for a, b in zip(offsets, offsets[1:])]


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For distinct words: the row of each word's vector, the rows of all their
    character trigrams, and where each word's trigrams begin."""
    marked = [b"<" + w + b">" for w in words]
    data = np.frombuffer(b"".join(marked) + b"\0\0", np.uint8).astype(np.uint64)
    sizes = np.array([len(m) for m in marked], np.int64)
    ends = np.cumsum(sizes)
    grams = (data[:-2] * np.uint64(961) + data[1:-1] * np.uint64(31) + data[2:]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    inside = np.ones(len(grams), bool)
    inside[ends - 1] = inside[ends - 2] = False
    place = np.arange(len(data) - 2, dtype=np.uint64) - np.repeat(ends - sizes, sizes).astype(np.uint64)
    mixed = (data[:-2] + np.uint64(1)) * (place * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    word = np.add.reduceat(mixed, ends - sizes) if len(words) else np.zeros(0, np.uint64)
    word = (word ^ (word >> np.uint64(33))) % np.uint64(WORD_ROWS)
    begins = np.cumsum(sizes - 2) - (sizes - 2)
    return word.astype(np.int64), (grams[inside] % np.uint64(TRIGRAM_ROWS)).astype(np.int64), begins


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows over texts with so many words: positions of
    their words, -1 for padding, and the text each belongs to. A text without
    words has one empty window."""
    n = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(counts)), n)
    begin = np.cumsum(counts) - counts
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < counts[owner][:, None], at + begin[owner][:, None], -1), owner


def _vectors(p: dict[str, np.ndarray], word: np.ndarray, grams: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(np.append(begins, len(grams)))[:, None].astype(np.float32)
    if not len(word):
        return np.zeros((0, WIDTH), np.float32), sizes
    return p["word"][word] + np.add.reduceat(p["trigram"][grams], begins) / sizes, sizes


def _gates(p: dict[str, np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """Gate values of each distinct word, and of padding as the last row."""
    gates = vectors @ p["input"] + p["gate_bias"][:, None]
    return np.concatenate([gates, np.broadcast_to(recurrent.padding(STATE), (2, 1, 3 * STATE))], axis=1)


def evidence(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How surely each word leans to one label: the signed root of the
    log-likelihood ratio, 0 for a word as common under both.

    ``seen`` (2, words) counts the texts with each word under either label,
    ``texts`` all texts under either. Word vectors start from it, so a few dozen
    toxic texts are enough to learn from.
    """
    expected = seen.sum(axis=0) * (texts / max(texts.sum(), 1))[:, None]
    ratio = np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    root = np.sqrt(np.maximum(2 * (seen * ratio).sum(axis=0), 0))
    return (np.sign(seen[1] - expected[1]) * np.maximum(root - CHANCE, 0)).astype(np.float32)


def train(texts: list[str], toxic: list[int], steps: int = STEPS, seed: int = 11) -> ToxicityModel:
    """Fit the network to labelled texts. A text's loss flows through its most
    toxic window only, since one insult makes a long text toxic."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape, s=0.3: rng.normal(0, s, shape).astype(np.float32)
    p = {
        "word": normal(WORD_ROWS, WIDTH, s=0.05), "trigram": normal(TRIGRAM_ROWS, WIDTH, s=0.1), "input": normal(2, WIDTH, 3 * STATE),
        "gate_bias": np.zeros((2, 3 * STATE), np.float32), "weights": normal(2, STATE, 3 * STATE),
        "attend": normal(2 * STATE), "out": normal(2 * STATE), "bias": np.full(1, -1.0, np.float32),
    }
    # The first unit of each direction reads the evidence. At first it raises both
    # attention and score, so that a text's most toxic window holds its insult.
    p["input"][:, 0] = 0
    p["input"][:, 0, 2 * STATE] = 1
    p["attend"][::STATE] = p["out"][::STATE] = 2
    labels = np.array(toxic, np.int64)
    by_label = [x for x in (np.flatnonzero(labels == k) for k in (0, 1)) if len(x)]
    seen = np.zeros((2, WORD_ROWS), np.int64)
    for text, label in zip(texts, labels):
        seen[label, np.unique(features(words_of([text])[2])[0])] += 1
    known = (seen.sum(axis=0) >= MIN_TEXTS)[:, None].astype(np.float32)
    p["word"][:, 0] += evidence(seen, np.bincount(labels, minlength=2))
    p["word"] *= known
    vectors, network = ("word", "trigram"), [k for k in p if k not in ("word", "trigram")]
    slow, fast = recurrent.Adam({k: p[k] for k in vectors}, 0), recurrent.Adam({k: p[k] for k in network}, 0)
    for step in range(steps if len(by_label) == 2 else 0):
        fast.rate = 0.01 * (1 - 0.9 * step / steps)
        slow.rate = fast.rate * VECTOR_RATE
        pick = np.concatenate([rng.choice(x, 12) for x in by_label])
        ids, counts, words = words_of([texts[i] for i in pick])
        rows, owner = windows_of(counts)
        coded = np.where(rows >= 0, np.append(ids, 0)[rows], len(words))
        scores = _score(p, words, coded)
        best = np.array([np.flatnonzero(owner == k)[scores[owner == k].argmax()] for k in range(len(pick))])
        grads = _gradients(p, words, coded[best], labels[pick])
        grads["word"] *= known
        slow.step({k: grads[k] for k in vectors})
        fast.step({k: grads[k] for k in network})
    return ToxicityModel(p)


def _gradients(p: dict[str, np.ndarray], words: list[bytes], coded: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    word, grams, begins = features(words)
    vectors, sizes = _vectors(p, word, grams, begins)
    table, ids = _gates(p, vectors), coded.T
    gates = np.stack([table[0][ids], table[1][ids[::-1]]], axis=1)
    states, kept = recurrent.forward(gates, p["weights"])
    both = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
    weight = np.exp(both @ p["attend"]) * (ids < len(words))
    weight /= np.maximum(weight.sum(axis=0), 1e-9)
    pooled = np.einsum("tn,tnh->nh", weight, both)
    d = ((recurrent.sigmoid(pooled @ p["out"] + p["bias"]) - label) / len(label)).astype(np.float32)
    by_pooled = d[:, None] * p["out"]
    by_weight = weight * np.einsum("tnh,nh->tn", both - pooled, by_pooled)
    by_both = weight[:, :, None] * by_pooled + by_weight[:, :, None] * p["attend"]
    by_gates, by_weights = recurrent.backward(np.stack([by_both[:, :, :STATE], by_both[::-1, :, STATE:]], axis=1), p["weights"], kept)
    by_table = np.zeros((2, len(words) + 1, 3 * STATE), np.float32)
    np.add.at(by_table[0], ids, by_gates[:, 0])
    np.add.at(by_table[1], ids[::-1], by_gates[:, 1])
    by_table = by_table[:, :-1]
    by_vectors = (by_table @ p["input"].transpose(0, 2, 1)).sum(axis=0)
    by_word, by_trigram = np.zeros_like(p["word"]), np.zeros_like(p["trigram"])
    np.add.at(by_word, word, by_vectors)
    np.add.at(by_trigram, grams, np.repeat(by_vectors / sizes, sizes[:, 0].astype(np.int64), axis=0))
    return {
        "word": by_word, "trigram": by_trigram, "input": vectors.T @ by_table, "gate_bias": by_table.sum(axis=1), "weights": by_weights,
        "attend": np.einsum("tn,tnh->h", by_weight, both), "out": d @ pooled, "bias": d.sum(keepdims=True),
    }


def _score(p: dict[str, np.ndarray], words: list[bytes], coded: np.ndarray, block: int = 2048) -> np.ndarray:
    """The toxicity of each window of word numbers."""
    table = _gates(p, _vectors(p, *features(words))[0])
    heads = np.stack([p["attend"].reshape(2, STATE), p["out"].reshape(2, STATE)], axis=2)
    out = []
    for a in range(0, len(coded), block):
        ids = np.ascontiguousarray(coded[a : a + block].T)
        # Attention and output are linear in the states, so only their two values are kept.
        values = np.zeros((*ids.shape, 2), np.float32)
        for t, h in recurrent.run(table, ids, p["weights"]):
            values[t] += h[0] @ heads[0]
            values[-1 - t] += h[1] @ heads[1]
        weight = np.exp(values[:, :, 0]) * (ids < len(words))
        pooled = (weight * values[:, :, 1]).sum(axis=0) / np.maximum(weight.sum(axis=0), 1e-9)
        out.append(recurrent.sigmoid(pooled + p["bias"]))
    return np.concatenate([np.zeros(0, np.float32), *out])


def score_texts(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """The score of each text: that of its most toxic window."""
    ids, counts, words = words_of(texts)
    rows, owner = windows_of(counts)
    scores = np.zeros(len(texts))
    np.maximum.at(scores, owner, _score(model.params, words, np.where(rows >= 0, np.append(ids, 0)[rows], len(words))))
    return scores


def toxicity_of(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row of ``docs``. Null
    texts and texts without words get the score of an empty window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(score_texts(model, b["text"].to_pylist()))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on labelled documents that are not held out. Labels other than 0
    and 1 are left out; if one of the two is missing, the model stays untrained."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    present = docs.select("doc_id").join(known, "doc_id")
    return train(*sample(docs, picks(present, F.col("toxic"), SAMPLE_DOCS)))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every text in ``documents``, learned from ``labels``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = toxicity_of(docs, fit(docs, read_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
