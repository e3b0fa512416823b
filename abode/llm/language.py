"""Language identification with a bidirectional recurrent network over bytes.

The network reads UTF-8 bytes in both directions, labels every position with a
language, and a document's probabilities are the mean over its positions. It is
trained in numpy by backpropagation through time on a bounded sample of the
labelled documents; every document is then read whole, in segments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from abode.llm import recurrent
from abode.llm.common import held_out, read_table, row_shape, slices

UNKNOWN = "und"
STATE = 12
SEGMENT = 128
# The training sample: documents a language, each read whole.
SAMPLE_DOCS = 400
# So many times the documents wanted are expected to pass the cut by hash.
_SPARE = 4
STEPS = 300
# A text is rejected when no language reaches this mean probability.
MIN_SCORE = 0.35
_PAD = 256
_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """Trained weights. ``table`` has the gate values of the 256 bytes and padding."""

    languages: list[str]
    table: np.ndarray
    weights: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def segments(text: bytes, length: int = SEGMENT) -> np.ndarray:
    """The bytes of a text in rows of ``length``, the last one padded."""
    rows = np.full((-(-len(text) // length), length), _PAD, np.int16)
    rows.ravel()[: len(text)] = np.frombuffer(text, np.uint8)
    return rows


def train(texts: list[str], languages: list[str], steps: int = STEPS, seed: int = 7) -> LanguageModel:
    """Fit the network to labelled texts. Every language weighs alike, and so
    does every text of one, whatever its length."""
    rng, names, length, batch = np.random.default_rng(seed), sorted(set(languages)), 48, 96
    rows = [segments(text.encode(), length) for text in texts]
    sizes, label = np.array([len(r) for r in rows], np.int64), np.array([names.index(x) for x in languages], np.int64)
    data, begins = np.concatenate([np.zeros((0, length), np.int16), *rows]), np.cumsum(sizes) - sizes
    by_label = [x for x in (np.flatnonzero((label == k) & (sizes > 0)) for k in range(len(names))) if len(x)]
    p = {
        "table": rng.normal(0, 0.3, (2, 257, 3 * STATE)).astype(np.float32),
        "weights": rng.normal(0, 0.3, (2, STATE, 3 * STATE)).astype(np.float32),
        "out": rng.normal(0, 0.3, (2, STATE, len(names))).astype(np.float32),
        "bias": np.zeros(len(names), np.float32),
    }
    p["table"][:, _PAD] = recurrent.padding(STATE)
    adam = recurrent.Adam(p, 0.02)
    for step in range(steps if by_label else 0):
        adam.rate = 0.02 * (1 - 0.9 * step / steps)
        pick = np.concatenate([rng.choice(x, batch // len(by_label) + 1) for x in by_label])
        ids = data[begins[pick] + (rng.random(len(pick)) * sizes[pick]).astype(np.int64)].T
        both = np.stack([ids, ids[::-1]], axis=1)
        gates = np.stack([p["table"][0][both[:, 0]], p["table"][1][both[:, 1]]], axis=1)
        states, kept = recurrent.forward(gates, p["weights"])
        logits = states[:, 0] @ p["out"][0] + states[::-1, 1] @ p["out"][1] + p["bias"]
        prob = np.exp(logits - logits.max(axis=2, keepdims=True))
        prob /= prob.sum(axis=2, keepdims=True)
        real = ids != _PAD
        d = prob
        d[:, np.arange(len(pick)), label[pick]] -= 1
        d *= real[:, :, None] / np.float32(real.sum())
        grads = np.stack([d @ p["out"][0].T, (d @ p["out"][1].T)[::-1]], axis=1)
        by_gates, by_weights = recurrent.backward(grads, p["weights"], kept)
        by_table = np.zeros_like(p["table"])
        for k in (0, 1):
            hot = np.zeros((257, both[:, k].size), np.float32)
            hot[both[:, k].ravel(), np.arange(both[:, k].size)] = 1
            by_table[k] = hot @ by_gates[:, k].reshape(-1, 3 * STATE)
        by_table[:, _PAD] = 0
        adam.step({
            "table": by_table, "weights": by_weights, "bias": d.sum(axis=(0, 1)),
            "out": np.stack([np.tensordot(states[:, 0], d, ((0, 1), (0, 1))), np.tensordot(states[::-1, 1], d, ((0, 1), (0, 1)))]),
        })
    return LanguageModel(names, p["table"], p["weights"], p["out"], p["bias"])


def probabilities(model: LanguageModel, texts: list[bytes], block: int = 1024) -> np.ndarray:
    """For each text, the mean over its positions of the language probabilities."""
    parts = [segments(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    rows = np.concatenate([np.zeros((0, SEGMENT), np.int16), *parts])
    total = np.zeros((len(texts), len(model.languages)))
    forward, backward = (np.ascontiguousarray(x.T) for x in model.out)
    for a in range(0, len(rows), block):
        ids = np.ascontiguousarray(rows[a : a + block].T, np.intp)
        # Languages come before sequences, which keeps the sums over them fast.
        logits = np.zeros((SEGMENT, len(model.languages), ids.shape[1]), np.float32)
        for t, h in recurrent.run(model.table, ids, model.weights):
            logits[t] += forward @ h[0].T
            logits[-1 - t] += backward @ h[1].T
        logits += model.bias[:, None]
        np.exp(logits, out=logits)
        logits *= ((ids != _PAD) / logits.sum(axis=1))[:, None]
        np.add.at(total, owner[a : a + block], logits.sum(axis=0).T)
    return total / np.maximum(1, [[len(t)] for t in texts])


def picks(docs: DataFrame, label: Column, size: int) -> DataFrame:
    """``doc_id`` and ``label`` of ``size`` documents a label, those whose ids
    have the smallest hashes.

    Every task first drops rows whose hash is too large to be among them, by the
    share of its label's rows that is wanted, so no task ranks a whole label.
    """
    rows = docs.select("doc_id", label.alias("label"), F.xxhash64("doc_id").alias("hash")).where("doc_id is not null and label is not null")
    # One row a label; each label is a class of the model.
    share = rows.groupBy("label").agg((F.lit(_SPARE * size) / F.count("*")).alias("share"))
    near = rows.join(F.broadcast(share), "label").where(F.col("hash") / 2.0**64 + 0.5 <= F.col("share"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("hash", "doc_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= size).select("doc_id", "label")


def sample(docs: DataFrame, picked: DataFrame) -> tuple[list[str], list]:
    """Whole texts and labels of the documents that ``picks`` found. Only their
    ids travel to the texts, so no other text is moved."""
    texts = docs.select("doc_id", "text").where("text is not null")
    got = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").collect()
    got.sort(key=lambda r: (r.doc_id, r.text))
    return [r.text for r in got], [r.label for r in got]


def languages_of(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``row``, all columns of ``docs``, with ``lang_pred`` and ``score``.

    A null text, or one without a letter, gets ``und`` and score 0; so does
    every text if the model knows no language. Ties go to the first language
    by name. Any length is read whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1 << 20):
            texts = [t if t and model.languages and _LETTER.search(t) else "" for t in b["text"].to_pylist()]
            found = probabilities(model, [t.encode() for t in texts]) if model.languages else np.zeros((len(texts), 1))
            names = [model.languages[k] if t else UNKNOWN for t, k in zip(texts, found.argmax(axis=1))]
            yield pa.RecordBatch.from_arrays([b["row"], pa.array(names, pa.string()), pa.array(np.clip(found.max(axis=1), 0, 1))], ["row", "lang_pred", "score"])

    return docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text")).mapInArrow(run, row_shape(docs, "lang_pred string, score double"))


def fit(docs: DataFrame) -> LanguageModel:
    """Train on documents that are not held out and whose ``lang`` is known."""
    return train(*sample(docs, picks(docs.where(~held_out()), F.col("lang"), SAMPLE_DOCS)))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every text in ``documents``."""
    docs = read_table(spark, folder, "documents")
    found = languages_of(docs.select("doc_id", "text"), fit(docs))
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_unidentified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Keep documents whose language is recognised with at least ``min_score``.

    If no document to learn from has a ``lang``, no language can be recognised;
    then only null texts and texts without a letter are dropped.
    """
    model = fit(docs)
    if not model.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = languages_of(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("row.*")
