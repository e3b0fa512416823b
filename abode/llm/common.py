"""Helpers shared by the corpus operators."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from abode import session


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that
    later steps neither recompute it nor depend on the executors that made it."""
    return session.materialize(df, label)


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """``row_id`` and ``row_text``, which together name a row by its ``doc_id``
    and text, and then ``columns``. A null id counts as the smallest integer,
    so it can be joined and sorted like any other."""
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return docs.select(row_id.alias("row_id"), F.xxhash64(F.col("text").cast("string")).alias("row_text"), *columns)


def with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The ``columns`` of the struct ``row`` with a new ``text``. Where it
    changed and there is an ``n_chars``, that is set to the new length."""
    new = rows.select("row", text.alias("text"))
    same = F.col("text").eqNullSafe(F.col("row")["text"])
    made = {"text": F.col("text"), "n_chars": None}
    if "n_chars" in columns:
        made["n_chars"] = F.when(same, F.col("row")["n_chars"]).otherwise(F.length("text").cast("long"))
    return new.select(*[(made[c] if c in made else F.col("row")[c]).alias(c) for c in columns])


def row_shape(docs: DataFrame, fields: str) -> T.StructType:
    """The schema of ``row``, a struct of all columns of ``docs``, and more ``fields``."""
    return T.StructType([T.StructField("row", docs.schema), *T.StructType.fromDDL(fields).fields])


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def crc32_ids(ids: np.ndarray) -> int:
    """CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text in ``column`` stays near ``max_bytes``
    a piece. A single longer text forms its own piece."""
    for batch in batches:
        sizes = np.fromiter((len(x) if x else 0 for x in batch[column].to_pylist()), np.int64, batch.num_rows)
        piece = np.cumsum(sizes) // max_bytes
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """From rows sorted by ``keys``, the columns of each run of equal keys as
    numpy arrays. A run may span batches; only one run is held at a time."""
    held: list[dict[str, np.ndarray]] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        change = np.zeros(batch.num_rows, bool)
        for k in keys:
            change[1:] |= cols[k][1:] != cols[k][:-1]
        starts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            key = tuple(cols[k][a] for k in keys)
            if held and key != last:
                yield _joined(held)
                held = []
            held.append({n: c[a:b] for n, c in cols.items()})
            last = key
    if held:
        yield _joined(held)


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return parts[0] if len(parts) == 1 else {n: np.concatenate([p[n] for p in parts]) for n in parts[0]}
