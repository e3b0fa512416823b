"""Byte-level BPE against the tokenizer library."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st

from abode.llm import bytepairs
from abode.llm.packing import tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bytepairs.VOCABULARY)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return tokenizer(PATH, bytepairs.PATTERN)


def ids_of(text: str) -> list[int]:
    codec, split = bytepairs.codec(PATH), bytepairs._splitter()
    return np.frombuffer(b"".join([codec[p] for p in split(text)]), "<u4").tolist()


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(), st.text(" \n\t\x1c\x85　a'.1"), st.text("abehinorst-=", min_size=20)))
def test_ids_equal_the_librarys(text):
    assert ids_of(text) == tokenizer(PATH, bytepairs.PATTERN).encode_ordinary(text)


def test_letters_of_later_unicode_versions(library):
    disputed = sorted(bytepairs._splitter().disputed)
    text = " ".join(a + "b1" + a for a in disputed[:300])
    assert ids_of(text) == library.encode_ordinary(text)


def test_long_pieces_are_merged_in_full(library):
    for text in ("ab" * 20_000, "=" * 9_999 + "x", " " * 5_000 + "\n" * 3_000 + "q", "é" * 7_001):
        assert ids_of(text) == library.encode_ordinary(text)


def test_a_vocabulary_with_few_merges():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"bcd": 259, b"cd": 260}
    codec, library = bytepairs.PieceCodec(ranks), tiktoken.Encoding("few", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    for text in ("abcd", "bcd", "abcabcd", "aabbccdd", "cdcdbcbcabab"):
        assert np.frombuffer(codec[text], "<u4").tolist() == library.encode_ordinary(text)


def test_texts_come_back(spark, library):
    rows = [(1, "Hello world, it's  fine\n\n"), (1, "Hello world, it's  fine\n\n"), (2, None), (None, "naïve <|endoftext|>"), (3, ""), (4, "a b " * 9_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    got = bytepairs.decode_bytes(bytepairs.encode_bytes(docs)).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in got) == sorted((str(i), t or "") for i, t in rows)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(bytes(r.decoded).decode()) for r in got)
    assert bytepairs.decode_bytes(bytepairs.encode_bytes(docs.limit(0))).count() == 0


def test_documents_are_counted_and_digested(spark, odd_root, library):
    got = {r.doc_id: r for r in bytepairs.tokenised_documents(spark, odd_root).collect()}
    docs = spark.read.parquet(f"{odd_root}/documents.parquet").collect()
    assert len(docs) >= len(got)
    for doc in docs:
        text, row = doc.text or "", got[doc.doc_id]
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
