"""Periodic runs against a search of every period at every place."""

import hashlib
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies as st

from abode.llm import runs


def search(words, min_words=6, min_repeats=4):
    n, out = len(words), []
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_repeats * period):
                shorter = (all(words[start + i] == words[start + i + q] for i in range(length - q)) for q in range(1, period))
                if not any(shorter):
                    out.append((start, length, period))
            start = max(end, start + 1)
    return sorted(out, key=lambda run: (run[0], run[2]))


def found(docs, min_words=6, min_repeats=4):
    np, words, owner = runs.np, [], []
    for i, doc in enumerate(docs):
        words += [*doc, 1_000 + i]
        owner += [i] * (len(doc) + 1)
    return runs.find_runs(np.array(words, np.int64), np.array(owner, np.int64), min_words, min_repeats)


pieces = st.builds(lambda unit, times, cut: (unit * times)[: cut], st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9), st.integers(1, 60))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(pieces, max_size=4).map(lambda parts: sum(parts, [])), min_size=1, max_size=3), st.sampled_from([(6, 4), (1, 3), (20, 3), (9, 5)]))
def test_every_run_is_found(docs, least):
    want, before = [], 0
    for doc in docs:
        want += [(start + before, length, period) for start, length, period in search(doc, *least)]
        before += len(doc) + 1
    assert found(docs, *least) == want


def test_a_long_run_is_extended_once(monkeypatch):
    calls = []
    extend = runs._match_end
    monkeypatch.setattr(runs, "_match_end", lambda *a: calls.append(a) or extend(*a))
    assert found([[0] * 50_000]) == [(0, 50_000, 1)] and len(calls) == 1


def test_too_few_repeats_are_refused():
    with pytest.raises(ValueError):
        found([[1, 2]], min_repeats=2)


def test_texts_lose_their_repeats(spark):
    # Made-up texts: runs inside each other, odd white space, nulls and copies.
    texts = ["go " * 9 + "on", "a b a b a b a b a", "x\x0by\tx y x\ny x y", None, "", " \n", "non break " * 6, "a a a a a a b " * 5, "one two three", "go " * 9 + "on", "k l " * 30_000]
    docs = spark.createDataFrame([(i if i != 2 else None, t, "r", 0) for i, t in enumerate(texts)], "doc_id long, text string, row string, runs long")
    got = {r.row.text: r for r in runs.periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in runs.summarise_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        want = search(words) if len(words) < 1_000 else [(0, 60_000, 2)]
        again = {j for start, length, period in want for j in range(start + period, start + length)}
        left = b" ".join(w for j, w in enumerate(words) if j not in again).decode()
        row, digest = got[text], digests[i if i != 2 else None]
        assert [tuple(r) for r in row.runs] == want and row.collapsed == left and row.n_words == len(words)
        best = max(want, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        assert (digest.n_runs, digest.start, digest.length, digest.period) == (len(want), *best)
        assert digest.exponent_milli == (1000 * best[1] // best[2] if want else None)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert runs.summarise_runs(docs.limit(0)).count() == 0
