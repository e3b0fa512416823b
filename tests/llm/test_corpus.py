"""Corpus operators against brute force, on small made-up rows with odd cases."""

import gzip
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from abode.llm import archives, language, lines, packing, pieces, recurrent, simhash, sketches, suffixes, topk, toxicity

SHAPE = "doc_id long, text string, lang string, n_chars long, row string, spans long"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, shared passages, periodic and long texts, nulls."""
    rng = random.Random(3)
    base = [prose(rng, rng.randint(1, 200)) for _ in range(30)]
    shared = prose(rng, 60)
    return base + base[:4] + [prose(rng, 30) + "\n" + shared + "\n" + prose(rng, k) for k in (3, 20, 40)] + [
        None, "", "a", "ab" * 300, "x y z " * 100, prose(rng, 6000), "  Same Line here \nq", "same line HERE\nq\n", "same line here\nsame line here"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like the operators' own must do no harm."""
    return spark.createDataFrame([(i, t, None, len(t or ""), "x", i) for i, t in enumerate(texts)], SHAPE).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def cut_by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append(bytes(b for b, g in zip(d, gone) if not g).decode(errors="ignore"))
    return out


def test_repeated_passages_are_cut_like_by_hand(docs, texts, empty):
    got = {r.doc_id: r for r in suffixes.drop_repeated_passages(docs).collect()}
    for i, want in enumerate(cut_by_hand(texts, suffixes.LENGTH)):
        assert (got[i].text or "") == want and got[i].n_chars == len(want) and got[i].row == "x"
    assert suffixes.drop_repeated_passages(empty).columns == empty.columns
    assert suffixes.drop_repeated_passages(empty).count() == 0


def test_split_seeds_find_the_same_passages(docs, texts, monkeypatch):
    monkeypatch.setattr(suffixes, "SPLIT_AT", 1)
    got = {r.doc_id: r.text or "" for r in suffixes.drop_repeated_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == cut_by_hand(texts, suffixes.LENGTH)


def test_suffix_levels_match_across_batches():
    rng, index, known, hit = np.random.default_rng(1), suffixes.SuffixLevels(), [], set()
    for batch in range(20):
        keys = rng.integers(0, 900, 40).astype(np.uint64)
        hit |= set(index.add(keys, np.arange(len(known), len(known) + 40)).tolist())
        known += keys.tolist()
        sizes = [len(level[0]) for level in index.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
    seen = Counter(known)
    assert hit == {i for i, k in enumerate(known) if seen[k] > 1}


def test_lines_stay_in_their_first_document(docs, texts, empty):
    first, found = {}, {}
    split = [(t or "").split("\n") for t in texts]
    for i, rows in enumerate(split):
        for key in map(lines.line_key, rows):
            first.setdefault(key, i)
            found.setdefault(key, set()).add(i)
    got = {r.doc_id: r.text or "" for r in lines.drop_repeated_lines(docs).collect()}
    for i, rows in enumerate(split):
        keep = [x for x in rows if len(k := lines.line_key(x)) < lines.MIN_CHARS or len(found[k]) < 2 or first[k] == i]
        assert got[i] == "\n".join(keep)
    assert lines.drop_repeated_lines(empty).count() == 0


def simhash_by_hand(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, docs, texts, empty):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [simhash_by_hand(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    assert [(got[i].fingerprint, got[i].component_id) for i in range(len(texts))] == [(f"{p:016x}", g) for p, g in zip(prints, group)]
    assert simhash.drop_near_duplicates(docs).count() == len(set(group))
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_one_copy_stays_whatever_the_ids(spark):
    """Made-up texts: copies that share an id, have none, or have their own."""
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 150) for _ in range(4))
    rows = spark.createDataFrame([(1, a), (1, a), (None, b), (None, b), (7, b), (3, c), (3, d), (4, d)], "doc_id long, text string").repartition(3)
    kept = simhash.drop_near_duplicates(rows)
    assert sorted(r.text for r in kept.collect()) == sorted([a, b, c, d])
    assert sorted(r.text for r in suffixes.drop_repeated_passages(kept).collect()) == sorted([a, b, c, d])


def test_packing_keeps_every_id_once_and_fills_sequences(docs, texts, empty):
    encoding = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, t in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r.start)
        ids = encoding.encode(t or "", add_special_tokens=False).ids + [0]
        assert [x for r in own for x in r.ids] == ids and own[0].doc_tokens == len(ids)
    for rows in by_sequence.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024 and end & (end - 1) == 0
    assert packing.pack_documents(empty).count() == 0


def test_packing_takes_any_run_of_white_space(spark):
    encoding = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding.encode_special_tokens = True
    text = "a \x1c" + " " * 1_200_000 + "b" + "\n" * 100_000 + "c\x1f" + "\u3000 " * 60_000
    rows = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    assert [x for r in rows for x in r.ids] == encoding.encode(text, add_special_tokens=False).ids + [0]


def test_assignment_balances_cost():
    placed, over = packing.assign([600, 500, 400, 300, 200, 48], [1024, 1024])
    assert not over and sum(p[2] for p in placed) == 2048
    assert {i: k for i, _, _, k in placed[:2]} == {0: 0, 1: 1}


def test_pieces_equal_the_librarys_and_decode_back(spark, docs, texts, odd_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY)
    library, model, rng = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceModel(path), random.Random(8)
    signs = ["abehinorst", "  ▁ab", "éßя中日🎉\n\t", "0123 -=("]
    odd = [r.text for r in spark.read.parquet(f"{odd_root}/documents.parquet").select("text").collect()]
    mixed = ["".join(rng.choice(rng.choice(signs)) for _ in range(rng.randrange(60))) for _ in range(3000)]
    for some in (texts, odd, mixed):
        some = [t or "" for t in some]
        assert [x.tolist() for x in model.encode(some)] == library.encode(some)
    got = {r.doc_id: r.text for r in pieces.decode_pieces(pieces.encode_pieces(docs)).collect()}
    assert [got[i] for i in range(len(texts))] == [t or "" for t in texts]


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up records that lack digests and lengths, next to ones that capture nothing."""
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nhello"
    kinds = [("warcinfo", b"x"), ("request", b"GET /"), ("response", http), ("resource", b"hello"), ("revisit", b""), ("metadata", b"m: 1")]
    head = "WARC/1.0\r\nWARC-Type:{}\r\nWARC-Target-URI: <http://a.b/>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: {}\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(b"".join(gzip.compress(head.format(k, len(b)).encode() + b + b"\r\n\r\n") for k, b in kinds))
    got = {r.record_type: r for r in archives.read_warc(spark, str(tmp_path)).collect()}
    assert {k: r.payload_length for k, r in got.items()} == {"response": 5, "resource": 5, "revisit": None}
    assert got["response"].digest == got["resource"].digest == archives.payload_digest(b"hello")
    assert got["response"].uri == "http://a.b/" and bytes(got["response"].block) == http


def test_vectors_without_an_id_take_no_part(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (None, [9.0, 9.0]), (2, [0.0, 1.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in topk.nearest(rows, rows).orderBy("query_id").collect()] == [(1, 1, 2, 2), (2, 1, 1, 2)]


def test_sketches_estimate_containment_and_merge():
    words = prose(random.Random(5), 4000).split()
    long, part = " ".join(words), " ".join(words[:1000])
    a, b = sketches.fingerprint(part), sketches.fingerprint(long)
    assert sketches.containment(a, b) > 0.97 and abs(sketches.resemblance(a, b) - 0.25) < 0.06
    assert sketches.resemblance(a, sketches.fingerprint(part)) == 1
    assert sketches.resemblance(sketches.fingerprint("one"), sketches.fingerprint("two")) == 0
    assert sketches.resemblance(sketches.fingerprint(None), sketches.fingerprint("")) == 1
    assert sketches.containment(b, sketches.merged(a, b)) == 1


def test_top_k_equals_a_full_scan(spark):
    rng = np.random.default_rng(2)
    table = {i: rng.integers(-3, 4, 5).astype(float).tolist() for i in range(300)} | {300: [0.0] * 5, 301: [2.0**40] * 5}
    rows = spark.createDataFrame(list(table.items()), "vec_id long, vector array<double>")
    got = {}
    queries = rows.where("vec_id % 50 = 0").union(rows.where("vec_id = 50"))
    for r in topk.nearest(queries, rows, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    for q, found in got.items():
        scores = [(-sum(int(a) * int(b) for a, b in zip(table[q], v)), i) for i, v in table.items() if i != q]
        assert found == [(-s, i) for s, i in sorted(scores)[:7]]
    assert len(got) == 7 and topk.nearest(rows.limit(0), rows.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    """Both ARC versions, an address with a blank, equal and empty payloads."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    made = [("http://a/ b", "20010203040506", b"same\r\n\r\nWARC/1.1"), ("http://b", "20020203040506", b"same\r\n\r\nWARC/1.1"), ("http://c", "200302030405", b"")]
    fields = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    for version, some in ((1, made[:2]), (2, made[2:])):
        extra = " 200 - - 0 x" if version == 2 else ""
        block = f"{version} 0 made\n{fields[version]}\n".encode()
        rows = [f"filedesc://x 0.0.0.0 2001 text/plain{extra} {len(block)}\n".encode() + block]
        rows += [f"{u} 1.1.1.1 {d} text/html{extra} {len(http + p)}\n".encode() + http + p for u, d, p in some]
        archives.write_archive(spark.createDataFrame([(bytearray(b"\n".join(rows)),)], "record binary"), f"{tmp_path}/arc/{version}", "\n")
    archives.arc_to_warc(spark, f"{tmp_path}/arc/*", f"{tmp_path}/warc")
    got = {r.uri: r for r in archives.read_warc(spark, f"{tmp_path}/warc").collect()}
    assert {u: r.record_type for u, r in got.items()} == {"http://a/ b": "revisit", "http://b": "response", "http://c": "response"}
    assert got["http://a/ b"].refers_to == "http://b" and bytes(got["http://b"].block) == http + made[0][2]
    assert got["http://c"].date == "2003-02-03T04:05:00Z" and got["http://c"].payload_length == 0


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(4)
    gates, weights = rng.normal(size=(4, 2, 3, 6)).astype(np.float32), rng.normal(size=(2, 2, 6)).astype(np.float32)
    states, kept = recurrent.forward(gates, weights)
    by_gates, by_weights = recurrent.backward(np.ones_like(states), weights, kept)
    for array, grad, at in ((gates, by_gates, (1, 0, 2, 3)), (weights, by_weights, (1, 1, 4)), (weights, by_weights, (0, 0, 1))):
        values = []
        for step in (1e-2, -1e-2):
            moved = array.copy()
            moved[at] += step
            values.append(recurrent.forward(moved if array is gates else gates, moved if array is weights else weights)[0].sum(dtype=float))
        assert abs((values[0] - values[1]) / 2e-2 - grad[at]) < 2e-2


def test_languages_of_held_out_text(spark, empty):
    rng = random.Random(6)
    words = {"xx": "the thing and that other".split(), "yy": "der die das und nicht".split()}
    make = lambda k, n: " ".join(rng.choices(words[k], k=n))
    model = language.train([make(k, 30) for k in words for _ in range(40)], [k for k in words for _ in range(40)], steps=80)
    rows = [(1, make("xx", 9)), (2, make("yy", 3000)), (3, None), (4, "12 !?"), (5, "")]
    found = language.languages_of(spark.createDataFrame(rows, "doc_id long, text string"), model).select("row.doc_id", "lang_pred").collect()
    assert dict(found) == {1: "xx", 2: "yy", 3: "und", 4: "und", 5: "und"}
    assert language.drop_unidentified(empty).count() == 0
    unlabelled = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language.drop_unidentified(unlabelled).collect()) == [1, 2]


def test_toxicity_of_held_out_text():
    """Made-up words; one of them marks a toxic text."""
    rng = random.Random(7)
    texts = [prose(rng, 60) for _ in range(300)]
    toxic = [i % 2 for i in range(300)]
    texts = [t.replace(" ", " zugblat ", 1) if y else t for t, y in zip(texts, toxic)]
    scores = toxicity.score_texts(toxicity.train(texts[:240], toxic[:240], steps=150), texts[240:] + [None, ""])
    assert ((scores[:60] >= 0.5) == np.array(toxic[240:], bool)).mean() > 0.9
    assert ((scores >= 0) & (scores <= 1)).all() and scores[60] == scores[61]


def test_toxicity_learned_from_few_toxic_texts():
    """Made-up words; eight toxic ones among 40 toxic and 260 clean texts."""
    rng = random.Random(9)
    marks = [f"zug{x}lat" for x in "bdfgklmn"]
    toxic = [int(i % 15 < 2) for i in range(600)]
    texts = [prose(rng, 60).replace(" ", f" {rng.choice(marks)} {rng.choice(marks)} ", 1) if y else prose(rng, 60) for y in toxic]
    found = toxicity.score_texts(toxicity.train(texts[:300], toxic[:300], steps=200), texts[300:]) >= 0.5
    truth = np.array(toxic[300:], bool)
    assert found[truth].mean() > 0.9 and found[~truth].mean() < 0.05


def test_every_word_is_read():
    ids, counts, words = toxicity.words_of(["a a a b", "b b", None, "A 42!"])
    assert [words[i] for i in ids] == [b"a", b"a", b"a", b"b", b"b", b"b", b"a", b"42"] and counts.tolist() == [4, 2, 0, 2]


def test_training_documents_have_the_smallest_hashes(spark):
    """A common, a rare and a missing label; the cut by hash loses none wanted."""
    rows = spark.range(30_000).selectExpr("id as doc_id", "case when id % 500 = 0 then 'rare' when id % 7 > 0 then 'common' end as label").repartition(4)
    got = language.picks(rows, F.col("label"), 300).collect()
    for label, found in (("common", 300), ("rare", 60)):
        want = [r.doc_id for r in rows.where(F.col("label") == label).orderBy(F.xxhash64("doc_id")).limit(300).collect()]
        assert sorted(r.doc_id for r in got if r.label == label) == sorted(want) and len(want) == found


def test_language_learns_from_whole_texts(spark, monkeypatch):
    texts = [prose(random.Random(i), 2000) for i in range(10, 14)]
    docs = spark.createDataFrame([(i, t, "xy"[i % 2]) for i, t in enumerate(texts, 1)], "doc_id long, text string, lang string")
    monkeypatch.setattr(language, "train", lambda texts, languages: texts)
    learned = language.fit(docs)
    assert learned and set(learned) <= set(texts)


def test_toxicity_learns_from_whole_texts(spark, monkeypatch):
    texts = [prose(random.Random(i), 2000) for i in range(10, 14)]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: texts)
    learned = toxicity.fit(docs, docs.selectExpr("doc_id", "doc_id % 2 as toxic"))
    assert learned and set(learned) <= set(texts)
