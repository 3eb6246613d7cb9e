"""Benchmark passages, packing and archives: brute force and exact round trips on rows made here."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Row

from tillwise.llm.decontamination import Phrases, benchmark_matches
from tillwise.llm.packing import best_fit, pack_pieces, piece_bounds, tokenized_pieces
from tillwise.llm.warc import read_warc, write_warc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_passages(spark):
    rng = random.Random(3)
    some = lambda n: [rng.choice("the of and a rare été straße x1".split()) for _ in range(n)]
    items = [("long", " ".join(f"w{i}" for i in range(14))), ("short", "two words"), ("empty", ""), ("null", None),
             *((f"r{i}", " ".join(some(6))) for i in range(5))]
    texts = ["", None, "w0 w1 w2", "pre " + items[0][1].upper().replace(" ", ", ") + " post", "two words two, WORDS", "two\nother words"]
    texts += [" ".join(some(400)) for _ in range(20)]
    docs = [(i, text, 0, 0) for i, text in enumerate([*texts, texts[4]])]
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string, start int, terms int"),
                            spark.createDataFrame(items, "item_id string, text string"), slack=1, block_bytes=60)
    windows = defaultdict(set)
    for name, text in items:
        words = WORD.findall((text or "").lower())
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(name)
    found = {r.doc_id: r for r in got.collect()}
    for i, text, *_ in docs:
        words = WORD.findall((text or "").lower())
        spans = {(k, k + len(w), name) for w, names in windows.items() for name in names
                 for k in range(len(words) - len(w) + 1) if tuple(words[k:k + len(w)]) == w}
        assert {(m.start, m.end, m.item_id) for m in found[i].matches if m.exact} == spans
        assert (found[i].n_words, found[i].n_hit) == (len(words), len({p for a, b, _ in spans for p in range(a, b)}))
    assert [m.item_id for m in found[5].matches] == ["short"] and not found[5].matches[0].exact  # one place off


def test_words_out_of_place_match_whichever_is_rarest(spark):
    phrase = [f"w{i}" for i in range(9)]
    passage = " ".join([*phrase[:3], "x x", *phrase[3:6], "x x", *phrase[6:]])  # places shift by 0, 2 and 4
    items = spark.createDataFrame([("item", " ".join(phrase))], "item_id string, text string")
    for rarest in range(0, 9, 4):
        others = " y y y y ".join(word for i, word in enumerate(phrase) if i != rarest)
        docs = spark.createDataFrame([(1, passage), (2, others), (3, " ".join(phrase)), (4, passage.replace("x x", "x x x"))], "doc_id long, text string")
        got = {r.doc_id: [tuple(m) for m in r.matches] for r in benchmark_matches(docs.coalesce(1), items, window=9, slack=2).collect()}
        assert got == {1: [(2, 11, "item", False)], 2: [], 3: [(0, 9, "item", True)], 4: []}


def test_near_matches_equal_trying_every_start():
    rng = random.Random(6)
    phrases = Phrases.of([Row(item_id="i", text=" ".join(rng.choices("abcde", k=12)).encode()), Row(item_id="j", text=b"a c")], 5)
    documents = [rng.choices("abcdefghij", k=80) for _ in range(20)]
    postings = sorted((d, phrases.terms[word.encode()], p) for d, words in enumerate(documents) for p, word in enumerate(words) if word.encode() in phrases.terms)
    for slack in range(4):
        near, exact = set(), set()
        for d, words in enumerate(documents):
            for w, codes in enumerate(phrases.codes):
                coded = [phrases.terms.get(word.encode(), -2) for word in words]
                fits = lambda start, reach: all(code in coded[max(0, start + i - reach):max(0, start + i + reach + 1)] for i, code in enumerate(codes) if code >= 0)
                sure = {start for start in range(80) if fits(start, 0)}
                exact |= {(d, w, start, start + phrases.lengths[w]) for start in sure}
                starts = [start for start in range(90) if fits(start, slack) and all(abs(start - s) > slack for s in sure)]
                for first in (s for s in starts if s - 1 not in starts):
                    last = next(s for s in range(first, 99) if s + 1 not in starts)
                    near.add((d, w, first, last + phrases.lengths[w]))
        got = {row for part in phrases.find(*np.array(postings).T, slack) for row in zip(*(x.tolist() for x in part))}
        assert got == {(*row, True) for row in exact} | {(*row, False) for row in near}


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert [(r.n_words, r.n_hit, r.matches) for r in benchmark_matches(docs, nothing).collect()] == [(2, 0, [])]
    assert benchmark_matches(docs.limit(0), nothing).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(4)
    lengths = sorted((rng.randint(1, 100) for _ in range(500)), reverse=True)
    left, expected = [], []
    for length in lengths:  # the same rule by trying every sequence
        fits = [space for space in left if space >= length]
        space = min(fits, default=100)
        expected.append(100 - space)
        if fits:
            left.remove(space)
        left.append(space - length)
    got = list(best_fit(lengths, 100))
    assert [offset for _, offset in got] == expected
    assert list(piece_bounds(10, 4)) == [(0, 2), (2, 6), (6, 10)] and list(piece_bounds(8, 4)) == [(0, 4), (4, 8)]


@pytest.fixture
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_packed_tokens_equal_the_tokenizer(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    texts = [None, "", "  two  spaces \n\n x", "a<|endoftext|> b", "Ünï çödé 12345 don't!!", "\t\x1c　 z", "word " * 3000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    packed = pack_pieces(tokenized_pieces(docs, f"{tokenizer_dir}/byte_bpe_50k.tiktoken", length=64), length=64, shard_pieces=20).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert all(r.length == 64 for r in pieces[1:])
        ids = np.frombuffer(b"".join(bytes(r.tokens) for r in pieces), "<u4").tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [2]
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_archives_give_back_every_page(spark, tmp_path):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a.example/x y", big), (2, None, big), (3, "http://c.example/\r\nz", big), (4, "http://d.example", None), (5, "u", "same"),
             (6, "u", "same"), (7, "http://e.example", "\r\n\r\n")]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, hash string")
    folders = [str(tmp_path / name) for name in "ab"]
    manifests = [write_warc(frame, folder, shards=2, max_file_bytes=500) for folder in folders]
    records = {int(r.page_id): r for r in read_warc(manifests[0], folders[0]).collect()}
    assert sorted(records) == [p[0] for p in pages]
    for i, _, html in pages:
        data, record = (html or "").encode(), records[i]
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (record.record_type, record.refers_to) == (("revisit", "3") if i < 3 else ("response", None))
        assert record.payload is None if i < 3 else bytes(record.payload) == data
    files = [{r.file: (tmp_path / name / r.file).read_bytes() for r in m.collect()} for name, m in zip("ab", manifests)]
    assert files[0] == files[1] and len(files[0]) > 2
    assert read_warc(write_warc(frame.limit(0), str(tmp_path / "none")), str(tmp_path / "none")).count() == 0
