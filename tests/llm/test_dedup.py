"""Exact, line and near deduplication against brute force on small rows made here."""

import hashlib
import random
import string

import numpy as np
import pytest

from tillwise.llm import line_dedup
from tillwise.llm.columns import ASCII_SPACE
from tillwise.llm.exact_dedup import exact_duplicates
from tillwise.llm.line_dedup import drop_repeated_lines
from tillwise.llm.simhash import BKTree, fingerprint, near_duplicates, shard_links

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, kept string, position int"  # two more columns with names that the operators use
LONG = "this line is long enough to count"


def odd_rows():
    rows = [(1, "Same"), (2, "same"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, " "), (7, " "), (None, "same"), (8, "x" * 300_000)]
    rows += [(20 + i, f"{LONG}\n own line number {i} of its own \n{LONG.upper()}  ") for i in range(6)]
    rows += [(40 + i, "hot text") for i in range(300)]
    return [(i, text, "clash", 1) for i, text in rows]


def test_exact_duplicates(spark):
    rows = odd_rows()
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), support=0.1).collect()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").translate(FOLD), []).append(i)
    top = lambda ids: max((i for i in ids if i is not None), default=None)
    expected = [(i, top(ids), len(ids), i == top(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("frequent", [0.0, 0.5])
def test_repeated_lines(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
    rows = odd_rows()
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), carry=("kept",)).collect()
    key = lambda line: line.strip(ASCII_SPACE).translate(FOLD)
    holders = {}
    for i, text, *_ in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(line, []).append(i)
    expected = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        expected.append(("clash", i, "\n".join(left), len(lines), len(lines) - len(left)))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert sum(r.n_dropped for r in got) == 10
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_components(values, radius):
    values, label = np.array(values, np.uint64), list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (int(values[a]) ^ int(values[b])).bit_count() <= radius and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


def test_tree_links_connect_what_brute_force_connects():
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(60)]
    while len(values) < 500:  # walks of a few flipped bits, so that chains and dense groups arise
        value = rng.choice(values)
        for _ in range(rng.randint(1, 4)):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    values = sorted(set(values))
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in np.concatenate(shard_links(np.array(values, np.uint64), 3), axis=1).T.tolist():
        parent[max(root(a), root(b))] = min(root(a), root(b))
    expected = brute_components(values, 3)
    assert [values.index(root(v)) for v in values] == expected
    tree = BKTree(np.array(values, np.uint64))
    near = {v for v in values if (v ^ values[7]).bit_count() <= 20}
    assert set(tree.take(np.array([values[7]], np.uint64), 20).tolist()) == near


def test_near_duplicates(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(3000)]
    texts = [None, "", " \n", "one", "ONE", "two words"]
    for _ in range(15):
        base = rng.choices(words, k=400)
        texts.append(" ".join(base))
        for _ in range(4):
            base = [*base]
            base[rng.randrange(400)] = "changed"
            texts.append(" ".join(base))
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    prints = [fingerprint((text or "").encode()) for text in texts]
    expected = brute_components(prints, 4)
    for shard_size in (1 << 17, 2):  # the second cuts every larger shard into parts
        got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), shard_size=shard_size).collect()}
        assert [got[i] for i in range(len(rows))] == list(zip(prints, expected))
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
