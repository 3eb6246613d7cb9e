"""Token ids, Merkle proofs and spelling variants against brute force on small rows made here."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwise.llm import merkle
from tillwise.llm.spelling import boundary_nodes, spelling_variants, word_counts
from tillwise.llm.word_bpe import TreeEncoder, _tokenizer, decode_documents, encode_documents

H = lambda text: sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tokenizer_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


SIGNS = ["'", "'re", "s", "th", "ing", "!", "?", "12", " ", "\n", "é", "é", "̣", "中文", "ᄒ", "ᅡ", "ᆫ", "<|endoftext|>", "<|end", "|>",
         "İ", "Σ", "\x1c", " ", "🙂"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(SIGNS), min_size=1, max_size=8).flatmap(
    lambda few: st.lists(st.sampled_from(few), min_size=50, max_size=400)), st.integers(70, 300))
def test_joined_parts_are_encoded_like_the_whole(tokenizer_path, signs, part):
    with open(tokenizer_path, "rb") as f:
        tokenizer = _tokenizer(f.read())
    text = "".join(signs)
    assert TreeEncoder(tokenizer, part).encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoded_and_decoded_documents(spark, tokenizer_path):
    rows = [(1, "It's a Test.\n\nof  words"), (2, None), (3, ""), (4, " \t"), (4, "again"), (None, "again"), (5, "<|endoftext|> x"),
            (6, "ab" * 100_000), (7, "many words " * 30_000)]
    docs = spark.createDataFrame([(i, text, "clash", 1) for i, text in rows], "doc_id long, text string, ids string, part int")
    with open(tokenizer_path, "rb") as f:
        tokenizer = _tokenizer(f.read())
    got = decode_documents(encode_documents(docs, tokenizer_path), tokenizer_path).collect()
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows]
    expected = [(i, found, tokenizer.decode(found, skip_special_tokens=False)) for (i, _), found in zip(rows, ids)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    both = encode_documents(docs, tokenizer_path, decoded=True).collect()
    assert sorted(map(tuple, both), key=str) == sorted(expected, key=str)
    assert encode_documents(docs.limit(0), tokenizer_path).count() == 0


def brute_force_tree(leaves):
    """The root, and for each leaf what stands left and right of its branch on each level."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i - i % 16
            paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 16])))
            at[leaf] = i // 16
        nodes = [H("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("size", [1, 2, 16, 17, 255, 257, 1000, 4096])
def test_log_positions(size):
    leaves = [H(str(i)) for i in range(size)]
    levels = merkle.height(size)
    log = merkle.append_log(leaves, levels)
    root, paths = brute_force_tree(leaves)
    path = merkle.siblings(log, size, levels)
    assert log[-1] == root and [log[merkle.position(0, i, size, levels)] for i in range(size)] == leaves
    assert [list(zip(*path(i))) for i in range(size)] == paths


def test_merkle_proofs(spark):
    rows = [(i, "large", f"text {i}") for i in range(4300)] + [(i, None, None) for i in range(5000, 5020)]
    rows += [(7000, "one", ""), (None, "", "é"), (7001, "", "same"), (7001, "", "same"), (7001, "", "other")]
    docs = spark.createDataFrame([(*row, "clash") for row in random.Random(1).sample(rows, len(rows))], "doc_id long, source string, text string, root string")
    got = merkle.merkle_proofs(docs, ["doc_id", "source", "text"], carry=("root",)).withColumn(
        "folded", merkle.folded_root(F.col("leaf"), F.col("left"), F.col("right"))).collect()

    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, H("".join(map(framed, row))), row[0]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [brute_force_tree([leaf for _, _, leaf, _ in sorted(groups[g])]) for g in order]
    root, above = brute_force_tree([subroot for subroot, _ in trees])
    expected = [(i, leaf, subroot, root, path + top) for g, (subroot, paths), top in zip(order, trees, above)
                for (_, _, leaf, i), path in zip(sorted(groups[g]), paths)]
    assert {row[0] for row in got} == {"clash"} and {row["folded"] for row in got} == {root}
    # Levels without siblings, as in a subtree of one node, may differ in number between equal proofs.
    found = [(r["doc_id"], r["leaf"], r["subroot"], r[4], list(zip(r["left"], r["right"]))) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert merkle.merkle_proofs(docs.limit(0), ["doc_id"]).count() == 0
    assert [r["left"] for r in merkle.merkle_proofs(docs.where("source = 'one'"), ["doc_id"]).collect()] == [[]]


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rnd = random.Random(2)
    words = {"".join(rnd.choices("abé", k=rnd.randint(5, 7))) for _ in range(500)} | {"hello", "helo", "hellllo", "helllo", "x" * 5000, "x" * 5001}
    counts = {word: rnd.choice([3, 3, 4, 8, 20, 50]) for word in words}
    got = spelling_variants(spark.createDataFrame([(w, n, "clash") for w, n in counts.items()] + [(None, 9, "clash")], "word string, n long, form string"))
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in words}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in words}
    assert set(map(tuple, got.collect())) == expected and got.count() == len(words)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts(spark):
    texts = ["Straße STRASSE, été-Été abc", None, "", "words words×words " * 1000]
    got = word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), min_length=3, min_count=2)
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate({i: i + 32 for i in range(65, 91)})))
    assert dict(map(tuple, got.collect())) == {w: n for w, n in found.items() if n >= 2 and len(w) >= 3}


def test_equal_prefixes_of_different_tasks_have_equal_nodes():
    firsts = ["a", "abc", "abd", "b"]
    nodes = boundary_nodes(firsts)
    numbers = {}
    for word, found in zip(firsts, nodes):
        for size, node in enumerate(found):
            assert numbers.setdefault(word[:size], node) == node
    assert len(set(numbers.values())) == len(numbers)
