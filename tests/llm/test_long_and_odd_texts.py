"""Very long texts end in time, page text against brute force, and the pipeline's stages on odd rows."""

import os
import random
from itertools import product
from math import exp

import pytest

import corpus_pipeline
from tillwise.llm.html_text import ContentModel, PageTree, label_counts, main_text, region_of, signs
from tillwise.llm.packing import best_fit, load_tokenizer, pack_pieces, token_ids
from tillwise.llm.quality import FEATURES, statistics
from tillwise.llm.toxicity import text_features
from tillwise.session import new_work_dir

PAGES = [("<nav><ul><li><a href=/>{0}</a></ul></nav><article><h1>{1}</h1><p>{2}</p><ul><li>{3}</li></ul></article><footer>{0}</footer>", (1, 2, 3)),
         ("<div class=ad>{0}</div><div class=has-sidebar><div class=content><p>{1}</p><p>{2}</p></div></div><aside><p>{3}</p></aside>", (1, 2)),
         ("<ul><li><a href=/>{0}</a></ul><div class=post><blockquote><p>{1}</p></blockquote>{2}</div><div class=comments><p>{3}</p></div>", (1, 2))]


@pytest.fixture(scope="module")
def model():
    counts, rnd = None, random.Random(3)
    for i in range(150):
        texts = [" ".join(rnd.choices("one two three four".split(), k=rnd.randint(3, 40))) + f" {i}{j}" for j in range(4)]
        page, main = PAGES[i % 3]
        found = label_counts(page.format(*texts), "\n".join(texts[j] for j in main))
        counts = found if counts is None else counts + found
    return ContentModel.of(counts)


def test_marginals_equal_full_enumeration(model):
    rnd = random.Random(4)
    for _ in range(20):
        html = "".join(rnd.choice(["<div>", "<p>some text", "</div>", "<li><a href=/>link</a>", "<article>", "</p>", "<nav>"]) for _ in range(9))
        nodes = PageTree(html).nodes
        own, total, content = signs(nodes), 0.0, [0.0] * len(nodes)
        for labels in product((0, 1), repeat=len(nodes)):
            weight = exp(model.root[labels[0]] + sum(model.signs.get(sign, (0.0, 0.0))[y] for node, y in zip(own, labels) for sign in node)
                         + sum(model.edges[labels[node.parent]][y] for node, y in zip(nodes[1:], labels[1:])))
            total += weight
            content = [c + weight * y for c, y in zip(content, labels)]
        assert model.marginals(nodes) == pytest.approx([c / total for c in content])


def test_lists_and_wrappers_of_an_article_stay(model):
    long = "a sentence of the article that goes on for a while"
    assert main_text(f"<nav><a href=/>menu</a></nav><article><p>{long}</p><ol><li>first point</li><li>second point</li></ol></article>", model) == \
        f"{long}\nfirst point\nsecond point"
    assert region_of("div", [("class", "has-sidebar content")]) == "article" and region_of("div", [("class", "left sidebar")]) == "sidebar"
    assert region_of("body", [("class", "page no-ads")]) == ""


def test_deeply_nested_elements(model):
    nodes = PageTree("<div>" * 100_000 + "<p>text" + "</b></div>" * 100_000).nodes
    assert len(nodes) == 100_002 and len(model.marginals(nodes)) == len(nodes)


def test_long_white_space_is_tokenized_like_the_library_does():
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as f:
        ours = load_tokenizer(f.read())
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in (" " * 2_000_000, "a" + " \n" * 700_000 + "b  c", "\n" * 700_000 + "x" + " " * 700_000 + "1"):
        assert token_ids(ours, text) == library.encode(text, add_special_tokens=False).ids


def test_one_task_packs_as_well_as_packing_together(spark):
    rnd = random.Random(5)
    lengths = [rnd.choice([1024, rnd.randint(1, 1024), rnd.randint(1, 200)]) for _ in range(20_000)]
    packed = pack_pieces(spark.createDataFrame(list(enumerate(lengths)), "row long, length long"))
    assert packed.select("sequence_id").distinct().count() == len({s for s, _ in best_fit(sorted(lengths, reverse=True), 1024)})


def test_features_of_very_long_words():
    for text in ("a" * 1_000_000, "a1" * 500_000, "a" * 500_000 + "1" * 500_000):
        assert text_features(text, frozenset(["aaaa-"]))[-1] == 1.0


def test_marks_count_the_same_at_every_length():
    marks = [statistics("* item\n" * n)[FEATURES.index("loose_marks")] for n in (24, 25, 26)]
    assert max(marks) - min(marks) < 0.01


# Invented documents for the test: repeated ids and rows, no ids, null and empty texts, and a passage of the benchmark.
PASSAGE = "the quick brown fox jumps over a lazy dog near some old river bank today"
DOCUMENTS = [(1, "some words that stand in this text only once and not again"), (2, None), (2, ""), (3, f"before {PASSAGE} after"),
             (3, "another text under the same id that has nothing of it"), (None, f"also {PASSAGE}"), (None, "no id but a text that is quite its own here"),
             (4, "a copy of a text that comes three times in the table"), (4, "a copy of a text that comes three times in the table"),
             (None, "A copy of a text that comes three times in the table")]


@pytest.fixture(scope="module")
def base_dir(spark):
    folder = new_work_dir(spark, "pipeline-test")
    good = lambda i: " ".join(random.Random(i).choices(PASSAGE.split(), k=40))
    spark.createDataFrame([("i", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(1, 5)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    row = lambda i, text: (i, text, "en", "s", None if text is None else len(text))
    spark.createDataFrame([row(*d) for d in DOCUMENTS], columns).write.parquet(f"{folder}/odd")
    spark.createDataFrame([row(100 + i, good(i)) for i in range(3)], columns).limit(0).write.parquet(f"{folder}/empty")
    return folder


def test_near_copies_leave_one_row(spark, base_dir):
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.read.parquet(f"{base_dir}/odd"), base_dir).collect()
    texts = [(row.text or "").lower() for row in kept]
    assert sorted(texts) == sorted({(text or "").lower() for _, text in DOCUMENTS})


def test_contaminated_texts_go_and_others_under_their_id_stay(spark, base_dir):
    kept = corpus_pipeline.drop_contaminated(spark, spark.read.parquet(f"{base_dir}/odd"), base_dir).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == sorted((str(i), str(text)) for i, text in DOCUMENTS if PASSAGE not in (text or ""))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, base_dir, name, stage):
    odd, empty = (spark.read.parquet(f"{base_dir}/{table}") for table in ("odd", "empty"))
    assert stage(spark, empty, base_dir).count() == 0
    result = stage(spark, odd, base_dir)
    assert 0 < result.count() <= len(DOCUMENTS)
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert result.columns == odd.columns
