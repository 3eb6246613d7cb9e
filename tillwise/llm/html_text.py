"""The main text of web pages, by inference over the tree of their elements.

Each block element of a page is a node that is either content or not.  A node's
own signs (what its tag and attributes say it is, what region it lies in, how
long its text is and how much of it is links) make one label likelier, and so
does the label of its parent.  Sum-product message passing, once up and once
down the tree, turns that into the exact probability that a node is content.

The potentials are frequencies counted over labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("script style noscript template head title textarea select option svg math iframe object canvas".split())
#: Elements that can stand in a head; any other start tag, and text, ends it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr nobr button""".split())
#: A start tag on the left ends an open element on the right, if no element of the third group lies between.
ENDS = {**dict.fromkeys(("li",), ({"li"}, {"ul", "ol", "menu"})), **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
        "tr": ({"tr"}, {"table"}), **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"}))}
KEEP_PARAGRAPH = frozenset({"button", "object", "td", "th", "caption"})
#: What words in tags, classes, ids and roles say about a region; the first that fits counts.
REGIONS = [(name, re.compile(rf"(?:^|[^a-z])(?:{words})(?:[^a-z]|$)")) for name, words in {
    "comments": "comments?|comment-?list|replies|reply|disqus|respond|discussion",
    "advert": "ads?|advert\\w*|adsbygoogle|sponsor\\w*|promo\\w*|banner|outbrain|taboola",
    "notice": "cookies?|consent|gdpr|notices?|newsletter|subscribe|signup|popup|modal|alert|paywall|dialog",
    "menu": "nav|navbar|navigation|menus?|breadcrumbs?|pagination|pager|tabs|toolbar|toc",
    "sidebar": "aside|sidebar|widgets?|related|recommended|complementary|rail",
    "form": "form|search|login",
    "footer": "footer|contentinfo|copyright|colophon",
    "header": "header|masthead|topbar|logo",
    "share": "share|social|sharing|tags|author-?bio|byline|meta",
    "article": "article|main|content|post|entry|story|article-?body|post-?content|entry-?content|post-?body",
}.items()]


@dataclass
class Node:
    """A block element: its kind, region, own text and links, and the nodes below it."""

    tag: str
    region: str
    parent: int
    words: list[str] = field(default_factory=list)
    linked: int = 0


#: Parts of a class name that tell what stands beside an element, as in ``has-sidebar``, not what it is.
BESIDE = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*")


def region_of(tag: str, attributes: list[tuple[str, str | None]]) -> str:
    """The kind of region that an element declares, or an empty string."""
    said = " ".join([tag, *(value for name, value in attributes if name in ("class", "id", "role", "aria-label") and value)]).lower()
    said = BESIDE.sub("", said)
    return next((name for name, pattern in REGIONS if pattern.search(said)), "")


class PageTree(HTMLParser):
    """The block elements of a page in document order; text goes to the block that directly holds it.

    Text before and after a block inside another block becomes nodes of its own, so
    that blocks stay in page order.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", "", -1)]
        self.open: list[tuple[str, int]] = [("html", 0)]  # tag, and the node that it stands for or lies in
        self.held: Counter[str] = Counter()  # open elements by tag, so that none is looked for in vain
        self.hidden = self.links = 0
        self.text_node = 0
        # An unfinished tag or comment at the very end is not text.
        cut = html.rfind("<")
        self.feed(html if html.find(">", cut) >= 0 or not re.match(r"<[a-zA-Z/!?]", html[cut:cut + 2]) else html[:cut])
        self.close()

    def _pop(self, index: int) -> None:
        for tag, _ in self.open[index:]:
            self.held[tag] -= 1
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[index:]
        self.text_node = -1

    def _end_open(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        if not any(self.held[tag] for tag in tags):
            return None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                return self._pop(i)
            if self.open[i][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.handle_endtag("head")
        if tag in VOID:
            if tag in ("br", "hr", "img"):
                self.handle_data(" ")
            return
        if tag not in INLINE and tag not in HIDDEN and not self.hidden:
            self._end_open({"p"}, KEEP_PARAGRAPH)
            if tag in ENDS:
                self._end_open(*ENDS[tag])
        if tag in ("html", "body"):
            return
        node = self.open[-1][1]
        if tag not in INLINE and tag not in HIDDEN and not self.hidden:
            self.nodes.append(Node(tag, region_of(tag, attributes), node))
            node = self.text_node = len(self.nodes) - 1
        self.open.append((tag, node))
        self.held[tag] += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1) if self.held[tag] else ():
            if self.open[i][0] == tag:
                if tag in INLINE or tag in HIDDEN:
                    node = self.text_node
                    self._pop(i)
                    self.text_node = node
                else:
                    self._pop(i)
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if self.hidden:
            return
        node = self.open[-1][1]
        if self.text_node != node and not (self.text_node > 0 and self.nodes[self.text_node].tag == "#text" and self.nodes[self.text_node].parent == node):
            if not data.strip():
                return
            self.nodes.append(Node("#text", "", node))
            self.text_node = len(self.nodes) - 1
        target = self.nodes[self.text_node]
        target.words.append(data)
        target.linked += len(data) if self.links else 0


def block_text(node: Node) -> str:
    """A node's own text with each run of white space as one space."""
    return " ".join("".join(node.words).split())


def signs(nodes: list[Node]) -> list[tuple[str, ...]]:
    """For each node: its kind, the region it lies in, and its text's length and share of links, as classes."""
    regions: list[str] = []
    found = []
    for node in nodes:
        above = regions[node.parent] if node.parent >= 0 else ""
        # Comments or a menu inside the article count.  A header inside it is the article's own, and an
        # article inside comments or a menu is one of theirs.
        overruled = "header" if above == "article" else "article" if above else ""
        regions.append(above if node.region in ("", overruled) else node.region)
        length = sum(map(len, node.words))
        links = 0 if not length else 1 + int(2.99 * min(1.0, node.linked / length))
        kind = "heading" if re.fullmatch("h[1-6]", node.tag) else node.tag if node.tag in ("p", "li", "#text", "td", "pre", "blockquote") else "block"
        found.append((f"kind {kind}", f"region {regions[-1]}", f"length {min(3, len(str(length)) if length else 0)}", f"links {links}"))
    return found


@dataclass
class ContentModel:
    """Log potentials of a node's signs and of its parent's label, for labels 0 and 1."""

    signs: dict[str, tuple[float, float]]
    edges: tuple[tuple[float, float], tuple[float, float]]  # [parent's label][own label]
    root: tuple[float, float]

    @classmethod
    def of(cls, counts: dict[str, int]) -> ContentModel:
        """From how often each sign and edge was counted with each label; unseen ones count half."""
        total = [sum(v for k, v in counts.items() if k.endswith(f"|{y}") and k.startswith("kind")) + 1 for y in (0, 1)]
        names = {k.rpartition("|")[0] for k in counts if not k.startswith("edge")}
        names |= {f"region {name}" for name, _ in REGIONS}
        get = lambda key: counts.get(key, 0) + 0.5
        return cls({name: tuple(math.log(get(f"{name}|{y}") / total[y]) for y in (0, 1)) for name in names},
                   tuple(tuple(math.log(get(f"edge {x}|{y}") / (get(f"edge {x}|0") + get(f"edge {x}|1"))) for y in (0, 1)) for x in (0, 1)),
                   (math.log(total[0] / sum(total)), math.log(total[1] / sum(total))))

    def marginals(self, nodes: list[Node]) -> list[float]:
        """The probability of each node to be content, given the whole page."""
        own = [[sum(self.signs.get(sign, (0.0, 0.0))[y] for sign in node) for y in (0, 1)] for node in signs(nodes)]
        up: list[tuple[float, float]] = [(0.0, 0.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
            up[i] = tuple(_log_sum(self.edges[x][0] + own[i][0], self.edges[x][1] + own[i][1]) for x in (0, 1))
            above = own[nodes[i].parent]
            above[0] += up[i][0]
            above[1] += up[i][1]
        belief = [[own[0][y] + self.root[y] for y in (0, 1)]]
        for i in range(1, len(nodes)):
            rest = [belief[nodes[i].parent][x] - up[i][x] for x in (0, 1)]  # what the parent knows without this child
            belief.append([own[i][y] + _log_sum(self.edges[0][y] + rest[0], self.edges[1][y] + rest[1]) for y in (0, 1)])
            top = max(belief[i])
            belief[i] = [belief[i][0] - top, belief[i][1] - top]
        return [math.exp(b1 - _log_sum(b0, b1)) for b0, b1 in belief]


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def label_counts(html: str, main_text: str) -> Counter[str]:
    """Counts of signs and edges in a page whose main text is known, one block to a line.

    A block of text is content if it is a line of the main text.  Any other
    node is if most of the text below it is.
    """
    nodes = PageTree(html).nodes
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    balance = [0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        text = block_text(nodes[i])
        balance[i] += len(text) if text in lines else -len(text)
        if i:
            balance[nodes[i].parent] += balance[i]
    labels = [int(block_text(node) in lines if node.words else b > 0) for node, b in zip(nodes, balance)]
    counts = Counter(f"{sign}|{y}" for node, y in zip(signs(nodes), labels) for sign in node)
    counts.update(f"edge {labels[node.parent]}|{y}" for node, y in zip(nodes[1:], labels[1:]))
    return counts


def learn_content_model(labelled: DataFrame) -> ContentModel:
    """The model from pages with known main text: ``html, main_text``.

    Pages are counted where they lie; only the sums, one for each sign and
    label, come to the driver.  Rows with a null are ignored.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in slices(batches):
            for html, text in zip(*(batch.column(c).to_pylist() for c in ("html", "main_text"))):
                total.update(label_counts(html, text))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["key", "n"])

    rows = labelled.select("html", "main_text").dropna().mapInArrow(count, "key string, n long")
    return ContentModel.of({row["key"]: row["n"] for row in rows.groupBy("key").agg(F.sum("n").alias("n")).collect()})


def main_text(html: str, model: ContentModel) -> str:
    """The content blocks of a page in page order, one to a line."""
    nodes = PageTree(html).nodes
    blocks = [block_text(node) for node, p in zip(nodes, model.marginals(nodes)) if p >= 0.5 and node.words]
    return "\n".join(block for block in blocks if block)


def extract_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``, which has ``page_id, url, html``.

    A null or empty page, and one without content, has an empty text.  Broken
    markup is read as a browser would: open elements end where they must, and a
    tag that the end of the page cuts off is dropped.  Each row is read by
    itself, and other columns are not read.
    """
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(html, model) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
