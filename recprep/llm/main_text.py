"""Extract the main text of web pages.

Boosted trees judge every node of a page by its place, its tag and attribute
words, how dense its text and links are, and its siblings. A page is then
labelled from the root down: a part of the page is kept whole, dropped whole,
or divided among its children, whichever suits all judgements below it best.
So no kept node lies in a dropped one.

The trees are trained when first needed, on generated pages whose parts have
known roles.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm.boosting import BoostedTrees
from recprep.sources.tables import read_table

#: Comments, and elements whose content is never text, go with their content.
#: A head without an end tag ends where something follows that cannot stand in
#: one; of other elements that lack it, only those of raw text hold all the rest.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>"
    r"|<head\b[^>]*>(?:(?:(?!<body\b).)*?</head\s*>|(?:\s+|<!--.*?-->|<(?:meta|link|base)\b[^>]*>"
    r"|<(title|script|style|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z))*+)"
    r"|<(script|style|noscript|template|iframe|textarea)\b[^>]*>.*?(?:</\2\s*>|\Z)"
    r"|<(svg|select|button)\b[^>]*>(?:.*?</\3\s*>)?"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+")
#: Elements inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a following one of the same kind closes.
CLOSES = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}
#: Words of tags and attributes that tell a node's role.
MAIN = frozenset("article main content post entry story body text blog page prose".split())
ASIDE = frozenset(
    "nav menu header footer sidebar aside ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent "
    "notice alert popup modal newsletter subscribe signup form login search share social related recommended comment "
    "comments reply replies respond discussion disqus breadcrumb breadcrumbs pagination pager copyright legal widget "
    "toolbar tags meta navigation contentinfo complementary dialog".split())


class Node:
    """An element of a page, or a block of text directly inside one."""

    __slots__ = ("tag", "depth", "words", "parent", "children", "text", "chars", "linked", "size", "order")

    def __init__(self, tag: str, parent: Node | None, words: frozenset = frozenset(), text: str = ""):
        self.tag, self.parent, self.words, self.text = tag, parent, words, text
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[Node] = []
        self.order = len(parent.children) if parent else 0
        self.chars = self.linked = 0
        self.size = 1
        if parent:
            parent.children.append(self)


def parse(page: str) -> list[Node]:
    """Nodes of a page, parents before children; text blocks have tag ``#``."""
    root = Node("html", None)
    nodes, here = [root], root
    pieces: list[str] = []
    linked = position = 0
    in_link = False

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            block = Node("#", here, text=text)
            block.chars, block.linked = len(text), min(linked, len(text))
            nodes.append(block)
        pieces.clear()
        linked = 0

    for match in TOKEN.finditer(page):
        between = page[position:match.start()]
        position = match.end()
        if between:
            pieces.append(between)
            linked += len(between) * in_link
        closing, tag, attributes = match[4], (match[5] or "").lower(), match[6]
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                pieces.append(" ")
            continue
        flush()
        in_link = False
        if closing:
            up = here
            while up.parent and up.tag != tag:
                up = up.parent
            if up.tag == tag and up.parent:
                here = up.parent
            continue
        if here.tag == "p" or here.tag in CLOSES.get(tag, ()):
            here = here.parent
        if tag in ("html", "body"):
            continue
        found = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes)) if attributes else ""
        node = Node(tag, here, frozenset(w.lower() for w in WORDS.findall(found)) if found else frozenset())
        nodes.append(node)
        if tag not in EMPTY:
            here = node
    pieces.append(page[position:])
    flush()
    for node in reversed(nodes):
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.size += node.size
    return nodes


def features(nodes: list[Node]) -> list[tuple]:
    """What the trees see of each node."""
    rows: list[tuple] = []
    roles: dict[int, tuple[int, int]] = {}
    total = max(nodes[0].chars, 1)
    # Where a page marks its main part, text elsewhere is less likely to be main.
    marked = max((n.chars for n in nodes if (n.words & MAIN or n.tag in MAIN) and not n.words & ASIDE), default=0) / total
    for node in nodes:
        above = roles.get(id(node.parent), (0, 0))
        main = len(node.words & MAIN) + (node.tag in MAIN)
        aside = len(node.words & ASIDE) + (node.tag in ASIDE)
        roles[id(node)] = (above[0] + main, above[1] + aside)
        parent = node.parent or node
        rows.append((
            node.depth, main, aside, above[0], above[1], node.chars, node.chars / node.size,
            node.linked / max(node.chars, 1), node.chars / total, node.chars / max(parent.chars, 1),
            len(parent.children), node.order / max(len(parent.children), 1),
            marked, node.tag == "#", node.text[-1:] in tuple(".!?:;\"'”»…"),
        ))
    return rows


def decode(nodes: list[Node], log_odds: np.ndarray) -> str:
    """Text of the nodes kept by the best labelling without contradictions."""
    keep = np.minimum(log_odds, 0) - np.log1p(np.exp(-np.abs(log_odds)))
    drop = np.minimum(-log_odds, 0) - np.log1p(np.exp(-np.abs(log_odds)))
    place = {id(node): i for i, node in enumerate(nodes)}
    kept, dropped, divided = keep.tolist(), drop.tolist(), [0.0] * len(nodes)
    # A divided node has no label, at the price of a sure one's doubt.
    for i in range(len(nodes) - 1, 0, -1):
        up = place[id(nodes[i].parent)]
        kept[up] += kept[i]
        dropped[up] += dropped[i]
        divided[up] += max(kept[i], dropped[i], divided[i] - 0.7 if nodes[i].children else -np.inf)
    state: list[bool | None] = [None] * len(nodes)
    texts = []
    for i, node in enumerate(nodes):
        above = state[place[id(node.parent)]] if node.parent else None
        if above is None and not (node.children and divided[i] - 0.7 > max(kept[i], dropped[i])):
            above = kept[i] >= dropped[i]
        state[i] = above
        if above and node.text:
            texts.append(node.text)
    return "\n".join(texts)


#: Parts of generated pages: tag, attribute words and how their text looks.
LAYOUT = {
    "links": ("nav div ul header section", "menu nav navigation navbar breadcrumb pagination pager toolbar links related tags"),
    "short": ("div aside header section p", "ad advert sponsored promo banner cookie notice alert consent share social newsletter login"),
    "form": ("form div", "search subscribe signup login form respond contact"),
    "end": ("footer div", "footer copyright legal contentinfo bottom"),
    "long": ("div section aside ol", "comments comment replies discussion sidebar widget related disqus"),
}


def generated_page(rng: random.Random) -> tuple[str, set[str]]:
    """A page of random layout, and the texts of its main blocks."""
    main: set[str] = set()

    def sentence(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("abcdeimnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))).capitalize() + "."

    def linked(text: str) -> str:
        """``text`` with some of its words in a link."""
        words = text.split(" ")
        first = rng.randrange(len(words))
        last = min(len(words), first + rng.randint(1, 6))
        return " ".join([*words[:first], f'<a href="/">{" ".join(words[first:last])}</a>', *words[last:]])

    def part(kind: str, plain: bool = False) -> str:
        """A part beside the main text; ``plain`` ones have a name that tells nothing."""
        tags, words = (x.split() for x in LAYOUT[kind])
        tag = "div" if plain else rng.choice(tags)
        named = tag in ASIDE and rng.random() < 0.5
        word = sentence(1, 1)[:-1].lower() if plain else rng.choice(words)
        mark = "" if named else f' {rng.choice(("class", "id"))}="{word}{rng.choice(("", "-box", " wide"))}"'
        if kind == "links":
            inner = "<ul>" + "".join(f'<li><a href="/">{sentence(1, 3)[:-1]}</a></li>' for _ in range(rng.randint(2, 9))) + "</ul>"
        elif kind == "long":
            inner = "".join(f"<{t}>{sentence(4, 60)}</{t}>" for t in [rng.choice(("p", "div", "li"))] * rng.randint(1, 6))
        else:
            inner = sentence(2, 14)
        return f"<{tag}{mark}>{inner}</{tag}>"

    tag, mark = rng.choice((("article", ""), ("main", ""), ("div", ' class="content"'), ("div", ' id="post-body"'),
                            ("div", ' class="entry"'), ("section", ' class="story"'), ("div", ""), ("", "")))
    told = tag not in ("", "div") or bool(mark)
    blocks = []
    for i in range(rng.choice((1, 2, 4, 8, 15, 25))):
        titled = i == 0 and rng.random() < 0.8
        text = sentence(2, 12)[:-1] if titled else sentence(1, 90)
        main.add(text)
        kind = "h1" if titled else rng.choice(("p", "p", "p", "p", "li", "h2", "blockquote"))
        block = f"<{kind}>{linked(text) if kind == 'p' and rng.random() < 0.2 else text}</{kind}>"
        blocks.append(f"<header>{block}</header>" if titled and told and rng.random() < 0.3 else block)
        if rng.random() < 0.08:
            blocks.append(part(rng.choice(("short", "links", "form"))))
    alone = rng.random() < 0.15
    before = [] if alone else [part(rng.choice(("links", "links", "short", "form"))) for _ in range(rng.randint(0, 4))]
    after = [] if alone else [
        part(rng.choice(("long", "links", "short", "end", "form")), told and rng.random() < 0.3) for _ in range(rng.randint(0, 4))]
    body = "".join(blocks)
    page = "".join([*before, f"<{tag}{mark}>{body}</{tag}>" if tag else body, *after])
    return (f'<div class="wrapper">{page}</div>' if rng.random() < 0.4 else page), main


@cache
def trained(pages: int = 400, seed: int = 3) -> BoostedTrees:
    """Trees fitted to ``pages`` generated pages; the same in every process."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        page, main = generated_page(rng)
        nodes = parse(page)
        held = {id(n): float(n.text in main) * n.chars for n in nodes}
        for node in reversed(nodes):
            if node.parent:
                held[id(node.parent)] += held[id(node)]
        rows += features(nodes)
        labels += [held[id(n)] > 0.5 * n.chars for n in nodes]
    return BoostedTrees().fit(np.array(rows, float), np.array(labels, float))


def main_texts(pages: list[str | None]) -> list[str]:
    """Main text of each page, judged together."""
    parsed = [parse(page or "") for page in pages]
    if not parsed:
        return []
    odds = trained().log_odds(np.array([row for nodes in parsed for row in features(nodes)], float))
    ends = np.cumsum([len(nodes) for nodes in parsed])
    return [decode(nodes, odds[end - len(nodes):end]) for nodes, end in zip(parsed, ends, strict=True)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` to ``pages(html)``; such columns are replaced.

    Blocks are joined by line feeds in page order, with single spaces inside
    and character references decoded. NULL and empty pages, and pages without
    a main text, give an empty string.
    """

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [t for i in range(0, len(batch), 100) for t in main_texts(batch.iloc[i:i + 100].tolist())]
            yield pd.Series(found, dtype=object)

    return pages.withColumn("text", text("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")
