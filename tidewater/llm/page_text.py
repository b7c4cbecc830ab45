"""Main text of web pages by wrapper induction.

Pages of one host come from a template. Their element trees are aligned with the
host's most frequent tree by simple tree matching, which pairs as many nodes as
it can without changing their order. Aligned nodes form a slot. Where a slot
holds the same text on nearly all pages, the text belongs to the template; where
it varies, it is content.

Menus, adverts, page footers and reader comments vary as well. They are known
by their elements' tags, roles and class names, and by the article element if a
page has one.

Repeated siblings (items of a list, paragraphs) are one node of a tree, so trees
stay small however long the pages are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table, ship_package, stored

# A template's text stands under at least this share of a host's titles. Hosts
# with fewer different titles than the least show too little to tell.
TEMPLATE_SHARE = 0.9
LEAST_TITLES = 5

# Siblings up to this far apart with the same tag are one node: lists of items
# that consist of several elements fold too.
LIST_PERIOD = 4
# Elements nested deeper share the node that holds them.
TREE_DEPTH = 64

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Opening one of these ends an open element of the others, if no holder lies between.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
HOLDERS = frozenset("ul ol dl table select".split())

NO_CONTENT_TAGS = frozenset("""aside button canvas dialog footer form head iframe menu nav noscript object script select
    style svg template textarea title""".split())
NO_CONTENT_WORDS = frozenset("""ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices
    pagination popup promo promoted promotion related share sharing sidebar signup skip social sponsor sponsored subscribe
    subscription toolbar widget""".split())
NO_CONTENT_ROLES = frozenset("""alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split())
_WORDS = re.compile(r"[a-z]+")


def _no_content(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element states that it holds something else than the article."""
    if tag in NO_CONTENT_TAGS or attributes.get("role") in NO_CONTENT_ROLES or "hidden" in attributes:
        return True
    if tag in ("html", "body"):
        return False
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
    words = (_WORDS.findall(name) for name in names)
    # "has-sidebar" or "no-ads" describe an element beside or without one
    return any(not NO_CONTENT_WORDS.isdisjoint(own) and own[0] not in ("has", "no", "with", "without") for own in words if own)


class Page(HTMLParser):
    """A page's folded element tree and its blocks of text.

    ``nodes`` holds each node's parent and tag. A block is ``(node, text)``; only
    those that may be content are kept."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes: list[tuple[int, str]] = [(-1, "")]
        self.title = ""
        self._children: list[list[int]] = [[]]
        # tag, node, depth, whether it can't be content, whether it lies in the article
        self._open: list[tuple[str, int, int, bool, bool]] = [("", 0, 0, False, False)]
        self._tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._unlinked = False
        self._blocks: list[tuple[int, str, bool, bool]] = []
        self._has_article = False
        self.feed(html)
        self.close()
        self._end_block()
        self.blocks = [(node, text) for node, text, article, linked in self._blocks
                       if (article if self._has_article else not linked)]
        self.title = self.title or (self.blocks[0][1] if self.blocks else "")

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        tag, node, _, excluded, article = self._open[-1]
        if text and not excluded:
            self._blocks.append((node, text, article, not self._unlinked))
        if text and not self.title and any(entry[0] == "title" for entry in self._open[-2:]):
            self.title = text
        self._text, self._unlinked = [], False

    def _close(self, tags: tuple[str, ...], up_to: frozenset[str] = frozenset()) -> None:
        """End the innermost open element with one of the tags and all within it."""
        if any(self._tags[tag] for tag in tags):
            for place in range(len(self._open) - 1, 0, -1):
                if self._open[place][0] in tags:
                    self._tags.subtract(entry[0] for entry in self._open[place:])
                    del self._open[place:]
                    return
                if self._open[place][0] in up_to:
                    return

    def _node(self, parent: int, tag: str) -> int:
        for child in self._children[parent][-LIST_PERIOD:]:
            if self.nodes[child][1] == tag:
                return child
        self.nodes.append((parent, tag))
        self._children.append([])
        self._children[parent].append(len(self.nodes) - 1)
        return len(self.nodes) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self._text.append(" ")
        else:
            self._end_block()
            self._close(("p",), HOLDERS)
            if tag in ENDED_BY:
                self._close(ENDED_BY[tag], HOLDERS)
        if tag in VOID:
            return
        _, node, depth, excluded, article = self._open[-1]
        attributes = dict(attrs)
        own = _no_content(tag, attributes)
        if tag not in INLINE:
            if depth < TREE_DEPTH:
                node, depth = self._node(node, tag), depth + 1
            if not article and not own and (tag in ("article", "main") or attributes.get("role") == "main"
                                            or attributes.get("itemprop") == "articleBody"):
                # an unclosed element before the article doesn't exclude it
                article, excluded, self._has_article = True, False, True
            elif tag == "header" and not article:
                own = True
        elif own:
            own = False  # a few linked words in a sentence
        self._tags[tag] += 1
        self._open.append((tag, node, depth, excluded or own, article))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if self._tags[tag]:
                for place in range(len(self._open) - 1, 0, -1):
                    if self._open[place][0] == tag:
                        del self._open[place]
                        self._tags[tag] -= 1
                        return
                    if self._open[place][0] not in INLINE:
                        return
        elif tag not in VOID:
            self._end_block()
            self._close((tag,))

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        if not self._unlinked and not self._tags["a"] and not data.isspace():
            self._unlinked = True

    def path(self, node: int) -> str:
        tags = []
        while node:
            node, tag = self.nodes[node]
            tags.append(tag)
        return "/".join(tags)

    def shape(self) -> str:
        """The tree as text: each node's parent and tag."""
        return " ".join(f"{parent}{tag}" for parent, tag in self.nodes[1:])


def read_shape(shape: str) -> tuple[list[str], list[list[int]]]:
    """Tags and children of the nodes of ``Page.shape``, with the root as node 0."""
    tags, children = [""], [[]]
    for entry in shape.split():
        digits = re.match(r"\d+", entry)[0]
        children[int(digits)].append(len(tags))
        tags.append(entry[len(digits):])
        children.append([])
    return tags, children


def match_trees(left: tuple[list[str], list[list[int]]], right: tuple[list[str], list[list[int]]]) -> dict[int, int]:
    """Simple tree matching: the largest set of node pairs with equal tags whose
    parents are paired too and whose order is the same in both trees."""
    (tags, children), (other_tags, other_children) = left, right

    @lru_cache(maxsize=None)
    def matched(a: int, b: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """Number of pairs below and with a and b, and the children paired."""
        ours, theirs = children[a], other_children[b]
        best = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
        for i, x in enumerate(ours):
            for j, y in enumerate(theirs):
                same = best[i][j] + matched(x, y)[0] if tags[x] == other_tags[y] else 0
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], same)
        pairs = []
        i, j = len(ours), len(theirs)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((ours[i], theirs[j]))
        return best[-1][-1] + 1, tuple(pairs)

    found, waiting = {}, [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        found[a] = b
        waiting.extend(matched(a, b)[1])
    return found


def _hash(text: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _key(page: Page, node: int, text: str) -> int:
    """A text at its place in the page."""
    return _hash(f"{page.path(node)}\n{text}")


def page_layouts(pages: DataFrame) -> DataFrame:
    """``host, title`` (a hash), ``shape`` and ``blocks`` of each page: the node,
    text and place of every block that may be content, as numbers."""

    def layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.int64()), ("key", pa.int64())]))
        for batch in batches:
            read = [Page(html.as_py() or "") for html in batch.column(1)]
            yield pa.record_batch([
                batch.column(0), pa.array([_hash(page.title) for page in read]), pa.array([page.shape() for page in read]),
                pa.array([[{"node": node, "text": _hash(text), "key": _key(page, node, text)} for node, text in page.blocks]
                          for page in read], kind)], ["host", "title", "shape", "blocks"])

    return pages.select("host", "html").mapInArrow(
        layouts, "host string, title long, shape string, blocks array<struct<node:int,text:long,key:long>>")


def _slots(shapes: DataFrame) -> DataFrame:
    """``host, shape, slots``: the slot of each node of a host's trees. A node
    without a partner has a slot named after its parent's slot and its tag."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for shape, usual in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                tags, children = tree = read_shape(shape)
                found = match_trees(tree, read_shape(usual))
                names = [str(found.get(node, "")) for node in range(len(tags))]
                for parent, own in enumerate(children):
                    for child in own:
                        names[child] = names[child] or f"{names[parent]}/{tags[child]}"
                slots.append(names)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(slots, pa.list_(pa.string()))],
                                  ["host", "shape", "slots"])

    return shapes.select("host", "shape", "usual").mapInArrow(align, "host string, shape string, slots array<string>")


def host_templates(layouts: DataFrame, share: float = TEMPLATE_SHARE, least_titles: int = LEAST_TITLES) -> DataFrame:
    """``host, template``: the places (``key``) of the texts that stand in the same
    slot under at least ``share`` of a host's titles. Counting titles, not
    pages, keeps an article that a host shows many times from looking like a
    template."""
    hosts = layouts.groupBy("host").agg(F.count_distinct("title").alias("titles")).where(F.col("titles") >= least_titles)
    shapes = layouts.groupBy("host", "shape").agg(F.count("*").alias("pages")).join(hosts, "host")
    usual = shapes.groupBy("host").agg(F.max_by("shape", F.struct("pages", "shape")).alias("usual"))
    slots = stored(_slots(shapes.join(usual, "host")), "page-slots")
    # only texts under enough titles, wherever they stand, can fill a slot
    blocks = layouts.select("host", "title", "shape", F.explode("blocks").alias("block")).select(
        "host", "title", "shape", "block.*")
    frequent = blocks.groupBy("host", "text").agg(F.count_distinct("title").alias("seen")).join(hosts, "host").where(
        F.col("seen") >= share * F.col("titles")).select("host", "text", "titles")
    frequent = stored(frequent, "frequent-texts")
    placed = blocks.join(frequent, ["host", "text"]).join(slots, ["host", "shape"]).withColumn(
        "slot", F.element_at("slots", F.col("node") + 1))
    constant = placed.groupBy("host", "slot", "text", "titles").agg(
        F.count_distinct("title").alias("seen"), F.collect_set("key").alias("keys")).where(F.col("seen") >= share * F.col("titles"))
    return constant.groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("keys"))).alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: each page's main text, its blocks in order on lines
    of their own. Character references are decoded and white space within a
    block becomes one space. A null html has no text; pages without a host in
    their url are told apart by marks alone. Repeated rows give repeated rows;
    other columns are ignored."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    layouts = stored(page_layouts(pages.where("host is not null")), "page-layouts")
    # stored, so that its real size decides how the pages meet it
    templates = stored(host_templates(layouts), "host-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, template in zip(batch.column(2), batch.column(3)):
                page, known = Page(html.as_py() or ""), set(template.as_py() or ())
                texts.append("\n".join(
                    text for node, text in page.blocks if not known or _key(page, node, text) not in known))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.join(templates, "host", "left").select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html", "template").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages with its number of characters."""
    ship_package(spark)
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
