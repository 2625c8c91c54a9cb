"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page is reduced to a tree of its
blocks; menus, adverts and other parts that their markup names are left out.
The tree is aligned with those of a few reference pages of the host by simple
tree matching. Texts that are the same in at least half of them are template,
so an odd page among them does no harm; the others fill slots. The innermost
element that holds nearly all of the differing text, over all of the host's
pages, is the host's content element. Every page's text is taken from it whole,
or from the ``article`` or ``main`` right around it, together with a title that
stands before it and what lies between the two. Markup alone decides only where
nothing was learned or a page lacks the element.

For the alignment, elements of one name and parent count as one. An element then
has at most one counterpart, and the work grows with the length of a page, not
with its square. Trees are flat lists, so pages may nest to any depth.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plcgrid.llm.storage import saved
from plcgrid.llm.urls import url_host

# The share of a host's differing text that its content element holds at least.
MIN_SHARE = 0.8

# The most pages of a host that each of its pages is aligned with.
REFERENCES = 3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
LEFT_OUT = frozenset("aside button dialog footer form head iframe math menu nav noscript object script select style svg template textarea".split())
CONTENT = ("article", "main")

# Titles that may stand outside the content element, the likelier one last.
TITLES = ("h2", "h1")

# Whole class names and roles that mark a part as no content, and whole ids that do. Other ids don't count, as many
# are made from headings, nor do names that contain such a word beside others; the alignment decides on those.
NO_CONTENT = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsors sponsored promo promos banner nav navbar navigation menu menubar"
    " breadcrumb breadcrumbs sidebar footer contentinfo masthead comments replies disqus cookies consent popup modal newsletter subscribe"
    " share login hidden notice notices".split()
)
NO_CONTENT_IDS = frozenset("comments disqus_thread respond".split())

# Words that mark a block as no content in a name of several words, such as "cookie-notice", if the rest are FILLERS.
NO_CONTENT_WORDS = NO_CONTENT - {"hidden", "notice", "notices"} | frozenset("comment cookie gdpr reply signup".split())
FILLERS = frozenset(
    "and area bar body block bottom box button buttons container content form group inner item items left link links list main message"
    " notice outer overlay page panel post right section site social thread top widget wrap wrapper".split()
)

# Start tags that end an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@lru_cache(1 << 16)
def _path(parent: int, name: str) -> int:
    """A 64-bit checksum of an element's name and of those around it."""
    return int.from_bytes(blake2b(f"{parent} {name}".encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


@lru_cache(1 << 16)
def _no_content_name(name: str) -> bool:
    """Whether a name of several words, such as a class, says that a block is no content."""
    words = set(name.replace("_", "-").split("-"))
    return not NO_CONTENT_WORDS.isdisjoint(words) and words <= NO_CONTENT_WORDS | FILLERS


class _Open:
    """An open element; ``element`` is its number once it holds a text, ``block`` the place of the innermost block around or at it."""

    __slots__ = ("tag", "name", "out", "inside", "block", "element")

    def __init__(self, tag: str, name: str, out: bool, inside: bool, block: int) -> None:
        self.tag, self.name, self.out, self.inside, self.block, self.element = tag, name, out, inside, block, -1


class Page(HTMLParser):
    """The blocks of text of a page, in order, and the elements around them, without parts that are no content.

    Element 0 is the page. Elements come after those around them.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.paths, self.tags = [0], [0], [""]
        self.texts: list[str] = []
        self.elements: list[int] = []
        self._open: list[_Open] = []
        self._tags: Counter = Counter()
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._flush()

    def _element(self) -> int:
        """The innermost open block; it and those around it get numbers if they have none yet."""
        new = []
        at = self._open[-1].block if self._open else -1
        while at >= 0 and self._open[at].element < 0:
            new.append(at)
            at = self._open[at - 1].block if at else -1
        element = self._open[at].element if at >= 0 else 0
        for at in reversed(new):
            self.parents.append(element)
            self.paths.append(_path(self.paths[element], self._open[at].name))
            self.tags.append(self._open[at].tag)
            element = self._open[at].element = len(self.parents) - 1
        return element

    def _flush(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.texts.append(text)
            self.elements.append(self._element())
        self._text = []

    def _close_to(self, at: int) -> None:
        if self._open[-1].block >= at:
            self._flush()
        while len(self._open) > at:
            self._tags[self._open.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._flush()
            self._text.append(" ")
            return
        if tag not in INLINE:
            self._flush()
            ended = ENDS.get(tag, {"p"})
            at = self._open[-1].block if self._open else -1
            while at >= 0:
                if self._open[at].tag in ended:
                    self._close_to(at)
                    break
                if self._open[at].tag != "p":
                    break
                at = self._open[at - 1].block if at else -1
        around = self._open[-1] if self._open else None
        inside = around is not None and (around.inside or around.tag in CONTENT)
        out = tag in LEFT_OUT or (tag == "header" and not inside) or (around is not None and around.out)
        name = tag
        if attrs:
            named = {k: v or "" for k, v in attrs if k in ("class", "role", "hidden", "id")}
            kinds = f"{named.get('class', '')} {named.get('role', '')}".lower().split()
            out |= "hidden" in named
            if tag not in ("html", "body", *CONTENT):
                out |= not NO_CONTENT.isdisjoint(kinds)
                if tag not in INLINE:
                    out |= any(map(_no_content_name, kinds)) or (named.get("id", "").lower() in NO_CONTENT_IDS and not tag[1:].isdigit())
            name = ".".join([tag, *named.get("class", "").split()[:1]])
        place = len(self._open)
        self._open.append(_Open(tag, name, out, inside, place if tag not in INLINE else around.block if around else -1))
        self._tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._tags[tag]:
            at = len(self._open) - 1
            while self._open[at].tag != tag:
                at -= 1
            self._close_to(at)

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].out):
            self._text.append(data)


class Tree(NamedTuple):
    """A page as flat lists: the elements' parents, paths and kinds, and each text's element, checksum and length.

    The kind is -1 for an ``article`` or ``main``, the place in :data:`TITLES` from 1 for a title, else 0.
    """

    parents: list[int]
    paths: list[int]
    kinds: list[int]
    elements: list[int]
    sums: list[int]
    chars: list[int]


def page_tree(html: str) -> Tree:
    page = Page(html)
    kinds = [-1 if tag in CONTENT else TITLES.index(tag) + 1 if tag in TITLES else 0 for tag in page.tags]
    sums = [crc32(text.encode("utf-8", "replace")) for text in page.texts]
    return Tree(page.parents, page.paths, kinds, page.elements, sums, [len(text) for text in page.texts])


def heaviest_in_order(places: list[int], weights: list[int]) -> tuple[int, list[int]]:
    """The largest total of positive weights of items whose places rise, and these items.

    Places are all different. Kept are the last places of the best choices so far, with rising totals.
    """
    ends: list[int] = []
    totals: list[int] = []
    items: list[int] = []
    before: list[int] = []
    for i, (place, weight) in enumerate(zip(places, weights)):
        at = bisect_left(ends, place)
        total = weight + (totals[at - 1] if at else 0)
        before.append(items[at - 1] if at else -1)
        worse = at
        while worse < len(ends) and totals[worse] <= total:
            worse += 1
        ends[at:worse], totals[at:worse], items[at:worse] = [place], [total], [i]
    found, i = [], items[-1] if items else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return totals[-1] if totals else 0, found[::-1]


class _Folded:
    """A tree in which elements of one path are one: the children and text checksums of each path, in page order."""

    def __init__(self, tree: Tree) -> None:
        self.children: dict[int, list[int]] = {}
        self.place: dict[int, int] = {}
        for parent, path in zip(tree.parents, tree.paths):
            if path not in self.children:
                self.children[path] = []
                self.place[path] = len(self.place)
                if path:
                    self.children[tree.paths[parent]].append(path)
        self.texts: dict[int, set[int]] = {path: set() for path in self.children}
        for element, total in zip(tree.elements, tree.sums):
            self.texts[tree.paths[element]].add(total)


def matched_paths(a: _Folded, b: _Folded) -> list[int]:
    """Simple tree matching: the paths of the most elements and texts that both trees share in order."""
    weight: dict[int, int] = {}
    chosen: dict[int, list[int]] = {}
    for path in reversed(a.children):
        if path in b.children:
            shared = [child for child in a.children[path] if child in weight]
            total, items = heaviest_in_order([b.place[child] for child in shared], [weight[child] for child in shared])
            weight[path] = 1 + total + len(a.texts[path] & b.texts[path])
            chosen[path] = [shared[i] for i in items]
    found = [0]
    for path in found:
        found += chosen[path]
    return found


def slots(page: Tree, references: list[tuple[Tree, _Folded]]) -> dict[tuple[int, int, int], int]:
    """Differing characters of ``page`` by path, depth and kind of element; none if all references equal the page.

    A text differs if fewer than half of the references hold it in the same
    place. Of several elements with one path the largest counts. Only titles
    may be elements of a single text, and ``article`` and ``main``.
    """
    others = [folded for tree, folded in references if tree != page]
    if not others:
        return {}
    own = _Folded(page)
    same: Counter = Counter()
    for other in others:
        for path in matched_paths(own, other):
            same.update((path, text) for text in own.texts[path] & other.texts[path])
    size, texts, depth = [0] * len(page.parents), [0] * len(page.parents), [0] * len(page.parents)
    for element, text, chars in zip(page.elements, page.sums, page.chars):
        texts[element] += 1
        if 2 * same[page.paths[element], text] < len(others):
            size[element] += chars
    for i in range(1, len(depth)):
        depth[i] = depth[page.parents[i]] + 1
    for i in range(len(depth) - 1, 0, -1):
        size[page.parents[i]] += size[i]
        texts[page.parents[i]] += texts[i]
    found: dict[tuple[int, int, int], int] = {}
    for i, kind in enumerate(page.kinds):
        if size[i] and (kind or texts[i] > 1 or i == 0):
            key = page.paths[i], depth[i], max(kind, 0)
            found[key] = max(found.get(key, 0), size[i])
    return found


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [json.dumps(page_tree(x.as_py() or ""), separators=(",", ":")) for x in batch["html"]]
        yield pa.record_batch([batch["host"], pa.array(trees, pa.string())], ["host", "tree"])


@lru_cache(64)
def _reference(tree: str) -> tuple[Tree, _Folded]:
    page = Tree(*json.loads(tree))
    return page, _Folded(page)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter = Counter()
        for host, tree, references in zip(*[batch[x].to_pylist() for x in ("host", "tree", "references")], strict=True):
            for element, n in slots(Tree(*json.loads(tree)), [_reference(x) for x in references]).items():
                found[host, *element] += n
        rows = [(*element, n) for element, n in found.items()]
        kinds = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
        yield pa.record_batch([pa.array([x[i] for x in rows], kind) for i, kind in enumerate(kinds)], ["host", "path", "depth", "title", "chars"])


def content_elements(pages: DataFrame) -> DataFrame:
    """Per ``host``, the paths of its content ``element`` and of its ``title``, from its pages' ``html``; null where no text differs."""
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Trees are small but take long to align, so they are dealt evenly to all tasks.
    trees = saved(pages.select("host", "html").mapInArrow(_trees, "host string, tree string").repartition(tasks), "trees")
    digest = F.xxhash64("tree")
    # The first tree of each of several parts, so that no task ever holds all trees of a host.
    parts = 4 * REFERENCES
    firsts = F.array(*[F.min(F.when(F.pmod(digest, F.lit(parts)) == i, F.struct(digest.alias("digest"), "tree"))) for i in range(parts)])
    chosen = F.slice(F.array_sort(F.array_compact(firsts)), 1, REFERENCES)["tree"]
    references = saved(trees.groupBy("host").agg(chosen.alias("references")), "references")
    found = trees.join(references, "host").mapInArrow(_slots, "host string, path long, depth int, title int, chars long")
    found = found.groupBy("host", "path", "depth", "title").agg(F.sum("chars").alias("chars"))
    large = F.when((F.col("title") == 0) & (F.col("chars") >= MIN_SHARE * F.col("most")), F.struct("depth", "path"))
    title = F.when(F.col("title") > 0, F.struct("title", "chars", "path"))
    return (
        found.withColumn("most", F.max("chars").over(Window.partitionBy("host")))
        .groupBy("host")
        .agg(F.max(large)["path"].alias("element"), F.max(title)["path"].alias("title"))
    )


def _within(page: Page, chosen: set[int]) -> list[int]:
    """The texts inside the chosen elements."""
    inside = [i in chosen for i in range(len(page.parents))]
    for i in range(1, len(inside)):
        inside[i] |= inside[page.parents[i]]
    return [i for i, element in enumerate(page.elements) if inside[element]]


def main_text(html: str, element: int | None, title: int | None = None) -> str:
    """The text of a page inside its host's content element, one line for each block.

    The innermost ``article`` or ``main`` around that element is taken whole.
    If it holds no title of its own, the host's ``title`` before it is added,
    with all blocks between them. A page without the element gives its
    ``article``, else its ``main``, else all of its blocks.
    """
    page = Page(html)
    chosen = {i for i, path in enumerate(page.paths) if element and path == element}
    for tag in () if chosen else CONTENT:
        chosen = chosen or {i for i, t in enumerate(page.tags) if t == tag}
    if not chosen:
        return "\n".join(page.texts)
    # The innermost article or main around each element, or 0.
    around = [0] * len(page.parents)
    for i in range(1, len(around)):
        around[i] = i if page.tags[i] in CONTENT else around[page.parents[i]]
    texts = _within(page, {around[i] or i for i in chosen})
    if texts and title and not any(page.tags[page.elements[i]] in TITLES for i in texts):
        before = [i for i in range(texts[0]) if page.paths[page.elements[i]] == title]
        texts = [*range(before[-1], texts[0]), *texts] if before else texts
    return "\n".join(page.texts[i] for i in texts)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*[batch[x].to_pylist() for x in ("html", "element", "title")], strict=True)
        texts = [main_text(html or "", element, title) for html, element, title in rows]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each row of ``pages``.

    A null page is empty and gives an empty text. Pages without a usable
    ``url`` are treated as one host. Repeated rows get equal texts. Pages may be
    of any length and nest to any depth. Other columns aren't read.
    """
    kinds = {"page_id": "long", "url": "string", "html": "string"}
    rows = pages.select(*[F.col(c).cast(kind).alias(c) for c, kind in kinds.items()], url_host().alias("host"))
    elements = saved(content_elements(rows), "elements")
    return rows.join(elements, "host", "left").mapInArrow(_texts, "page_id long, url string, text string")
