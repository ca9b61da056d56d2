"""Main text of web pages by scoring the tree of their elements.

Every paragraph gives points for its length and its commas to the elements
around it, fewer the farther they are, and fewer the more of its text is links.
The best container is the page's article. It is kept with those of its siblings
that score well themselves. If the page does not mark its article, paragraphs and
loose text beside the container belong to it too if they read like prose, and
headings if they lead to text that is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.llm.arrays import slices
from tickdeck.llm.storage import expect_long_texts
from tickdeck.sources.tables import read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|textarea|title|noscript|template|svg|iframe)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<[!?/][^>]*>|<[a-z][^<>]*>|(?P<text>[^<]+|<)""", re.S | re.I)

BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = set("aside button dialog footer form head menu nav search select".split())
# An opening tag closes an open element of these kinds first.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
# Names of elements beside the text. A name counts only if all its parts are such words or neutral ones.
ASIDE = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices
    alert popup modal overlay comment comments commentlist disqus replies respond newsletter subscribe subscription signup""".split())
# Within an article these also occur as ids of its own sections, so there only a class or role counts.
AROUND = set("""sidebar aside complementary widget widgets menu navbar navigation nav breadcrumb breadcrumbs pagination pager toolbar footer
    contentinfo share sharing social related recommended login search""".split())
HEADERS = {("header",), ("site", "header"), ("masthead",)}
NEUTRAL = set("""site page post article blog entry user reader top bottom left right main primary secondary box block area bar container wrapper
    wrap inner outer list links icons buttons form slot unit thread posts articles stories items""".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+")
CONTENT = {"article", "content", "main", "story", "post", "entry"}
# Only containers are judged by their names, never a heading or paragraph.
CONTAINERS = set("div section ul ol dl table figure details center fieldset span".split())
# Elements whose points go to the element around them.
PASSAGE = re.compile(r"p|pre|h\d|li|dd|dt|td|th|blockquote")
SENTENCE_END = re.compile(r"""[.!?:…。！？]["'”’»)\]]*$""")
PROSE_LENGTH = 80


class Element:
    """An element with the points, text length and link length of the text in it."""

    __slots__ = ("tag", "parent", "left_out", "in_article", "outer", "score", "size", "links", "part")

    def __init__(self, tag: str, parent: Element | None, left_out: bool):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.in_article = tag in ("article", "main") or bool(parent and parent.in_article)
        # References only lead upwards, so that a page's elements are freed at once.
        self.outer: Element | None = None if tag in BLOCKS or not parent else parent.block
        self.score, self.size, self.links = 0.0, 0, 0.0
        self.part: Element | bool | None = None

    @property
    def block(self) -> Element:
        """The nearest block element, which may be this one."""
        return self.outer or self


def _names_aside(attribute: str, names: list[str], in_article: bool) -> bool:
    """Whether one of an attribute's names says as a whole that an element stands beside the text."""
    words = ASIDE if in_article and attribute == "id" else ASIDE | AROUND
    for name in names:
        parts = tuple(part.lower() for part in NAME_PART.findall(name))
        if not in_article and parts in HEADERS or not words.isdisjoint(parts) and all(p in words or p in NEUTRAL for p in parts):
            return True
    return False


def _left_out(tag: str, attributes: str, parent: Element) -> bool:
    if tag in LEFT_OUT:
        return True
    if tag == "header":
        return not parent.in_article
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    if HIDDEN.search(attributes):
        return True
    if tag not in CONTAINERS:
        return False
    named = [(a.lower(), (x or y or z).split()) for a, x, y, z in ATTRIBUTE.findall(attributes)]
    if any(name.lower() in CONTENT for _, names in named for name in names):
        return False
    return any(_names_aside(attribute, names, parent.in_article) for attribute, names in named)


def text_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str, float]]]:
    """All elements in page order, the root first, and every block of text with its element and the share of it that is links."""
    top = Element("", None, False)
    elements = [top]
    blocks, pieces, linked, in_link, open_tags = [], [], 0, 0, {}

    def finish() -> None:
        nonlocal pieces, linked
        if pieces and not top.left_out and (text := " ".join("".join(pieces).split())):
            blocks.append((top, text, min(1.0, linked / len(text))))
        pieces, linked = [], 0

    def close(until: Element) -> None:
        """Leave elements up to and including this one."""
        nonlocal top, in_link
        last = None
        while last is not until:
            last, top = top, top.parent
            open_tags[last.tag] -= 1
            in_link -= last.tag == "a"

    def enclosing(tags: set[str], inline: bool) -> Element | None:
        """The nearest open element of these kinds; an inline one is only sought inside its block."""
        if not any(open_tags.get(t) for t in tags):
            return None
        at = top
        while at.parent and at.tag not in tags:
            if inline and at.tag in BLOCKS:
                return None
            at = at.parent
        return at if at.parent else None

    for token in TOKEN.finditer(page):
        if text := token["text"]:
            if not top.left_out:
                text = html.unescape(text) if "&" in text else text
                pieces.append(text)
                if in_link:
                    linked += len(text)
            continue
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        block = tag in BLOCKS
        if block:
            finish()
        elif tag == "br":
            pieces.append(" ")
        if token["end"]:
            if found := enclosing({tag}, not block):
                close(found)
            continue
        if block and (found := enclosing({"p"}, False)):
            inner = top
            while inner is not found and inner.tag not in BLOCKS:
                inner = inner.parent
            if inner is found:
                close(found)
        if tag in CLOSES and (found := enclosing(CLOSES[tag], False)):
            between = top
            while between is not found and between.tag not in ("ul", "ol", "dl", "table"):
                between = between.parent
            if between is found:
                close(found)
        if tag not in EMPTY:
            top = Element(tag, top, top.left_out or _left_out(tag, token["more"], top))
            elements.append(top)
            open_tags[tag] = open_tags.get(tag, 0) + 1
            in_link += tag == "a"
    finish()
    return elements, blocks


def main_text(page: str) -> str:
    """The article of a page, its blocks in page order with an empty line between them; empty if there is none."""
    elements, blocks = text_blocks(page)
    if not blocks:
        return ""
    for element, text, links in blocks:
        holder = element.block
        near = holder.parent if holder.parent and PASSAGE.fullmatch(holder.tag) else holder
        near.score += (1 + text.count(",") + len(text) / 100) * (1 - links)
        near.size += len(text)
        near.links += links * len(text)
    for element in reversed(elements[1:]):  # children come after their parents
        above = element.parent
        above.score += element.score * 0.5
        above.size += element.size
        above.links += element.links
    best, most = blocks[0][0].block, 0.0
    for element in elements:
        if element.size:
            value = element.score * (1 - element.links / element.size)
            if value > most or value == most and element.tag in ("article", "main"):
                best, most = element, value
    marked = best
    while marked and marked.tag not in ("article", "main"):
        marked = marked.parent
    best = marked or best
    while not marked and best.parent and best.parent.size == best.size:  # a wrapper with no other text
        best = best.parent
    for element in elements:  # the best container or the sibling of it that an element lies in; true if it is one itself
        above = element.parent
        if element is best or above and above is best.parent:
            element.part = True
        elif above:
            element.part = above if above.part is True else above.part
    kept, follows = [], False
    for element, text, links in reversed(blocks):
        holder = element.block
        part = holder if holder.part is True else holder.part
        keep = part is best
        if not keep and (part or holder is best.parent):
            # A sibling of the best container, or text beside it.
            keep = links < 0.5 and (part.score if part else 0) >= max(2.0, 0.2 * most)
            if not keep and not marked and (part is None or part is holder and PASSAGE.fullmatch(part.tag)):
                keep = _is_prose(text, links) or bool(part and part.tag[0] == "h" and follows and links < 0.5)
        if keep:
            kept.append(text)
        follows = keep
    return "\n\n".join(reversed(kept))


def _is_prose(text: str, links: float) -> bool:
    """Whether a text is long and mostly not links, or a short sentence without any."""
    return links < 0.5 if len(text) >= PROSE_LENGTH else not links and bool(SENTENCE_END.search(text))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` with the main text of every whole page; null html counts as empty. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [main_text(page or "") for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    expect_long_texts(pages.sparkSession)
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return own.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all stored pages with its length in code points."""
    texts = extract(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
