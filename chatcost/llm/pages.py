"""Main text of web pages: markup zones, and lines shared with the page of the nearest URL."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.llm.common import materialize, with_text_columns

# Elements that never hold main text, and those that end a block of text.
DROPPED = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "iframe"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "td", "th", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Whole names in class, id or role that mark menus, notices, adverts and comments.
BOILERPLATE_NAMES = set("""
    ad ads advert advertisement ad-container ad-slot ad-wrapper adsbygoogle banner breadcrumb breadcrumbs consent contentinfo cookie cookies cookie-banner
    cookie-bar cookie-consent cookie-notice disqus disqus_thread footer site-footer page-footer gdpr menu main-menu nav-menu modal nav navbar navigation
    main-navigation main-nav site-nav site-navigation post-navigation newsletter newsletter-signup notice popup promo promoted share share-buttons share-links
    sharing sidebar side-bar signup social social-links social-share sponsor sponsored subscribe widget widget-area
    comment comments comment-list comments-area comment-respond replies related related-articles related-posts""".split())
# Those names with what kind of box it is, as in comments-section, entry-comments or advert-box.
_BOXES = "area|banner|bar|block|box|container|consent|form|links?|list|message|modal|notice|overlay|panel|popup|section|slot|thread|unit|wrap|wrapper"
_COMPOUND = re.compile(rf"(?:(?:article|entry|page|post|reader|site|user)[-_]+)?(?:ads?|advert|advertisement|comments?|cookies?|newsletter|promo|related|share|sidebar|sponsored)(?:[-_]+(?:{_BOXES}))*")
# Elements that readers don't see.
_HIDDEN = re.compile(r"""(?<![\w-])(?:hidden(?=[\s/]|$|="")|style\s*=\s*(?:"[^"]*|'[^']*)display\s*:\s*none)""", re.I)
# Articles in these are comments or teasers, which count only on pages without another article.
SIDE_NAMES = {"comment", "comments", "comment-list", "comments-area", "replies", "related", "related-articles", "related-posts"}
# The ids of these are targets of links and often made from their text.
ANCHORS = {"a", "dt", "h1", "h2", "h3", "h4", "h5", "h6"}
_TAG_START = re.compile(r"<[!?/a-zA-Z]")
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.S)
_LOOSE_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>", re.S)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Tags:
    """Finds the tags and comments of a page one after another, in time that grows with its length also where it is broken.

    Once a tag's quotes never close, those of later tags count as plain text. After the last ">" there are no tags.
    """

    def __init__(self, source: str):
        self.source, self.token, self.end = source, _TOKEN, source.rfind(">") + 1

    def after(self, at: int) -> re.Match | None:
        while start := _TAG_START.search(self.source, at):
            at = start.start()
            if at >= self.end and not self.source.startswith("<!--", at):
                return None
            found = self.token.match(self.source, at)
            if found is None and self.token is _TOKEN and self.source[at + 1] not in "/!?":
                self.token = _LOOSE_TOKEN
                found = self.token.match(self.source, at)
            if found:
                return found
            at += 1
        return None

    def raw_text_end(self, name: str, at: int) -> int:
        """Where the text of a script or the like ends that starts at ``at``."""
        end = re.compile(rf"</{name}\b[^>]*>", re.I).search(self.source, at, max(at, self.end))
        return end.end() if end else len(self.source)


@dataclass
class Block:
    """A block of text; ``zone`` is "main" in an article, "free" outside, "form" in forms, "dropped" in menus, adverts and the like."""

    text: str
    zone: str


def _names(tag: str, attributes: str) -> set[str]:
    """The names in class, id and role of an element."""
    return {w for m in _NAMES.finditer(attributes) if m[1].lower() != "id" or tag not in ANCHORS for w in (m[2] or m[3] or m[4] or "").lower().split()}


def _is_boilerplate(tag: str, attributes: str) -> bool:
    """Whether an element is hidden or named like a menu, notice, advert or comments."""
    names = _names(tag, attributes)
    return not BOILERPLATE_NAMES.isdisjoint(names) or any(_COMPOUND.fullmatch(n) for n in names) or bool(_HIDDEN.search(attributes))


def _article_holders(source: str, sides: bool) -> set[int]:
    """Where the elements start that have an article inside; with ``sides``, articles in asides and comments count too."""
    found: set[int] = set()
    stack: list[tuple[str, int, bool]] = []  # open elements: name, start, whether in an aside
    opened: Counter = Counter()
    tags, at = Tags(source), 0
    while token := tags.after(at):
        at = token.end()
        name = (token[2] or "").lower()
        if not name or name in VOID or name == "p":
            continue
        if name in RAW_TEXT and not token[1]:
            at = tags.raw_text_end(name, at)
            continue
        if token[1] or name == "li" and stack and stack[-1][0] == "li":
            while opened[name]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
            if token[1]:
                continue
        aside = bool(stack) and stack[-1][2]
        if name in ("article", "main") and (sides or not aside):
            for _, start, _ in reversed(stack):
                if start in found:
                    break
                found.add(start)
        stack.append((name, token.start(), aside or name == "aside" or name not in ("html", "body", "article", "main") and bool(_names(name, token[3]) & SIDE_NAMES)))
        opened[name] += 1
    return found


def page_blocks(source: str) -> list[Block]:
    """All blocks of text in page order, with character references decoded and white space as single spaces.

    Articles, and elements with an article inside, are never dropped. Articles in asides and comments count
    only where no other is marked. A form with most of the text of a page without an article is its content.
    """
    blocks, hidden = _read_blocks(source)
    kept: set[int] = set()
    for sides in (False, True):
        if hidden and not (sides and any(b.zone == "main" for b in blocks)) and (kept := _article_holders(source, sides)):
            blocks, _ = _read_blocks(source, kept)
    if all(b.zone != "main" for b in blocks) and sum(len(b.text) for b in blocks if b.zone == "form") > sum(len(b.text) for b in blocks if b.zone == "free"):
        blocks, _ = _read_blocks(source, kept, forms=True)
    return blocks


def _read_blocks(source: str, kept: set[int] = frozenset(), forms: bool = False) -> tuple[list[Block], bool]:
    """The blocks, and whether a dropped element has an article inside. Elements that start at ``kept``, and with ``forms`` all forms, aren't dropped."""
    blocks: list[Block] = []
    parts: list[str] = []
    hidden = False
    dropped, depth, mains = "", 0, 0  # the outermost dropped element, how often its name is open in it, open articles

    def end_block():
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text:
            blocks.append(Block(text, "form" if dropped == "form" else "dropped" if dropped else "main" if mains else "free"))

    tags, at = Tags(source), 0
    while at < len(source):
        token = tags.after(at)
        parts.append(source[at:token.start() if token else len(source)])
        if token is None:
            break
        at = token.end()
        if token[2] is None:
            continue
        name, closing = token[2].lower(), bool(token[1])
        if name in RAW_TEXT and not closing:
            at = tags.raw_text_end(name, at)
            continue
        if name == "br":
            parts.append(" ")
            continue
        is_main = name in ("article", "main")
        starts_drop = not (closing or is_main or name in VOID or name in ("html", "body") or token.start() in kept) and (
            name in DROPPED and not (forms and name == "form") or name == "header" and not mains or bool(token[3]) and _is_boilerplate(name, token[3]))
        if name in BLOCKS or starts_drop or (dropped == name and closing):
            end_block()
        if dropped:
            if name == dropped:
                if name in ("p", "li") and not closing:
                    depth = 1 if not closing and starts_drop else 0
                else:
                    depth += -1 if closing else 1
            elif is_main and not closing and dropped in ("head", "nav", "header", "footer", "menu"):
                depth = 0  # an article starts although the menu before it was never closed
            elif is_main and not closing:
                hidden = True
            elif name == "body" and not closing and dropped == "head":
                depth = 0
            if depth <= 0:
                dropped = ""
            if dropped or closing or not is_main:
                continue
        elif starts_drop:
            dropped, depth = name, 1
            continue
        if is_main:
            mains = max(0, mains + (-1 if closing else 1))
    end_block()
    return blocks, hidden


def line_marks(blocks: list[Block]) -> np.ndarray:
    """A number for each block by its text, which stands for the line when pages are compared."""
    return np.array([zlib.crc32(b.text.encode("utf-8", "surrogatepass")) for b in blocks], np.int64)


def shared_lines(own: list[int], other: list[int]) -> list[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    begin = 0
    while begin < min(len(own), len(other)) and own[begin] == other[begin]:
        begin += 1
    end = 0
    while end < min(len(own), len(other)) - begin and own[-1 - end] == other[-1 - end]:
        end += 1
    common = set(own[begin:len(own) - end]) & set(other[begin:len(other) - end])
    places = [i for i in range(begin, len(own) - end) if own[i] in common]
    b = np.array([x for x in other[begin:len(other) - end] if x in common], np.int64)
    rows = [np.zeros(len(b) + 1, np.int32)]
    for i in places:
        last = rows[-1]
        rows.append(np.concatenate([[0], np.maximum.accumulate(np.maximum(last[1:], (last[:-1] + 1) * (b == own[i])))]).astype(np.int32))
    found, j = [], len(b)
    for k in range(len(places), 0, -1):
        while j and rows[k][j] == rows[k][j - 1]:
            j -= 1
        if j and rows[k][j] > rows[k - 1][j]:
            found.append(places[k - 1])
            j -= 1
    return [*range(begin), *found[::-1], *range(len(own) - end, len(own))]


def main_text(blocks: list[Block], shared: set[int]) -> str:
    """The article's blocks or, where no element marks an article, the free blocks that the nearest page doesn't share."""
    if any(b.zone == "main" for b in blocks):
        return "\n\n".join(b.text for b in blocks if b.zone == "main")
    return "\n\n".join(b.text for i, b in enumerate(blocks) if b.zone == "free" and i not in shared)


def url_key(url: str) -> tuple[str, str]:
    """Host and path of a URL, the path without a trailing slash or ending."""
    try:
        parts = urlsplit(url)
    except ValueError:
        return "", url
    return parts.netloc.lower(), re.sub(r"(?:/|\.html?)$", "", parts.path)


def _common_prefix(a, b):
    """Length of the common start of two paths."""
    return F.length(F.regexp_extract(F.concat(a, F.lit("\n"), b), r"(?s)^(.*).*\n\1.*$", 1))


def template_lines(pages: DataFrame) -> DataFrame:
    """Places of the lines that a page shares with the page of the nearest URL: row, shared.

    Pages are sorted by host and path over all partitions. A page's partner is the neighbour before or
    after it on the same host whose path has the longer start in common. Only lines outside a marked
    article are listed; pages without such lines have no row. ``pages`` has row, url and html.
    """
    def outline(sources):
        rows = [page_blocks(s) for s in sources.to_pylist()]
        free = [[i for i, b in enumerate(r) if b.zone == "free"] if all(b.zone != "main" for b in r) else [] for r in rows]
        return [pa.array([line_marks(r).tolist() for r in rows], pa.list_(pa.int64())), pa.array(free, pa.list_(pa.int32()))]

    def keys(urls):
        split = [url_key(u) for u in urls.to_pylist()]
        return [pa.array([h for h, _ in split], pa.string()), pa.array([p for _, p in split], pa.string())]

    lines = with_text_columns(pages, "lines array<long>, free array<int>", outline, column="html").drop("html")
    lines = with_text_columns(lines, "host string, path string", keys, column="url").drop("url")
    ordered = materialize(lines.repartitionByRange("host", "path", "row").sortWithinPartitions("host", "path", "row").withColumn(
        "place", F.monotonically_increasing_id()), "pages-by-url")
    # Places are consecutive within a partition (the upper 31 bits); one row for each partition makes them so over all.
    sizes = ordered.groupBy(F.shiftright("place", 33).alias("part")).count().orderBy("part").collect()
    starts, total = {}, 0
    for r in sizes:
        starts[r["part"]], total = total, total + r["count"]
    if not total:
        return ordered.select("row", F.col("free").alias("shared"))
    offset = F.create_map(*[F.lit(x) for item in starts.items() for x in item])[F.shiftright("place", 33)]
    ranked = ordered.withColumn("rank", offset + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    sent = ranked.select(F.explode(F.array(F.col("rank") - 1, F.col("rank") + 1)).alias("rank"), F.col("host").alias("other_host"),
                         F.col("path").alias("other_path"), F.col("lines").alias("other_lines"), F.col("rank").alias("other_rank"))
    near = ranked.join(sent, "rank").where("host = other_host").groupBy("row").agg(F.max_by(
        F.struct("lines", "free", "other_lines"), F.struct(_common_prefix(F.col("path"), F.col("other_path")), -F.col("other_rank"))).alias("pair")).select("row", "pair.*")

    def align(batches):
        for batch in batches:
            row, own, free, other = (c.to_pylist() for c in batch.columns)
            found = [sorted(set(shared_lines(a, b)) & set(f)) for a, f, b in zip(own, free, other)]
            # A page whose lines are all shared is a copy of its partner, not a template.
            found = [s if len(s) < len(f) else [] for s, f in zip(found, free)]
            kept = [i for i, s in enumerate(found) if s]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for i in kept], pa.int64()), pa.array([found[i] for i in kept], pa.list_(pa.int32()))], names=["row", "shared"])

    return near.mapInArrow(align, "row long, shared array<int>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row for each page: page_id, url, text, n_chars.

    Text is the main text of the whole page, blocks joined by an empty line; it is
    empty for null or empty html. A null url has no partner on a host. Repeated rows are extracted each.
    """
    pages = pages.select("page_id", "url", "html").withColumn("row", F.xxhash64("page_id", "url", "html"))
    shared = materialize(template_lines(pages.select("row", "url", "html")), "shared-lines").dropDuplicates(["row"])
    joined = pages.join(shared, "row", "left").select("page_id", "url", F.coalesce("shared", F.array().cast("array<int>")).alias("shared"), "html")

    def extract(batches):
        for batch in batches:
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            texts = [main_text(page_blocks(source or ""), set(s)) for s, source in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    fields = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    return joined.mapInArrow(extract, fields)
