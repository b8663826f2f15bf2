"""Main text of web pages, by wrappers inferred for each host.

Pages of one host come from a few templates.  A wrapper is a union-free regular
expression over their blocks: a sequence of elements, each of them required, optional or
repeated, with text slots between the tags.  It starts as a single page and takes in the
others one by one; blocks that do not match become optional, neighbours that match each
other become one repeated element, and differing texts become slots.

The wrapper then tells template from content: outside article and main elements, slots
before and after the varying text that are the same on every page belong to the template
once the host has enough different pages; copies of a page say nothing about that.  The part of the page whose slots hold most of the varying
text outside links is the article when no tag says so.  Parts that tags or names mark as
menus, headers, footers, sidebars, notices, adverts, forms or comments are left out.

Every task folds its own pages before it passes a wrapper on, so a host with most of the
pages costs a few small rows.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.session import store

# Elements that begin a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Blocks, and elements inside a text, whose content is never part of an article.
SILENT = frozenset("aside dialog footer form head menu nav".split())
UNSEEN = frozenset("button canvas iframe noscript object script select style svg template textarea title".split())
# Words in class and id names, and roles, that mark such parts.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets "
    "alert banner complementary contentinfo search".split()
)
# Words that turn such a name into a remark about the page, as in "no-comments".
REMARKS = frozenset("has no not with without".split())
# Elements nested deeper than this add their text to the one around them.
DEEPEST = 150
# An element on the left ends an open one on the right that is its direct parent.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"),
        "tbody": ("td", "th", "tr", "thead")}
# Longest run of neighbouring elements that is recognised as repeated.
PERIOD = 6
# Different pages a slot must repeat on before its text counts as template.
TEMPLATE_PAGES = 10
# Share of the varying text that keeps the search for the article inside one element.
ARTICLE_SHARE = 0.6


class Block:
    """An element with its blocks and text runs in page order."""

    __slots__ = ("key", "silent", "parts", "linked")

    def __init__(self, key: str, silent: bool = False):
        self.key, self.silent, self.parts, self.linked = key, silent, [], 0


class _Reader(HTMLParser):
    """Builds the blocks of a page; inline elements only add their text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.text, self.links = [Block("page")], [], 0
        self.hidden: list[tuple[str, int]] = []  # unseen elements, and how many blocks were open around them
        self.deeper: list[str] = []  # blocks below the deepest level

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.open[-1].parts.append(text)
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.text.append(" " if tag in ("br", "hr") else "")
            return
        if tag == "a":
            self.links += 1
        if tag not in BLOCKS and tag not in SILENT:
            if tag in UNSEEN or _marked(attrs) or any(tag == t for t, _ in self.hidden):
                self.hidden.append((tag, len(self.open)))
            return
        self.flush()
        self.hidden = [h for h in self.hidden if h[0] in UNSEEN or h[1] > DEEPEST]
        if len(self.open) > DEEPEST:
            self.deeper.append(tag)
            if tag in SILENT or _marked(attrs):
                self.hidden.append((tag, len(self.open)))
            return
        if self.open[-1].key == "p":
            self.open.pop()
        while self.open[-1].key in ENDS.get(tag, ()):
            self.open.pop()
        whole = tag in ("html", "body", "main", "article")
        block = Block(tag, tag in SILENT or (_marked(attrs) and (not whole or tag == "article")))
        self.open[-1].parts.append(block)
        self.open.append(block)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.hidden and tag == self.hidden[-1][0]:
            self.hidden.pop()
        if tag in self.deeper:
            self.flush()
            while self.deeper.pop() != tag:
                pass
        elif tag in BLOCKS or tag in SILENT:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].key == tag:
                    self.flush()
                    del self.open[depth:]
                    self.links, self.deeper = 0, []
                    self.hidden = [h for h in self.hidden if h[0] in UNSEEN and h[1] <= depth]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.open[-1].linked += len(data)


def _marked(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether names, roles or styles say that an element is not part of the article."""
    for name, value in attrs:
        value = (value or "").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return True
        if name in ("class", "id", "role"):
            words = (set(re.findall("[a-z]+", each)) for each in value.split())
            if any(NAMES & each and not REMARKS & each for each in words):
                return True
    return False


def read_page(html: str | None) -> Block:
    """The blocks of a page, however broken its markup is."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.open[0]


# A wrapper element is [key, pages, optional, repeated, elements]; a text slot is
# ["#", pages, optional, repeated, hash of its one text or 0, characters, linked characters].


def wrapper_of(block: Block) -> list:
    """The wrapper that fits a single page; silent parts need no wrapper."""
    elements = []
    for part in block.parts:
        if isinstance(part, str):
            elements.append(["#", 1, 0, 0, zlib.crc32(part.encode("utf-8", "replace")) or 1, len(part), min(len(part), block.linked)])
        elif not part.silent:
            elements.append(wrapper_of(part))
    return [block.key, 1, 0, 0, _folded(elements)]


def _folded(elements: list) -> list:
    """Neighbouring runs with the same keys become one repeated run."""
    for period in range(1, PERIOD + 1):
        out = []
        for element in elements:
            out.append(element)
            run, before = out[-period:], out[-2 * period:-period]
            if len(before) == period and all(a[0] == b[0] for a, b in zip(before, run)):
                out[-2 * period:] = [_joined(a, b, pages=max(a[1], b[1]), repeated=1) for a, b in zip(before, run)]
        elements = out
    return elements


def _joined(a: list, b: list, pages: int, repeated: int = 0) -> list:
    """One element for two with the same key."""
    head = [a[0], pages, a[2] | b[2], a[3] | b[3] | repeated]
    if a[0] == "#":
        return [*head, a[4] if a[4] == b[4] else 0, a[5] + b[5], a[6] + b[6]]
    return [*head, aligned(a[4], b[4], repeated)]


def aligned(a: list, b: list, same_page: int = 0) -> list:
    """Align two element sequences; what only one of them has becomes optional."""
    lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            lengths[i][j] = 1 + lengths[i + 1][j + 1] if a[i][0] == b[j][0] else max(lengths[i + 1][j], lengths[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out.append(_joined(a[i], b[j], max(a[i][1], b[j][1]) if same_page else a[i][1] + b[j][1]))
            i, j = i + 1, j + 1
        elif j == len(b) or (i < len(a) and lengths[i + 1][j] >= lengths[i][j + 1]):
            out.append([*a[i][:2], 1, *a[i][3:]])
            i += 1
        else:
            out.append([*b[j][:2], 1, *b[j][3:]])
            j += 1
    return _folded(out)


def merged(a: list | None, b: list) -> list:
    return b if a is None else _joined(a, b, a[1] + b[1])


def _varying(element: list) -> int:
    """Characters outside links in slots whose text differs between pages."""
    if element[0] == "#":
        return 0 if element[4] else max(0, element[5] - element[6])
    return sum(map(_varying, element[4]))


def content_hash(block: Block) -> int:
    """Equal for pages with the same text outside silent parts."""
    def texts(at: Block) -> Iterator[str]:
        for part in at.parts:
            if isinstance(part, str):
                yield part
            elif not part.silent:
                yield from texts(part)

    return zlib.crc32("\n".join(texts(block)).encode("utf-8", "replace"))


def extract(page: Block, wrapper: list, different: int) -> str:
    """The article of a page: its blocks joined by line feeds.

    ``different`` is the number of different pages of the host, as far as ``TEMPLATE_PAGES``.
    """
    articles = _outermost(page)
    if articles:
        out: list[str] = []
        for block, element in _paired(page, wrapper):
            if any(block is a for a in articles):
                _collect(block, element, None, out)
        return "\n".join(out)
    block, element = page, wrapper
    while element and different > 1:  # a single page shows nothing that varies
        inner = [
            (b, e) for b, e in _matches(block, element)
            if isinstance(b, Block) and not b.silent and e and any(x[0] != "#" for x in e[4])
        ]
        best = max(inner, key=lambda x: _varying(x[1]), default=None)
        if not best or not _varying(element) or _varying(best[1]) < ARTICLE_SHARE * _varying(element) or best[1][3]:
            break
        block, element = best
    out, fixed = [], []
    _collect(block, element, wrapper[1], out, fixed)
    if different >= TEMPLATE_PAGES and not all(fixed):
        return "\n".join(out[fixed.index(False):len(out) - fixed[::-1].index(False)])
    return "\n".join(out)


def _outermost(block: Block) -> list[Block]:
    """The article elements of a page, or else its main element."""
    found: dict[str, list[Block]] = {"article": [], "main": []}

    def walk(at: Block) -> None:
        for part in at.parts:
            if isinstance(part, Block) and not part.silent:
                if part.key in found:
                    found[part.key].append(part)
                if part.key != "article":
                    walk(part)

    walk(block)
    return found["article"] or found["main"][:1]


def _matches(block: Block, element: list | None) -> Iterator[tuple[Block | str, list | None]]:
    """Parts of a block with the wrapper element each one matches, in order and around repeats."""
    at, elements = 0, element[4] if element else []
    for part in block.parts:
        key = part.key if isinstance(part, Block) else "#"
        place = next((k for k in [*range(at, len(elements)), *range(at)] if elements[k][0] == key), None)
        yield part, None if place is None else elements[place]
        at = at if place is None else place


def _paired(block: Block, element: list | None) -> Iterator[tuple[Block, list | None]]:
    for part, match in _matches(block, element):
        if isinstance(part, Block) and not part.silent:
            yield part, match
            if part.key != "article":
                yield from _paired(part, match)


def _collect(block: Block, element: list | None, pages: int | None, out: list[str], fixed: list[bool] | None = None) -> None:
    """Add the texts of a block, and to ``fixed`` whether each is the same on all ``pages``."""
    around = {part.key for part in block.parts if isinstance(part, Block)}
    of_site = block.key == "body" or (block.key != "article" and around & {"article", "footer", "main", "nav"})
    for part, match in _matches(block, element):
        if isinstance(part, Block):
            if not part.silent and not (part.key == "header" and of_site):
                _collect(part, match, pages, out, fixed)
        else:
            out.append(part)
            if fixed is not None:
                fixed.append(bool(match and match[4] and match[1] >= pages and not match[2]))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host from all pages of a task, and hashes of a few different pages."""
    wrappers: dict[str, list] = {}
    hashes: dict[str, set[int]] = {}
    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            page = read_page(html.as_py())
            wrappers[host] = merged(wrappers.get(host), wrapper_of(page))
            if len(seen := hashes.setdefault(host, set())) < TEMPLATE_PAGES:
                seen.add(content_hash(page))
    if wrappers:
        yield pa.record_batch(
            [pa.array(list(wrappers)), pa.array([json.dumps(w) for w in wrappers.values()]), pa.array([list(h) for h in hashes.values()], pa.list_(pa.int64()))],
            names=["host", "wrapper", "hashes"],
        )


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    wrapper = None
    for text in sorted(group["wrapper"]):
        wrapper = merged(wrapper, json.loads(text))
    different = min(TEMPLATE_PAGES, len({h for hashes in group["hashes"] for h in hashes}))
    return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(wrapper)], "different": [different]})


def _host(url: str):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def fit_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One wrapper per host: ``host``, ``wrapper`` (JSON) and ``different``, its number of different pages up to ``TEMPLATE_PAGES``.

    Pages without a host share one.
    """
    rows = pages.select(_host(url_col).alias("host"), F.col(html_col).alias("html"))
    return rows.mapInArrow(_fold, "host string, wrapper string, hashes array<long>").groupBy("host").applyInPandas(
        _merge, "host string, wrapper string, different long"
    )


_parsed = lru_cache(maxsize=256)(json.loads)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("html"), batch.column("wrapper"), batch.column("different").to_pylist())
        texts = [extract(read_page(html.as_py()), _parsed(wrapper.as_py()), different) for html, wrapper, different in rows]
        yield pa.record_batch([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: the id and url columns and ``text``.

    White space inside a block becomes one space, and blocks are joined by a line feed
    in page order.  NULL and empty pages have an empty text.  Repeated rows give equal
    texts.
    """
    wrappers = store(fit_wrappers(pages, url_col, html_col), "page-wrappers").withColumnRenamed("host", "_host")
    id_type, url_type = pages.schema[id_col].dataType.simpleString(), pages.schema[url_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), _host(url_col).alias("host"))
    joined = rows.join(wrappers, F.col("host") == F.col("_host")).select("id", "url", "html", "wrapper", "different")
    return joined.mapInArrow(_apply, f"id {id_type}, url {url_type}, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text"
    )
