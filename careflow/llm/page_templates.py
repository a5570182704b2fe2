"""Main text of web pages, by templates deduced from pages of the same host.

Pages of one host are filled-in copies of templates.  What belongs to a template
occurs the same number of times on the same pages, so the elements and text
blocks of a host are grouped into classes by their occurrence vectors.  Classes
nest: a page uses all those it contains, so an empty page or one built in
another way does not change what is deduced for the rest.

The slot an article is filled into is the innermost element of these classes
that occurs once on a page and still holds nearly all text beside repeated
parts, such as teasers.  A text block is template text if an element has the same
occurrences or if nearly all pages with its place hold it.  It is left out where
it frames the article; between parts of the article, as a recurring heading does,
it stays.  Text that makes up most of its pages comes from copies of a page and
stays as well.  An article or main element narrows a slot down if it holds most of
the slot's text.

An occurrence vector is kept as the sum of one hash for each page, so a host
with very many pages is combined inside each task, and only its template, a
short list of hashes, is joined to its pages.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments are left out by element, role, class or id.

Odd input: a null or empty page has an empty text; pages without a host form a
group of their own; unclosed and crossing elements are closed as browsers do.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.text import mix, slices
from careflow.session import bounded_broadcast, cut_lineage

# Pages a class needs to count as template, and their least share of the host's pages, which bounds the list of a large host.
MIN_PAGES = 10
MIN_PAGE_SHARE = 0.01
# Share of the text beside repeated parts that the article's slot holds at least.
SLOT_SHARE = 0.9
# Share of the pages with its place that hold a text of the template.
PLACE_SHARE = 0.9

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>|([^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr br".split())
# Elements that hold a piece of an article, never a whole one.
_PIECES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figure figcaption hgroup header".split())
_LEFT_OUT = frozenset("nav aside footer form button select menu dialog input option".split())
_CONTENT = frozenset(("article", "main"))
# An element that starts closes these, if open inside the nearest element of the second list.
_CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
}
# Words in a class, id or role that tell what surrounds an article.
_AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices notification alert "
    "popup modal overlay newsletter subscribe subscription signup login sidebar widget widgets menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
    "footer masthead comment comments respond replies disqus related recommended share sharing social toolbar complementary contentinfo search".split()
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Block(NamedTuple):
    """A run of text between block elements, with the elements it stands in."""

    text: str
    inside: tuple[int, ...]
    content: bool


class _Element(NamedTuple):
    tag: str
    path: str
    inside: tuple[int, ...]
    left_out: bool
    content: bool


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


_path_hash = lru_cache(maxsize=50_000)(_hash)


@lru_cache(maxsize=50_000)
def _surrounds(tag: str, attributes: str, in_content: bool) -> tuple[bool, str]:
    """Whether an element belongs to what surrounds an article, and its name in a path."""
    names = " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(attributes)).split()
    words = {w.lower() for n in names if not re.match(r"(?:has|with|no|is|js)-", n) for w in _WORD.findall(n)}
    around = tag in _LEFT_OUT or tag == "header" and not in_content
    if tag not in ("html", "body", "main"):
        around = around or bool(words & _AROUND) or "header" in words and not in_content or bool(_HIDDEN.search(attributes))
    return around, ".".join([tag, *sorted(n for n in names if not re.search(r"\d", n))])


def read_page(page: str) -> tuple[list[Block], list[tuple[str, int]]]:
    """The text blocks of a page outside its surroundings, and its elements with their depth."""
    root = _Element("", "", (), False, False)
    stack, blocks, elements, parts = [root], [], [], []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(Block(text, stack[-1].inside, stack[-1].content))

    def close(tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                end_block()
                del stack[k:]
                return
            if stack[k].tag in within:
                return

    for m in _TOKENS.finditer(page):
        text = m[8]
        if text is not None:
            if not stack[-1].left_out:
                parts.append(text)
            continue
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        if m[2] or m[5]:
            if any(e.tag == tag for e in stack):
                if tag not in _INLINE:
                    end_block()
                while stack.pop().tag != tag:
                    pass
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in _INLINE:
            end_block()
            close(("p",), ("button", "table", "td", "th"))
            if tag in _CLOSES:
                close(*_CLOSES[tag])
        if tag in _VOID:
            continue
        up = stack[-1]
        around, name = _surrounds(tag, m[4] or m[7] or "", up.content)
        if tag in _INLINE:
            stack.append(up._replace(tag=tag, left_out=up.left_out or around))
            continue
        path = f"{up.path}/{name}"
        key = _path_hash(path)
        elements.append((path, len(up.inside) + 1))
        stack.append(_Element(tag, path, (*up.inside, key), up.left_out or around, up.content or tag in _CONTENT and not around))
    end_block()
    return blocks, elements


def _text_key(block: Block) -> int:
    """A text block is known by its text and the element it stands in."""
    return _hash(f"{block.inside[-1] if block.inside else 0} {block.text}")


_FOUND = ("key", "place", "depth", "count", "chars", "single_chars", "page_chars", "page_single_chars")


def _page_tokens(page: str) -> list[list[int]]:
    """``_FOUND`` for the page itself (key 0), its elements and its text blocks (depth -1).

    ``chars`` is the text held, ``single_chars`` the part of it outside repeated elements.
    """
    blocks, elements = read_page(page)
    found = {0: [0, 0, 1, 0, 0]}
    pieces = set()
    for path, depth in elements:
        key = _path_hash(path)
        found.setdefault(key, [0, depth, 0, 0, 0])[2] += 1
        if path.rpartition("/")[2].partition(".")[0] in _PIECES:
            pieces.add(key)
    repeated = {k for k, v in found.items() if v[2] > 1 and k not in pieces}
    for x in blocks:
        single = len(x.text) if repeated.isdisjoint(x.inside) else 0
        for key in {0, *x.inside}:
            found[key][3] += len(x.text)
            found[key][4] += single
    whole = found[0][3:]
    for key in pieces:
        found[key][1] = -2
    for x in blocks:
        own = found.setdefault(_text_key(x), [x.inside[-1] if x.inside else 0, -1, 0, 0, 0])
        own[2] += 1
        own[3] += len(x.text)
    return [[key, *v, *whole] for key, v in found.items()]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page its elements and text blocks: how often they occur, also hashed with the page, and the text they hold."""
    for b in slices(batches, "html"):
        hosts, pages, found = [], [], []
        for host, page_id, page in zip(b.column("host").to_pylist(), b.column("page_id").to_pylist(), b.column("html").to_pylist()):
            own = _page_tokens(page or "")
            hosts += [host] * len(own)
            pages += [page_id or 0] * len(own)
            found += own
        columns = np.array(found, np.int64).T
        vector = mix(mix(np.array(pages, np.int64).view(np.uint64)) + columns[_FOUND.index("count")].astype(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(vector), *map(pa.array, columns)], names=["host", "vector", *_FOUND])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(host, slots, shared): the elements articles are filled into, innermost first, and the text blocks of the templates, as hashes."""
    found = pages.mapInArrow(_occurrences, "host string, vector long, " + ", ".join(f"{c} long" for c in _FOUND))
    # Two 32-bit halves are summed apart, so that no number of pages overflows.
    high, low = F.sum(F.shiftright("vector", 32)), F.sum(F.col("vector").bitwiseAND(0xFFFFFFFF))
    tokens = found.groupBy("host", "key").agg(
        F.max("place").alias("place"), F.max("depth").alias("depth"), high.alias("high"), low.alias("low"), F.count("*").alias("n"), *(F.sum(c).alias(c) for c in _FOUND[3:])
    )
    tokens = cut_lineage(tokens.where((F.col("depth") != -1) | (F.col("n") >= MIN_PAGES)))
    host_pages = tokens.where("key = 0").select("host", F.col("n").alias("host_pages"))
    places = tokens.where("depth <> -1").select("host", F.col("key").alias("place"), F.col("n").alias("place_pages"))
    enough = ((F.col("n") >= MIN_PAGES) | (2 * F.col("n") >= F.col("host_pages"))) & (F.col("n") >= MIN_PAGE_SHARE * F.col("host_pages"))
    is_text = F.col("depth") == -1
    template = tokens.where("key <> 0").join(host_pages, "host").where(enough).join(places, ["host", "place"], "left")
    same = Window.partitionBy("host", "high", "low")
    template = template.withColumns({"with_element": F.max(~is_text).over(same), "class_chars": F.sum(F.when(is_text, F.col("chars"))).over(same)})
    holds = (F.col("depth") > 0) & (F.col("count") <= 1.1 * F.col("n")) & (2 * F.col("chars") > F.col("page_chars")) & (F.col("single_chars") >= SLOT_SHARE * F.col("page_single_chars"))
    fixed = is_text & (F.col("with_element") | (F.col("n") >= PLACE_SHARE * F.col("place_pages"))) & (2 * F.col("class_chars") <= F.col("page_chars"))
    return template.groupBy("host").agg(
        F.transform(F.sort_array(F.collect_list(F.when(holds, F.struct("depth", "key"))), asc=False), lambda x: x["key"]).alias("slots"),
        F.collect_list(F.when(fixed, F.col("key"))).alias("shared"),
    )


def _without_frame(blocks: list[Block], shared: frozenset[int]) -> list[Block]:
    """The blocks from the first to the last that is no template text; what recurs between them, such as a heading, belongs to the article."""
    own = [k for k, x in enumerate(blocks) if _text_key(x) not in shared]
    return blocks[own[0] : own[-1] + 1] if own else []


def main_text(page: str, slots: Sequence[int] | None, shared: frozenset[int]) -> str:
    """The text blocks in the innermost of the template's slots that a page has, without template text around them."""
    blocks, elements = read_page(page)
    there = {_path_hash(path) for path, _ in elements} if slots else ()
    slot = next((s for s in slots or () if s in there), None)
    inner = _without_frame([x for x in blocks if slot is None or slot in x.inside], shared)
    content = _without_frame([x for x in inner if x.content], shared)
    if 2 * sum(len(x.text) for x in content) > sum(len(x.text) for x in inner):
        inner = content
    return "\n".join(x.text for x in inner)


def _extractor() -> Callable:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "html"):
            texts = [main_text(page or "", slots, frozenset(shared or ())) for page, slots, shared in zip(*(b.column(c).to_pylist() for c in ("html", "slots", "shared")))]
            yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return extract


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html)."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    templates = bounded_broadcast(cut_lineage(deduce_templates(pages.select("host", "page_id", "html"))))
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "slots", "shared").mapInArrow(_extractor(), "page_id long, url string, text string, n_chars long")
