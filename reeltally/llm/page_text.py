"""Main text of web pages, found with the template that pages of a host share.

Elements and text blocks that stand on the same pages of a host, equally often,
form an equivalence class.  A class that holds an element belongs to the
template, and so do its texts: a line that comes once with every page, or a
notice that comes whenever its box does.  Classes nest as their elements do,
and what remains between them are the template's slots.  The roles of the
elements around a slot then tell the article from menus, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.stash import stash
from reeltally.llm.url_filter import url_host

# A class counts as template from this many pages of different content on.  On fewer, a line that
# many articles quote could stand on every page by chance.
MIN_PAGES = 10

_MARKUP = re.compile(
    r"""(?isx)
    <!--.*?(?:-->|\Z)
    | <(script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*> .*? (?:</\1\s*>|\Z)
    | <(/?)([a-z][a-z0-9:-]*) ((?:"[^"]*"|'[^']*'|[^>"'])*+) >
    | </?[a-z!?][^>]*(?:>|\Z)
    """
)
_ROLE = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
# Elements that run inside a line of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Open elements that a start tag ends; a paragraph ends before any block.
_ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
    "tr": ("td", "th", "tr"), "option": ("option",),
}
_ARTICLE = frozenset(("article", "main"))
_CHROME = frozenset(("nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head"))
_CHROME_ROLES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion navigation nav navbar menu "
    "breadcrumb breadcrumbs header footer sidebar aside complementary contentinfo cookie cookies consent notice notices "
    "popup modal overlay form search login signup subscribe newsletter share sharing social related recommended comment "
    "comments reply replies disqus toolbar pagination pager widget copyright".split()
)


# A header named after one of these holds the title of an article, not that of the site.
_CONTENT_ROLES = frozenset("article content entry post story".split())


class Block(NamedTuple):
    path: int  # code of the elements around the text
    text: str
    chrome: bool
    article: bool


@lru_cache(10_000)
def _is_chrome(tag: str, attributes: str) -> bool:
    # Classes of the whole page say what it has, not what it is.
    if tag in ("html", "body", "main"):
        return False
    named = [set(re.split(r"[^a-z]+", name)) for name in _names(attributes).split()]
    if any(words & _CONTENT_ROLES and words & _CHROME_ROLES == {"header"} for words in named):
        return False
    return tag in _CHROME or any(words & _CHROME_ROLES for words in named)


def _names(attributes: str) -> str:
    return " ".join(filter(None, (x for found in _ROLE.findall(attributes) for x in found))).lower()


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


@lru_cache(100_000)
def _element_code(within: int | str, tag: str) -> int:
    return _hash(f"{within} {tag}")


def read_page(page: str | None) -> tuple[list[Block], Counter[int]]:
    """Text blocks of a page in order, and how often each kind of element occurs.

    White space in blocks is single, character references are decoded.  An
    element counts once by its place among others and once by its names.
    """
    found: list[Block] = []
    elements = Counter([0])
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    pieces: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            _, path, chrome, article = stack[-1]
            found.append(Block(path, text, chrome, article))

    page, at = page or "", 0
    for markup in _MARKUP.finditer(page):
        pieces.append(page[at : markup.start()])
        at = markup.end()
        closing, tag, attributes = markup[2], (markup[3] or "").lower(), markup[4] or ""
        # Only an inline element with a role of its own, such as a marked advert, ends the line of text.
        if not tag or tag in _INLINE and not _is_chrome(tag, attributes) and all(tag != s[0] for s in stack):
            continue
        close_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if depth:
                del stack[depth:]
        elif tag not in _VOID and not attributes.endswith("/"):
            while tag not in _INLINE and (stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(tag, ())):
                stack.pop()
            _, path, chrome, article = stack[-1]
            role = _is_chrome(tag, attributes)
            # An article keeps its own heading; elsewhere a header holds the site's.
            if tag == "header" and article:
                role = False
            path = _element_code(path, tag)
            elements[path] += 1
            if names := _names(attributes):
                elements[_element_code(names, tag)] += 1
            stack.append((tag, path, chrome or role, article or tag in _ARTICLE))
    pieces.append(page[at:])
    close_block()
    return found, elements


def _text_codes(found: list[Block]) -> list[int]:
    """A hash of place and text of every block."""
    return pd.util.hash_array(np.array([f"{b.path} {b.text}" for b in found], object), categorize=False).view(np.int64).tolist()


def _tokens(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Text blocks and elements of every page with their numbers, texts first, and a hash of what may be content."""
    for batch in pages:
        rows = []
        for host, body, page in zip(batch.host, batch.body, batch.html):
            found, elements = read_page(page)
            content = _hash("\n".join(b.text for b in found if not b.chrome))
            texts = Counter(_text_codes(found))
            rows.append((host, body, content, len(texts), [*texts, *elements], [*texts.values(), *elements.values()]))
        yield pd.DataFrame(rows, columns=["host", "body", "content", "texts", "tokens", "times"])


def shared_texts(pages: DataFrame) -> DataFrame:
    """Template texts of every page that has some: (host, body, shared), hashes of place and text.

    ``pages`` has host, body (a hash of the page) and html.  Pages of a host
    with the same content count once, so copies of an article don't turn it
    into template.
    """
    read = stash(
        pages.mapInPandas(_tokens, "host string, body long, content long, texts long, tokens array<long>, times array<long>"),
        "page-tokens",
    )
    # Of pages with equal content the one with the smallest hash stands for all.
    different = read.groupBy("host", "content").agg(F.min(F.struct("body", "texts", "tokens", "times")).alias("page"))
    token = F.posexplode(F.arrays_zip("page.tokens", "page.times"))
    # Occurrence vectors are compared by a hash over the set of (page, times).
    vectors = (
        different.select("host", "content", "page.texts", token.alias("at", "token"))
        .groupBy("host", F.col("token.tokens").alias("token"), (F.col("at") < F.col("texts")).alias("is_text"))
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("content", "token.times")).alias("vector"))
        .where(F.col("n") >= MIN_PAGES)
    )
    elements = vectors.where(~F.col("is_text")).select("host", "n", "vector")
    template = stash(
        vectors.where("is_text").join(elements, ["host", "n", "vector"], "left_semi").select("host", "token"), "page-template"
    )
    return (
        read.where("texts > 0")
        .select("host", "body", F.explode(F.slice("tokens", F.lit(1), F.col("texts").cast("int"))).alias("token"))
        .join(template, ["host", "token"], "left_semi")
        .groupBy("host", "body").agg(F.collect_set("token").alias("shared"))
    )


def main_text(page: str | None, shared: frozenset[int] = frozenset()) -> str:
    """Text in the template's slots: that of the article, or without one, all that has no role around it."""
    found = [b for b in read_page(page)[0] if not b.chrome]
    if shared and found:
        found = [b for b, code in zip(found, _text_codes(found)) if code not in shared]
    return " ".join(b.text for b in found if b.article) or " ".join(b.text for b in found)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [
            main_text(page, frozenset(() if shared is None else map(int, shared)))
            for shared, page in zip(batch.shared, batch.html)
        ]
        yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": texts})


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text.

    Blocks are joined by one space in page order.  A null page has an empty
    text.  Pages without a host, null urls among them, share one template.
    """
    hosted = pages.select(
        "page_id", "url", "html", url_host(F.col("url")).alias("host"), F.xxhash64("html").alias("body")
    )
    shared = stash(shared_texts(hosted.select("host", "body", "html")), "page-shared")
    return hosted.join(shared, ["host", "body"], "left").select("page_id", "url", "html", "shared").mapInPandas(
        _extract, "page_id long, url string, text string"
    )
