"""Main text of web pages, with site templates removed.

Each page is cut into blocks, each block standing in nested elements.  An element's
subtree gets a hash over its tags and text, and Spark counts on how many pages of a host
a subtree recurs.  Subtrees that recur on a large share of pages whose articles differ are the
site's template and go, as do elements that say what they are (``nav``, ``footer``, forms,
adverts).  All else stays, inside a marked article or not.  What stands in an ``article``
is never taken for a template, because sites also quote the same passage in many articles;
the rest of ``main`` must recur with half of the site's articles to be template.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.operators.components import checkpointed
from scoutlake.llm.words import text_bytes

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.I | re.S)
#: Elements that don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark "
                   "meter output q ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr link meta param source track".split())
#: Elements closed by the next of their kind, or by any block for a paragraph.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
BESIDE = frozenset("nav header footer aside form menu dialog head".split())
#: Words in class, id or role of elements that are not part of the article...
NAMES = (r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|newsletter|subscribe|nav\w*|menu|breadcrumbs?|"
         r"sidebar|footer|masthead|comments?|disqus|replies|share|sharing|social|related|pagination|complementary|contentinfo")
#: ...and words that may stand beside these in one name.  Any other word gives the name another meaning.
WITH_NAMES = (r"site|page|main|global|top|bottom|left|right|primary|secondary|inner|outer|bar|box|list|links?|items?|icons?|buttons?|"
              r"widgets?|wrap(?:per)?|container|block|section|area|row|modal|overlay|form|text|slot|unit|\d+")
NAMED = re.compile(rf"(?:^|\s)(?:(?:{WITH_NAMES})[_-]+)*(?:{NAMES})(?:[_-]+(?:{NAMES}|{WITH_NAMES}))*(?=\s|$)", re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
FEW_TEMPLATES = 1_000_000


class Element:
    __slots__ = ("tag", "parent", "named", "beside", "article", "main", "hash", "key")

    def __init__(self, tag: str, parent: "Element | None", attributes: str):
        names = " ".join(x.strip("\"'") for x in ATTRIBUTE.findall(attributes)) if attributes else ""
        self.tag, self.parent = tag, parent
        self.article = tag == "article" or bool(parent and parent.article)
        self.main = tag == "main" or bool(parent and parent.main)
        self.named = bool(names and NAMED.search(names))
        self.beside = False
        self.hash = xxhash.xxh3_64(f"{tag} {names}".encode())
        self.key = None


def _set_beside(elements: list[Element], found: list[tuple[Element, str]]) -> None:
    """Decides which elements don't belong to the article.  An article's own header is part of it.

    A name doesn't count for an element that holds the page's ``main`` or its title.  If that leaves
    no text, it doesn't count for one that holds an ``article`` either, and in the end for none."""
    exempt: set[Element] = set()
    for holders in (("main", "h1"), ("article",), None):
        for element in elements:
            if holders and element.tag in holders:
                while element and element not in exempt:
                    exempt.add(element)
                    element = element.parent
        for e in elements:
            own_header = e.tag == "header" and (e.article or e.main)
            e.beside = bool(e.parent and e.parent.beside) or (e.tag in BESIDE and not own_header) or bool(holders and e.named and e not in exempt)
        if any(not e.beside for e, _ in found):
            return


def blocks(page: str) -> tuple[list[tuple[Element, str]], list[Element]]:
    """The text blocks of a page, each with its innermost block element, in page
    order, and all block elements with ``key`` set to the hash of their subtree."""
    top = Element("html", None, "")
    here, found, elements, text, at = top, [], [top], [], 0

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split()) if text else ""
        text.clear()
        if joined:
            found.append((here, joined))
            here.hash.update(joined.encode("utf-8", "replace"))

    def close(element: Element) -> Element:
        element.key = element.hash.intdigest()
        if element.parent is None:
            return element
        element.parent.hash.update(element.key.to_bytes(8, "little"))
        return element.parent

    for token in TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if tag in EMPTY or tag in ("html", "body"):
            continue
        if token["end"]:
            opened = here
            while opened and opened.tag != tag:
                opened = opened.parent
            while opened and here is not opened.parent:
                here = close(here)
            continue
        if here.tag == "p" or here.tag in SIBLINGS.get(tag, ()):
            here = close(here)
        here = Element(tag, here, token["attributes"])
        elements.append(here)
    text.append(page[at:])
    flush()
    while here.parent:
        here = close(here)
    close(here)
    _set_beside(elements, found)
    return found, elements


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, keys, articles = [], [], []
        for host, page in zip(batch.column("host").to_pylist(), text_bytes(batch.column("html"))):
            found, elements = blocks(page.decode("utf-8", "replace"))
            own = {e.key for e in elements if e.parent and not e.article}
            own_text = [(e, t) for e, t in found if not e.beside] or found
            own_text = [t for e, t in own_text if e.main] or [t for _, t in own_text]
            article = xxhash.xxh3_64_intdigest("\n".join(own_text)) >> 1
            hosts += [host] * len(own)
            keys += own
            articles += [article] * len(own)
        yield pa.RecordBatch.from_arrays([
            pa.array(hosts, pa.string()), pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(articles, pa.int64())],
            ["host", "subtree", "article"])


def main_text(page: str, template: frozenset[int] = frozenset(), common: frozenset[int] = frozenset()) -> str:
    """All blocks that are neither template nor beside the article, one per line.
    Inside ``main`` only the ``common`` subtrees are template."""
    def stays(element: Element | None) -> bool:
        if element.beside or element.article:
            return not element.beside
        while element:
            if element.key in (common if element.main else template):
                return False
            element = element.parent
        return True
    return "\n".join(text for element, text in blocks(page)[0] if stays(element))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[tuple[int, ...], frozenset[int]] = {}

        def subtrees(keys: list[int] | None) -> frozenset[int]:
            keys = tuple(keys or ())
            if keys not in known:
                known[keys] = frozenset(np.array(keys, np.int64).view(np.uint64).tolist())
            return known[keys]
        texts = [main_text(page.decode("utf-8", "replace"), subtrees(template), subtrees(common)) for page, template, common in zip(
            text_bytes(batch.column("html")), batch.column("template").to_pylist(), batch.column("common").to_pylist())]
        yield pa.RecordBatch.from_arrays([
            batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
            pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, share: float = 0.25) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are ignored.
    A subtree is template if it recurs with this ``share`` of its host's different articles (inside
    ``main`` with half of them), and with three at least.

    Returns one row per page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).
    White space inside a block becomes one space; blocks are joined by line ends.
    Null and empty pages have an empty text.  Cut-off pages end where their markup ends.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"),
                         F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"://([^/?#]*)", 1).alias("host"))
    counted = pages.select("host", "html").mapInArrow(_subtrees, "host string, subtree long, article long").distinct()
    sites = counted.groupBy("host").agg(F.count_distinct("article").alias("articles"))
    half = F.greatest(F.lit(3), F.col("articles") / 2)
    recurring = counted.groupBy("host", "subtree").count().where("count >= 3").join(sites, "host").where(
        F.col("count") >= F.col("articles") * share)
    templates = checkpointed(recurring.groupBy("host").agg(
        F.array_sort(F.collect_list("subtree")).alias("template"),
        F.array_sort(F.collect_list(F.when(F.col("count") >= half, F.col("subtree")))).alias("common")))
    total = templates.agg(F.sum(F.size("template"))).first()[0] or 0
    joined = pages.join(F.broadcast(templates) if total <= FEW_TEMPLATES else templates, "host", "left")
    return joined.select("page_id", "url", "html", "template", "common").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
