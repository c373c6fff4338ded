"""Main text of web pages, with the sites' templates removed.

Pages are read twice.  The first pass hashes the source of every container element (an element subtree) and Spark
counts, for each host, in how many different surroundings each subtree occurs.  The second pass leaves out the subtrees
that recur, those that menus, notices, adverts, comments and the like are marked by, and all markup.  Pages that are
copies of each other repeat a subtree in the same surroundings, so copied articles are not taken for templates.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planflow.llm.cuts import Cuts

MANY = 10
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/a-z][^<>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTAINERS = frozenset("aside div dl footer form header nav ol section table ul".split())
BLOCKS = CONTAINERS | frozenset(
    "address article blockquote body caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hr html li "
    "main p pre summary tbody td tfoot th thead tr".split())
UNWANTED_TAGS = frozenset("aside footer form head nav".split())
#: Words in class names, ids and roles of elements that are not part of an article.
UNWANTED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies discussion disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promotion related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


@dataclass
class Element:
    """``unwanted`` says that tag, class, id or role mark the element itself as no part of an article."""

    tag: str
    parent: int
    start: int
    unwanted: bool = False
    main: bool = False
    end: int = -1


@dataclass
class Page:
    """Elements in source order, and text pieces as (element, block number, raw text)."""

    source: str
    elements: list[Element] = field(default_factory=list)
    pieces: list[tuple[int, int, str]] = field(default_factory=list)


def _named_unwanted(attributes: str) -> bool:
    names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower()
    return not UNWANTED_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", names)) if names else False


def parse(source: str) -> Page:
    """The page's elements and text.  Missing end tags are tolerated: a new block ends an open paragraph."""
    page = Page(source, [Element("", -1, 0)])
    elements, open_elements, block, at = page.elements, [0], 0, 0

    def close(count: int, end: int) -> None:
        for number in open_elements[count:]:
            elements[number].end = end
        del open_elements[count:]

    for token in TOKEN.finditer(source):
        if token.start() > at:
            page.pieces.append((open_elements[-1], block, source[at:token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            page.pieces.append((open_elements[-1], block, " "))
        block += tag in BLOCKS
        if token[2]:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if elements[open_elements[i]].tag == tag), None)
            if depth is not None:
                close(depth, at)
            continue
        if tag in BLOCKS:
            ends = {"body": "head", "li": "li"}.get(tag, "p")
            depth = len(open_elements) - 1
            while depth and elements[open_elements[depth]].tag not in BLOCKS:
                depth -= 1
            if depth and elements[open_elements[depth]].tag in (ends, "p"):
                close(depth, token.start())
        if tag in VOID:
            continue
        parent = open_elements[-1]
        inside_main = elements[parent].main
        unwanted = tag in UNWANTED_TAGS or (tag == "header" and not inside_main) or (
            tag not in ("html", "body", "article", "main") or inside_main) and _named_unwanted(token[4])
        open_elements.append(len(elements))
        elements.append(Element(tag, parent, token.start(), unwanted, inside_main or tag in ("article", "main")))
    if at < len(source):
        page.pieces.append((open_elements[-1], block, source[at:]))
    close(0, len(source))
    _keep_main(page)
    return page


def _keep_main(page: Page) -> None:
    """What surrounds the largest article is wanted whatever it is called: whole pages stand in forms, or in "has-sidebar"."""
    articles = [e for e in page.elements if e.tag in ("article", "main")]
    around = max(articles, key=lambda e: e.end - e.start).parent if articles else -1
    while around >= 0:
        page.elements[around].unwanted = False
        around = page.elements[around].parent


def _hash(page: Page, element: Element) -> int:
    return xxhash.xxh64_intdigest(page.source[element.start:element.end].encode("utf-8", "replace")) - (1 << 63)


def subtrees(source: str | None) -> list[tuple[int, int, bool]]:
    """(hash, hash of the surrounding element, whether it holds less than half of the page) of the page's containers."""
    page = parse(source or "")
    return [
        (_hash(page, e), _hash(page, page.elements[e.parent]), 2 * (e.end - e.start) < len(page.source))
        for e in page.elements if e.tag in CONTAINERS
    ]


def main_text(source: str | None, templates: frozenset[int] = frozenset()) -> str:
    """Blocks of the article, or of what is left of a page without one, joined by blank lines."""
    page = parse(source or "")
    for element in page.elements[1:]:
        element.unwanted = element.unwanted or page.elements[element.parent].unwanted or (
            element.tag in CONTAINERS and bool(templates) and _hash(page, element) in templates)
    only_main = any(e.main and not e.unwanted for e in page.elements)
    blocks: dict[int, list[str]] = {}
    for number, block, text in page.pieces:
        element = page.elements[number]
        if not element.unwanted and (element.main or not only_main):
            blocks.setdefault(block, []).append(text)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def site_templates(pages: DataFrame, many: int = MANY) -> DataFrame:
    """``page_id`` and ``subtree`` of every page's subtrees that its host repeats in at least ``many`` surroundings.

    Only subtrees that hold less than half of their page count towards that; a template found in this way is also removed
    from short pages that it fills.
    """

    @F.pandas_udf("array<struct<subtree:long,around:long,minor:boolean>>")
    def found(sources: pd.Series) -> pd.Series:
        return pd.Series([[{"subtree": a, "around": b, "minor": c} for a, b, c in set(subtrees(s))] for s in sources])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    seen = Cuts(pages.sparkSession, "subtrees").save(
        pages.select("page_id", host.alias("host"), F.explode(found("html")).alias("s")).select("page_id", "host", "s.*")
    )
    recurring = seen.where("minor").groupBy("host", "subtree", "around").agg(F.lit(1).alias("one")).groupBy("host", "subtree").agg(
        F.count("one").alias("surroundings")
    ).where(F.col("surroundings") >= many)
    return seen.join(recurring, ["host", "subtree"]).select("page_id", "subtree").distinct()


def extract_text(pages: DataFrame, many: int = MANY) -> DataFrame:
    """``page_id``, ``url``, ``text`` of every page; a page without main text (or without html) has an empty text.

    Character references are decoded and white space inside a block becomes one space.  Ids are expected to be unique;
    a row without one is extracted without its site's templates.  Other columns are not read.
    """

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [
                main_text(source, frozenset(() if found is None else found))
                for source, found in zip(batch["html"], batch["subtrees"])
            ]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    by_page = site_templates(pages, many).groupBy("page_id").agg(F.collect_set("subtree").alias("subtrees"))
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])
    return pages.select("page_id", "url", "html").join(by_page, "page_id", "left").mapInPandas(extracted, schema)


def web_text_query(spark, sf_dir: str) -> DataFrame:
    """Main text of all pages and its length in characters."""
    found = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
