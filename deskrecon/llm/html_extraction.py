"""Main text of web pages as the best-scoring contiguous region of words and tags."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskrecon.llm import corpus

# A quote delimits a value only after an equals sign. An open one that is never closed is plain text.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
# A class that says what a page has or lacks, such as "no-sidebar", isn't the name of that part.
_PROPERTY = re.compile(r"(?i)(?:no|has|with|without|is|show|hide)[-_]|.*[-_](?:with|without|no|has)[-_]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that are parts of a text rather than its container.
_PARTS = _INLINE | frozenset("html body p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr td th blockquote pre figure".split())
# Elements that close an open one of their kind, up to the list or table around it.
_SIBLINGS = {
    "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"),
    "option": ("select",),
}
# Elements whose content is no markup: all up to the closing tag is skipped.
_RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
# Elements that never hold main text.
_OUTSIDE = frozenset("head nav footer aside form button select dialog menu svg canvas object video audio math".split())
# Words in a class, id or role that mark menus, notices, adverts, comments and the like.
_OUTSIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense alert alertdialog banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog discussion disqus footer form gdpr masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices notification pager paginator pagination paywall popup promo promotion related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar topbar widget".split()
)
_CONTENT = frozenset(("article", "main"))


class Run:
    """A stretch of text between two tags."""

    __slots__ = ("text", "words", "element", "block", "outside", "linked", "content", "tags")

    def __init__(self, text, words, element, block, linked, content, tags):
        self.text, self.words, self.element, self.block = text, words, element, block
        self.outside, self.linked, self.content, self.tags = False, linked, content, tags


class Element:
    """An element that is open somewhere on the page, with the runs ``first`` to ``last`` inside it."""

    __slots__ = ("name", "parent", "marked", "linked", "content", "first", "last", "words")

    def __init__(self, name, parent, marked, linked, content, first):
        self.name, self.parent, self.marked, self.linked, self.content, self.first = name, parent, marked, linked, content, first
        self.last, self.words = None, 0


def _marks_outside(name: str, attributes: str, in_content: bool) -> bool:
    if name in _OUTSIDE or (name == "header" and not in_content):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key == "hidden":
            return True
        if key in ("class", "id", "role") and any(
            part.lower() in _OUTSIDE_NAMES
            for word in value.strip("\"'").split() if not _PROPERTY.match(word) for part in _NAME_PART.findall(word)
        ):
            return True
    return False


def parsed(page: str) -> tuple[list[Run], list[Element]]:
    """The text runs of a page, each with the tags that stand before it, and its elements in order."""
    found: list[Run] = []
    elements = [Element("", -1, False, False, False, 0)]
    stack = [0]
    open_names: Counter = Counter()
    tags: list[str] = []
    at = block = 0

    def close(depth: int) -> None:
        for number in stack[depth:]:
            elements[number].last = len(found)
            open_names[elements[number].name] -= 1
        del stack[depth:]

    def text(end: int) -> None:
        nonlocal tags
        if end > at:
            piece = page[at:end]
            inner = elements[stack[-1]]
            found.append(Run(piece, len(piece.split()), stack[-1], block, inner.linked, inner.content, tags))
            tags = []

    while match := _TAG.search(page, at):
        text(match.start())
        at = match.end()
        closing, name, attributes = match.group(1), match.group(2), match.group(3)
        if name is None:
            continue
        name = name.lower()
        tags.append(closing + name)
        if name not in _INLINE:
            block += 1
        elif name == "br":
            found.append(Run(" ", 0, stack[-1], block, False, elements[stack[-1]].content, []))
        if closing:
            if open_names[name]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].name == name))
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _VOID or attributes.endswith("/") and name in ("svg", "path"):
            continue
        if name not in _INLINE:
            # A block ends an open paragraph, a list item the one before it.
            if open_names["p"]:
                for i in range(len(stack) - 1, 0, -1):
                    if elements[stack[i]].name == "p":
                        close(i)
                        break
                    if elements[stack[i]].name not in _INLINE:
                        break
            if name in _SIBLINGS and open_names[name]:
                for i in range(len(stack) - 1, 0, -1):
                    if elements[stack[i]].name in _SIBLINGS[name]:
                        break
                    if elements[stack[i]].name == name:
                        close(i)
                        break
        around = elements[stack[-1]]
        marked = _marks_outside(name, attributes, around.content)
        elements.append(Element(name, stack[-1], marked, around.linked or name == "a", around.content or name in _CONTENT, len(found)))
        stack.append(len(elements) - 1)
        open_names[name] += 1
    text(len(page))
    close(0)
    _leave_out(found, elements)
    return found, elements


def _leave_out(found: list[Run], elements: list[Element]) -> None:
    """Decide which runs lie in menus, notices, adverts and the like.

    A marked element stays in if the page's main article lies in it, or, on a page without one, if little text would be
    left without it: then the mark describes the page and not a part of it.
    """
    for run in found:
        if not run.linked:
            elements[run.element].words += run.words
    for element in reversed(elements[1:]):
        elements[element.parent].words += element.words
    article = max((i for i, e in enumerate(elements) if e.name in _CONTENT), key=lambda i: elements[i].words, default=None)
    around = set()
    while article is not None and article > 0:
        around.add(article)
        article = elements[article].parent
    outside = [False] * len(elements)

    def settle(whole_page: int) -> int:
        """Mark all elements; forms and named ones with over half of ``whole_page`` words stay in. Returns the words left."""
        for i, e in enumerate(elements[1:], 1):
            named = e.name == "form" or e.name not in _OUTSIDE
            marked = e.marked and i not in around and not (whole_page and named and 2 * e.words > whole_page)
            outside[i] = outside[e.parent] or marked
        return sum(run.words for run in found if not run.linked and not outside[run.element])

    if settle(0) * 10 < elements[0].words and not around:
        settle(elements[0].words)
    for run in found:
        run.outside = outside[run.element]


def learn_weights(pages: DataFrame, max_pages: int = 2000, id_col: str = "page_id", html_col: str = "html") -> dict[str, float]:
    """Weights of words and tags, from pages that label their main text.

    Such pages mark it with an ``article`` or ``main`` element. At most
    ``max_pages`` of them are used, those with the smallest hashed ids. A tag weighs
    the less the rarer it is inside the main text than outside; a word weighs
    its chance to lie inside, by whether it stands in a link. Without labelled pages
    every tag weighs -1 and every word 1.
    """
    labelled = pages.select(F.col(html_col).alias("html"), F.xxhash64(F.col(id_col)).alias("order")).where(
        F.col("html").rlike("(?i)<(article|main)[ >]")
    )
    # Only the hashes are sorted; the chosen pages stay where they are.
    last = labelled.select("order").orderBy("order").limit(max_pages).agg(F.max("order")).scalar()
    labelled = labelled.where(F.col("order") <= last)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                for run in parsed(page)[0]:
                    for tag in run.tags:
                        seen[tag, run.content] += 1
                    seen["linked word" if run.linked else "word", run.content] += run.words
        yield pd.DataFrame([(k, c, n) for (k, c), n in seen.items()], columns=["name", "inside", "n"]).astype(
            {"name": object, "inside": bool, "n": "int64"}
        )

    rows = labelled.mapInPandas(count, "name string, inside boolean, n bigint").groupBy("name", "inside").agg(F.sum("n")).collect()
    counts = {(name, inside): n for name, inside, n in rows}
    total = {side: 1 + sum(n for (k, i), n in counts.items() if i == side and "word" not in k) for side in (True, False)}
    weights = {}
    for name in {k for k, _ in counts}:
        inside, outside = counts.get((name, True), 0) + 0.5, counts.get((name, False), 0) + 0.5
        if "word" in name:
            weights[name] = inside / (inside + outside)
        else:
            weights[name] = -0.05 - log(1 + exp(min(20.0, log(outside / total[False]) - log(inside / total[True]))))
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the page's best region, one line per block.

    One linear scan adds up the weights of words and tags and keeps the
    contiguous stretch with the largest sum. Words of menus, notices, adverts,
    forms and comments earn nothing and are left out. The region is then widened
    to the innermost container around it, so that short first and last lines stay.
    """
    found, elements = parsed(page) if page else ([], [])
    best, total, start, region = 0.0, 0.0, 0, None
    for i, run in enumerate(found):
        total += sum(weights.get(tag, -1.0) for tag in run.tags)
        if total <= 0:
            total, start = 0.0, i
        if run.words and not run.outside:
            total += run.words * weights.get("linked word" if run.linked else "word", 1.0)
            if total > best:
                best, region = total, (start, i)
    if region is None:
        return ""
    first, last = region
    container = found[first].element
    while container > 0 and (elements[container].name in _PARTS or elements[container].last <= last):
        container = elements[container].parent
    if container > 0:
        first, last = min(first, elements[container].first), max(last, elements[container].last - 1)
    blocks: dict[int, list[str]] = {}
    for run in found[first:last + 1]:
        if not run.outside:
            blocks.setdefault(run.block, []).append(run.text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extracted(page: Column, weights: dict[str, float]) -> Column:
    """Main text of an HTML column; empty for null, empty and textless pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extract(page)


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = corpus.read(spark, root, "pages")
    text = extracted(F.col("html"), learn_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
