"""Main text of web pages by tag-path ratios.

Every block of text has a tag path from the root, such as ``html/body/article/p``.
Article text sits on few paths that carry long, punctuated text; menus and adverts sit
on paths with many short, unpunctuated pieces.  Per page, text length and punctuation
are summed per path and divided by the path's number of blocks, smoothed over
neighbouring blocks, fused into one score and compared with a threshold.  Blocks that
share a parent element with a selected block (headings, short paragraphs, list items)
belong to the article as well.  Elements that are never article text (navigation, forms,
scripts, comments by readers and the like) are left out by their tag, role or class.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "math", "mfrac", "mi", "mn", "mo", "mroot", "mrow", "msqrt", "msub", "msup", "mtext",
    "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
NEVER_TEXT = {
    "applet", "aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu",
    "nav", "noscript", "object", "option", "script", "select", "style", "svg", "template", "textarea", "title", "video",
}
NEVER_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"}
# Words of class and id names that mark page furniture.
FURNITURE = {
    "ad", "ads", "advert", "advertisement", "adverts", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo",
    "promotion", "related", "respond", "replies", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor",
    "sponsored", "subscribe", "subscription", "toolbar", "widget", "widgets",
}
# These mark furniture only in names made of nothing else, so not in "market-share" or "privacy-notice".
AMBIGUOUS = {"banner", "menu", "notice", "promotion", "related", "replies", "respond", "share", "sharing", "skip", "social"}
NEUTRAL = {
    "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "footer", "header", "icons", "inner", "item",
    "items", "left", "link", "links", "list", "main", "media", "mobile", "page", "post", "posts", "right", "section", "site", "this", "to", "top", "wrap", "wrapper",
}
# A name such as "with-sidebar" or "comments-open" describes the page around it.
STATES = {"has", "is", "no", "open", "with", "without"}
ROOTS = {"article", "body", "html", "main"}
# A start tag of these closes an open element of the listed kinds.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "body": {"head"},
}
SCOPES = {"article", "body", "div", "dl", "html", "main", "ol", "section", "table", "td", "th", "ul"}
PUNCTUATION = re.compile(r"[.,;:!?¿¡…。，、；：！？]")
SMOOTHING = (0.25, 0.5, 0.25)


def _is_furniture(tag: str, attributes: dict[str, str | None], in_article: bool, keep_forms: bool) -> bool:
    if tag == "form" and keep_forms:
        return False
    if tag in NEVER_TEXT or (tag == "header" and not in_article):
        return True
    if tag in ROOTS:
        return False
    style = (attributes.get("style") or "").replace(" ", "").lower()
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in style:
        return True
    if (attributes.get("role") or "").lower() in NEVER_ROLES:
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()))
        marks = words & FURNITURE
        if marks and not words & STATES and (marks - AMBIGUOUS or words <= FURNITURE | NEUTRAL):
            return True
    return False


@dataclass
class _Element:
    """An open element: its number, tag path and what holds for the text inside it."""

    tag: str
    number: int
    path: int
    is_furniture: bool
    in_article: bool


class _Blocks(HTMLParser):
    """Collects text blocks as (tag path, element, text); paths and elements are numbers.

    ``parents`` has the parent of each element that isn't inline; the page itself is 0.
    """

    def __init__(self, keep_forms: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, int, str]] = []
        self.parents = [0]
        self._keep_forms = keep_forms
        self._paths: dict[tuple[int, str], int] = {}
        self._open = [_Element("", 0, 0, False, False)]
        self._tags: Counter[str] = Counter()
        self._text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text:
            self.blocks.append((self._open[-1].path, self._open[-1].number, text))

    def _close_to(self, depth: int) -> None:
        if any(element.tag not in INLINE for element in self._open[depth:]):
            self.end_block()
        self._tags.subtract(element.tag for element in self._open[depth:])
        del self._open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            closes = CLOSES.get(tag, {"p", "h1", "h2", "h3", "h4", "h5", "h6"})
            for depth in range(len(self._open) - 1 if any(self._tags[t] for t in closes) else 0, 0, -1):
                if self._open[depth].tag in closes:
                    self._close_to(depth)
                    break
                if self._open[depth].tag in SCOPES:
                    break
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        outer = self._open[-1]
        is_furniture = outer.is_furniture or _is_furniture(tag, dict(attrs), outer.in_article, self._keep_forms)
        number, path = outer.number, outer.path
        if tag not in INLINE:
            self.parents.append(number)
            number, path = len(self.parents) - 1, self._paths.setdefault((path, tag), len(self._paths) + 1)
        self._open.append(_Element(tag, number, path, is_furniture, outer.in_article or tag in ("article", "main")))
        self._tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._close_to(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_furniture:
            self._text.append(data)


def _smoothed(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [sum(w * padded[i + k] for k, w in enumerate(SMOOTHING)) for i in range(len(values))]


def main_text(html: str | None, threshold: float = 0.5) -> str:
    """Article text of one page, blocks joined by line breaks; empty if there is none.

    A block is selected if its path's fused score is at least ``threshold`` times the
    page's mean score, weighted by text length.
    """
    for keep_forms in (False, True):  # some pages are one large form
        parser = _Blocks(keep_forms)
        parser.feed(html or "")
        parser.close()
        parser.end_block()
        if parser.blocks or not re.search("<form", html or "", re.IGNORECASE):
            break
    blocks = parser.blocks
    if not blocks:
        return ""
    length, marks, pieces = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, _, text in blocks:
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        pieces[path] += 1
    by_length = _smoothed([length[path] / pieces[path] for path, _, _ in blocks])
    by_marks = _smoothed([(1 + marks[path]) / pieces[path] for path, _, _ in blocks])
    scores = [a * b for a, b in zip(by_length, by_marks, strict=True)]
    # The mean is of square roots, so one very long block doesn't hide the others.
    total = sum(len(text) for _, _, text in blocks)
    mean = (sum(s**0.5 * len(text) for s, (_, _, text) in zip(scores, blocks, strict=True)) / total) ** 2
    inside = [False] * len(parser.parents)
    for score, (_, element, _) in zip(scores, blocks, strict=True):
        if score >= threshold * mean:
            inside[parser.parents[element]] = True
    for element, parent in enumerate(parser.parents):  # parents come first
        inside[element] |= inside[parent]
    return "\n".join(text for _, element, text in blocks if inside[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    A null or empty page, or one without article text, has an empty text.  Other columns
    are ignored and repeated rows are extracted one by one.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text, na_action=None)

    text = F.pandas_udf(extract, "string")
    return pages.select("page_id", "url", text(F.coalesce("html", F.lit(""))).alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_main_text(read_table(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
