"""The main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element leaves a line; neighbouring block
boundaries count as one break, however deeply blocks are nested. A line's text outside
links is summed over a sliding window of lines. A run of text in which the sum
surges belongs to the article, up to where it dives to nothing; short paragraphs in
such a run are kept. Elements that say themselves that they are not the article
(menus, footers, adverts, forms, comments and so on) leave empty lines only, unless
they hold the article: names such as "has-sidebar" also stand on wrappers of a whole page.

Defined results: a null or empty page, and one without text, gives an empty text.
Text outside any element counts as a block. An element that is never closed doesn't
swallow what follows it, except scripts, styles and comments, after which all is code. Repeated pages are treated alike, row by row.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

#: Lines in a window, and the text in a window at which an article begins.
WINDOW, SURGE_CHARS = 3, 80
#: On pages with little text an article begins at this share of the fullest window.
SURGE_SHARE = 0.25

#: Elements without readable text. A head needs no end tag; all that it may hold is listed here or empty.
_UNSEEN = ("script", "style", "template", "noscript", "svg", "math", "iframe", "object", "select", "textarea", "button", "title")
_UNSEEN_START = re.compile(rf"<!--|<[!?][^>]*>|<({'|'.join(_UNSEEN)})\b[^>]*>", re.I)
_UNSEEN_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in _UNSEEN} | {"!--": re.compile("-->")}
_CODE = {"script", "style", "!--"}
#: Only a value after an equals sign can be quoted; any other quote is an ordinary character.
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>")
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Words in class, id or role that mark what is not the article.
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menus?|sidebars?|aside|footer|breadcrumbs?|comments?|commentlist|"
    r"replies|respond|disqus\w*|cookies?|consent|gdpr|notices?|alert|newsletter|subscri\w+|signup|login|share|sharing|social|related|"
    r"recommend\w*|popup|modal|overlay|widgets?|search|pagination|pager|toolbar|masthead|complementary|contentinfo|navigation|dialog)"
    r"(?:$|[\s_-])", re.I)
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
_BODY_TAGS = {"article", "main"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav", "ol",
    "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
_EMPTY = {"hr", "br", "img", "input", "link", "meta", "wbr", "source", "col", "area", "embed"}


def _readable(page: str) -> str:
    """The page without comments, declarations and unseen elements."""
    parts, at, unclosed = [], 0, set()
    while start := _UNSEEN_START.search(page, at):
        parts.append(page[at:start.start()])
        at, name = start.end(), "!--" if start[0] == "<!--" else (start[1] or "").lower()
        if name and name not in unclosed:
            end = _UNSEEN_END[name].search(page, at)
            if end:
                at = end.end()
            elif name in _CODE:
                at = len(page)
            else:
                unclosed.add(name)
    return "".join([*parts, page[at:]])


def _is_aside(name: str, attributes: str, in_body: bool) -> bool:
    if name in _EMPTY or name in _BODY_TAGS or name in ("html", "body"):
        return False
    if name in _ASIDE_TAGS or name == "header" and not in_body:
        return True
    return bool(attributes) and any(_ASIDE.search(a or b or c) for a, b, c in _NAMES.findall(attributes))


def _ends(tags: list[re.Match[str]]) -> dict[int, int]:
    """The index of the tag that closes each tag, for those that are closed."""
    ends: dict[int, int] = {}
    still_open: dict[str, list[int]] = {}
    for k, tag in enumerate(tags):
        same = still_open.setdefault(tag[2].lower(), [])
        if not tag[1]:
            same.append(k)
        elif same:
            ends[same.pop()] = k
    return ends


def lines_of(page: str) -> list[tuple[str, int]]:
    """The page's text by line, with the characters that count: those outside links."""
    page = _readable(page)
    tags = list(_TAG.finditer(page))
    ends = _ends(tags)
    first_body = next((i for i, t in enumerate(tags) if not t[1] and t[2].lower() in _BODY_TAGS), None)
    # Characters of text before each tag, and in the whole page.
    before = list(accumulate(len(page[a:b].strip()) for a, b in zip([0, *(t.end() for t in tags)], [*(t.start() for t in tags), len(page)])))
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    linked = at = k = body = link = 0

    def end_line(blank: bool) -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text or blank and lines and lines[-1][0]:
            lines.append((text, max(0, len(text) - linked)))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if link and not body else 0  # in an article links are text like any other

    def holds_article(start: int, end: int) -> bool:
        if tags[start][2].lower() in _ASIDE_TAGS - {"form"} | {"header"}:
            return False
        if first_body is not None and not body:
            return start < first_body < end
        return 2 * (before[end] - before[start]) > before[-1]

    while k < len(tags):
        tag = tags[k]
        take(page[at:tag.start()])
        at, name, closing = tag.end(), tag[2].lower(), bool(tag[1])
        end = ends.get(k) if not closing and _is_aside(name, tag[3], body > 0) else None
        if end is not None and not holds_article(k, end):
            end_line(True)
            lines += [("", 0)] * (0 if body else WINDOW)
            k, at = end, tags[end].end()
        elif name in _BLOCKS:
            if name in _BODY_TAGS:
                body = max(0, body + (-1 if closing else 1))
            end_line(not body)  # inside an article the text doesn't dive
        elif name == "br":
            take(" ")
        elif name == "a":
            link = 0 if closing else 1
        k += 1
    take(page[at:])
    end_line(True)
    return lines


def _with_lone_links(lines: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """The lines, with a link counted as text if it stands alone between others: menus have several in a row."""
    filled = [k for k, (text, _) in enumerate(lines) if text]
    for before, k, after in zip([None, *filled], filled, [*filled[1:], None]):
        if not lines[k][1] and before is not None and lines[before][1] and (after is None or lines[after][1]):
            lines[k] = lines[k][0], len(lines[k][0])
    return lines


def main_text(page: str | None) -> str:
    """The article of one page: its blocks in order, joined by a space."""
    lines = _with_lone_links(lines_of(page or ""))
    sums = [sum(n for _, n in lines[i:i + WINDOW]) for i in range(len(lines))]
    surge = min(SURGE_CHARS, SURGE_SHARE * max(sums, default=0))
    kept: list[str] = []
    run, surged = [], False
    for (text, _), size in [*zip(lines, sums), (("", 0), 0)]:
        if size:
            run.append(text)
            surged = surged or size >= surge
        else:  # the dive that ends a run of text
            kept += run if surged else []
            run, surged = [], False
    return " ".join(text for text in kept if text)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            texts = [main_text(page.as_py()) for page in part.column(2)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["key", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url``, the main ``text`` and its length ``n_chars`` for every page."""
    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), pages[page].alias("html"))
    return rows.mapInArrow(_extract, f"key {kind}, url string, text string, n_chars long").withColumnRenamed("key", key)
