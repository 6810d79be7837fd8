"""Takes the main text out of web pages.

What stands in a page's ``article`` (or else ``main``) is its text, without the parts that are
marked as menus, adverts, notices and so on. Pages that mark no article are told apart from
their surroundings by their host: the words of all its pages are searched for long stretches
that several different pages share, with the suffix order of ``repeated_bytes``, and what such
stretches cover is boilerplate.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svmframe.llm.common import map_arrow, stored
from svmframe.llm.host_reputation import host_and_path
from svmframe.llm.repeated_bytes import repeated_windows
from svmframe.llm.window_runs import Windows, covered, unrepeated, with_cover

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S)
MARKS = re.compile(r"""(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content isn't markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
ASIDE = {"nav", "footer", "aside", "template", "svg", "math", "object", "video", "audio", "canvas", "button", "select", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {
    "address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu",
    "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Class names, ids and roles of elements beside the text.
BESIDE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertisements", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "alert", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs",
    "masthead", "footer", "contentinfo", "complementary", "comment", "comments", "disqus", "newsletter", "subscribe", "popup", "modal", "search",
    "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "adsbygoogle", "cookie-banner", "cookie-bar", "cookie-consent", "cookie-notice", "main-menu", "main-nav",
    "main-navigation", "nav-menu", "site-nav", "site-navigation", "site-footer", "page-footer", "comment-form", "comment-list", "comments-area", "comment-respond",
    "disqus_thread", "newsletter-signup", "search-form", "search-box", "searchbox",
}
#: Start tags that end an open element of these names, unless it lies around a list or table that is still open.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu", "dir")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)),
} | {name: (("p",), ()) for name in BLOCK - {"br", "li", "dt", "dd", "tr", "td", "th", "tbody", "thead", "tfoot", "caption", "option", "legend", "body", "html"}}
#: A form with so many times the words around it is the frame of the text, not a part beside it.
FRAME = 4


def _joined(parts: list[tuple[str, bool]]) -> str:
    """The text of ``parts`` (text, and whether it stands in a form), with single spaces."""
    around = "".join(text for text, form in parts if not form).split()
    if any(form for _, form in parts):
        whole = "".join(text for text, _ in parts).split()
        if len(whole) - len(around) > FRAME * len(around):
            return " ".join(whole)
    return " ".join(around)


def page_text(page: str) -> tuple[str, bool]:
    """The text of a page with single spaces, and whether the page marks it as an article.

    An element beside the text is left out, but not an article or main part that it holds: if
    all of them stand in such elements, those under the fewest are taken, unless more text
    stands outside. Broken markup is read as far as it goes: an element ends with its own end
    tag or with the element around it, and only its own end tag ends an article.
    """
    # Where text stands: the mark around it, the elements beside the text around that, and whether a form is in between.
    mark, level, form = "", 0, False
    found: dict[tuple[str, int], list[tuple[str, bool]]] = {}
    opened: list[tuple[str, tuple[str, int, bool]]] = []
    places: dict[str, list[int]] = {"article": [], "main": []}
    at, low = 0, ""

    def last(names: tuple[str, ...]) -> int:
        end = -1
        for n in names:
            if (spots := places.get(n)) and spots[-1] > end:
                end = spots[-1]
        return end

    def add(text: str) -> None:
        if text and (mark or not level):
            found.setdefault((mark, level), []).append((text, form))

    while match := TAG.search(page, at):
        if match.start() > at:
            add(html.unescape(page[at : match.start()]))
        at = match.end()
        name = (match[2] or match[5] or "").lower()
        if not name:
            continue
        closes, attributes = match[1] or match[4], match[3] or match[6] or ""
        if name in RAW and not closes:
            low = low or page.lower()
            end = low.find("</" + name, at)
            at = len(page) if end < 0 else end
            continue
        if name in BLOCK:
            add(" ")
        if closes:
            end = last((name,))
            if end < 0 or end < len(opened) - 1 and name not in ("article", "main") and end < last(("article", "main")):
                continue
        elif name in VOID or name in ("html", "head", "body"):
            continue
        elif name in ENDS:
            names, around = ENDS[name]
            end = last(names)
            if end >= 0 and end < last(("article", "main", *around)):
                end = -1
        else:
            end = -1
        if end >= 0:
            inside = level
            while len(opened) > end:
                inner, (mark, level, form) = opened.pop()
                places[inner].pop()
            if level != inside:
                add(" ")
        if closes or attributes.endswith("/") and (name in ("svg", "math") or last(("svg", "math")) >= 0):
            continue
        places.setdefault(name, []).append(len(opened))
        opened.append((name, (mark, level, form)))
        beside = name in ASIDE or name == "header" and mark != "article"
        if not beside and "=" in attributes:
            beside = any(not BESIDE.isdisjoint((m[1] or m[2] or m[3] or "").lower().split()) for m in MARKS.finditer(attributes))
        if beside:
            add(" ")
            mark, level, form = "", level + 1, False
        if name == "form":
            form = True
        elif name == "article" or name == "main" and not mark:
            mark, form = name, form and mark == name
    add(html.unescape(page[at:]))

    texts = {where: text for where in sorted(found) if (text := _joined(found[where]))}
    best = next((where for where in (("article", 0), ("main", 0), ("", 0)) if where in texts), None)
    held = next((where for where in texts if where[0] and where[1]), None)
    if held and (best is None or best[0] != "article" and len(texts[held]) >= len(texts[best])):
        best = held
    return (texts[best], best[0] != "") if best else ("", True)


def extract_main_text(pages: DataFrame, shared_words: int = 8, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, from its whole HTML.

    Character references are decoded, white space becomes single spaces, and blocks are joined
    by one space in page order. On pages without an article, stretches of ``shared_words`` words
    that at least three different texts of the same host hold are left out; copies of a page
    count once, so a page and its copies keep their text, and so does a quotation on two pages. A null or empty page has an
    empty text; repeated rows stay.

    Returns the id and url columns and ``text``.
    """
    rows = pages.select(F.col(id_col).alias("key"), F.col(url_col).alias("url"), host_and_path(F.col(url_col))[0].alias("host"), F.col(html_col).alias("html"))

    def parse(batch):
        texts = []
        for page, host in zip(batch.column("html").to_pylist(), batch.column("host").to_pylist(), strict=True):
            text, marked = page_text(page or "")
            # Words of other hosts are other words.
            texts.append((text, None) if marked else (None, " ".join(f"{w}\0{host}" for w in text.split())))
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), *(pa.array(t, pa.string()) for t in zip(*texts, strict=True))], ["key", "url", "text", "loose"])

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, url string, text string"
    parsed = stored(map_arrow(rows, parse, f"{schema}, loose string"), "page-texts")
    plain = parsed.where("loose is null").select("key", "url", "text")
    # Copies of a page are one text, whatever their ids.
    loose = parsed.where("loose is not null").select("key", "url", F.col("loose").alias("text"), F.xxhash64("loose").alias("same"))
    spec = Windows(width=shared_words, gram=max(1, shared_words // 3), words=True, apart=True)

    def compare(groups):
        flat = [run for group in groups for run in group]
        flags = iter(repeated_windows([r[0] for r in flat], [r[2] for r in flat], shared_words, [r[3] for r in flat]))
        return [[next(flags) for _ in group] for group in groups]

    lone = unrepeated(stored(loose.select(F.col("same").alias("id"), "text").dropDuplicates(["id"]), "distinct-texts"), spec, compare)

    def cut(batch):
        cover, offsets = covered(batch, spec)
        out = []
        for text, a, b in zip(batch.column("text").to_pylist(), offsets[:-1], offsets[1:], strict=True):
            words = text.split(" ") if text else []
            out.append(" ".join(words[i].partition("\0")[0] for i in np.flatnonzero(~cover[a:b])))
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(out, pa.string())], ["key", "url", "text"])

    unique = map_arrow(with_cover(loose, lone, "same"), cut, schema)
    return plain.unionByName(unique).withColumnRenamed("key", id_col).withColumnRenamed("url", url_col)
