"""Main text of web pages, with the help of the nearest page of the same host.

A page is cut into blocks of text.  Elements that hold menus, headers, footers, sidebars,
notices, adverts, forms or reader comments are left out by their tag or by their class, id or
role, but a marked article is kept also when it lies in such an element, for example in a form
around the whole page.

Text is told apart from its template by differencing.  Every page is paired with the one nearest
to it by URL, which shares most of its path; the blocks of both are aligned by their longest
common subsequence, and shared blocks are deleted.  Where a page marks its article, the mark
corrects the outcome: shared blocks inside come back, because pages of one host often quote the
same passage, and what the page has of its own outside goes too.  The query counts as the last
step of the path.  URLs of a host with the same blocks count as one page, so that copies do not
delete each other.

The nearest page is found from the smallest and largest URL under each path, which are plain
minimum and maximum aggregates, so a host with a third of all pages is never sorted in one
task.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.DOTALL)
_NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "object", "math"}
# What these hold is not markup: a "<" in a script opens no tag, so only their own end tag counts.
_RAW_ENDS = {name: re.compile(f"</{name}(?![a-z0-9-])", re.IGNORECASE) for name in RAW}
LEFT_OUT = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
ARTICLE = {"article", "main"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul",
}
# These end by themselves where the next block begins.
SELF_ENDING = {"p", "li", "dt", "dd", "td", "th", "tr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in class, id or role that mark an element as not part of the article.
NOT_ARTICLE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "discussion", "disqus", "footer", "form",
    "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
    "popup", "promo", "promotion", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "complementary",
}
_HEADERS = {"header", "masthead"}
# Names may add these: "comments-area" holds comments, but "content-sidebar-wrap" is no sidebar.
_ADDED = {
    "area", "articles", "bar", "block", "box", "button", "buttons", "container", "entry", "global", "group", "icons",
    "inner", "item", "items", "link", "links", "list", "main", "media", "page", "post", "posts", "primary", "secondary",
    "section", "site", "slot", "stories", "thread", "top", "unit", "wrap", "wrapper",
}
_COMMENTS = {"comment", "comments", "disqus", "respond"}
# Articles in these are not the page's own.
_OTHER_ARTICLES = _COMMENTS | {"discussion", "related", "replies"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


def _marks(name: str, attributes: str, in_article: bool) -> set[str]:
    """Words of ``NOT_ARTICLE`` and ``_HEADERS`` that make up a whole class name, id or role.

    Ids of headings, of sections and inside an article are mostly link targets named after
    their topic, so there only those of reader comments count.
    """
    found = set()
    for kind, value in _NAMED.findall(attributes):
        for whole in value.strip("\"'").lower().split():
            words = set(re.findall("[a-z]+", whole)) - _ADDED
            if kind.lower() == "id" and (name in _HEADINGS or (in_article or name == "section") and words - _COMMENTS):
                continue
            if words <= NOT_ARTICLE | _HEADERS:
                found |= words
    return found


def page_blocks(page: str | None) -> tuple[list[str], list[str]]:
    """Text blocks inside a marked article, and blocks that are neither there nor left out."""
    inside, outside, passed_over = _blocks(page or "", False)
    if passed_over and not inside:
        # The only articles are in a sidebar or the like: teasers, unless they are most of the text.
        found, others, _ = _blocks(page or "", True)
        if sum(map(len, found)) > sum(map(len, outside)):
            return found, others
    return inside, outside


def _blocks(page: str, enter_named: bool) -> tuple[list[str], list[str], bool]:
    """Blocks as in ``page_blocks``, and whether an article was left out with an element around it.

    Elements around a ``main`` are always entered, and forms around an ``article``; with
    ``enter_named`` also elements around an ``article`` that their class, id or role leaves out.
    """
    inside: list[str] = []
    outside: list[str] = []
    text: list[str] = []
    article = 0
    skipped = ""  # the element being left out
    starts: list[int] = []  # where it begins, and elements of its name that are open in it
    enter: set[str] = set()  # it is entered after all if it holds one of these
    entered: set[int] = set()
    passed_over = False
    at = 0

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            (inside if article else outside).append(joined)

    while tag := _TAG.search(page, at):
        if not skipped:
            text.append(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if not closing and name in RAW:
            if not tag[3].endswith("/"):
                end = _RAW_ENDS[name].search(page, at)
                at = end.start() if end else len(page)
            continue
        if skipped:
            if skipped in SELF_ENDING and (name in BLOCKS):
                skipped = ""  # and this tag counts as usual
            else:
                if name in enter and not closing:
                    entered.update(starts)
                    at, skipped = starts[0], ""
                elif name == skipped:
                    if closing:
                        starts.pop()
                    else:
                        starts.append(at)
                    if not starts:
                        skipped = ""
                elif name == "article" and not article:
                    passed_over = True
                continue
        if name in BLOCKS:
            end_block()
        elif name == "br":
            text.append(" ")
        if name in ARTICLE:
            article = max(0, article + (-1 if closing else 1))
        if closing or name in VOID or at in entered:
            continue
        words = _marks(name, tag[3], article > 0) if tag[3] and name not in ("html", "body") else set()
        if name in LEFT_OUT or words & NOT_ARTICLE and name not in ARTICLE or (
                not article and (name == "header" or words & _HEADERS)):
            skipped, starts = name, [at]
            may_wrap = name == "form" or enter_named and name not in LEFT_OUT
            enter = set() if article else ARTICLE if may_wrap and not words & _OTHER_ARTICLES else {"main"}
    if not skipped:
        text.append(page[at:])
    end_block()
    return inside, outside, passed_over


def shared_lines(a: Sequence, b: Sequence) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    Lengths for all beginnings of ``b`` are held as the zero bits of one integer per line.
    """
    where: dict = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    every = (1 << len(b)) - 1
    rows = [every]
    for line in a:
        last = rows[-1]
        met = last & where.get(line, 0)
        rows.append(((last + met) | (last - met)) & every)

    def length(i: int, j: int) -> int:
        return j - (rows[i] & ((1 << j) - 1)).bit_count()

    shared, i, j = set(), len(a), len(b)
    while i and j:
        if a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
            shared.add(i)
        elif length(i - 1, j) >= length(i, j - 1):
            i -= 1
        else:
            j -= 1
    return shared


# Parts of a query that name a visit, not a page.
_VISIT = re.compile(r"(?:utm_\w+|fbclid|gclid|msclkid|phpsessid|jsessionid)=", re.IGNORECASE)


def url_parts(url: str | None) -> tuple[str, str]:
    """Host in lower case, and path without a final slash; both empty for a null or broken URL.

    A query is the path's last step, without the parts that only name a visit.
    """
    try:
        parts = urlsplit(url or "")
        query = "&".join(x for x in parts.query.split("&") if x and not _VISIT.match(x))
        step = "/?" + quote(query, safe="=&%+", errors="replace") if query else ""
        return (parts.hostname or ""), parts.path.rstrip("/") + step
    except ValueError:
        return "", ""


def _parsed(pages: DataFrame) -> DataFrame:
    """Host, path and blocks of every page; the first ``marked`` ones lie inside a marked article."""
    @F.pandas_udf("struct<host: string, path: string, marked: int, lines: array<string>>")
    def parse(urls: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for url, text in zip(urls, texts):
            inside, outside = page_blocks(text)
            rows.append((*url_parts(url), len(inside), inside + outside))
        return pd.DataFrame(rows, columns=["host", "path", "marked", "lines"])

    return pages.select("page_id", "url", parse("url", "html").alias("p")).select("page_id", "url", "p.*")


def _hashes(lines: str) -> Column:
    """A number for every block: pages are compared by these, so no text is sent to another page."""
    return F.transform(lines, lambda line: F.xxhash64(line))


def _neighbours(parsed: DataFrame) -> DataFrame:
    """For every URL with text, the hashed blocks of the nearest other URL of its host."""
    urls = (parsed.where(F.size("lines") > 0).select("page_id", "host", "path", _hashes("lines").alias("lines"))
            .groupBy("host", "path")
            .agg(F.min_by("lines", F.struct("page_id", F.xxhash64("lines"))).alias("lines"))
            .withColumn("content", F.xxhash64("lines"))
            .checkpoint())  # used several times below, and costs a pass over all pages
    different = urls.groupBy("host", "content").agg(F.min("path").alias("path"))
    steps = F.split("path", "/")
    under = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.struct(
        n.alias("level"), F.array_join(F.slice(steps, 1, n), "/").alias("under")))
    spread = different.select("host", "path", "content", F.inline(under))
    ends = spread.groupBy("host", "level", "under").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    near = (spread.join(ends, ["host", "level", "under"])
            .withColumn("other", F.when(F.col("low") != F.col("path"), F.col("low"))
                        .when(F.col("high") != F.col("path"), F.col("high")))
            .where(F.col("other").isNotNull())
            .groupBy("host", "content").agg(F.max_by("other", "level").alias("other")))
    other = urls.select("host", F.col("path").alias("other"), F.col("lines").alias("other_lines"))
    return (urls.select("host", "path", "content").join(near.join(other, ["host", "other"]), ["host", "content"])
            .select("host", "path", "other_lines"))


def own_blocks(lines: Sequence[str], marked: int, shared: set[int]) -> list[str]:
    """What differencing leaves of a page, corrected by the mark of its article if it has one."""
    kept = set(range(len(lines))) - shared
    if marked:
        kept = {i for i in kept if i < marked} | {i for i in shared if i < marked}
    return [lines[i] for i in sorted(kept)]


def _without_shared(lines: str, marked: str, other: str) -> Column:
    @F.pandas_udf("string")
    def difference(lines: pd.Series, marked: pd.Series, own: pd.Series, others: pd.Series) -> pd.Series:
        kept = []
        for texts, inside, a, b in zip(lines, marked, own, others):
            shared = shared_lines(a.tolist(), b.tolist()) if b is not None else set()
            kept.append("\n".join(own_blocks(texts, inside, shared)))
        return pd.Series(kept, dtype=object)

    return difference(lines, marked, _hashes(lines), other)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages``; text is empty if there is none.

    White space inside a block becomes one space, and blocks are joined by line ends.  Pages of
    the same URL share one neighbour; a page whose host has no other text keeps all blocks.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    parsed = _parsed(pages)
    paired = parsed.join(_neighbours(parsed), ["host", "path"], "left")
    return paired.select("page_id", "url", _without_shared("lines", "marked", "other_lines").alias("text"))
