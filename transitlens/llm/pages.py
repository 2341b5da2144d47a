"""Main text of web pages, by differencing each page against its nearest neighbour.

Pages of a site are built from a template. Pages of each host are put in the
order of their URL paths and every page is paired with its neighbours. The text
lines of a pair are aligned by their longest common subsequence, and lines that
both share are template text and deleted. Lines that a page itself marks as its
article stay even when a neighbour quotes them, and what it marks as menu,
advert, form or the like goes even when no neighbour shares it. Copies of a page
count as one page, so they don't delete each other's text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.common import stored, weighted_lookup
from transitlens.operators.ordered import previous_values

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.DOTALL)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template svg head iframe object select textarea button".split())
#: Elements around the article.
FURNITURE = frozenset("nav footer aside form menu dialog".split())
#: Elements that hold the article.
ARTICLE = frozenset("article main".split())
#: Elements inside a line of text; every other element begins a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark what is not the article.
MARKS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "footer header menu modal nav navbar navigation newsletter notice popup promo related share sharing "
                  "sidebar social sponsored subscribe widget".split())

#: First words of names that tell how an element is laid out, not what it is, such as ``has-sidebar``.
LAYOUT = frozenset("has is no with without".split())

#: What text is: anything, part of the article, surely not part of it, or inside an element whose name says
#: that it isn't part of it. The last may be wrong, if that element holds the article itself.
_PLAIN, _IN_ARTICLE, _DROPPED, _NAMED_OTHER, _ARTICLE_IN_OTHER = range(5)


def _named_other(attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role says that an element is not the article; an article has headers of its own."""
    for name in " ".join("".join(m) for m in _NAMED.findall(attributes)).lower().split():
        words = re.split(r"[_-]+", name)
        if words[0] not in LAYOUT and not MARKS.isdisjoint(words) and not (in_article and "header" in words):
            return True
    return False


def _role(tag: str, attributes: str, around: int) -> int:
    in_article = around in (_IN_ARTICLE, _ARTICLE_IN_OTHER)
    if around == _DROPPED or tag in SILENT or tag in FURNITURE or tag == "header" and not in_article:
        return _DROPPED
    if tag in ARTICLE:
        return _ARTICLE_IN_OTHER if around in (_NAMED_OTHER, _ARTICLE_IN_OTHER) else _IN_ARTICLE
    if tag not in ("html", "body") and attributes and _named_other(attributes, in_article):
        return _DROPPED if in_article else _NAMED_OTHER
    return around


def text_blocks(page: str | None) -> list[tuple[int, str]]:
    """(role, text) of every text block of a page in order, character references decoded.

    Unclosed elements end with the element around them; white space inside a
    block becomes one space.
    """
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []
    open_: list[tuple[str, int]] = []
    role = _PLAIN
    silent: str | None = None

    def finish() -> None:
        line = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if line:
            blocks.append((role, line))
        parts.clear()

    for token in _TOKEN.finditer(page or ""):
        closes, tag, attributes = token.groups()
        if tag is None:
            if silent is None and not token[0].startswith("<!--"):
                parts.append(token[0])
            continue
        tag = tag.lower()
        if silent is not None:  # in a script or style only its own end tag counts
            if closes and tag == silent:
                silent = None
            continue
        if tag in ("script", "style") and not closes:
            silent = tag
            continue
        if tag == "br":
            parts.append(" ")
        if tag in VOID:
            continue
        if tag not in INLINE:
            finish()
        if not closes:
            now = _role(tag, attributes, role)
            if now != role:
                finish()
            if tag not in INLINE or now != role:
                open_.append((tag, role))
                role = now
            continue
        at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
        if at is not None:
            finish()
            role = open_[at][1]
            del open_[at:]
    finish()
    return blocks


def line_hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) - (1 << 63)


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """A longest common subsequence of two pages' lines, each line counted at its first place.

    As no line then stands twice, it is a longest increasing run of places.
    """
    place = {line: i for i, line in reversed(list(enumerate(b)))}
    tails: list[int] = []
    best: list[int] = []  # for each length, the index in ``steps`` of the run that ends lowest
    steps: list[tuple[int, int]] = []
    for line in dict.fromkeys(a):
        if line in place:
            k = bisect_left(tails, place[line])
            steps.append((line, best[k - 1] if k else -1))
            tails[k:k + 1], best[k:k + 1] = [place[line]], [len(steps) - 1]
    found, at = [], best[-1] if best else -1
    while at >= 0:
        line, at = steps[at]
        found.append(line)
    return found[::-1]


def main_text(page: str | None, shared: set[int]) -> str:
    """The page's article without the lines it shares with its neighbours; blocks joined by a blank line.

    An article inside an element named as something else, such as a list of related
    ones, counts only on a page without any other article.
    """
    blocks = text_blocks(page)
    roles = {role for role, _ in blocks}
    wanted = next((role for role in (_IN_ARTICLE, _ARTICLE_IN_OTHER) if role in roles), _PLAIN)
    return "\n\n".join(line for role, line in blocks
                       if role == wanted and (role != _PLAIN or line_hash(line) not in shared))


def shared_lines(pages: DataFrame) -> DataFrame:
    """(id, shared) hashes of the lines that a page's article marks don't cover and a neighbour has too.

    ``pages`` has id, url and html. The order is by host and path, so a page's
    neighbours are the pages with the nearest paths; a host of any size is
    spread over many tasks. Pages of a host with the same lines are one page here.
    """
    @F.pandas_udf("array<long>")
    def outside(html_: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in html_:
            yield pd.Series([list(dict.fromkeys(line_hash(line) for role, line in text_blocks(p)
                                                 if role not in (_IN_ARTICLE, _ARTICLE_IN_OTHER)))
                             for p in batch])

    @F.pandas_udf("array<long>")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([common_lines(list(x), list(y)) for x, y in zip(a, b)])

    address = F.regexp_replace(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://", "")
    lines = pages.select("id", F.regexp_extract(address, r"^[^/?#]*", 0).alias("host"),
                         F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1).alias("path"), outside("html").alias("lines"))
    lines = stored(lines.withColumn("content", F.xxhash64("host", "lines")), "page-lines")
    copies = lines.groupBy("content").agg(F.min(F.struct("host", "path", "id")).alias("first"), F.first("lines").alias("lines"),
                                          F.count("*").alias("copies"))
    distinct = copies.select("content", "first.host", "first.path", "lines")
    pairs = (previous_values(distinct, ["host"], ["path", "content"], {"other": "content", "other_lines": "lines"})
             .where("other_lines is not null")
             .select("content", "other", common("lines", "other_lines").alias("shared")).where("size(shared) > 0"))
    shared = (pairs.select(F.explode(F.array("content", "other")).alias("content"), "shared").groupBy("content")
              .agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared")))
    known = stored(shared.join(copies.select("content", "copies"), "content"), "shared-lines")
    return weighted_lookup(lines.select("id", "content"), known, "content", "copies").select("id", "shared")


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text, n_chars) for every row of ``pages``.

    NULL, empty and textless pages give an empty text; pages without a URL are
    neighbours of each other. A page without marked article keeps all text that
    it neither marks as something else nor shares with a neighbour. Repeated pages give
    equal texts; an empty table gives no rows.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(page).alias("html"))

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html_, shared in batches:
            yield pd.Series([main_text(p, set(() if s is None else s)) for p, s in zip(html_, shared)], dtype=object)

    found = rows.join(shared_lines(rows), "id", "left").select("id", "url", extract("html", "shared").alias("text"))
    return found.select(F.col("id").alias(key), "url", "text", F.length("text").cast("long").alias("n_chars"))
