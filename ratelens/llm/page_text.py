"""The main text of web pages, by a vote among the pages of a host.

Pages of one host share a layout, so they can tell each other where the article is:

1. every page scores its containers by the text they hold directly, less link text;
2. it votes for the path to its best one: tags and classes, with digits taken out;
3. votes are summed per host and path, and the path with the most wins;
4. every page is read again, and the text below the winning path is its main text, or below the
   nearest article or main around it, where heading and lead often stand. A page that has no
   such container uses its own best one.

Menus, page headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are
left out by tag and by class or id.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.tables import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)([^<>\"']*(?:\"[^\"]*\"[^<>\"']*|'[^']*'[^<>\"']*)*)>|<[!?/a-z][^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = frozenset("html body main article section div td th tr table tbody ul ol dl li figure blockquote "
                       "nav header footer aside form menu dialog fieldset details center".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 pre hr dt dd figcaption caption address option legend summary".split())
LEFT_OUT = frozenset("nav footer aside form menu dialog head select button".split())
OPEN_ENDED = frozenset("li td th tr".split())
#: Words in classes, ids and roles of what is no article text.
NO_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|overlay|"
    r"comments?|respond|disqus|replies|sidebar|side|widget|menu|nav\w*|breadcrumbs?|toolbar|pagination|pager|footer|"
    r"site-?header|page-?header|masthead|topbar|share|sharing|social|related|recommend\w*|newsletter|subscribe|login|"
    r"search|complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)

#: Those of them that mean the same as a part of a longer name, such as ``comments-area``.
NEVER_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?:adsense|advert\w*|sponsor\w*|cookies?|popup|modal|comments?|respond|disqus|replies|sidebar|widget|"
    r"breadcrumbs?|pagination|pager|share|sharing|newsletter|subscribe|related[_-](?:posts?|articles?|links?|stories))(?:$|[\s_-])", re.I)

#: Class words that say what stands inside an element, not what it is.
HOLDS = re.compile(r"(?<!\S)(?:\S*[_-])?(?:has|with|without|no)[_-]\S*", re.I)


def is_no_article(names: dict[str, str], inside: bool) -> bool:
    """Whether an element's class, id or role says that it holds no article text. Inside an article,
    names also tell its sections apart, as in ``side-effects``; there most words count only alone."""
    if inside:
        return any(NO_ARTICLE.fullmatch(word) or NEVER_ARTICLE.search(HOLDS.sub("", word)) for v in names.values() for word in v.split())
    return any(NO_ARTICLE.search(v) and NO_ARTICLE.search(HOLDS.sub("", v)) for v in names.values())


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The blocks of text in page order: (path of containers, text, characters in links)."""
    found: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, str, bool]] = []  # tag, step of the path, left out
    piece: list[str] = []
    path: tuple[str, ...] = ()
    skipped = linked = 0
    in_link, at, html = False, 0, html or ""

    def end_block() -> None:
        nonlocal linked
        if piece:
            text = " ".join("".join(piece).split())
            if text:
                found.append((path, text, linked))
            piece.clear()
        linked = 0

    for m in MARKUP.finditer(html):
        if not skipped and m.start() > at:
            text = unescape(html[at: m.start()])
            piece.append(text)
            linked += len(text) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            piece.append(" ")
        elif tag == "a":
            in_link = not m[2]
        if tag not in BLOCKS and tag not in LEFT_OUT:
            continue
        end_block()
        if tag not in CONTAINERS and tag not in LEFT_OUT:
            continue
        if m[2]:
            if any(t == tag for t, _, _ in stack):
                while True:
                    top, _, out = stack.pop()
                    skipped -= out
                    if top == tag:
                        break
        else:
            if tag in OPEN_ENDED and stack and stack[-1][0] == tag:
                skipped -= stack.pop()[2]
            names = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(m[4])} if "=" in m[4] else {}
            inside = any(t in ("article", "main") for t, _, _ in stack)
            out = (tag in LEFT_OUT or tag not in ("html", "body", "main", "article") and is_no_article(names, inside))
            if not m[4].rstrip().endswith("/"):
                classes = re.sub(r"\d+", "", names.get("class", "")).split()
                stack.append((tag, ".".join([tag, *sorted(classes)]), out))
                skipped += out
        path = tuple(step for _, step, _ in stack)
    if not skipped and at < len(html):
        piece.append(unescape(html[at:]))
    end_block()
    return found


def in_page_header(path: tuple[str, ...]) -> bool:
    """Whether ``path`` leads into a header that belongs to no article or main."""
    tags = [step.split(".")[0] for step in path]
    return "header" in tags and not {"article", "main"} & set(tags[: tags.index("header")])


def best_path(found: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...] | None:
    """The container with the most text of its own; a half of it counts for the one around it,
    so that an article in sections wins over each of them."""
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    for path, text, linked in found:
        if in_page_header(path):
            continue
        own = len(text) - 2 * linked
        scores[path] += own
        if path:
            scores[path[:-1]] += own / 2
    return max(scores, key=lambda p: (scores[p], p)) if scores else None


def article_around(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the nearest article or main that holds ``path``; ``path`` itself without one."""
    ends = [i for i, step in enumerate(path, 1) if step.split(".")[0] in ("article", "main")]
    return path[: ends[-1]] if ends else path


def main_text(html: str | None, winner: str | None) -> str:
    """The text of the article at the path ``winner``, or at the page's own best path without it."""
    found = blocks(html)
    for path in (tuple(winner.split(">")) if winner else None, best_path(found)):
        if path is not None:
            path = article_around(path)
            # A header inside the article's own container holds its heading; one of the whole page, or links, do not.
            whole_page = not path or path[-1].split(".")[0] in ("html", "body")
            text = "\n".join(t for p, t, linked in found if p[: len(path)] == path
                             and not (in_page_header(p) and (whole_page or 2 * linked > len(t))))
            if text:
                return text
    return ""


def extract_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (page_id, url, html).

    ``text`` holds one line per block and is empty if there is none or the html is null. Pages
    with a null url vote together. Repeated rows vote and are answered each for itself.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(h, ">".join(p)) for h, x in zip(batch["host"], batch["html"]) if (p := best_path(blocks(x)))]
            yield pd.DataFrame(rows, columns=["host", "path"])

    cast = pages.select(host.alias("host"), "html").mapInPandas(votes, "host string, path string")
    counts = cast.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    winners = stored(spark, counts.groupBy("host").agg(F.max_by("path", F.struct("n", "path")).alias("winner")), "host-paths")

    @F.pandas_udf("string")
    def text(html: pd.Series, winner: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, w) for h, w in zip(html, winner)], dtype=object)

    joined = pages.select("page_id", "url", "html", host.alias("host")).join(winners, "host", "left")
    return joined.select("page_id", "url", text("html", "winner").alias("text"))
