"""Main text of web pages as a maximum-scoring run of tokens.

A page is a sequence of words and tags. Tags score below zero and words by where they stand: in which kind of
block, in a link or not, inside a marked article or not. One linear scan finds the contiguous run with the highest
sum; its blocks, less adverts, forms, comments and the like inside it, are the text.

The weights are learned from pages that mark their own article (``<article>``, ``<main>`` or ``role="main"``): a
token kind scores the logarithm of how much more often it stands inside the article than outside. Kinds that no
marked page shows keep a mild default, so pages without any mark are served by the kinds they share with others.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
SILENT = "script style noscript template svg iframe object select option button textarea head title math canvas audio video".split()
#: Elements that hold what stands around an article.
AROUND = "nav footer aside form menu dialog".split()
#: Words in class, id or role that mark such parts in any element.
AROUND_NAMES = (
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "form masthead menu nav navbar navigation newsletter notice notices pagination popup promo promotion related respond "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo"
).split()
#: Elements that run along inside a line of text; every other tag separates blocks.
INLINE = (
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike strong "
    "sub sup time tt u var wbr"
).split()
#: Elements that have weights of their own; all others share one.
BLOCKS = (
    "article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr html img li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
).split()
#: Elements without an end tag.
VOID = "area base br col embed hr img input link meta param source track wbr".split()

#: Elements whose content is text to a parser, whatever it looks like.
RAW = "script style textarea title noscript svg iframe template".split()

_OPENING = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)|<!--|<[!?/]")
# a quoted value may hold a closing bracket, any other quote is a character like others; a tag that never ends goes to the page's end
_ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?:>|$)""")
_RAW_END = {name: re.compile(rf"</{name}\b[^>]*+(?:>|$)", re.I) for name in RAW}


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of every tag; comments and raw elements have no name.

    Every character is passed once, or twice where a quote or raw element is never closed, so broken pages take no longer.
    """
    at = 0
    while m := _OPENING.search(page, at):
        name = (m[2] or "").lower()
        if name:
            at = _ATTRIBUTES.match(page, m.end()).end()
            if name in _RAW_END and not m[1]:
                end = _RAW_END[name].search(page, at)
                at, name = end.end() if end else len(page), ""
        else:
            end = page.find("-->" if m[0] == "<!--" else ">", m.end())
            at = len(page) if end < 0 else end + (3 if m[0] == "<!--" else 1)
        yield m.start(), at, m[1] == "/", name, page[m.end() : at] if name else ""


_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SILENT, _AROUND, _AROUND_NAMES, _INLINE, _BLOCKS, _VOID = map(frozenset, (SILENT, AROUND, AROUND_NAMES, INLINE, BLOCKS, VOID))

#: Scores of token kinds that no marked page shows.
WORD_DEFAULT, TAG_DEFAULT, TAG_IN_ARTICLE = 1.0, -0.3, -0.01
_MOST = 4.0


def _role(name: str, attributes: str, in_article: bool) -> str:
    """``article``, ``around``, or nothing special.

    Outside an article a part of a name is enough (``sidebar-left``); inside, where ``related-work`` may be a section of
    the text, only a whole name counts.
    """
    between = r"\s+" if in_article else r"[^a-z]+"
    names = {w for m in _NAMES.findall(attributes) for w in re.split(between, "".join(m).lower())} if "=" in attributes else set()
    if name in ("article", "main") or "main" in names and 'role' in attributes.lower():
        return "article"
    if name in _AROUND or name in _SILENT or name == "header" and not in_article or names & _AROUND_NAMES and name not in ("html", "body"):
        return "around"
    return ""


def tokens(page: str) -> Iterator[tuple[str, str, bool]]:
    """(kind, text, dropped) of every tag (text empty) and run of text, in page order.

    ``dropped`` is set inside parts that never belong to an article.
    """
    stack: list[tuple[str, str]] = []
    at, block, article, around, link = 0, "body", 0, 0, 0
    for start, end, closing, name, attributes in tags(page):
        if start > at:
            yield f"{'in' if article else 'out'} {'around' if around else block} {'link' if link else 'text'}", page[at:start], around > 0
        at = end
        if not name:
            continue
        if name in _INLINE:
            link = (0 if closing else 1) if name == "a" else link
            continue
        if closing:
            if any(x[0] == name for x in stack):
                while True:
                    top, role = stack.pop()
                    article, around = article - (role == "article"), around - (role == "around")
                    if top == name:
                        break
        elif name not in _VOID:
            if stack and name == stack[-1][0] and name in ("p", "li", "td", "tr", "dd", "dt"):
                _, role = stack.pop()
                around -= role == "around"
            role = _role(name, attributes, article > 0)
            if role == "article" and not article:
                link = 0
            stack.append((name, role))
            article, around = article + (role == "article"), around + (role == "around")
        block = stack[-1][0] if stack and stack[-1][0] in _BLOCKS else "body" if not stack else "other"
        yield f"{'in' if article else 'out'} <{name if name in _BLOCKS else 'other'}>", "", around > 0
    if at < len(page):
        yield f"{'in' if article else 'out'} {'around' if around else block} {'link' if link else 'text'}", page[at:], around > 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each kind of token stands inside and outside the articles of marked pages."""
    for batch in batches:
        inside, outside = Counter(), Counter()
        for page in batch.column(0).to_pylist():
            found = [(kind, len(text.split()) if text else 1, dropped) for kind, text, dropped in tokens(page or "")]
            if any(kind.startswith("in ") for kind, _, _ in found):
                for kind, n, dropped in found:
                    (outside if dropped or kind.startswith("out") else inside)[kind] += n
        kinds = sorted({*inside, *outside})
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), pa.array([inside[k] for k in kinds], pa.int64()), pa.array([outside[k] for k in kinds], pa.int64())],
            ["kind", "inside", "outside"],
        )


def learn(pages: DataFrame) -> dict[str, float]:
    """Weights by token kind from all pages that mark their article.

    The kinds are combinations of `BLOCKS`, a few hundred whatever the pages hold.
    Without any marked page it is empty, and the defaults hold.
    """
    counts = pages.select("html").mapInArrow(_count, "kind string, inside long, outside long")
    rows = counts.groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    weights: dict[str, float] = {}
    blind = Counter(), Counter()
    all_in, all_out = sum(r["inside"] for r in rows) + 1, sum(r["outside"] for r in rows) + 1
    for r in rows:
        weights[r["kind"]] = math.log((r["inside"] + 1) / all_in * all_out / (r["outside"] + 1))
        rest = r["kind"].split(" ", 1)[1]
        blind[0][rest] += r["inside"]
        blind[1][rest] += r["outside"]
    # a page without a marked article is judged by the kind alone
    for rest in {*blind[0], *blind[1]}:
        weights[f"any {rest}"] = math.log((blind[0][rest] + 1) / all_in * all_out / (blind[1][rest] + 1))
    return {k: min(TAG_IN_ARTICLE, max(-1.0, w)) if "<" in k else max(-_MOST, min(_MOST, w)) for k, w in weights.items()}


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the highest-scoring run: blocks in page order, one space between them and between words."""
    found = list(tokens(page))
    marked = any(kind.startswith("in ") and text.strip() and not dropped for kind, text, dropped in found)
    best, best_from, best_to, total, start = 0.0, 0, 0, 0.0, 0
    for i, (kind, text, dropped) in enumerate(found):
        key = kind if marked else "any " + kind.split(" ", 1)[1]
        if not text:
            # a tag inside a marked article says little against it
            total += weights.get(key, TAG_IN_ARTICLE if kind.startswith("in ") else TAG_DEFAULT)
        elif not dropped:
            n = len(text.split())
            score = weights.get(key, WORD_DEFAULT)
            if marked:  # inside the article words always count for the run, outside against it
                score = max(score, WORD_DEFAULT) if kind.startswith("in ") else min(score, -WORD_DEFAULT)
            total += n * score
        elif kind.startswith("out "):
            total += len(text.split()) * min(-WORD_DEFAULT, weights.get(key, -WORD_DEFAULT))
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, best_from, best_to = total, start, i + 1
    kept = "".join(" " if not text else entities.unescape(text) for _, text, dropped in found[best_from:best_to] if not (text and dropped))
    return " ".join(kept.split())


def extract(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``pages`` with ``main_text``: empty for a null or empty page and where nothing reads like text.

    Weights are learned from ``pages`` unless given. Repeated rows and all other columns stay; an earlier column
    ``main_text`` is replaced. The whole page is read, however long.
    """
    weights = learn(pages) if weights is None else weights
    pages = pages.drop("main_text")
    at = pages.columns.index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, weights) if page else "" for page in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "main_text"])

    return pages.mapInArrow(run, pages.withColumn("main_text", F.lit("")).schema)
