"""Extracts the main text of web pages as the best-scoring stretch of the page.

A page is a sequence of words and tags. Words score positive and tags negative;
one linear scan finds the contiguous stretch with the highest sum. The scores come
from pages whose markup names the article: a tag costs more the more often it
stands outside articles. Elements that never hold article text, such as menus,
adverts, forms and reader comments, are left out before scoring.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+>|[^>]*(?:>|\Z))|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_LETTERS = re.compile(r"[a-z]+")
# Elements without article text, and words that mark such elements wherever they stand in a class, id or role.
NEVER_TEXT = frozenset("nav footer aside form button select dialog menu".split())
NEVER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar newsletter popup promo sponsor sponsored subscribe".split())
# Words that do so only alone or next to words for a page's layout: "related-posts" does, "related-work" does not.
UNSURE_NAMES = frozenset("banner navigation notice promoted related replies share sharing sidebar social toolbar widget".split())
LAYOUT_NAMES = frozenset(
    "area articles bar block bottom box button buttons col column container content header icons inner item items left links "
    "list main media outer panel posts primary right secondary section site slot stories top wrap wrapper".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 "
    "h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
WHOLE = frozenset(("html", "body", "main", "article"))
WORD, INSIDE = "", ("article", "main")
DEFAULT_SCORES = {WORD: 1.0}
OTHER_TAG = -1.0


def is_furniture(names: str) -> bool:
    """Whether a class, id or role names a part of the page around the article. "has-sidebar" and the like only describe the page."""
    for name in names.lower().strip("\"'").split():
        words = {w for w in _LETTERS.findall(name) if len(w) > 1}
        if not words & {"has", "with", "no"} and (words & NEVER_NAMES or words & UNSURE_NAMES and words <= UNSURE_NAMES | LAYOUT_NAMES):
            return True
    return False


def page_tokens(page: str) -> Iterator[tuple[str, str | None]]:
    """``(tag, None)`` for each tag, with a leading ``/`` when it closes, and ``("", text)`` between them.

    Elements around the article are left out; one that turns out to hold the page's first article ends there.
    """
    skipped, depth, articles, at, wraps, seen = "", 0, 0, 0, False, False
    for m in _MARKUP.finditer(page):
        if m.start() > at and not skipped:
            yield WORD, page[at:m.start()]
        at = m.end()
        if not m[3]:
            continue
        name, closes = m[3].lower(), bool(m[2])
        if skipped and wraps and not seen and name in INSIDE and not closes and not any(map(is_furniture, _NAMES.findall(m[4]))):
            skipped = ""
        if skipped:
            if name == skipped:
                depth += -1 if closes else 1
            # A paragraph or list item also ends where another block begins.
            if depth == 0 or skipped == "p" and name in BLOCKS:
                ended, skipped = name == skipped, ""
                if ended and closes:
                    continue
            elif name in WHOLE and closes:
                skipped = ""
            else:
                continue
        if name in INSIDE:
            articles += -1 if closes else 1
        if not closes and name not in VOID:
            named = "=" in m[4] and any(map(is_furniture, _NAMES.findall(m[4])))
            comment = name == "article" and named and "comment" in m[4].lower()
            if name in NEVER_TEXT or name == "header" and articles <= 0 or name not in WHOLE and named or comment:
                articles -= name in INSIDE
                skipped, depth, wraps = name, 1, name == "form" or name not in NEVER_TEXT and name not in INSIDE
                continue
            seen = seen or name in INSIDE
        yield ("/" if closes else "") + name, None
    if at < len(page) and not skipped:
        yield WORD, page[at:]


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """Text of the best-scoring stretch: blocks joined by an empty line, white space inside them by one space."""
    parts = list(page_tokens(page)) if page else []
    texts = [html.unescape(text).split() if text else [] for _, text in parts]
    best, best_at, total, start = 0.0, (0, 0), 0.0, 0
    for i, (tag, _) in enumerate(parts):
        total += len(texts[i]) * scores[WORD] if tag == WORD else scores.get(tag, OTHER_TAG)
        if total < 0:
            total, start = 0.0, i + 1
        elif total >= best and texts[i]:
            best, best_at = total, (start, i + 1)
    blocks: list[list[str]] = [[]]
    glued = False
    for i in range(*best_at):
        tag, text = parts[i]
        if tag != WORD:
            if tag.lstrip("/") in BLOCKS:
                blocks.append([])
                glued = False
            elif tag == "br":
                glued = False
            continue
        words, plain = texts[i], html.unescape(text)
        if words and glued and not plain[0].isspace():
            blocks[-1][-1] += words[0]  # an inline tag does not end a word
            words = words[1:]
        blocks[-1] += words
        glued = bool(blocks[-1]) and not plain[-1:].isspace() if plain else glued
    return "\n\n".join(" ".join(b) for b in blocks if b)


def learn_scores(pages: DataFrame, text: str = "html", sample: int = 2000) -> dict[str, float]:
    """Scores of words and tags from pages that mark their article with ``<article>`` or ``<main>``.

    About ``sample`` such pages are used, chosen by a hash of the page. Without any,
    words score 1 and tags -1.
    """
    labelled = pages.where(F.col(text).rlike(r"(?i)<(article|main)[\s>]")).select(F.col(text).alias("html"))
    count = labelled.count()
    if not count:
        return dict(DEFAULT_SCORES)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                inside = 0
                for tag, body in page_tokens(page):
                    if tag in ("/article", "/main"):
                        inside -= 1
                    if tag == WORD:
                        seen[tag, inside > 0] += len(body.split())
                    elif tag.lstrip("/") in BLOCKS | VOID or len(tag) < 8:
                        seen[tag, inside > 0] += 1
                    if tag in INSIDE:
                        inside += 1
        rows = [(t, i, n) for (t, i), n in seen.items()]
        yield pa.RecordBatch.from_pylist([{"tag": t, "inside": i, "n": n} for t, i, n in rows],
                                         pa.schema([("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    chosen = labelled.where(F.pmod(F.xxhash64("html"), F.lit(count)) < sample)
    totals = chosen.mapInArrow(counted, "tag string, inside boolean, n bigint").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside")).orderBy(F.desc(F.col("inside") + F.col("outside"))).limit(500)
    # In words: a tag costs five words for each unit of its log-odds of standing outside an article.
    scores = {r.tag: -5 * max(0.05, math.log((r.outside + 0.5) / (r.inside + 0.5))) for r in totals.collect()}
    return scores | DEFAULT_SCORES


def extract_text(page: Column, scores: dict[str, float]) -> Column:
    """Main text of an HTML column; a null or empty page, or one without article text, gives an empty string."""

    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), scores) for p in pages], pa.string())

    return F.arrow_udf(extracted, "string")(page)
