"""Main text of web pages, by tag-path ratios.

A page is a list of text blocks, each with the path of tags above it. Content
shares few paths, and these carry long, punctuated text: for every path the
text length and the punctuation are averaged over its blocks, smoothed along
the page, fused, and compared with the page's own spread. What the markup
itself names as menu, form, advert, comment and the like is left out before,
unless it is a wrapper that holds the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.llm.arrow import text_slices

TEXT = "page_id bigint, url string, text string, n_chars bigint"

# Quotes count only at the start of a value. A tag that never ends takes the rest of
# the page, so every character is looked at once.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|))*+)(?:>|\Z)"""
                    r"""|<[!?][^>]*+(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""(?:class|id|role|aria-hidden|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_CLASS = re.compile(r"""\sclass\s*=\s*["']?([^"'>]*)""", re.I)
_SPACE = re.compile(r"\s+")
_PROSE = re.compile(r"[.,;:!?](?:\s|$)")

# Their text is never shown or is no prose.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select", "button"}
SKIPPED = {"nav", "footer", "aside", "form", "menu", "dialog", "head"} | RAW
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | SKIPPED
# Words of class, id and role names that mark what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|hidden|masthead|menu|"
    r"modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# Those of them whose text is as long and punctuated as an article's. Names such
# as comments-open say that a page has replies, not that these are replies.
REPLIES = re.compile(r"(?:^|[\s_-])(?<!has-)(?<!no-)(?<!with-)(?:comments?|disqus|replies|respond)"
                     r"(?!-(?:open|closed|enabled|disabled))(?:$|[\s_-])", re.I)
_HEADING = re.compile(r"(?:^|/)h[1-6](?:\.[^/]*)?$")
# Elements inside one another beyond this number count as neighbours.
DEEPEST = 400
# What an element's markup says of it.
SHOWN, DROPPED, SURROUNDING, REPLY = range(4)
# Elements that an opening tag closes if they are open.
CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _kind(tag: str, attributes: str, inside: bool) -> int:
    """``SURROUNDING`` and ``REPLY`` go by names, or a form, and may wrap the article."""
    if tag in SKIPPED and tag != "form" or tag == "header" and not inside:
        return DROPPED
    kind = SURROUNDING if tag == "form" else SHOWN
    if attributes and ("=" in attributes or "hidden" in attributes):
        for m in _NAMED.finditer(attributes):
            value = m[1] or m[2] or m[3] or ""
            if m[0].lower() == "hidden" or m[0].lower().startswith("aria-hidden") and value == "true":
                return DROPPED
            if tag not in ("html", "body", "article", "main") and SURROUNDINGS.search(value):
                kind = max(kind, REPLY if REPLIES.search(value) else SURROUNDING)
    return kind


def _wrappers(kinds: list[int], mains: set[int], articles: set[int], free: bool,
              pieces: list[tuple[str, tuple[int, ...]]]) -> set[int]:
    """Which of the elements named as surroundings hold the article.

    They hold the ``main`` element, an article or most of the page's prose. If
    an article stands ``free`` of them all, others need both an article and most
    of the prose. Replies count as prose only on a page that has no other.
    """
    prose = [(len(text), above) for text, above in pieces if _PROSE.search(text)]
    own = [(n, above) for n, above in prose if all(kinds[i] != REPLY for i in above)] or prose
    held = [0] * len(kinds)
    for n, above in own:
        for i in above:
            held[i] += n
    half = sum(n for n, _ in own) / 2
    most = {i for i, n in enumerate(held) if n > half}
    return mains | (articles & most if free else articles | most)


def blocks(html: str) -> list[tuple[str, str, bool]]:
    """Path, text and whether it lies in an ``article`` or ``main``, in page order.

    Blocks that the markup marks as surroundings are left out. Tags that were
    never closed end with the element around them.
    """
    found: list[tuple[str, list[tuple[str, tuple[int, ...]]], bool]] = []
    stack: list[tuple[str, str, int]] = []  # tag, path down to it, and kind
    words: list[tuple[str, tuple[int, ...]]] = []
    kinds: list[int] = []  # of the elements named as surroundings
    above: tuple[int, ...] = ()  # those that are open
    mains: set[int] = set()
    articles: set[int] = set()
    at, off, article, free = 0, 0, 0, False

    def end_block() -> None:
        nonlocal words
        if words:
            found.append((stack[-1][1] if stack else "", words, article > 0))
            words = []

    def close(depth: int) -> None:
        nonlocal off, article, above
        for tag, _, kind in stack[depth:]:
            off -= kind == DROPPED
            article -= tag in ("article", "main")
            if kind > DROPPED:
                above = above[:-1]
        del stack[depth:]

    while True:
        m = _TOKEN.search(html, at)
        end = m.start() if m else len(html)
        if not off and end > at:
            words.append((html[at:end], above))
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS or tag == "br":
            if tag == "br":
                words.append((" ", above))
                continue
            end_block()
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
        elif tag in RAW and not m[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and len(stack) < DEEPEST:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in CLOSES.get(tag, ()):
                    close(i)
                    break
                if stack[i][0] in BLOCKS:
                    break
            kind = _kind(tag, m[3], article > 0)
            name = _CLASS.search(m[3]) if tag not in ("article", "main") else None
            path = stack[-1][1] if stack else ""
            if tag in BLOCKS:
                label = f"{tag}.{name[1].replace('/', ' ')}" if name else tag
                path = f"{path}/{label}" if path else label
            if tag == "main" and not off:
                mains.update(above)
            elif tag == "article" and not off and all(t != "article" for t, _, _ in stack) and not any(
                    SURROUNDINGS.search(n[1] or n[2] or n[3] or "") for n in _NAMED.finditer(m[3])):
                articles.update(above)
                free = free or not above
            stack.append((tag, path, kind))
            off += kind == DROPPED
            article += tag in ("article", "main")
            if kind > DROPPED:
                above += (len(kinds),)
                kinds.append(kind)
    end_block()
    left_out = set(range(len(kinds)))
    if kinds:
        left_out -= _wrappers(kinds, mains, articles, free, [w for _, ws, _ in found for w in ws])
    out = []
    for path, parts, inside in found:
        text = _SPACE.sub(" ", unescape("".join(w for w, i in parts if left_out.isdisjoint(i)))).strip()
        if text:
            out.append((path, text, inside))
    return out


def path_scores(found: list[tuple[str, str, bool]]) -> np.ndarray:
    """Smoothed text length times punctuation of each block's path."""
    sums: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for path, text, _ in found:
        row = sums[path]
        row[0] += len(text)
        row[1] += sum(map(text.count, ".,;:!?"))
        row[2] += 1
    ratios = np.array([(sums[p][0] / sums[p][2], 1 + sums[p][1] / sums[p][2]) for p, _, _ in found])
    kernel = np.array([0.25, 0.5, 0.25])
    smooth = [np.convolve(np.pad(x, 1, mode="edge"), kernel, "valid") for x in ratios.T]
    return smooth[0] * smooth[1]


def _container(path: str) -> str:
    """What holds a content path's neighbours: its article, or else its parent."""
    labels = path.split("/")
    named = [i for i, x in enumerate(labels) if x in ("article", "main")]
    return "/".join(labels[:named[-1] + 1] if named else labels[:-1] or labels)


def main_text(html: str) -> str:
    """The article of a page, blocks joined by an empty line.

    The paths that score above the page's spread are content, and so is what
    stands beside them in the same element, such as titles and short lines. On a
    page without ``article`` and ``main``, so is everything between them, and
    headings and sentences in elements of their own.
    """
    found = blocks(html)
    if not found:
        return ""
    scores = path_scores(found)
    level = min(scores.std(), scores.max())
    chosen = [b for b, score in zip(found, scores) if score >= level]
    inside = any(article for _, _, article in chosen)
    holders = tuple({_container(p) + "/" for p in {p for p, _, article in chosen if article == inside}})
    held = {path: f"{path}/".startswith(holders) for path in {path for path, _, _ in found}}
    kept = [held[path] for path, _, _ in found]
    if not inside:
        first, last = kept.index(True), len(kept) - kept[::-1].index(True)
        kept = [first <= i < last or bool(_HEADING.search(path) or _PROSE.search(text))
                for i, (path, text, _) in enumerate(found)]
    return "\n\n".join(text for (_, text, _), keep in zip(found, kept) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; a null page has no text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(h) if h else "" for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(run, TEXT)
