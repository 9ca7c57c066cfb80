"""The main text of web pages, by the distribution of text over their lines.

A page without its markup becomes lines, one per block of text. The text
length summed over a sliding window of lines surges where the main text begins
and dives where it ends; everything between is kept, short lines included, and
so are the few lines before a surge. Elements that surround main text, such as
menus and footers, leave empty lines, which a window sees as a gap; those that
also stand within it, such as adverts, leave none. Where an article is marked,
its own bounds are used: windows would cut its short first and last lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epiwatch.llm.words import blocks

WINDOW = 3
#: Characters in a window from which the text of an unmarked page surges.
SURGE = 120

#: Elements whose content is not text of the page, and their ends.
HIDDEN = "script|style|noscript|template|textarea|title|svg|iframe"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|<[a-z][^<>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = set("nav footer aside form menu select button dialog head".split())
#: Words in the class, id or role of an element that mark it as no main text.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice alert comment comments respond reply"
    " sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead related share sharing social newsletter subscribe signup login"
    " search popup modal widget pagination pager disqus complementary contentinfo".split()
)
#: Names and words of the elements that lie around main text, never within it.
AROUND = set("nav header footer head masthead menu navbar navigation sidebar comments respond contentinfo complementary".split())
BODY = {"article", "main"}
ARTICLE = re.compile(r"<(?:article|main)\b", re.I)
#: Elements that are text themselves: only a whole class name tells that they are none of the main text.
TEXT = set("h1 h2 h3 h4 h5 h6 p blockquote pre li dt dd figcaption td th".split())
#: Words that mark lists of other texts, which may be articles themselves.
OTHER_TEXTS = set("comment comments respond related".split())


def _marks(name: str, more: str, marked: bool) -> set[str]:
    """Words that tell what an element is for.

    Parts of a class, role or id count (``site-footer``). Ids within a marked
    article count as a whole, as they often name a section's subject
    (``related-work``), and elements of text count by whole class names alone
    (``share-price`` is no share button).
    """
    found = set()
    for kind, *values in NAMED.findall(more):
        value, is_id = "".join(values), kind.lower() == "id"
        if name in TEXT or (is_id and marked):
            found |= set() if name in TEXT and is_id else set(value.lower().split())
        else:
            found |= set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))
    return found


def _tags(page: str) -> list[tuple[int, int, str, bool, bool, bool, bool]]:
    """Start, end, name, whether closing, and whether it opens something beside the main text, other texts, or something around it."""
    found, marked = [], ARTICLE.search(page) is not None
    for m in TAG.finditer(page):
        name = (m["name"] or "").lower()
        beside = others = False
        around = name in AROUND
        if name and not m["close"] and name not in VOID:
            beside = name in ASIDE
            if not beside and m["more"] and name not in BODY and name not in ("body", "html"):
                marks = _marks(name, m["more"], marked)
                beside, others = not ASIDE_WORDS.isdisjoint(marks), not OTHER_TEXTS.isdisjoint(marks)
                around = around or not AROUND.isdisjoint(marks)
        found.append((m.start(), m.end(), name, bool(m["close"]), beside, others, around))
    return found


class _Extents:
    """Where the elements of a page end and what they hold, found in one pass over its tags."""

    def __init__(self, tags: list):
        n = len(tags)
        self.tags, self.closed, opened = tags, [None] * n, {}
        self.bodies, self.text = [0] * (n + 1), [0] * (n + 1)  # articles opened and characters before each tag
        at = 0
        for k, (start, end, name, close, *_) in enumerate(tags):
            self.text[k] = (self.text[k - 1] if k else 0) + start - at
            at = end
            self.bodies[k + 1] = self.bodies[k] + (name in BODY and not close)
            if not close:
                opened.setdefault(name, []).append(k)
            elif opened.get(name):
                self.closed[opened[name].pop()] = k
        self.text[n] = self.text[n - 1] if n else 0
        self.next_body, self.next_block = [n] * (n + 1), [n] * (n + 1)
        for k in range(n - 1, -1, -1):
            name = tags[k][2]
            self.next_body[k] = k if name in BODY else self.next_body[k + 1]
            self.next_block[k] = k if name and name not in INLINE and name not in VOID else self.next_block[k + 1]

    def end(self, at: int) -> tuple[int, int]:
        """The last tag of the element opened at ``at`` and the place in the page where it ends; its own tag if nothing ends it."""
        name, closed = self.tags[at][2], self.closed[at]
        stop = None
        if name == "p":  # ends with the next block, closed or not
            stop = self.next_block[at + 1]
        elif name in ("nav", "header", "head"):  # never reaches into the main text
            stop = self.next_body[at + 1]
        if stop is not None and stop < len(self.tags) and (closed is None or stop < closed):
            return stop - 1, self.tags[stop][0]
        last = at if closed is None else closed
        return last, self.tags[last][1]

    def holds_text(self, at: int, last: int, read: bool) -> bool:
        """Whether an element holds the page's text, so that only other parts of it may be skipped.

        It does if an article lies in it or, on a page without any, most of the
        text. Once an article has been ``read``, those among comments and
        related pages are other texts.
        """
        if self.bodies[-1]:
            return not (read and self.tags[at][5]) and self.bodies[last] > self.bodies[at + 1]
        return not self.tags[at][5] and 2 * (self.text[last] - self.text[at]) > self.text[-1]


def text_lines(page: str) -> tuple[list[str], list[bool]]:
    """A page's blocks of text with gaps as empty lines, and which lie in its article."""
    tags, lines, inside, parts = _tags(page), [], [], []
    extents = _Extents(tags)
    depth = at = k = 0
    read = False

    def flush(gap: int = 0) -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            lines.append(text)
            inside.append(depth > 0)
        parts.clear()
        lines.extend([""] * gap)
        inside.extend([depth > 0] * gap)

    while k < len(tags):
        start, end, name, close, beside, _, around = tags[k]
        parts.append(page[at:start])
        at = end
        if name == "header" and not close and not depth:
            beside = True
        if name in BODY:
            flush(WINDOW)
            depth = max(0, depth + (-1 if close else 1))
            read = read or close
        elif beside:
            last, stop = extents.end(k)
            if extents.holds_text(k, last, read):
                flush()
            else:
                flush(WINDOW if around and not depth else 0)
                k, at = last, stop
        elif name == "br":
            parts.append(" ")
        elif name and name not in INLINE:
            flush()
        k += 1
    parts.append(page[at:])
    flush()
    return lines, inside


def main_text(page: str | None) -> str:
    """The lines between each surge and the next dive, joined by single spaces."""
    lines, inside = text_lines(page or "")
    if any(i and t for i, t in zip(inside, lines, strict=True)):  # an article is marked: all else is outside
        lines, least = [t if i else "" for i, t in zip(inside, lines, strict=True)], 1
    else:
        least = min(SURGE, max((sum(map(len, lines[i : i + WINDOW])) for i in range(len(lines))), default=1)) or 1
    kept, pending, lead = [], False, []
    for i, line in enumerate(lines):
        ahead = sum(map(len, lines[i : i + WINDOW]))
        if ahead >= least and line:
            pending = True  # surge
            kept += lead
            lead = []
        elif ahead == 0:
            pending, lead = False, []  # dive
        if pending and line:
            kept.append(line)
        elif line:
            lead = [*lead, line][-WINDOW:]
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, with its ``n_chars``.

    A NULL or empty page, or one without text, has an empty text. Repeated
    rows are kept.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            texts = [main_text(p) for p in block["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block["page_id"], block["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
