"""Main text of web pages by line-block distribution.

Without its markup a page is a list of lines, and its text shows as a stretch of long lines between short ones.
Containers part the lines into stretches. Within each, the lengths of neighbouring lines are summed in sliding windows;
a stretch surges if a sum reaches SURGE. The text begins with the first stretch that surges and ends after the last;
all between them is kept. If <article> or <main> hold most of a page's text, they mark the text instead. Parts
that their markup names as menus, adverts and the like are left out beforehand.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3  # lines whose lengths are summed
SURGE = 60  # characters in a window that tell text from the short lines around it

# Elements that are dropped with all they hold.
UNSEEN = ("script", "style", "noscript", "template", "textarea", "select", "button", "iframe", "object", "svg", "title")
CODE = {"script", "style"}  # without an end tag, these go on to the next tag; of the others only the tag is dropped
# Parts of a page around its article, which may hold it nevertheless, and parts that may stand in its middle.
FRAME = {"nav", "header", "footer", "aside", "menu"}
INSERTS = {"form", "dialog"}
# Words in the class, id or role of an element that name such parts.
NAMED = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies disqus "
            "footer login menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
            "sponsored subscribe toolbar widget".split())
# Words that make a name tell what an element has or lacks, such as no-sidebar or comments-open, not what it is.
STATES_BEFORE = set("no not non without with has have hide show".split())
STATES_AFTER = set("open closed enabled disabled visible hidden free layout".split())
# Words that go with the ones above in ids. Ids are often made from headings: related-work is a chapter, related-posts is not.
COMPANIONS = set("area articles banners bar block bottom box button buttons container content form header icons inner "
                 "items left links list main message middle page panel popular posts primary right secondary "
                 "section signup site slot stories text top unit widgets wrap wrapper".split())
NAMEABLE = {"div", "section", "ul", "ol", "table", "details"}
# Elements that do not break a line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
# Elements that break a line within a stretch of text; all others are containers, which end the stretch.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
FLOW = HEADINGS | {"p", "br", "hr", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "figure", "figcaption"}
ARTICLE = {"article", "main"}

_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>", re.I)
_NAME = re.compile(r"<(/?)([a-z][^\s/>]*)", re.I)
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in UNSEEN}
_COMMENT = re.compile(r"\bclass\s*=\s*[\"']?(?:[^\"'>]*\s)?comment(?:-body)?(?![\w-])", re.I)  # a reader's comment as an article
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_named(attributes: str) -> bool:
    """Whether the class, id or role of an element names it as a part that is not the article."""
    for kind, *values in _NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            words = [word for word in re.split(r"[_-]+", name) if word]
            at = [i for i, word in enumerate(words) if word in NAMED]
            if not at or STATES_BEFORE.intersection(words[:at[-1]]) or STATES_AFTER.intersection(words[at[0]:]):
                continue
            if kind.lower() != "id" or all(w in NAMED or w in COMPANIONS or w.isdigit() for w in words):
                return True
    return False


def _may_be_dropped(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name or attributes tell that it is no part of the article."""
    if name in FRAME:
        return not (in_article and name == "header")
    return name in INSERTS or name in NAMEABLE and _is_named(attributes)


class Mark(NamedTuple):
    """Markup between two places of a page; a comment or dropped element has no name."""
    start: int
    end: int
    name: str = ""
    closes: bool = False
    attributes: str = ""


def page_marks(page: str) -> list[Mark]:
    """All markup of a page in order, in one pass that never goes back.

    Where a quote within a tag has no end, the tag ends at the next ">". A "<" that no ">" follows is text.
    """
    marks, at, endless = [], 0, set()
    while (start := page.find("<", at)) >= 0:
        if page.startswith("<!--", start):
            end = page.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(page)
            marks.append(Mark(start, at))
            continue
        tag = _TAG.match(page, start)
        if tag:
            (slash, name, attributes), at = tag.groups(), tag.end()
        else:
            named = _NAME.match(page, start)
            if not named and page[start + 1:start + 2] not in ("!", "?"):
                at = start + 1
                continue
            at = page.find(">", start) + 1
            if not at:
                break
            slash, name, attributes = (*named.groups(), "") if named else ("", "", "")
        name = name.lower()
        if name in _ENDS and not slash:
            if not (name == "svg" and attributes.endswith("/")):
                end = None if name in endless else _ENDS[name].search(page, at)
                if end:
                    at = end.end()
                else:
                    endless.add(name)
                    if name in CODE:
                        following = _NAME.search(page, at)
                        at = following.start() if following else len(page)
            name = ""
        marks.append(Mark(start, at, name, bool(slash), attributes))
    return marks


class _Outline:
    """Where the elements of a page end, and how much of its text and which articles they hold."""

    def __init__(self, page: str, marks: list[Mark]):
        self.ends = [len(marks)] * len(marks)  # of each start tag, the mark that ends the element
        self.text = []                         # characters before each mark, and in all
        self.begun = [0]                       # articles with text that begin before each mark, and in all
        opened, at, total = {}, 0, 0
        for i, mark in enumerate(marks):
            total += len(page[at:mark.start].strip())
            self.text.append(total)
            at = mark.end
            if mark.name and not mark.closes:
                opened.setdefault(mark.name, []).append(i)
            elif opened.get(mark.name):
                self.ends[opened[mark.name].pop()] = i
        self.text.append(total + len(page[at:].strip()))
        change = [0] * (len(marks) + 1)
        for i, mark in enumerate(marks):
            article = mark.name in ARTICLE and not mark.closes and not _COMMENT.search(mark.attributes)
            article = article and self.held(i) > 0
            self.begun.append(self.begun[-1] + article)
            if article:
                change[i] += 1
                change[self.ends[i]] -= 1
        self.around = list(accumulate(change))  # articles with text that are open at each mark

    def held(self, i: int) -> int:
        """Characters of text in the element that begins at mark i."""
        return self.text[self.ends[i]] - self.text[i]

    def is_needed(self, i: int, name: str) -> bool:
        """Whether the element that begins at mark i holds an article, or most of the text of a page without other articles.

        Readers' comments are no articles here, and navigation or asides only count if nothing else holds one.
        """
        inside = self.begun[self.ends[i]] - self.begun[i]
        elsewhere = self.begun[-1] - self.around[i] - inside
        if name in FRAME:
            return inside > 0 and not elsewhere
        return inside > 0 or not elsewhere and 2 * self.held(i) > self.text[-1]


class Line(NamedTuple):
    """A line of a page: its text, the length it counts with, its stretch, and whether it is marked as article or a heading."""
    text: str
    length: int
    stretch: int
    marked: bool
    heading: bool


def page_lines(page: str) -> list[Line]:
    """The lines of a page that may be its text. Link text counts in articles only."""
    lines, line = [], []
    length = at = articles = links = stretch = 0
    heading = False
    skipped = -1  # the mark that ends the dropped element
    marks = page_marks(page)
    outline = _Outline(page, marks)

    def add(text: str) -> None:
        nonlocal length
        if text:
            line.append(text)
            length += 0 if links and not articles else len(text)

    def end_line() -> None:
        nonlocal length
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            lines.append(Line(text, length, stretch, articles > 0, heading))
        line.clear()
        length = 0

    for i, mark in enumerate(marks):
        if i > skipped:
            add(page[at:mark.start])
        at = mark.end
        if i <= skipped or not mark.name:
            continue
        step = -1 if mark.closes else 1
        if mark.name == "a":
            links = max(0, links + step)
        if mark.name not in INLINE:
            end_line()
            heading = mark.name in HEADINGS and not mark.closes
            stretch += mark.name not in FLOW
        if mark.name in ARTICLE:
            articles = max(0, articles + step)
        elif step > 0 and _may_be_dropped(mark.name, mark.attributes, articles > 0) and not outline.is_needed(i, mark.name):
            skipped = outline.ends[i]
    if skipped < len(marks):
        add(page[at:])
    end_line()
    return lines


def text_span(lines: list[Line]) -> tuple[int, int]:
    """The first line of the text, and the one after its last.

    Headings right before the first surge belong to it. If nothing surges, there is too little text to tell, and all lines are kept.
    """
    _, lengths, stretches, marked, _ = (np.array(column) for column in zip(*lines))
    if 2 * lengths[marked].sum() >= max(1, lengths.sum()):
        text = np.flatnonzero(marked)
        return text[0], text[-1] + 1
    number = np.arange(len(lines))
    begins = np.maximum.accumulate(np.where(np.diff(stretches, prepend=-1) != 0, number, 0))
    total = np.concatenate([[0], np.cumsum(lengths)])
    sums = total[1:] - total[np.maximum(number - WINDOW + 1, begins)]
    text = np.flatnonzero(np.isin(stretches, stretches[sums >= SURGE]))
    if not len(text):
        return 0, len(lines)
    surge = text[0]
    while surge and lines[surge - 1].heading:
        surge -= 1
    return surge, text[-1] + 1


def main_text(page: str | None) -> str:
    """The article of a page: its lines in order, joined by single spaces; empty if there is no text."""
    lines = page_lines(page or "")
    if not lines:
        return ""
    surge, dive = text_span(lines)
    return " ".join(line.text for line in lines[surge:dive])


def extract_articles(df: DataFrame, html_col: str = "html") -> DataFrame:
    """``df`` without ``html_col``, with ``text`` and its length ``n_chars`` in characters.

    A null or empty page has an empty text. Existing columns of these two names are replaced.
    """
    kept = df.drop("text", "n_chars")
    schema = kept.drop(html_col).withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch[html_col]]
            new = {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
            yield pa.record_batch({f.name: new[f.name] if f.name in new else batch[f.name] for f in schema})

    return kept.mapInArrow(run, schema)
