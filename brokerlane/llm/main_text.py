"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block element is a line; what menus, notices and
the like hold is left out. Text lengths are summed over a sliding window: where the
sum first surges the main text begins, where it dives for good it ends, and all text
between the two is kept. Article and main elements give the exact bounds, unless the
windows find far more text outside of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlane.llm.common import map_batches

WINDOW = 3
#: Characters in a window of the main text; on pages with little text, a share of the densest window is enough.
SURGE, SURGE_SHARE = 50, 0.1
#: Article elements with a smaller share of what lies outside are teasers of other pages.
TEASER_SHARE = 0.25

BLOCKS = frozenset(
    "address article blockquote body caption center dd details dir div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head header hgroup "
    "hr html li main menu ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
DROPPED = frozenset("script style noscript template head nav header footer aside button select textarea iframe object svg canvas dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTENT = frozenset(("article", "main"))
#: Elements that are often left unclosed before the content; comments and related stories can be articles themselves.
LEFT_OPEN = frozenset(("nav", "menu", "header"))
NOTICES = r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav[a-z]*|newsletter|notice|popup|promo[a-z]*|related|share|sharing|sidebar|signup|social|sponsor[a-z]*|subscribe|toolbar|widget"
#: What may stand beside a notice's word in a class name; others, as in has-sidebar or entry-header, say something about content.
BESIDE = r"site|global|area|articles|bar|block|box|buttons?|container|form|icons|items?|links|list|posts|section|slot|unit|wrapper|wrap|\d+"


def notice_names(notices: str) -> re.Pattern[str]:
    return re.compile(rf"(?:^|\s)(?:(?:{BESIDE})[_-]+)*(?:{notices})(?:[_-]+(?:{notices}|{BESIDE}))*(?:$|\s)", re.I)


#: Whole names of classes that are dropped outside and inside of content, where a header has the heading.
NOTICE = notice_names(NOTICES + "|header"), notice_names(NOTICES)


class Lines(HTMLParser):
    """Collects the lines of a page: white space is one space, a dropped element leaves a blank line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.inside: list[bool] = []
        self.parts: list[str] = []
        self.dropping, self.depth, self.content = "", 0, 0
        self.forms: list[tuple[int, int]] = []
        self.form: int | None = None

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append(text)
            self.inside.append(self.content > 0)
        self.parts = []

    def blank(self) -> None:
        self.end_line()
        self.lines.append("")
        self.inside.append(self.content > 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.dropping:
            if tag == "main" and self.dropping != "template" or tag == "article" and self.dropping in LEFT_OPEN:  # an unclosed menu ends where the content begins
                self.dropping = ""
            else:
                self.depth += tag == self.dropping
                return
        if tag == "form":
            self.blank()
            self.form = len(self.lines)
            return
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        # A heading's own header inside an article belongs to the article, whatever its class.
        kept = tag in CONTENT or tag in ("html", "body") or (tag == "header" and self.content)
        drop = (not kept and (tag in DROPPED or NOTICE[self.content > 0].search(marks))) or any(k == "hidden" for k, _ in attrs)
        if drop and tag not in VOID:
            self.blank()
            self.dropping, self.depth = tag, 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_line()
            if tag in CONTENT:
                self.content += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.dropping and tag in BLOCKS | {"br"}:
            self.parts.append(" ") if tag == "br" else self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if self.dropping:
            self.depth -= tag == self.dropping
            if not self.depth:
                self.dropping = ""
        elif tag == "form":
            self.end_form()
        elif tag in BLOCKS:
            self.end_line()
            if tag in CONTENT:
                self.content = max(0, self.content - 1)

    def end_form(self) -> None:
        self.end_line()
        if self.form is not None:
            self.forms.append((self.form, len(self.lines)))
            self.form = None

    def drop_forms(self) -> None:
        """Blank the lines of forms. A form with most of the page's text in it is the page itself."""
        self.end_form()
        total = sum(map(len, self.lines))
        for start, end in self.forms:
            if 2 * sum(map(len, self.lines[start:end])) <= total or not any(len(t) > SURGE for t in self.lines[start:end]):
                self.lines[start:end] = [""] * (end - start)

    def handle_data(self, data: str) -> None:
        if not self.dropping:
            self.parts.append(data)


def dense_part(lines: list[str]) -> list[str]:
    """The lines from the first surge of text to its last dive; empty ones mark dropped elements.

    The part begins and ends at dropped elements, so that short lines next to it stay.
    """
    filled = [i for i, t in enumerate(lines) if t]
    sizes = [len(lines[i]) for i in filled]
    sums = [sum(sizes[i : i + WINDOW]) for i in range(max(1, len(sizes) - WINDOW + 1))]
    dense = [i for i, n in enumerate(sums) if n > min(SURGE, SURGE_SHARE * max(sums))]
    if not dense:
        return []
    start, end = filled[dense[0]], filled[min(dense[-1] + WINDOW, len(filled)) - 1]
    while start and lines[start - 1]:
        start -= 1
    while end + 1 < len(lines) and lines[end + 1]:
        end += 1
    return [t for t in lines[start : end + 1] if t]


def main_text(html: str) -> str:
    """The main text of a page, its blocks joined by line feeds; empty if there is none."""
    page = Lines()
    page.feed(html)
    page.close()
    page.drop_forms()
    marked = [t for t, inside in zip(page.lines, page.inside, strict=True) if inside and t]
    around = dense_part(["" if inside else t for t, inside in zip(page.lines, page.inside, strict=True)])
    return "\n".join(marked if sum(map(len, marked)) > TEASER_SHARE * sum(map(len, around)) else around)


def extract(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars, its code points. A null page has no text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "") for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return map_batches(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), read, "page_id long, url string, text string, n_chars long")
