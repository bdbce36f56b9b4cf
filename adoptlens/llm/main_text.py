"""The main text of web pages, found by scoring the document tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr br".split())
#: Elements that hold no part of an article.
DROPPED = frozenset("head script style noscript template nav footer aside button select textarea input "
                    "iframe object svg canvas audio video dialog menu map".split())
_ADVERTS = r"ads?|advert\w*|adsense|sponsor\w*|promo\w*|outbrain|taboola"
_PARTS = (_ADVERTS + r"|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side-?bar|complementary|contentinfo|footer|"
          r"masthead|site-?header|page-?header|top-?bar|toolbar|comments?|disqus|replies|respond|cookies?|consent|gdpr|"
          r"notices?|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|search|share|sharing|social|"
          r"related|recommended|pagination|pager|widget|legal|copyright|skip-link")
_BESIDE = (r"site|page|post|main|primary|secondary|global|top|bottom|left|right|inner|box|area|wrapper|container|section|"
           r"block|bar|list|items?|links?|posts|articles|content|media|icons?|buttons?|form|slot|unit|text|message|\d+")
#: Whole classes, ids and roles of parts around an article, and those of adverts.
AROUND, ADVERT = (re.compile(rf"(?:(?:{_BESIDE})[_-]+)*(?:{parts})(?:[_-]+(?:{parts}|{_BESIDE}))*", re.I)
                  for parts in (_PARTS, _ADVERTS))
#: Open elements that the start of another one ends, besides a paragraph.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class Page(HTMLParser):
    """A page as a tree of block elements and the lines of text in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.points = ["body"], [-1], [0.0]
        self.open: list[tuple[str, int]] = [("body", 0)]
        self.dropped: list[str] = []
        self.linked = self.link_depth = 0
        self.line: list[str] = []
        self.lines: list[tuple[int, str]] = []
        self.links: list[float] = []
        self.around: set[int] = set()
        self.articles: set[int] = set()
        last = html.rfind("<")
        unfinished = last > html.rfind(">") and re.match("[a-zA-Z/!]|$", html[last + 1:])
        self.feed(html[:last] if unfinished else html)
        self.close()
        self._end_line()
        self._drop_around()
        for (node, text), links in zip(self.lines, self.links):
            self._score(node, text, links)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self.dropped:
            if tag not in VOID:
                self.dropped.append(tag)
            return
        if tag in ("html", "body"):
            return
        if tag == "br":
            self.line.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self._end_line()
            self._leave({"p"} | CLOSES.get(tag, set()))
        attributes = dict(attributes)
        around = self._around(tag, attributes)
        if tag in DROPPED or self._hidden(tag, attributes) or around and tag in INLINE:
            self.dropped = [tag]
        elif tag == "a":
            self.link_depth += 1
        elif tag not in INLINE:
            self.tags.append(tag)
            self.parents.append(self.open[-1][1])
            self.points.append(0.0)
            self.open.append((tag, len(self.tags) - 1))
            if tag in ("article", "main"):
                if not around:
                    self.articles.add(len(self.tags) - 1)
            elif around:
                self.around.add(len(self.tags) - 1)

    def _in_article(self) -> bool:
        return any(t in ("article", "main") for t, _ in self.open)

    def _hidden(self, tag: str, attributes: dict) -> bool:
        if tag in ("article", "main"):
            return False
        if tag == "header":
            return not self._in_article()
        return "hidden" in attributes or attributes.get("aria-hidden") == "true"

    def _around(self, tag: str, attributes: dict) -> bool:
        """Whether an element looks like a part around the article; what it holds may show otherwise."""
        names = " ".join(attributes.get(k) or "" for k in ("class", "id", "role")).split()
        if tag == "form" or not names or tag in HEADINGS or tag == "header":
            return tag == "form"
        words = ADVERT if tag == "p" and self._in_article() else AROUND
        return any(map(words.fullmatch, names))

    def _drop_around(self) -> None:
        """Leave out the lines in parts around the article.

        Such a part stays if no article lies elsewhere and it holds one, or most of
        the page's points; parts inside it are then judged by themselves.
        """
        if not self.around:
            return
        points = [0.0] * len(self.tags)
        for (node, text), links in zip(self.lines, self.links):
            points[node] += self._worth(text, links)
        holds = [n in self.articles for n in range(len(self.tags))]
        above = [0] * len(self.tags)
        for n in range(len(self.tags) - 1, 0, -1):  # parents come before their children
            points[self.parents[n]] += points[n]
            holds[self.parents[n]] |= holds[n]
        for n in range(1, len(self.tags)):
            above[n] = above[self.parents[n]] + (self.parents[n] in self.articles)
        free, gone = self._free_articles(), [False] * len(self.tags)
        for n in range(1, len(self.tags)):
            gone[n] = gone[self.parents[n]]
            if n in self.around and not gone[n]:
                gone[n] = free > above[n] or not (holds[n] or points[n] > points[0] / 2)
                if not gone[n]:
                    self.around.remove(n)
                    free = self._free_articles() if holds[n] else free
        kept = [i for i, (node, _) in enumerate(self.lines) if not gone[node]]
        self.lines, self.links = [self.lines[i] for i in kept], [self.links[i] for i in kept]

    def _free_articles(self) -> int:
        """The number of articles outside all parts that look like surroundings."""
        inside = [False] * len(self.tags)
        for n in range(1, len(self.tags)):
            inside[n] = inside[self.parents[n]] or n in self.around
        return sum(not inside[n] for n in self.articles)

    def _leave(self, tags: set[str]) -> None:
        """End the innermost elements that the start of another one ends."""
        while self.open[-1][0] in tags:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        if self.dropped:
            if tag in self.dropped:
                while self.dropped.pop() != tag:
                    pass
            return
        if tag == "a":
            self.link_depth = max(0, self.link_depth - 1)
        elif tag not in INLINE and any(t == tag for t, _ in self.open[1:]):
            self._end_line()
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.line.append(data)
            if self.link_depth:
                self.linked += len(data.strip())

    def _end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            node = self.open[-1][1]
            self.lines.append((node, text))
            self.links.append(min(1.0, self.linked / len(text)))
        self.line, self.linked = [], 0

    @staticmethod
    def _worth(text: str, links: float) -> float:
        """A line's points; one that is mostly links gives none."""
        if links > 0.5:
            return 0.0
        points = min(len(text) / 100, 3.0)
        if len(text) >= 25:
            points += 1 + text.count(",")
        return points * (1 - links)

    def _score(self, node: int, text: str, links: float) -> None:
        """Pass a line's points to the elements that hold it, fewer to each next one."""
        points = self._worth(text, links)
        holder, share = self.parents[node] if self.tags[node] in ("p", "pre", *HEADINGS) else node, 1.0
        while holder >= 0 and share > 0.1:
            self.points[holder] += points * share
            holder, share = self.parents[holder], share / 2

    def text(self) -> str:
        """The lines in the best element and in siblings that carry text like it."""
        best = max(range(len(self.tags)), key=self.points.__getitem__)
        node = best
        while node > 0:
            if self.tags[node] in ("article", "main"):
                best = node
                break
            node = self.parents[node]
        kept = {best}
        if self.tags[best] not in ("article", "main", "body"):
            enough = 0.2 * self.points[best]
            kept |= {n for n, parent in enumerate(self.parents) if parent == self.parents[best]
                     and (self.points[n] >= enough or self.tags[n] in ("p", "pre", *HEADINGS))}
        for n, parent in enumerate(self.parents):  # parents come before their children
            if parent in kept:
                kept.add(n)
        return "\n".join(text for node, text in self.lines if node in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(html.as_py() or "").text() for html in batch.column("_html")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in batch.schema.names[:-1]), pa.array(texts, pa.string())],
            names=[*batch.schema.names[:-1], "text"])


def main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every page, with the columns ``keep`` and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and code are
    left out by element and by class, id or role, unless they hold the article.  Each remaining line of text gives
    points for its length and commas, less its share of links, to the elements around
    it.  The text is that of the element with most points, or of the ``article`` or
    ``main`` around it, and of siblings with a comparable score.  White space within a
    block counts as one space, and blocks are joined by a line feed in page order.

    NULL, empty and text-free pages give an empty text; cut-off markup is read as far
    as it goes.  Repeated rows stay repeated, and other columns are left out.
    """
    rows = pages.select(*keep, F.col(html_col).cast("string").alias("_html"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_extract, f"{fields}, text string").withColumn("n_chars", F.length("text").cast("long"))
