"""The main text of web pages, found where most pages of a host have it.

Every page votes for the container that holds most of its running text, named by
the path of tags and classes that leads to it, without numbers. A host's pages
share their layout, so the path with most votes is right also for pages whose
own text is short or odd. Each page is then read at the winning path, or at its
own best container if it lacks that path. As the container with most text may be
one section, list or table of the article, it is widened to the whole article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .words import slices

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of running text; all others but inline ones are containers.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
TEXT = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption td th caption summary".split())
#: Elements that never hold article text.
ASIDE = set("head nav header footer aside form menu dialog".split())
#: Such elements that do not part the text around them.
SILENT = set("script style noscript template iframe svg button select textarea object".split())
#: Elements that begin an article, and those that may close themselves.
ARTICLE, FOREIGN = {"article", "main", "h1"}, {"svg", "math"}
#: Words in classes or ids that mark parts beside the article, and those that mark reader comments.
ASIDE_WORDS = (
    "ads? adverts? advertisement advertising banner sponsor(?:ed)? promo cookies? consent notice popup modal newsletter subscribe "
    "sidebar menu nav navbar navigation breadcrumbs? header footer related recommended share sharing social pagination pager login signup widget"
)
COMMENT_WORDS = "comments? replies reply respond disqus"
ASIDE_NAME, COMMENT_NAME = (
    re.compile(rf"(?:^|[\s_-])(?:{words.replace(' ', '|')})(?:$|[\s_-])", re.I) for words in (f"{ASIDE_WORDS} {COMMENT_WORDS}", COMMENT_WORDS)
)
SPACE = re.compile(r"\s+")
#: The container around everything, and the part of a page that is in no named aside.
PAGE = 0


class Page(HTMLParser):
    """The text blocks of a page, each in its container; parts aside are left out.

    A container is a path of tags and classes without numbers, kept as its last
    step and the number of the container around it, which is always smaller.
    An element whose name marks it as an aside still is none if nothing outside of
    asides begins an article, and it holds one or else most of the running text.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.around, self.steps, self.numbers = [PAGE], [""], {}
        self.open: list[tuple[str, int, int]] = []  # tag, container, named aside or None inside an aside element
        self.asides, self.worth = [(PAGE, False)], [0]  # what is around each named aside and whether it has comments; its running text
        self.begins: dict[int, tuple[int, int]] = {}  # articles and headings of articles in each
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.parts: list[str] = []
        self.linked, self.aside = 0, PAGE
        self.found: list[tuple[int, str, int, int]] = []
        self.feed(html or "")
        self.close()
        self.end_block()
        used = self.used_asides()
        self.blocks = [b[:3] for b in self.found if b[3] in used]

    def used_asides(self) -> set[int]:
        """The named asides that are none, and the page itself."""
        inside, articles, comments = list(self.worth), [self.begins.get(k, (0, 0))[0] for k in range(len(self.worth))], [False]
        for around, own in self.asides[1:]:
            comments.append(own or comments[around])
        for k in range(len(inside) - 1, 0, -1):
            if not comments[k]:
                inside[self.asides[k][0]] += inside[k]
                articles[self.asides[k][0]] += articles[k]
        used, begun = {PAGE}, sum(self.begins.get(PAGE, ()))
        for k, (around, _) in enumerate(self.asides[1:], 1):
            if around not in used or begun or comments[k]:
                continue
            if inside[k] > self.worth[PAGE] if articles[k] else 2 * inside[k] > inside[PAGE] and not articles[PAGE]:
                used.add(k)
                begun = sum(self.begins.get(k, ()))
        return used

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.found.append((self.open[-1][1] if self.open else PAGE, text, self.linked, self.aside))
            self.worth[self.aside] += max(0, len(text) - 2 * self.linked)
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag in INLINE or tag in SILENT or self.aside is None:
            if tag in SILENT:
                self.aside = None
            self.open.append((tag, self.open[-1][1] if self.open else PAGE, self.aside))
            return
        self.end_block()
        while self.open and (self.open[-1][0] in INLINE or self.open[-1][0] in ("p", tag) and tag in TEXT and self.open[-1][0] in TEXT):
            self.open.pop()  # a new block ends open inline elements, paragraphs and list items
        _, container, aside = self.open[-1] if self.open else ("", PAGE, PAGE)
        if tag in ASIDE:
            aside = None
        else:
            names = dict(attrs)
            label = " ".join(names.get(k) or "" for k in ("class", "id", "role"))
            if tag not in ("html", "body", "article", "main") and ASIDE_NAME.search(label):
                self.asides.append((aside, bool(COMMENT_NAME.search(label))))
                self.worth.append(0)
                aside = len(self.asides) - 1
            if tag in ARTICLE:
                articles, headings = self.begins.get(aside, (0, 0))
                self.begins[aside] = (articles + (tag != "h1"), headings + (tag == "h1"))
            if tag not in TEXT:
                kind = re.sub(r"\d+", "", ".".join(sorted((names.get("class") or "").split())))
                container = self.numbers.setdefault((container, f"{tag}.{kind}" if kind else tag), len(self.steps))
                if container == len(self.steps):
                    self.around.append(self.open[-1][1] if self.open else PAGE)
                    self.steps.append(f"{tag}.{kind}" if kind else tag)
        self.open.append((tag, container, aside))
        self.aside = aside

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in FOREIGN and not any(t in FOREIGN for t, _, _ in self.open[-8:]):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag), None)
        if at is None:
            return
        if any(t not in INLINE and aside is not None for t, _, aside in self.open[at:]):
            self.end_block()
        del self.open[at:]
        self.aside = self.open[-1][2] if self.open else PAGE

    def handle_data(self, data: str) -> None:
        if self.aside is None:
            return
        self.parts.append(data)
        if any(t == "a" for t, _, _ in self.open[-3:]):
            self.linked += len(data)

    def chain(self, container: int) -> list[int]:
        """The containers from the page down to this one."""
        found = [container]
        while found[-1] != PAGE:
            found.append(self.around[found[-1]])
        return found[::-1]

    def path(self, container: int) -> str:
        return "/".join(self.steps[k] for k in self.chain(container))

    def container(self, path: str) -> int | None:
        """The container at a path, if the page has one."""
        at = PAGE
        for step in path.split("/")[1:]:
            at = self.numbers.get((at, step))
            if at is None:
                return None
        return at

    def within(self, top: int) -> list[bool]:
        """Which containers are top or inside of it."""
        inside = [top == PAGE]
        for k in range(1, len(self.steps)):
            inside.append(k == top or inside[self.around[k]])
        return inside

    def whole_article(self, container: int) -> int:
        """The container of the article that this one is a part of.

        That is the outermost article element around it, or else main, or else the
        outermost container inside the body; and beyond it every container that has
        running text of its own, outside of inner containers.
        """
        chain = self.chain(container)
        tags = [self.steps[k].partition(".")[0] for k in chain]
        body = max((k for k, t in enumerate(tags) if t in ("", "html", "body")), default=0)
        size = next((tags.index(t) + 1 for t in ("article", "main") if t in tags), min(body + 2, len(chain)))
        own = {c for c, text, linked in self.blocks if len(text) > 2 * linked}
        return next((c for c in chain[: size - 1] if c in own), chain[size - 1])

    def best(self) -> int:
        """The container of the article that holds most of the running text."""
        total, depth = [0] * len(self.steps), [0] * len(self.steps)
        for c, text, linked in self.blocks:
            total[c] += max(0, len(text) - 2 * linked)
        for k in range(len(total) - 1, 0, -1):
            total[self.around[k]] += total[k]
        for k in range(1, len(depth)):
            depth[k] = depth[self.around[k]] + 1
        most = 0.7 * total[PAGE]
        return self.whole_article(max((k for k, n in enumerate(total) if n >= most), key=lambda k: (depth[k], total[k])))

    def text(self, path: str | None = None) -> str:
        """The blocks of the article at path, or of the page's own best container if there are none."""
        at = None if path is None else self.container(path)
        inside = self.within(at) if at is not None else []
        if at is None or not any(inside[c] for c, _, _ in self.blocks):
            at = self.best()
        inside = self.within(self.whole_article(at))
        return "\n\n".join(t for c, t, _ in self.blocks if inside[c])


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for b in batches for s in slices(b, "html")):
        pages = map(Page, part.column("html").to_pylist())
        paths = pa.array([p.path(p.best()) if p.blocks else None for p in pages], pa.string())
        yield pa.record_batch([part.column("host"), paths], ["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for b in batches for s in slices(b, "html")):
        texts = [Page(h).text(p) for h, p in zip(part.column("html").to_pylist(), part.column("path").to_pylist())]
        yield pa.record_batch([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def with_article_text(pages: DataFrame) -> DataFrame:
    """pages (url, html) with text, the main text of each page.

    All columns but one named text are kept. Character references are decoded,
    white space inside a block is one space, and blocks are joined by an empty
    line. The text is empty for html that is null or has none. Pages without a
    host in their url are read at their own best container.
    """
    names = [c for c in pages.columns if c != "text"]
    host = F.lower(F.regexp_extract("url", "^[^:/]+://([^/?#]+)", 1))
    rows = pages.select(F.when(host != "", host).alias("host"), "html", F.struct(*names).alias("row"))
    votes = rows.where("host is not null").select("host", "html").mapInArrow(_votes, "host string, path string")
    votes = votes.where("path is not null").groupBy("host", "path").count()
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("count"), "path"))
    # Stored, so that Spark knows their size: pages are only shuffled to meet them if there are very many hosts.
    winners = stored(votes.withColumn("place", place).where("place = 1").select("host", "path"), "paths")
    joined = rows.join(winners, "host", "left").select("row", "html", "path")
    return joined.mapInArrow(_extract, rows.select("row", F.lit("").alias("text")).schema).select("row.*", "text")
