"""The main text of web pages, by their structure and by what neighbouring pages share."""

from __future__ import annotations

import functools
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflux.llm.store import Scratch

#: Elements that hold no text for readers, or none of the page's own.
DROPPED = frozenset("head title script style noscript template iframe object svg math canvas audio video nav footer aside form button select textarea dialog menu".split())
#: Words that name site furniture, adverts, notices and readers' comments in an element's class, id or role.
FURNITURE = frozenset("""ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies respond
    search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that do so outside articles only; inside they name the article's own headline.
HEADERS = frozenset("banner header masthead".split())
#: Words that leave a name's meaning as it is: `site-footer` is a footer, but `share-price` is no way to share.
FILLERS = frozenset("""area bar block body bottom box button buttons container content div form global group inner item items left link links list main page
    panel post posts row section side site text title top right wrap wrapper""".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p
    pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a further one of their kind ends, and the elements within which it does.
ENDED = {tag: (frozenset(kind.split()), frozenset(within.split())) for tag, kind, within in (
    ("li", "li", "ul ol menu"), ("dt", "dt dd", "dl"), ("dd", "dt dd", "dl"), ("tr", "tr td th", "table"), ("td", "td th", "tr table"),
    ("th", "td th", "tr table"), ("option", "option", "select"))}
PARAGRAPH = frozenset(["p"]), frozenset("td th button table".split())
#: What a head may hold; anything else begins the body.
HEAD = frozenset("base link meta noscript script style template title".split())
ARTICLES = frozenset(["article", "main"])


def extract_text(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page, one block a line; one row per input row.

    Returns the id, the URL, `text` and `n_chars` (code points). White space in a
    block becomes one space. Null or empty HTML has empty text. Repeated rows are
    extracted one by one, and rows without an id or URL like the others.

    A page's `article` or `main` elements are its text, without the furniture
    inside them. On pages that mark none, what is not furniture by its element or
    name is compared with the page of the nearest URL on the same host: text lines
    are aligned by a longest common subsequence, and shared ones go. The nearest URL
    is the one before in the order of paths, or after for a host's first; it is never
    the page's own, so a host with a single URL keeps all its lines.
    """
    scratch = Scratch(pages.sparkSession, "page-text")
    kind = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    schema = f"id {kind}, url string, lines array<string>, marked boolean"
    read = scratch.save(rows.mapInArrow(_read, schema), "lines")
    plain = read.where("not marked")
    urls = scratch.save(_neighbours(plain, scratch), "neighbours")
    near = urls.select("url", "near").join(urls.select(F.col("url").alias("near"), F.col("shown").alias("near_lines")), "near")
    own = plain.join(near, "url", "left").select("id", "url", "lines", "near_lines").mapInArrow(_differ, schema)
    text = F.array_join("lines", "\n")
    return read.where("marked").union(own).select(F.col("id").alias(id_column), F.col("url").alias(url_column), text.alias("text"),
                                                  F.length(text).cast("bigint").alias("n_chars"))


def _neighbours(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """Of every URL its lines (`shown`) and the URL nearest to it on its host, however the pages are partitioned.

    URLs are sorted into ranges, so a large host is spread over many tasks; the ends of neighbouring ranges meet in a
    table with one row per range.
    """
    host, path = (F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k).alias(n) for k, n in ((1, "host"), (2, "path")))
    shown = F.min_by("lines", F.xxhash64("lines")).alias("shown")
    urls = pages.groupBy("url").agg(shown).select("url", host, path, "shown").where("host <> ''")
    urls = scratch.save(urls.repartitionByRange("host", "path", "url").withColumn("part", F.spark_partition_id()), "urls")
    key = F.struct("host", "path", "url")
    parts = urls.groupBy("part").agg(F.min(key).alias("least"), F.max(key).alias("most"))
    every = Window.orderBy("part")
    parts = parts.select("part", F.lag("most").over(every).alias("earlier"), F.lead("least").over(every).alias("later"))
    inside = Window.partitionBy("part").orderBy("host", "path", "url")
    paired = urls.select("*", F.lag(key).over(inside).alias("before"), F.lead(key).over(inside).alias("after")).join(parts, "part")
    before, after = F.coalesce("before", "earlier"), F.coalesce("after", "later")
    near = F.when(before["host"] == F.col("host"), before["url"]).when(after["host"] == F.col("host"), after["url"])
    return paired.select("url", "shown", near.alias("near"))


@functools.lru_cache(10_000)
def _named(names: str) -> tuple[bool, bool]:
    """Whether a class, id or role names furniture anywhere, and whether it does outside articles."""
    words = [frozenset(re.split(r"[-_0-9]+", name)) - {""} for name in names.lower().split()]
    known = [w for w in words if w <= FURNITURE | HEADERS | FILLERS]
    return any(w & FURNITURE for w in known), any(w & (FURNITURE | HEADERS) for w in known)


class _Reader(HTMLParser):
    """Collects blocks of text inside and outside articles, closing what a page leaves open as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # tag, and whether it is furniture
        self.opened: list[int] = []  # a number for each open element
        self.count = 0
        self.closed: set[int] = set()  # furniture that had its own end tag
        self.words: list[str] = []
        self.blocks: list[tuple[str, bool, tuple[int, ...]]] = []  # text, in an article, furniture around that article
        self.see()

    def see(self) -> None:
        """Work out where text stands now."""
        self.hidden, self.article, around = False, False, ()
        for (tag, furniture), number in zip(self.open, self.opened):
            if furniture:
                self.hidden, outer = True, (number,) if tag != "form" else ()
            elif tag in ARTICLES:
                around += outer if self.hidden else ()
                self.hidden, self.article = False, True
        self.around = around

    def end_open(self, kind: frozenset[str], within: frozenset[str]) -> None:
        """Close the outermost open element of this kind inside the innermost of `within`."""
        found = None
        for k in range(len(self.open) - 1, -1, -1):
            tag = self.open[k][0]
            if tag in within or tag in ARTICLES:
                break
            found = k if tag in kind else found
        if found is not None:
            del self.open[found:], self.opened[found:]
            self.see()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS or tag in DROPPED
        if block:
            self.end_block()
            self.end_open(*PARAGRAPH)
        if tag in ENDED:
            self.end_open(*ENDED[tag])
        if self.open and self.open[0][0] == "head" and tag not in HEAD:
            del self.open[:], self.opened[:]
            self.see()
        if tag == "br":
            self.words.append(" ")
        if tag in VOID or tag in ("html", "body"):
            return
        furniture = tag in DROPPED or tag == "header" and not self.article
        if not furniture and tag not in ARTICLES:
            inside = self.article or tag[0] == "h" and tag[1:].isdigit()
            furniture = any(_named(v)[not inside] for k, v in attrs if v and k in ("class", "id", "role"))
        if block or furniture or self.hidden:
            self.open.append((tag, furniture))
            self.opened.append(self.count)
            self.count += 1
            if furniture or tag in ARTICLES:
                self.see()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self.closed.add(self.opened[k])
                del self.open[k:], self.opened[k:]
                self.see()
                return
            if self.open[k][0] in ARTICLES and tag not in ARTICLES:
                return  # a stray end tag does not end the article

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append(data)

    def end_block(self) -> None:
        if self.words and (line := " ".join("".join(self.words).split())):
            self.blocks.append((line, self.article, self.around))
        self.words.clear()


def main_lines(html: str) -> tuple[list[str], bool]:
    """The page's blocks of text, and whether the page marks them as its article.

    An article inside furniture is a teaser, unless the furniture was just never
    closed, is a form around the whole page, or the page has no other article.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    inside = [(line, around) for line, article, around in reader.blocks if article]
    own = [line for line, around in inside if reader.closed.isdisjoint(around)] or [line for line, _ in inside]
    return (own, True) if own else ([line for line, _, _ in reader.blocks], not reader.blocks)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            lines, marked = zip(*[main_lines(html or "") for html in batch.column("html").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(lines, pa.list_(pa.string())), pa.array(marked)],
                                             ["id", "url", "lines", "marked"])


def _differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page without the lines it shares with its neighbour."""
    for batch in batches:
        own = []
        for lines, near in zip(batch.column("lines").to_pylist(), batch.column("near_lines").to_pylist()):
            shared = common_lines(lines, near or [])
            own.append([line for k, line in enumerate(lines) if k not in shared])
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(own, pa.list_(pa.string())),
                                          pa.array([False] * len(own), pa.bool_())], ["id", "url", "lines", "marked"])


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in `a` of a longest common subsequence with `b`, the n-th copy of a line counting as its own line."""
    def numbered(lines: list[str]) -> Iterator[tuple[str, int]]:
        seen: Counter = Counter()
        for line in lines:
            seen[line] += 1
            yield line, seen[line]
    places = {line: k for k, line in enumerate(numbered(b))}
    tails, ends, back = [], [], {}
    for k, line in enumerate(numbered(a)):
        if (place := places.get(line)) is not None:
            at = bisect_left(tails, place)
            tails[at:at + 1], ends[at:at + 1] = [place], [k]
            back[k] = ends[at - 1] if at else None
    found, k = set(), ends[-1] if ends else None
    while k is not None:
        found.add(k)
        k = back[k]
    return found
