"""Main text of web pages as the best-scoring stretch of the page.

Words score positive; tags in menus, adverts and the like score negative, and
words there count slightly against a stretch. Within an article element
nothing counts against it, so lists and tables at its ends stay. One linear
scan finds the contiguous stretch with the largest sum, and its content words
are the main text. The weights come from pages that label their own article
with an element. A container around the article or nearly the whole page can't
be a menu or the like, whatever its names say.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Tags that stand inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LISTS = frozenset("ul ol menu dir".split())
#: Start tags that close an open paragraph.
BLOCKS = LISTS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main nav p pre search section summary table".split()
)
#: Elements within which a paragraph or list item is looked for.
SCOPES = frozenset("body button caption html object td th".split())
#: Elements at which the search for an open p or li ends.
BOUNDS = {"p": BLOCKS | SCOPES, "li": LISTS | SCOPES}
#: Elements and class, id or role words that mark what is not the article.
OTHER = frozenset(
    "nav footer aside form button menu dialog ad ads advert advertisement sponsored promo banner sidebar breadcrumb breadcrumbs navigation navbar comment comments "
    "disqus cookie cookies consent notice newsletter subscribe related share sharing social popup modal pagination pager toolbar search login widget complementary contentinfo".split()
)
ARTICLE = frozenset(("article", "main"))
#: A class that begins so tells what else is on the page, such as has-sidebar.
ELSEWHERE = frozenset("has with no without show hide".split())
#: Share of a page's words from which a container is a wrapper.
WRAPPER_SHARE = 2 / 3
SAMPLE_PAGES = 2000
#: Words seen before any page: how sure the lists above are, and how sure nothing is.
KNOWN, UNKNOWN = 1000, 20
OTHER_WORD = -0.2
MOST_FOR_TAG, MOST_FOR_ARTICLE = 3.0, 30.0
#: Tags outside menus and the like cost next to nothing; links cost more there, as a row of bare ones may be a menu without a name.
PLAIN_TAG, PLAIN_LINK = -0.05, -1.0

Event = tuple[str, str, frozenset]  # (tag as "p" or "/p", or empty for text), text, names of the containers around it


def _innermost(name: str, open_elements: list[tuple[str, frozenset, int]]) -> int:
    """Place of the innermost open element of this name that an end tag may close, or the number of open elements."""
    bounds = BOUNDS.get(name, ())
    for i in range(len(open_elements) - 1, -1, -1):
        if open_elements[i][0] == name:
            return i
        if open_elements[i][0] in bounds:
            break
    return len(open_elements)


def _container_names(attributes: str) -> set[str]:
    """The words of an element's class, id and role."""
    names = (name for m in NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split())
    words = (re.split("[_-]+", name) for name in names)
    return {word for parts in words if len(parts) == 1 or parts[0] not in ELSEWHERE for word in parts if word}


def events(page: str, wrappers: frozenset = frozenset(), held: dict[int, list] | None = None) -> Iterator[Event]:
    """Tags and texts in page order; comments, scripts, styles and form fields are left out.

    The names of the elements that start at ``wrappers`` don't count. ``held``
    gets the names of elements, how many words and articles they hold, and
    whether they are one.
    """
    open_elements: list[tuple[str, frozenset, int]] = []
    around: frozenset = frozenset()
    at = words = articles = 0

    def close(name: str) -> None:
        nonlocal around
        i = _innermost(name, open_elements)
        if i < len(open_elements):
            around = open_elements[i][1]
            end(i)

    def end(i: int) -> None:
        for *_, start in open_elements[i:]:
            if held and start in held:
                held[start][1:3] = words - held[start][1], articles - held[start][2]
        del open_elements[i:]

    for found in TOKEN.finditer(page):
        if found.start() > at:
            text = html.unescape(page[at : found.start()])
            if held is not None:
                words += len(text.split())
            yield "", text, around
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            close(name)
            yield "/" + name, "", around
            continue
        # Paragraphs and list items may have no end tag.
        if name == "li":
            close("li")
        if name in BLOCKS:
            close("p")
        yield name, "", around
        if name not in VOID and not found[4].endswith("/"):
            start = found.start()
            # A heading belongs to what it heads: only a header outside an article is the page's own.
            own = _container_names(found[4]) | {name} & OTHER | ({"page header"} if name == "header" and not around & ARTICLE else set())
            if start in wrappers:
                own = set()
            articles += name in ARTICLE
            if held is not None and (own or name in ARTICLE):
                held[start] = [own, words, articles, name in ARTICLE]
            if name in ARTICLE:
                own = own | {name, name + " element"}
            open_elements.append((name, around, start))
            around = around | own if own else around
    if at < len(page):
        text = html.unescape(page[at:])
        words += len(text.split())
        yield "", text, around
    end(0)


def page_events(page: str, is_other: Callable[[str], bool]) -> list[Event]:
    """The events of a page; names by which a wrapper or the longest article would pass for a menu or the like are ignored."""
    held: dict[int, list] = {}
    found = list(events(page, held=held))
    enough = WRAPPER_SHARE * sum(len(text.split()) for tag, text, _ in found if not tag)
    longest = max((start for start, element in held.items() if element[3]), key=lambda start: held[start][1], default=None)
    wrappers = frozenset(start for start, (own, words, articles, _) in held.items() if (articles or words > enough or start == longest) and any(map(is_other, own)))
    return list(events(page, wrappers)) if wrappers else found


def count_names(page: str) -> Counter:
    """(name or tag, whether in the article) -> words or tags, of a page with one article element; else nothing."""
    seen: Counter = Counter()
    if len(re.findall(r"<article\b", page, re.I)) != 1:
        return seen
    for tag, text, around in page_events(page, OTHER.__contains__):
        inside = "article" in around
        if tag:
            seen["<" + tag, inside] += 1
        elif words := len(text.split()):
            for name in around:
                seen[name, inside] += words
    return seen


class Weights:
    """Scores of words by the containers around them, and of tags."""

    def __init__(self, seen: dict[tuple[str, bool], int]):
        self.seen = seen
        self.names: dict[str, bool] = {}
        self.tags: dict[str, float] = {}

    def is_other(self, name: str) -> bool:
        """Whether words in containers of this name are more often outside articles than inside."""
        if name not in self.names:
            inside = self.seen.get((name, True), 0) + (KNOWN if name.removesuffix(" element") in ARTICLE else UNKNOWN)
            outside = self.seen.get((name, False), 0) + (KNOWN if name in OTHER or name == "page header" else 0)
            self.names[name] = log(inside / max(outside, 1)) < 0
        return self.names[name]

    def of_tag(self, tag: str, in_other: bool) -> float:
        """Score of a tag, which depends on whether it stands in a menu or the like."""
        if tag.strip("/") in ARTICLE:
            return -MOST_FOR_ARTICLE
        if not in_other:
            return PLAIN_LINK if tag.strip("/") == "a" else PLAIN_TAG
        if tag not in self.tags:
            inside, outside = (self.seen.get(("<" + tag, side), 0) + 5 for side in (True, False))
            self.tags[tag] = -0.1 if tag.strip("/") in INLINE - {"a"} else -max(0.2, MOST_FOR_TAG * outside / (inside + outside))
        return self.tags[tag]


def main_text(page: str, weights: Weights) -> str:
    """The content of the best stretch: blocks joined by a line feed, white space in a block made one space."""
    blocks: list[list[str]] = [[]]
    best, best_range, total, begin = 0.0, (0, 0), 0.0, 0
    pieces: list[tuple[int, str]] = []
    marked = "article element" if re.search(r"<article\b", page, re.I) else "main element"
    others: dict[frozenset, bool] = {}
    for tag, text, around in page_events(page, weights.is_other):
        if around not in others:
            others[around] = any(map(weights.is_other, around))
        if tag:
            if marked not in around:
                total += weights.of_tag(tag, others[around])
            if tag.strip("/") not in INLINE:
                blocks.append([])
        elif others[around]:
            if marked not in around:
                total += OTHER_WORD * len(text.split())
        else:
            pieces.append((len(blocks) - 1, text))
            total += len(text.split())
            if total > best:
                best, best_range = total, (begin, len(pieces))
        if total <= 0:
            total, begin = 0.0, len(pieces)
    for block, text in pieces[slice(*best_range)]:
        blocks[block].append(text)
    return "\n".join(filter(None, (" ".join("".join(block).split()) for block in blocks)))


def learn_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Weights:
    """Weights from about ``sample_pages`` pages (html), chosen by a hash, of which those with one article element count."""
    share = min(1.0, sample_pages / max(pages.count(), 1))
    sample = pages.select("html").filter("html is not null").filter(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                seen.update(count_names(page.as_py()))
        yield pa.RecordBatch.from_pydict({"name": pa.array([k[0] for k in seen], pa.string()), "inside": pa.array([k[1] for k in seen], pa.bool_()), "n": pa.array(list(seen.values()), pa.int64())})

    counts = sample.mapInArrow(run, "name string, inside boolean, n long").groupBy("name", "inside").agg(F.sum("n").alias("n"))
    return Weights({(row["name"], row["inside"]): row["n"] for row in counts.collect()})


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page (page_id, url, html).

    Without ``weights`` they are learnt from the pages themselves. A null or
    empty page, or one without words, has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast((weights or learn_weights(pages)).seen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Weights(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [main_text(page.as_py() or "", known) for page in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page under ``base``."""
    return extract_main_text(spark.read.parquet(f"{base}/pages.parquet"))
