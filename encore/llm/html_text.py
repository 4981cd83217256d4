"""Main text of web pages by composite text density.

Each element of a page is rated by its characters per tag, lowered where much of the text is links.
An element's density sum adds up the ratings of its children: the highest one marks the element that
holds the running text itself.  From there the selection widens to every enclosing element that is
still at least as dense as the whole body, which brings in headings and captions around the text.
An article may be split over several containers.  So a container beside the selection is kept as well if it is
as dense as the body or of the same kind as the selection, and so are the headings, paragraphs and loose lines
around it, unless most of their text is links.
Menus, footers, forms, adverts, comments and the like are left out by their tags and names, but a name never
removes a heading or an article, nor the only text there is.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that never hold the main text.
_LEFT_OUT = frozenset(
    "aside button canvas datalist dialog footer form head iframe input math menu nav noscript object script select "
    "style svg template textarea title".split())
# Of these, what a reader never sees.
_UNSEEN = frozenset("datalist head iframe noscript object script style template title".split())
# Classes, ids and roles that say the same, alone or joined to each other and to words of page layout:
# "comment-list" and "site-footer" do, "no-sidebar" and "related-work" don't.
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies disqus footer hidden masthead menu modal navbar navigation newsletter notice notices popup promo "
    "promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
_LAYOUT_NAMES = frozenset(
    "area article bar block bottom box buttons container content entry global group inner left links list main outer page "
    "panel post posts right section site thread top widgets wrapper".split())
_NAME_PARTS = re.compile(r"[a-z]+")
# Elements that are kept whatever their name.
_ARTICLES = frozenset(["article", "main"])
_CONTAINERS = frozenset("article div main section td".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAMELESS = _ARTICLES | _HEADINGS | {"html", "body"}
# An open element on the left is closed by the start of one on the right.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
              "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
              "option": {"option"}, "p": _BLOCKS}
_SCOPES = frozenset("table ul ol dl body html article section div".split())


@lru_cache(4096)
def _says_left_out(name: str) -> bool:
    """Whether a class, id or role names something beside the main text."""
    parts = _NAME_PARTS.findall(name.lower())
    return not _LEFT_OUT_NAMES.isdisjoint(parts) and all(p in _LEFT_OUT_NAMES or p in _LAYOUT_NAMES for p in parts)


class _Page(HTMLParser):
    """Elements as parallel lists in page order, and the stretches of text with their element and block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.left_out, self.named, self.kinds = ["html"], [0], [False], [False], [""]
        self.open = [0]
        # How many elements of each tag are open, and where those stand that a start tag may close or must not pass.
        self.n_open: Counter[str] = Counter()
        self.stops: list[int] = []
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.block += 1
        for depth in reversed(self.stops):
            other = self.tags[self.open[depth]]
            if tag in _CLOSED_BY.get(other, ()):
                self._close_from(depth)
                break
            if other in _SCOPES:
                break
        parent = self.open[-1]
        out = self.left_out[parent] or tag in _LEFT_OUT or (
            tag == "header" and not any(self.n_open[t] for t in _ARTICLES))
        named = bool(attrs) and not out and tag not in _NAMELESS and any(
            _says_left_out(name) for k, v in attrs if v and k in ("class", "id", "role") for name in v.split())
        self.tags.append(tag)
        self.kinds.append(next((v for k, v in attrs if v and k == "class"), ""))
        self.parents.append(parent)
        self.left_out.append(out)
        self.named.append(named)
        if tag not in _VOID:
            if tag in _SCOPES or tag in _CLOSED_BY:
                self.stops.append(len(self.open))
            self.open.append(len(self.tags) - 1)
            self.n_open[tag] += 1
        elif tag == "br":
            self.texts.append((parent, self.block, " "))

    def _close_from(self, depth: int) -> None:
        """Close the open element at ``depth`` and those inside it."""
        self.n_open.subtract(self.tags[i] for i in self.open[depth:])
        del self.open[depth:]
        while self.stops and self.stops[-1] >= depth:
            self.stops.pop()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash means nothing outside void elements

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.block += 1
        if self.n_open[tag]:
            depth = len(self.open) - 1
            while self.tags[self.open[depth]] != tag:
                depth -= 1
            if depth:
                self._close_from(depth)

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], self.block, data))

    def close(self) -> None:
        """Leave out the elements whose name says so, and drop the text of all that are left out.

        An element that holds an article stays, and so does the longest one with paragraphs if only headings and links
        would be left.
        """
        super().close()
        if any(self.named):
            n, parents = len(self.tags), self.parents
            chars, articles, inside, linked = [0] * n, [False] * n, [False] * n, [False] * n
            for i in range(n - 1, 0, -1):  # children come after their parents
                articles[parents[i]] |= articles[i] or (self.tags[i] in _ARTICLES and not self.left_out[i])
            named = [name and not article for name, article in zip(self.named, articles)]
            for i in range(1, n):
                inside[i] = named[i] or inside[parents[i]]
                linked[i] = self.tags[i] == "a" or self.tags[i] in _HEADINGS or linked[parents[i]]
            left = 0
            for element, _, text in self.texts:
                if not self.left_out[element] and not linked[element]:
                    chars[element] += len(text.strip())
                    left += 0 if inside[element] else len(text.strip())
            if not left:
                prose = [tag == "p" for tag in self.tags]
                for i in range(n - 1, 0, -1):
                    chars[parents[i]] += chars[i]
                    prose[parents[i]] |= prose[i]
                named[max((i for i in range(n) if named[i] and prose[i]), key=lambda i: (chars[i], -i), default=0)] = False
            for i in range(1, n):
                self.left_out[i] |= self.left_out[parents[i]] or named[i]
        self.texts = [x for x in self.texts if not self.left_out[x[0]]]


def _main_element(page: _Page) -> tuple[int, list[bool]]:
    """Number of the element to take the text from, and for every element whether it is as dense as the body."""
    n, parents = len(page.tags), page.parents
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for element, _, text in page.texts:
        chars[element] += len(text.strip())
    for i in range(n - 1, 0, -1):  # children come after their parents
        if page.left_out[i]:
            continue
        if page.tags[i] == "a":
            link_chars[i], link_tags[i] = chars[i], tags[i] + 1
        up = parents[i]
        chars[up] += chars[i]
        link_chars[up] += link_chars[i]
        tags[up] += tags[i] + 1
        link_tags[up] += link_tags[i]
    body = next((i for i, tag in enumerate(page.tags) if tag == "body"), 0)
    share = link_chars[body] / max(chars[body], 1)

    def density(i: int) -> float:
        if not chars[i]:
            return 0.0
        c, links, t = chars[i], link_chars[i], max(tags[i], 1)
        base = log(c * links / max(c - links, 1) + share * c + e)
        return c / t * log(c / max(links, 1) * t / max(link_tags[i], 1) + 1) / log(base + 1)

    densities = [0.0 if page.left_out[i] else density(i) for i in range(n)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[parents[i]] += densities[i]
    best = max(range(body, n), key=lambda i: (sums[i], -i))
    while best != body and parents[best] not in (0, body) and densities[parents[best]] >= densities[body]:
        best = parents[best]
    # Text directly under the body, or in a single paragraph, has no element of its own around it.
    return body if page.tags[best] not in _CONTAINERS else best, [d >= densities[body] for d in densities]


def _main_texts(page: _Page) -> list[tuple[int, str]]:
    """Main text in page order, as (block, text)."""
    (root, dense), parents = _main_element(page), page.parents
    around, up = set(), root
    while up:
        up = parents[up]
        around.add(up)
    # Each text belongs to the root, to a block beside it, or to a line that stands loose around them.
    part: list[int | None] = [None] * len(page.tags)
    linked = [False] * len(page.tags)
    for i, tag in enumerate(page.tags):
        linked[i] = tag == "a" or linked[parents[i]]
        if i == root:
            part[i] = i
        elif i not in around:
            part[i] = i if part[parents[i]] is None and tag in _BLOCKS else part[parents[i]]
    keys = [~block if part[element] is None else part[element] for element, block, _ in page.texts]
    excess: dict[int, int] = {}  # characters in links less those outside
    for key, (element, _, text) in zip(keys, page.texts):
        if size := len(text.strip()):
            excess[key] = excess.get(key, 0) + (size if linked[element] else -size)
    order, kept, follows = list(excess), {root}, True
    for before, key in zip([None, *order][-2::-1], reversed(order)):
        # A heading goes with what it stands above, and a container with the heading above it.
        if key < 0 or page.tags[key] not in _HEADINGS:
            headed = before is not None and before >= 0 and page.tags[before] in _HEADINGS
            alike = key >= 0 and (page.tags[key], page.kinds[key]) == (page.tags[root], page.kinds[root])
            part_of_it = key < 0 or page.tags[key] not in _CONTAINERS or headed or alike or dense[key]
            follows = key == root or excess[key] <= 0 and part_of_it
        if follows:
            kept.add(key)
    return [(block, text) for key, (_, block, text) in zip(keys, page.texts) if key in kept]


def main_text(html: str | None) -> str:
    """Blocks of the page's main text, each with single spaces, joined by blank lines."""
    page = _Page()
    page.feed(html or "")
    page.close()
    blocks: dict[int, list[str]] = {}
    for block, text in _main_texts(page):
        blocks.setdefault(block, []).append(text)
    joined = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(text for text in joined if text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Takes ``pages`` (page_id, url, html); other columns are ignored.  Returns one row per input row:
    page_id, url, text and n_chars (code points).  Null and empty pages, and pages without a main text,
    have an empty text.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    texts = pages.select("page_id", "url", extracted("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
