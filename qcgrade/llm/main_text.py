"""The main text of raw web pages, found by composite text density.

The density of an element is its characters per tag, raised where little of the
text lies in links and lowered where much does. An article is the element whose
children's densities add up to the most: many dense paragraphs outweigh any
single one and any menu. What names itself page furniture (navigation, adverts,
forms, comments) is left out before anything is measured.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from qcgrade.llm.work import release_memory

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that never hold article text.
FURNITURE_TAGS = frozenset(
    "aside button canvas datalist dialog footer form head iframe nav noscript object script select style svg template "
    "textarea title".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words in the class or id of elements that are not the article.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pagination "
    "popup promo promotion related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words beside one of those names that say the element is something else, such as "with-sidebar".
OTHER_USE = frozenset("free has no with without".split())
# An element that starts here ends an open one of these, unless one of the third kind lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
PARAGRAPH = ({"p"}, BLOCKS - {"p"})
# Elements that continue an article beside its main part, however short they are.
PROSE = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 header hr li ol p pre section table ul".split())
# Words of a class or id; "userComments" holds two.
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def names_furniture(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element's tag, role, visibility, class or id marks it as outside the article's text."""
    if tag in FURNITURE_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main"):
        return False
    if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style") or ""):
        return True
    if (attrs.get("role") or "").lower() in FURNITURE_ROLES:
        return True
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = {w.lower() for w in NAME_WORD.findall(name)} | set(NAME_WORD.findall(name.lower()))
        if words & FURNITURE_NAMES and not words & OTHER_USE:
            return True
    return False


class Page(HTMLParser):
    """The elements of a page in document order, and its text in runs.

    Unclosed and misnested tags are taken as browsers take them in the common cases:
    a block ends an open paragraph, a list item the one before it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.furniture = [""], [-1], [False]
        self.open, self.counts = [0], {}
        self.holds_article: set[int] = set()
        self.region, self.titled = 0, set()  # latest outermost article or main element; those with a main heading
        self.runs: list[tuple[int, int, str]] = []  # element, block number, text
        self.block = 0
        self.feed(html)
        self.close()

    def _end(self, wanted: set[str] | frozenset[str], barrier: set[str] | frozenset[str]) -> None:
        """Closes the innermost open element of `wanted`, unless one of `barrier` is met first."""
        if not any(self.counts.get(t) for t in wanted):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in wanted:
                for at in self.open[depth:]:
                    self.counts[self.tags[at]] -= 1
                    self.block += self.tags[at] in BLOCKS
                del self.open[depth:]
                return
            if tag in barrier:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end(*PARAGRAPH)
            self.block += 1
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        above = self.open[-1]
        if tag in VOID:
            self.runs.append((above, self.block, " " if tag == "br" else ""))
            return
        at = len(self.tags)
        self.tags.append(tag)
        self.parents.append(above)
        inside = bool(self.counts.get("article") or self.counts.get("main"))
        self.furniture.append(names_furniture(tag, dict(attrs), inside))
        if (tag in ("article", "main") and not inside or tag == "h1") and not self.furniture[at]:
            while above > 0 and above not in self.holds_article:
                if tag != "h1" or self.tags[above] == "form":
                    self.holds_article.add(above)
                above = self.parents[above]
        if tag in ("article", "main") and not inside:
            self.region = at
        elif tag == "h1" and inside:
            self.titled.add(self.region)
        self.open.append(at)
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # only void elements can end themselves

    def handle_endtag(self, tag):
        self._end({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        self.runs.append((self.open[-1], self.block, data))


def density(chars: int, tags: int, link_chars: int, link_tags: int, page_share: float) -> float:
    """Composite text density of an element; `page_share` is the share of the page's text in links."""
    if not chars:
        return 0.0
    linked = max(link_chars, 1)
    base = math.log(chars / max(chars - link_chars, 1) * linked + page_share * chars + math.e)
    weight = math.log(chars / linked * max(tags, 1) / max(link_tags, 1)) / math.log(base)
    return chars / max(tags, 1) * max(weight, 0.0)


def titled_article(page: Page, chars: list[int], left_out: list[bool]) -> list[bool]:
    """Marks the elements of the page's only article or main element that has a main heading and more text.

    Reader comments beside it can be longer than the article. Without such an element, or
    with several, all elements are marked.
    """
    titled = [at for at in page.titled if not left_out[at]]
    if len(titled) == 1:
        inside = [at == titled[0] for at in range(len(chars))]
        for at in range(titled[0] + 1, len(chars)):
            inside[at] = inside[page.parents[at]]
        if chars[titled[0]] > sum(n for n, tag, here in zip(chars, page.tags, inside) if here and tag == "h1"):
            return inside
    return [True] * len(chars)


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, character references decoded."""
    page = Page(html or "")
    tags, parents, size = page.tags, page.parents, len(page.tags)
    left_out, linked = [False] * size, [False] * size
    for at in range(1, size):
        above = parents[at]
        kept = at in page.holds_article and (tags[at] == "form" or tags[at] not in FURNITURE_TAGS)
        left_out[at] = left_out[above] or page.furniture[at] and not kept
        linked[at] = linked[above] or tags[at] == "a"
    chars, link_chars, below, links, sums = ([0] * size for _ in range(5))
    for at, _, text in page.runs:
        if not left_out[at]:
            n = len("".join(text.split()))
            chars[at] += n
            link_chars[at] += n * linked[at]
            sums[at] += n  # text directly inside counts as a child of one tag
    for at in range(size - 1, 0, -1):
        if not left_out[at]:
            above = parents[at]
            chars[above] += chars[at]
            link_chars[above] += link_chars[at]
            below[above] += below[at] + 1
            links[above] += links[at] + (tags[at] == "a")
    if not chars[0]:
        return ""
    share = link_chars[0] / chars[0]
    dense = [density(chars[i], below[i], link_chars[i], links[i], share) for i in range(size)]
    for at in range(1, size):
        if not left_out[at]:
            sums[parents[at]] += dense[at]
    searched = titled_article(page, chars, left_out)
    best = max(range(size), key=lambda i: (sums[i], -i) if searched[i] and not left_out[i] else (-1.0, 0))

    path = [best]
    while path[-1]:
        path.append(parents[path[-1]])
    threshold = min(dense[i] for i in path)
    marked = [i for i in reversed(path) if tags[i] == "article"] or [i for i in path if tags[i] == "main"]
    article = marked[0] if marked else None
    if article is None:  # climb from the best element while all it lies beside belongs to it
        strangers = [0] * size  # per element, sparse children that are menus or no prose
        for at in range(1, size):
            if chars[at] and not left_out[at] and tags[at] in BLOCKS and dense[at] < threshold:
                strangers[parents[at]] += tags[at] not in PROSE or 2 * link_chars[at] > chars[at]
        article = best
        for above in path[1:]:
            if strangers[above]:
                break
            article = above

    inside = [False] * size
    inside[article] = True
    for at in range(article + 1, size):
        inside[at] = inside[parents[at]] and not left_out[at]
    blocks: dict[int, list[str]] = {}
    for at, block, text in page.runs:
        if inside[at]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extracted(html: Column | str) -> Column:
    """The main text of whole pages; null, empty and text-free pages give an empty text."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py()) for page in pages], pa.string())
        release_memory()

    return extract(html)


def with_main_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """`pages` with the main text of `html` in `column`, which is replaced if it exists.

    Every row is kept, repeated rows included.
    """
    return pages.withColumn(column, extracted(F.col(html)))
