"""The main text of web pages, found by composite text density.

Article text has many characters per tag and few of them in links; menus and
lists of links have the opposite. Each element gets a density: its characters
per tag, lowered by the share of links. An element whose children add up to the
highest density holds the article. The lowest density on the way from there up
to the body is what other parts of the page must reach to belong to it, such as
a headline beside the text.

Parts whose purpose is stated (scripts, navigation, forms, elements named as
adverts, comments and so on) are left out before. A name alone doesn't count for
an element that seems to hold the article: a layout may be named after its sidebar.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
LEFT_OUT = frozenset(
    "head script style noscript template nav footer aside form button select option textarea input label iframe object svg canvas audio video dialog menu".split()
)
#: Words in class, id or role that name a part which is no article text.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr login menu modal nav navbar navigation newsletter notice notices notification overlay pagination paywall popup promo promotion related respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing of a part's purpose. "share-box" names a part that shares; "market-share" does not.
PLAIN_NAMES = frozenset(
    "area articles bar block bottom box btn button buttons container content footer global group header icons inline inner item items js left link links list main module "
    "outer page panel post posts row section site text the title top right user users wrap wrapper".split()
)
#: An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": BLOCKS - {"body", "html"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"},
    "tr": {"tr", "tbody", "tfoot"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "head": {"body"} | BLOCKS - {"html"},
}
#: An element that ends by itself is not looked for outside of these.
SCOPES = frozenset("article aside body blockquote div form main nav section table ul ol dl footer header".split())
ENDING = frozenset().union(*ENDED_BY.values())
_NAME = re.compile(r"[a-z]+")


def _is_purpose(name: str) -> bool:
    """Whether a single class, id or role names a part that is no article text."""
    words = set(_NAME.findall(name))
    return not LEFT_OUT_NAMES.isdisjoint(words) and words <= LEFT_OUT_NAMES | PLAIN_NAMES


class PageTree(HTMLParser):
    """Elements of a page in the order in which they begin, and the pieces of text in them."""

    def __init__(self, html: str):
        super().__init__()
        self.tags, self.parents, self.out, self.texts = ["html"], [-1], [False], []
        self.named, self.in_article = [False], [False]
        self.open, self.open_tags = [0], Counter()
        self.feed(html)
        self.close()
        self._leave_out_named()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.texts.append((self.open[-1], " "))
            return
        for depth in range(len(self.open) - 1, 0, -1) if tag in ENDING else ():
            name = self.tags[self.open[depth]]
            if tag in ENDED_BY.get(name, ()):
                self._close_from(depth)
                break
            if name in SCOPES:
                break
        parent = self.open[-1]
        self.open_tags[tag] += 1
        self.in_article.append(self.in_article[parent] or tag in ("article", "main"))
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        aside, named = self._is_aside(tag, attrs, self.in_article[parent])
        self.out.append(self.out[parent] or tag in LEFT_OUT or aside)
        self.named.append(named)

    def _close_from(self, depth: int) -> None:
        self.open_tags.subtract(self.tags[node] for node in self.open[depth:])
        del self.open[depth:]

    @staticmethod
    def _is_aside(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> tuple[bool, bool]:
        """Whether an element is no article text for certain, and whether it is named like that."""
        named = False
        if tag in ("html", "body", "article", "main"):
            return False, False
        if tag == "header" and not in_article:
            return True, False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True, named
            if name == "style" and value and "display:none" in value.replace(" ", "").lower():
                return True, named
            if name in ("class", "id", "role") and value:
                names = value.lower().split()
                named = named or any(map(_is_purpose, names)) or not in_article and names == ["header"]
        return False, named

    def _leave_out_named(self) -> None:
        """Leave out named elements, but for those with a main or h1 element, the first article (comments can be later ones) or most of the text."""
        size = len(self.tags)
        chars, holds = [0] * size, [False] * size
        for node, text in self.texts:
            if not self.out[node]:
                chars[node] += len("".join(text.split()))
        first = next((x for x in range(size) if self.tags[x] == "article" and not self.out[x]), None)
        for node in range(size - 1, 0, -1):
            if not self.out[node]:
                holds[node] = holds[node] or node == first or self.tags[node] in ("main", "h1")
                holds[self.parents[node]] = holds[self.parents[node]] or holds[node]
                chars[self.parents[node]] += chars[node]
        for node in range(1, size):
            kept = holds[node] or 2 * chars[node] > chars[0]
            self.out[node] = self.out[node] or self.out[self.parents[node]] or self.named[node] and not kept

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1) if self.open_tags[tag] else ():
            name = self.tags[self.open[depth]]
            if name == tag:
                self._close_from(depth)
                return
            if name in SCOPES and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))


def _densities(tree: PageTree, block: list[int]) -> tuple[list[float], list[float]]:
    """Composite text density of every block, and the sum of the blocks directly in it (its own if it has none).

    block has for each element the innermost block that it is or is in. Tags for
    bold text and the like count as tags, but have no density of their own.
    """
    size = len(tree.tags)
    chars, links, tags, link_tags = [0] * size, [0] * size, [1] * size, [0] * size
    in_link = [False] * size
    for node in range(size):
        in_link[node] = tree.tags[node] == "a" or node > 0 and in_link[tree.parents[node]]
        link_tags[node] = int(tree.tags[node] == "a")
    for node, text in tree.texts:
        if not tree.out[node]:
            length = len("".join(text.split()))
            chars[node] += length
            links[node] += length * in_link[node]
    for node in range(size - 1, 0, -1):
        if not tree.out[node]:
            for counts in (chars, links, tags, link_tags):
                counts[tree.parents[node]] += counts[node]
    share = links[0] / max(chars[0], 1)
    density, sums = [0.0] * size, [0.0] * size
    for node in range(size - 1, -1, -1):
        if chars[node] and not tree.out[node] and block[node] == node:
            c, lc = chars[node], links[node]
            base = log(c / max(c - lc, 1) * lc + share * c + e)
            density[node] = c / tags[node] * log(max(c / max(lc, 1) * tags[node] / max(link_tags[node], 1), 1.0)) / max(log(base), 1.0)
            sums[node] = sums[node] or density[node]
            if node:
                sums[block[tree.parents[node]]] += density[node]
    return density, sums


def main_text(html: str) -> str:
    """Text of a page's article: its blocks in order with an empty line between, white space within them as one space.

    If the densest part lies in an ``article`` or ``main`` element, that is the
    article as a whole. If it has no headline of its own, the last top headline
    before it belongs to it.
    """
    tree = PageTree(html)
    size = len(tree.tags)
    block = [0] * size
    for node in range(1, size):
        block[node] = node if tree.tags[node] in BLOCKS else block[tree.parents[node]]
    density, sums = _densities(tree, block)
    best = max(range(size), key=sums.__getitem__)
    threshold, node, whole = density[best], best, best
    while node >= 0:
        if density[node]:
            threshold = min(threshold, density[node])
        if tree.tags[node] in ("article", "main") and tree.tags[whole] != "article":
            whole = node
        node = tree.parents[node]
    # Each block outside that reaches the threshold adds the densest part in it.
    densest = list(range(size))
    for node in range(size - 1, 0, -1):
        parent = tree.parents[node]
        if sums[densest[node]] > sums[densest[parent]]:
            densest[parent] = densest[node]
    chosen = [False] * size
    inside, above = [False] * size, None
    for node in range(size):
        inside[node] = node == whole or node > 0 and inside[tree.parents[node]]
        if tree.tags[node] == "h1" and not tree.out[node]:
            above = None if inside[node] else node if node < whole else above
            if inside[node]:
                break
    for node in range(size):
        if density[node] and density[node] >= threshold:
            chosen[densest[node]] = True
        if node in (whole, above):
            chosen[node] = True
    for node in range(1, size):
        chosen[node] = chosen[node] or chosen[tree.parents[node]]
    blocks, last = [], None
    for node, text in tree.texts:
        if chosen[node] and not tree.out[node]:
            if block[node] != last:
                blocks.append([])
                last = block[node]
            blocks[-1].append(text)
        elif tree.tags[node] in BLOCKS:
            last = None
    return "\n\n".join(text for text in (" ".join("".join(parts).split()) for parts in blocks) if text)


@F.arrow_udf(StringType())
def extracted(html: pa.Array) -> pa.Array:
    """Main text of a column of whole pages; empty for null."""
    return pa.array([main_text(page) if page else "" for page in html.to_pylist()], pa.string())


def page_texts(spark: SparkSession, data_root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_root}/pages.parquet")
    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
